"""Bin-pack document pieces into as few training sequences as possible, with a lower bound on the optimum.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit decreasing. Dual feasible
functions give a lower bound on the number of sequences a partition needs (Fekete and Schepers, 2001). Partitions that
reach their bound are provably optimal and left unchanged. The rest are paired, and each pair's partially filled
sequences are repacked together and redistributed. Packing uses only lengths; token ids are joined back at the end.
"""

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    struct,
    transform,
    when,
    xxhash64,
)

from orderloom.llm.frames import checkpoint_reliably

PIECES_PER_PARTITION = 65_536

_NUM_DUAL_FEASIBLE_FUNCTIONS = 20
_PLAN_SCHEMA = """row long, tiebreak long, length long, partition long, sequence_id long, offset long,
    partition_sequences long, partition_bound long"""
_PLACEMENT_COLUMNS = [
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
]


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack `lengths`.

    A dual feasible function rescales items so that any set that fits in a bin still fits, so the rescaled total gives
    a bound. This takes the best bound over the identity and step functions of up to twenty steps. Each is evaluated at
    every size threshold, dropping smaller items and rounding up to a full bin those that leave less free space than it.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    steps = np.arange(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1)[:, None]
    quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
    scaled_sizes = np.vstack(
        [sizes, np.where(remainder == 0, sizes * steps, quotient * capacity)]
    )

    prefix_sums = np.pad(np.cumsum(scaled_sizes * counts, axis=1), ((0, 0), (1, 0)))
    medium_item_totals = (
        prefix_sums[:, capacity - thresholds + 1] - prefix_sums[:, thresholds]
    )
    n_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    return int((n_large_items - (-medium_item_totals // scaled_sizes[:, -1:])).max())


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the fullest bin it fits in. Return bin ids (the bin's first item index) and offsets."""
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = 0  # Bit n is set if any bin has exactly n free slots.
    bin_ids, offsets = [], []
    for item_index, length in enumerate(lengths):
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item_index
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
    return bin_ids, offsets


def _pack_best_fit_decreasing(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack pieces with best-fit decreasing. Each `sequence_id` is the `row` of the sequence's first piece."""
    pieces = pieces.sort_values(["length", "tiebreak", "row"], ascending=False)
    bin_ids, offsets = pack_best_fit(pieces["length"].tolist(), capacity)
    return pieces.assign(
        sequence_id=pieces["row"].to_numpy()[bin_ids],
        offset=np.array(offsets, np.int64),
    )


def _with_packing_stats(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    lower_bound = bin_count_lower_bound(pieces["length"].to_numpy(), capacity)
    return pieces.assign(
        partition_sequences=pieces["sequence_id"].nunique(), partition_bound=lower_bound
    )


def repack_partition_pair(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack the partially filled sequences of two partitions together if doing so reduces the sequence count."""
    partition_ids = np.unique(pieces["partition"])
    is_full = pieces.groupby("sequence_id")["length"].transform("sum") == capacity
    if len(partition_ids) < 2:
        return pieces
    repacked = _pack_best_fit_decreasing(pieces[~is_full], capacity)
    if repacked["sequence_id"].nunique() >= pieces["sequence_id"][~is_full].nunique():
        return pieces
    redistributed = repacked.assign(
        partition=partition_ids[pd.factorize(repacked["sequence_id"])[0] % 2]
    )
    combined = pd.concat([pieces[is_full], redistributed])
    return pd.concat(
        _with_packing_stats(partition, capacity)
        for _, partition in combined.groupby("partition")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    *,
    partition_pieces: int = PIECES_PER_PARTITION,
    exchanges: int = 3,
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece (`doc_id`, `piece`, `length` from 1 to `capacity`).

    Offsets are contiguous from 0. Each row also has its `partition`, that partition's sequence count
    (`partition_sequences`) and a lower bound on that count (`partition_bound`). These are null for pieces that fill a
    whole sequence. Input columns are preserved unless overwritten by an output column. Duplicate rows are packed as
    separate pieces, and ties are broken by a hash of `doc_id` and `piece`. Empty input produces an empty result.
    """
    length = col("length")
    length_error = raise_error(f"A piece's length must be from 1 to {capacity}.")
    pieces = pieces.drop(*_PLACEMENT_COLUMNS)
    indexed_pieces = checkpoint_reliably(
        pieces.select(
            monotonically_increasing_id().alias("row"),
            xxhash64("doc_id", "piece").alias("tiebreak"),
            when(length.between(1, capacity), length)
            .otherwise(length_error)
            .cast("long")
            .alias("length"),
            struct("*").alias("piece"),
        )
    )
    short_pieces = indexed_pieces.where(length < capacity)
    n_partitions = max(-(-short_pieces.count() // partition_pieces), 1)
    partition_hash = when(col("piece.doc_id").isNull(), xxhash64("row")).otherwise(
        col("tiebreak")
    )
    partitioned_pieces = short_pieces.select(
        "row",
        "tiebreak",
        "length",
        pmod(partition_hash, lit(n_partitions)).alias("partition"),
    )
    plan = partitioned_pieces.groupBy("partition").applyInPandas(
        lambda pdf: _with_packing_stats(
            _pack_best_fit_decreasing(pdf, capacity), capacity
        ),
        _PLAN_SCHEMA,
    )

    exceeds_bound = col("partition_sequences") > col("partition_bound")
    for bit in range(min(exchanges, (n_partitions - 1).bit_length())):
        plan = checkpoint_reliably(plan)
        pairs = plan.where(exceeds_bound).groupBy(col("partition").bitwiseOR(1 << bit))
        plan = plan.where(~exceeds_bound).unionByName(
            pairs.applyInPandas(
                lambda pdf: repack_partition_pair(pdf, capacity), _PLAN_SCHEMA
            )
        )

    full_length_pieces = indexed_pieces.where(length == capacity).select(
        "piece.*", col("row").alias("sequence_id")
    )
    packed_pieces = (
        short_pieces.select("row", "piece")
        .join(plan, "row")
        .select("piece.*", *_PLACEMENT_COLUMNS)
    )
    return packed_pieces.unionByName(
        full_length_pieces.withColumn("offset", lit(0)), allowMissingColumns=True
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its `length`, concatenated `ids` and `segments`."""
    parts = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("parts")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts", lit(b""), lambda acc, part: concat(acc, part["ids"])).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("segments"),
    )
