"""Compute corpus-wide frequencies for the n-grams of each document.

Exploding a corpus to one row per n-gram and joining the counts back shuffles twenty times its size. Instead,
documents are stored in compressed blocks of a few megabytes. Each block pre-aggregates its 64-bit keys and sends
each distinct key once, with its local count, to the bucket that owns that key range. The bucket sums the counts and
responds with only the totals, in request order. A hot key therefore arrives only once per block, and each key costs
about nine bytes of shuffle.

Beyond roughly 100 GB of text, a block would have only a few keys per bucket, and a hot key would send millions of
rows to its bucket. Blocks are then grouped, and relays merge each group's requests over a wider key range. The
totals are the same, and with n blocks the fan-in of any relay or bucket is not much more than sqrt(n).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import StructType

from orderloom.llm import ragged
from orderloom.llm.batches import split_batches_by_size
from orderloom.llm.frames import checkpoint_reliably, shuffle_cleanup
from orderloom.operators.joins import get_shuffle_partitions
from orderloom.workspace import materialise, scratch_scope

# A block's distinct keys in ascending order, and their counts within the block.
KeyCounts = tuple[np.ndarray, np.ndarray]

# Maximum number of blocks that send requests directly to buckets; above this, requests go through relays.
DIRECT_BLOCKS = 32_768

_BLOCK_COUNT_DTYPE = np.uint32
_REQUEST_SCHEMA = "block long, bucket int, keys binary, counts binary"
_RESPONSE_SCHEMA = "block long, bucket int, totals binary, large_totals binary, occurrences long, distinct_keys long"

# Totals are encoded as one byte each. This sentinel means the total is the next value in `large_totals`.
_LARGE_TOTAL_SENTINEL = 255


def tally(keys: np.ndarray, mask: np.ndarray | None = None) -> KeyCounts:
    """Count `keys`. Occurrences excluded by `mask` are not counted, but their keys still receive corpus totals."""
    unique_keys, counts = np.unique(keys, return_counts=True)
    if mask is not None:
        excluded_keys, excluded_counts = np.unique(keys[~mask], return_counts=True)
        counts[np.searchsorted(unique_keys, excluded_keys)] -= excluded_counts
    return unique_keys, counts


def totals_by_occurrence(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Map the `totals` for `tally(keys)` back to each element of `keys`, in the original order."""
    return totals[np.unique(keys, return_inverse=True)[1]]


def _serialise_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for batch in split_batches_by_size(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"documents": [sink.getvalue().to_pybytes()]})


def _deserialise_block(documents: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(documents.as_buffer(), options=options).read_next_batch()


def _build_count_requests(
    block: int, keys: np.ndarray, counts: np.ndarray, n_buckets: int, count_dtype: type
) -> pa.RecordBatch:
    buckets, sizes = np.unique((keys >> 32) * n_buckets >> 32, return_counts=True)
    bounds = ragged.lengths_to_bounds(sizes)
    return pa.record_batch(
        {
            "block": np.full(len(buckets), block, np.int64),
            "bucket": buckets.astype(np.int32),
            "keys": ragged.to_binary(keys, bounds),
            "counts": ragged.to_binary(counts.astype(count_dtype), bounds),
        }
    )


class _BucketRequests:
    """The count requests for one key range, with their distinct `keys` and per-key count `sums`."""

    def __init__(self, requests: pa.Table, count_dtype: type):
        keys, self._bounds = ragged.from_binary(requests["keys"], np.uint64)
        counts, _ = ragged.from_binary(requests["counts"], count_dtype)
        self.keys, self._key_numbers = np.unique(keys, return_inverse=True)
        self.sums = np.bincount(self._key_numbers, counts).astype(np.int64)
        self._questions = requests

    def answers(
        self, totals: np.ndarray, occurrences: int, distinct_keys: int
    ) -> pa.Table:
        """Build one response row per request with the `totals` for its keys.

        `occurrences` and `distinct_keys` are set on the first row and are zero on the rest.
        """
        requested_totals = totals[self._key_numbers]
        bounds = self._bounds
        is_large = requested_totals >= _LARGE_TOTAL_SENTINEL
        is_first_row = np.arange(len(self._questions)) == 0
        return pa.table(
            {
                "block": self._questions["block"],
                "bucket": self._questions["bucket"],
                "totals": ragged.to_binary(
                    np.minimum(requested_totals, _LARGE_TOTAL_SENTINEL).astype(
                        np.uint8
                    ),
                    bounds,
                ),
                "large_totals": ragged.to_binary(
                    requested_totals[is_large],
                    ragged.lengths_to_bounds(ragged.sums(is_large, bounds)),
                ),
                "occurrences": is_first_row * occurrences,
                "distinct_keys": is_first_row * distinct_keys,
            }
        )


def _read_totals(responses: pa.Table) -> np.ndarray:
    sorted_responses = responses.sort_by("bucket")
    totals = ragged.from_binary(sorted_responses["totals"], np.uint8)[0].astype(
        np.int64
    )
    totals[totals == _LARGE_TOTAL_SENTINEL] = ragged.from_binary(
        sorted_responses["large_totals"], np.int64
    )[0]
    return totals


def _aggregate_count_requests(
    requests: DataFrame, n_buckets: int, count_dtype: type
) -> DataFrame:
    """Sum the counts per key in each bucket and return one response per request."""

    def aggregate_bucket(table: pa.Table) -> pa.Table:
        merged = _BucketRequests(table, count_dtype)
        return merged.answers(
            merged.sums, merged.sums.sum(), np.count_nonzero(merged.sums)
        )

    # Buckets are of equal size, so round-robin assignment balances tasks better than hash partitioning.
    partitioned_df = requests.repartitionById(
        min(n_buckets, get_shuffle_partitions(requests)), "bucket"
    )
    return materialise(
        partitioned_df.groupBy("bucket").applyInArrow(
            aggregate_bucket, _RESPONSE_SCHEMA
        )
    )


def _aggregate_via_relays(requests: DataFrame, n_groups: int) -> DataFrame:
    """Aggregate requests over `n_groups` key ranges in two stages, with one relay per block group and key range."""

    def merge_requests(table: pa.Table) -> pa.Table:
        merged = _BucketRequests(table, _BLOCK_COUNT_DTYPE)
        return pa.Table.from_batches(
            [
                _build_count_requests(
                    table["relay"][0].as_py(),
                    merged.keys,
                    merged.sums,
                    n_groups**2,
                    np.int64,
                )
            ]
        )

    def fan_out_responses(table: pa.Table, responses: pa.Table) -> pa.Table:
        summary_counts = (
            pc.sum(responses[name]).as_py() for name in ("occurrences", "distinct_keys")
        )
        return _BucketRequests(table, _BLOCK_COUNT_DTYPE).answers(
            _read_totals(responses), *summary_counts
        )

    relay_id = pmod(xxhash64("block"), lit(n_groups)) * n_groups + col("bucket")
    with scratch_scope(requests.sparkSession):
        relays = materialise(requests.withColumn("relay", relay_id)).groupBy("relay")
        responses = _aggregate_count_requests(
            relays.applyInArrow(merge_requests, _REQUEST_SCHEMA), n_groups**2, np.int64
        )
        return checkpoint_reliably(
            relays.cogroup(responses.groupBy("block")).applyInArrow(
                fan_out_responses, _RESPONSE_SCHEMA
            )
        )


class CorpusCounts:
    """Corpus-wide totals for the keys counted in each block."""

    def __init__(self, responses: DataFrame):
        self.answers = responses

    def overall(self) -> tuple[int, int]:
        """Return the number of counted occurrences and the number of distinct keys among them."""
        occurrences, distinct_keys = self.answers.agg(
            F.sum("occurrences"), F.sum("distinct_keys")
        ).first()
        return occurrences or 0, distinct_keys or 0


class TextBlocks:
    """Documents stored in compressed blocks, checkpointed so that a retried task reads the same blocks.

    Callbacks passed to `count` and `map` receive a block's documents and, for each item in `corpus_counts`, the
    corpus-wide totals for that block's keys.
    """

    def __init__(self, docs: DataFrame):
        serialised_df = docs.mapInArrow(_serialise_blocks, "documents binary")
        self._blocks = checkpoint_reliably(
            serialised_df.withColumn("block", monotonically_increasing_id())
        )
        self._n_blocks = max(self._blocks.count(), 1)

    def count(
        self,
        count_block: Callable[..., KeyCounts],
        corpus_counts: Sequence[CorpusCounts] = (),
    ) -> CorpusCounts:
        """Aggregate the per-block key counts into corpus-wide totals."""
        is_direct = self._n_blocks <= DIRECT_BLOCKS
        n_ranges = self._n_blocks if is_direct else isqrt(self._n_blocks) + 1

        def build_requests(
            block: int, *inputs: pa.RecordBatch | np.ndarray
        ) -> pa.RecordBatch:
            return _build_count_requests(
                block, *count_block(*inputs), n_ranges, _BLOCK_COUNT_DTYPE
            )

        requests = self._apply(build_requests, _REQUEST_SCHEMA, corpus_counts)
        with shuffle_cleanup(requests.sparkSession):
            return CorpusCounts(
                _aggregate_count_requests(requests, n_ranges, _BLOCK_COUNT_DTYPE)
                if is_direct
                else _aggregate_via_relays(requests, n_ranges)
            )

    def map(
        self,
        func: Callable[..., pa.RecordBatch],
        schema: StructType,
        corpus_counts: Sequence[CorpusCounts],
    ) -> DataFrame:
        """Apply `func` to each block and return the resulting rows."""
        return self._apply(lambda _, *inputs: func(*inputs), schema, corpus_counts)

    def _apply(
        self,
        func: Callable[..., pa.RecordBatch],
        schema: StructType | str,
        corpus_counts: Sequence[CorpusCounts],
    ) -> DataFrame:
        n_counts = len(corpus_counts)

        def apply_without_totals(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, documents in zip(
                    batch["block"], batch["documents"], strict=True
                ):
                    yield func(block.as_py(), _deserialise_block(documents))

        def apply_with_totals(block: pa.Table, responses: pa.Table) -> pa.Table:
            totals = [
                _read_totals(responses.filter(pc.equal(responses["given"], i)))
                for i in range(n_counts)
            ]
            return pa.Table.from_batches(
                [
                    func(
                        block["block"][0].as_py(),
                        _deserialise_block(block["documents"][0]),
                        *totals,
                    )
                ]
            )

        if not corpus_counts:
            return self._blocks.mapInArrow(apply_without_totals, schema)
        tagged_responses = [
            counts.answers.select(
                "block", "bucket", "totals", "large_totals", lit(i).alias("given")
            )
            for i, counts in enumerate(corpus_counts)
        ]
        responses = reduce(DataFrame.unionByName, tagged_responses)
        return (
            self._blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(apply_with_totals, schema)
        )
