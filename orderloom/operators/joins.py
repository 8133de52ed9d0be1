"""Skew-resistant many-to-one joins.

Salting distributes each key's rows across all shuffle partitions. The lookup side is replicated only for the
salts a key actually uses, so rare keys are not replicated. Salts are deterministic hashes of the data, so a
retried task receives the same rows as its first attempt. The salted side grows with the data, so it always
uses a shuffle join, regardless of Spark's size estimate.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
MAX_IN_LIST_SIZE = 200

# A Bloom filter has at most 2^21 rows of two longs, which equals the broadcast limit.
_FILTER_ROW_BITS = 21

# An aggregate function (`F.sum`, `F.min` or `F.max`) and its input column.
Total = tuple[Callable[[Column | str], Column], Column | str]

_SALT_COLUMN = "_salt"


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_salt(df: DataFrame, spread_by: Column | str) -> DataFrame:
    return df.withColumn(
        _SALT_COLUMN, pmod(xxhash64(spread_by), lit(4 * get_shuffle_partitions(df)))
    )


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column:
    """Scan `df` and return a predicate matching every key that accounts for a large share of one task's rows.

    Keys are counted in four hash buckets per shuffle partition, so keys sharing a hot key's bucket also match.
    """
    num_buckets = 4 * get_shuffle_partitions(df)
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    mean_size = sum(bucket_sizes.values()) / num_buckets
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > 2 * mean_size]
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Scan `table` and return whether it is small enough to broadcast."""
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
) -> DataFrame:
    """Join `df` to a lookup of any size with one row per key. `spread_by` must vary within a hot key.

    `df` is scanned a second time for its join keys, so materialise it first if it is expensive to compute.
    """
    salted = _with_salt(df, spread_by)
    replicated_lookup = (
        salted.select(*keys, _SALT_COLUMN).distinct().join(lookup, list(keys))
    )
    return salted.join(
        replicated_lookup.hint("merge"), [*keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Column | str,
    no_larger_than: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup`, using a broadcast join if its measured size allows and a salted join otherwise.

    If `lookup` is known to be `no_larger_than` a small table, it is not computed just to check its size.
    """
    if any(
        fits_broadcast(table) for table in (no_larger_than, lookup) if table is not None
    ):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how, spread_by=spread_by)


def filter_by_allowlist(
    df: DataFrame, allowlist: DataFrame, *, spread_by: Column | str
) -> DataFrame:
    """Keep rows whose key is in the single-column `allowlist`. A short list is pushed down as an IN filter."""
    (key,) = allowlist.columns
    values = [row[0] for row in allowlist.take(MAX_IN_LIST_SIZE + 1)]
    if len(values) <= MAX_IN_LIST_SIZE:
        return df.filter(col(key).isin(values))
    return join_lookup(df, allowlist, [key], "semi", spread_by=spread_by).select(
        df.columns
    )


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop most rows that have no match in `keys`, without shuffling `df`.

    Builds and broadcasts a Bloom filter of bounded size. The false positive rate is about 1 in 70 at ten million
    keys, and a key's rows are either all kept or all dropped. Key types must match on both sides.
    """
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    slot = f"shiftrightunsigned({key_hash}, {64 - _FILTER_ROW_BITS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = keys.groupBy(expr(f"{slot} AS _slot")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    return df.join(
        broadcast(bloom_filter),
        expr(f"{slot} = _slot AND ({bitmask}) & ~_bits = 0"),
        "semi",
    )


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` on all columns of `keys`, using a Bloom filter to minimise the shuffle. Reads `keys` twice."""
    return (
        apply_bloom_filter(df, keys)
        .join(keys.distinct(), keys.columns, "semi")
        .select(df.columns)
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Total],
    *,
    spread_by: Column | str,
) -> DataFrame:
    """Add group aggregates to each row, like a window over `keys` but without moving a whole group to one task.

    Only a group's partial aggregates, one per salt, are merged in one task. Rows with a null key get null aggregates.
    """
    salted = _with_salt(df, spread_by)
    partial_aggs = salted.groupBy(*keys, _SALT_COLUMN).agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items()]
    )
    window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in totals.items()}
    )
    return salted.join(final_aggs.hint("merge"), [*keys, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )
