"""Deduplicate to one row per key.

Both operators are aggregations, so duplicates are reduced map-side before the shuffle.
Select the columns you need first: Spark cannot prune them through the aggregate.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
):
    payload = struct(*[name for name in df.columns if name not in keys])
    # The aggregation is sort-based, and sorting is fastest when the first column has high cardinality.
    grouped = df.groupBy(*reversed(keys))
    return grouped.agg(agg_fn(payload, struct(*order_by)).alias("_row")).select(
        *keys, "_row.*"
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values per key, compared left to right with nulls lowest."""
    return _select_row_per_key(df, keys, order_by, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest `order_by` values per key."""
    return _select_row_per_key(df, keys, order_by, min_by)
