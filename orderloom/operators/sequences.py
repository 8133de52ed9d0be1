"""Row numbers and running aggregates within groups that are too large for one task.

Each group is split into contiguous, ordered slices that are processed independently. A window over one summary
row per slice then propagates the cumulative result to subsequent slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
)

from orderloom.functions.numbers import null_to_zero
from orderloom.operators.joins import Total
from orderloom.workspace import materialise

_SLICE_COLUMN = "_slice"
_COMBINERS = {
    F.sum: lambda acc, value: null_to_zero(acc) + null_to_zero(value),
    F.max: greatest,
    F.min: least,
}


def _preceding_slices_window(keys: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Total],
    *,
    slice_by: Column,
    include_row: bool = True,
) -> DataFrame:
    """Add running aggregates within each group, excluding the current row if `include_row` is false.

    `slice_by` must be non-decreasing in `order_by` order, e.g. a row number divided by a constant. Neither it nor
    any key may be null.

    A shuffle by slice is always forced. Otherwise Spark broadcasts rows that compress well and then sorts them
    all in the one or two tasks allocated to the summary rows.
    """
    sliced = df.withColumn(_SLICE_COLUMN, slice_by)
    preceding_aggs = (
        sliced.groupBy(*keys, _SLICE_COLUMN)
        .agg(*[agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items()])
        .withColumns(
            {
                name: agg_fn(name).over(_preceding_slices_window(keys))
                for name, (agg_fn, _) in totals.items()
            }
        )
    )
    slice_window = (
        Window.partitionBy(*keys, _SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0 if include_row else -1)
    )
    local_aggs = {
        f"_own_{name}": agg_fn(value).over(slice_window)
        for name, (agg_fn, value) in totals.items()
    }
    running_aggs = {
        name: _COMBINERS[agg_fn](col(name), col(f"_own_{name}"))
        for name, (agg_fn, _) in totals.items()
    }
    # Apply the window first so the join can reuse its sort order.
    joined = sliced.withColumns(local_aggs).join(
        preceding_aggs.hint("merge"), [*keys, _SLICE_COLUMN]
    )
    return joined.withColumns(running_aggs).drop(_SLICE_COLUMN, *local_aggs)


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based `position` within its group, sorted by `order_by`, and the group size as `group_rows`.

    Slices are range partitions, so they are balanced for any value distribution. The partition bounds are
    sampled, so the sorted rows are materialised to ensure every later read sees the same slices.
    `order_by` must be unique within a group, and no key may be null.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    sliced = materialise(
        sorted_df.withColumns(
            {
                _SLICE_COLUMN: spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    slice_offsets = (
        sliced.groupBy(*keys, _SLICE_COLUMN)
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *keys,
            _SLICE_COLUMN,
            (
                null_to_zero(F.sum("_rows").over(_preceding_slices_window(keys)))
                + 1
                - col("_first")
            ).alias("_shift"),
            F.sum("_rows").over(Window.partitionBy(*keys)).alias("group_rows"),
        )
    )
    return sliced.join(slice_offsets, [*keys, _SLICE_COLUMN]).select(
        *df.columns, (col("_serial") + col("_shift")).alias("position"), "group_rows"
    )
