"""Parse legacy sheets into day and week blocks using their marker rows."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    instr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    startswith,
    struct,
    substr,
    when,
)

from orderloom.business import DEFAULT_RUN_DATE
from orderloom.functions.text import empty_to_null, is_not_blank, trimmed
from orderloom.operators.joins import join_lookup, with_group_aggregates
from orderloom.operators.sequences import with_running_aggregates
from orderloom.sources.tables import read_table
from orderloom.workspace import materialise

SHEET_KEYS = ("book_id", "sheet_name")

# The prefix of a block's first (marker) row and the text of its last (footer) row.
DAY_MARKER, DAY_FOOTER = "Day: ", "Orders on day:"
WEEK_MARKER = "Week: "
WEEK_FOOTER = "Orders in week:"


def _row_bucket(row_no_col: str) -> Column:
    """Return the bucket ID used to process long sheets in chunks of 16,384 rows."""
    return shiftright(row_no_col, 14)


def marker_label(marker: Column | str) -> Column:
    """Return the trimmed text after a marker's prefix, or null if it is empty."""
    return empty_to_null(trimmed(substr(marker, instr(marker, " "))))


def _marker_kind(marker: Column | str) -> Column:
    return when(startswith(marker, lit(DAY_MARKER)), "day").when(
        isnotnull(marker), "week"
    )


def assign_blocks(df: DataFrame) -> DataFrame:
    """Classify each sheet row by role and assign it to the block of the nearest marker at or above it."""
    text = col("col_a")
    is_marker = text.startswith(DAY_MARKER) | text.startswith(WEEK_MARKER)
    last_marker_agg = {"marker": (F.max, when(is_marker, struct("row_no", "col_a")))}
    role = (
        when(is_marker, "marker")
        .when(~is_not_blank(text), "blank")
        .when(isnull("marker"), "header")
        .when(text.isin(DAY_FOOTER, WEEK_FOOTER), "footer")
        .otherwise("data")
    )
    return with_running_aggregates(
        df, SHEET_KEYS, ["row_no"], last_marker_agg, slice_by=_row_bucket("row_no")
    ).select(
        *SHEET_KEYS,
        "row_no",
        "col_a",
        role.alias("row_role"),
        col("marker.row_no").alias("marker_row"),
        _marker_kind("marker.col_a").alias("block_kind"),
        marker_label("marker.col_a").alias("block_label"),
    )


def list_blocks(df: DataFrame) -> DataFrame:
    """Return one row per block with its last row number, order counts and label occurrence number."""
    block_keys = (*SHEET_KEYS, "marker_row", "block_kind", "block_label")
    order_id = when(trimmed("col_a").rlike(r"\A[0-9]+\z"), trimmed("col_a"))
    blocks = (
        assign_blocks(df)
        .filter(isnotnull("marker_row"))
        .withColumn("order_id", order_id)
        .groupBy(*block_keys)
        .agg(
            F.max("row_no").alias("last_row"),
            count("order_id").alias("order_rows"),
            count_distinct("order_id").alias("orders"),
        )
    )
    named = materialise(blocks).withColumn(
        "name", concat_ws(" ", "block_kind", "block_label")
    )
    count_agg = {"label_no": (F.sum, lit(1))}
    numbered = with_running_aggregates(
        named,
        (*SHEET_KEYS, "name"),
        ["marker_row"],
        count_agg,
        slice_by=_row_bucket("marker_row"),
    )
    return numbered.select(*blocks.columns, "label_no")


def delete_day_block(df: DataFrame, day: date) -> DataFrame:
    """Drop each sheet's first block for `day`, up to the next day marker, and shift subsequent rows up."""
    row_no = col("row_no")
    markers = df.filter(col("col_a").startswith(DAY_MARKER))
    target_row = when(col("col_a") == f"{DAY_MARKER}{day:%Y.%m.%d}", row_no)
    with_start = with_group_aggregates(
        markers,
        SHEET_KEYS,
        {"start": (F.min, target_row)},
        spread_by=_row_bucket("row_no"),
    )
    end_row = F.min(when(row_no > col("start"), row_no)).alias("end")
    bounds = materialise(
        with_start.filter(isnotnull("start")).groupBy(*SHEET_KEYS, "start").agg(end_row)
    )

    should_delete = expr(
        "start IS NOT NULL AND row_no >= start AND (`end` IS NULL OR row_no < `end`)"
    )
    deleted_rows = join_lookup(
        df, bounds, SHEET_KEYS, "inner", spread_by=_row_bucket("row_no")
    ).filter(should_delete)
    deleted_counts = materialise(deleted_rows.groupBy(bounds.columns).count())
    new_row_no = row_no - when(row_no >= col("end"), col("count")).otherwise(0)
    remaining_rows = join_lookup(
        df, deleted_counts, SHEET_KEYS, spread_by=_row_bucket("row_no")
    ).filter(~should_delete)
    return remaining_rows.select(
        *SHEET_KEYS, "row_no", new_row_no.alias("new_row_no"), "col_a"
    )


def blocks_from_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse legacy sheets into a table with each row labelled by its day or week block."""
    return assign_blocks(read_table(spark, data_dir, "sheet_rows"))


def batch_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the blocks in legacy workbooks and identify duplicate blocks."""
    return list_blocks(read_table(spark, data_dir, "sheet_rows"))


def day_block_delete(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the legacy sheets without yesterday's block, which was written before that day was complete."""
    return delete_day_block(
        read_table(spark, data_dir, "sheet_rows"), run_date - timedelta(days=1)
    )
