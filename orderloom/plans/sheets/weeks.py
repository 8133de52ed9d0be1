"""Plan a weekly run by finding the weeks missing from each workbook's month sheets."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode

from orderloom.business import DEFAULT_RUN_DATE, LOOKBACK_MONTHS
from orderloom.functions.dates import (
    day_bounds,
    week_starts_between,
    months_of_week,
    format_date_range,
    week_bounds,
    get_window_start,
)
from orderloom.plans.sheets.blocks import WEEK_MARKER, marker_label
from orderloom.sources.tables import read_table

_BLOCK_KEYS = ["book_id", "batch_month", "batch_label"]


def _is_month_sheet() -> Column:
    return col("sheet_name").rlike(r"\A[0-9]{4}-[0-9]{2}\z")


def count_week_labels(sheet_rows: DataFrame) -> DataFrame:
    """Count the blocks per week label on each month sheet."""
    markers = sheet_rows.filter(
        col("col_a").startswith(WEEK_MARKER) & _is_month_sheet()
    )
    labels = (
        markers.select("book_id", "sheet_name", marker_label("col_a"))
        .toDF(*_BLOCK_KEYS)
        .dropna()
    )
    return labels.groupBy(_BLOCK_KEYS).agg(count("*").alias("blocks"))


def find_missing_weeks(
    sheet_rows: DataFrame, run_date: date, months_back: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Return the weeks in the lookback window missing per workbook and month, with the time range to fetch."""
    lookback_window = get_window_start(run_date, months_back), run_date
    week_start, week_end = week_bounds("monday", lookback_window)
    fetch_from, fetch_to = day_bounds(week_start, week_end)
    workbooks = sheet_rows.filter(_is_month_sheet()).select("book_id").distinct()
    expected_weeks = workbooks.withColumn(
        "monday", explode(week_starts_between(*lookback_window))
    ).select(
        "book_id",
        explode(months_of_week(week_start, week_end)).alias("batch_month"),
        format_date_range(week_start, week_end).alias("batch_label"),
        fetch_from.alias("fetch_from"),
        fetch_to.alias("fetch_to"),
    )
    return expected_weeks.join(count_week_labels(sheet_rows), _BLOCK_KEYS, "anti")


def existing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weeks already present on each workbook's month sheets."""
    return count_week_labels(read_table(spark, data_dir, "sheet_rows"))


def missing_week_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months_back: int = LOOKBACK_MONTHS
) -> DataFrame:
    """List the weeks that still have to be fetched for each workbook."""
    return find_missing_weeks(
        read_table(spark, data_dir, "sheet_rows"), run_date, months_back
    )
