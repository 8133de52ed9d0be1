"""Streaming jobs for the export pipeline: incoming files, daily exports and order lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    size,
    when,
)

from orderloom.business import EXPORT_HEADERS
from orderloom.functions.dates import (
    week_start,
    months_of_week,
    format_date_range,
    week_bounds,
)
from orderloom.functions.text import is_not_blank
from orderloom.operators.columns import conform_to_schema
from orderloom.operators.joins import bloom_semi_join
from orderloom.operators.upserts import replace_matching
from orderloom.plans.costing.report import (
    FEE_SHARE_COLUMNS,
    ORDER_KEYS,
    cost_lines,
    with_line_totals,
)
from orderloom.plans.costing.selection import settled_lines
from orderloom.plans.daily.loading import merge_exports
from orderloom.plans.exports.loading import parse_typed_orders
from orderloom.plans.exports.routing import is_workbook, extract_shop
from orderloom.sinks.partitioned import Table
from orderloom.sources.csv_exports import split_files
from orderloom.sources.tables import read_table, stream_table
from orderloom.streaming.runner import deduplicate_stream, run_stream
from orderloom.workspace import materialise, resolve_output_dir

REQUIRED_HEADERS = [
    EXPORT_HEADERS[name]
    for name in ("order_no", "order_date", "discount", "shipping_fee", "handling_fee")
]

_COSTING_INPUT_COLUMNS = [
    "line_id",
    *ORDER_KEYS,
    "order_month",
    "sku",
    "shipping_mode",
    "quantity",
    "unit_net_price",
    *FEE_SHARE_COLUMNS,
]


def _validation_status() -> Column:
    return (
        when(~is_workbook("file_name"), "not_workbook")
        .when(~col("readable"), "unreadable")
        .when(size(array_except(lit(REQUIRED_HEADERS), "header")) > 0, "bad_header")
        .when(size("records") == 0, "empty")
        .otherwise("accepted")
    )


def take_in_files(folder: str, files: DataFrame, batch_id: int) -> None:
    """Record each file's validation status. Append accepted files to `records` and malformed ones to `quarantine`."""
    parsed = split_files(
        files.withColumns(
            {"readable": isnotnull("csv_text"), "original": col("csv_text")}
        )
    )
    is_malformed = col("verdict").isin("unreadable", "bad_header")
    validated = materialise(
        parsed.withColumns(
            {"shop": extract_shop("file_name"), "verdict": _validation_status()}
        )
        .withColumn("csv_text", when(is_malformed, col("original")))
        .drop("original")
    )
    record_count = when(col("readable"), size("records").cast("bigint")).alias(
        "records"
    )
    outputs = {
        "records": parse_typed_orders(validated.filter(col("verdict") == "accepted")),
        "quarantine": validated.filter(is_malformed).select(*files.columns, "verdict"),
        "verdicts": validated.select("file_id", "shop", record_count, "verdict"),
    }
    for name, df in outputs.items():
        Table(files.sparkSession, f"{folder}/{name}").append(df, batch_id)


def update_week_counts(folder: str, counts: DataFrame, batch_id: int) -> None:
    """Upsert the updated weekly counts into `week_counts`."""
    updates = materialise(counts)
    target = Table(counts.sparkSession, f"{folder}/week_counts", col("batch_month"))
    replace_matching(target, updates.select("shop", "batch_label"), updates)


def add_costed_lines(
    folder: str, lines: DataFrame, vat_rates: DataFrame, rules: DataFrame
) -> None:
    """Upsert incoming settled lines into `costed_lines`, recomputing costs for existing lines of the same orders."""
    target = Table(
        lines.sparkSession,
        f"{folder}/costed_lines",
        coalesce("order_month", lit("undated")),
    )
    if target.exists():
        lines = materialise(lines)
        existing = bloom_semi_join(
            target.read(), lines.filter(is_not_blank("order_no")).select(*ORDER_KEYS)
        )
        lines = materialise(
            lines.union(
                conform_to_schema(existing.join(lines, "line_id", "anti"), lines.schema)
            )
        )
    costed = materialise(cost_lines(lines, vat_rates, rules))
    replace_matching(target, costed.select("line_id"), costed)


def stream_export_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    follow: bool = False,
) -> DataFrame:
    """Validate incoming exports, load or quarantine them, and return the status of every file processed so far."""
    folder = f"{resolve_output_dir(spark, out_dir)}/stream_export_intake"
    files = stream_table(spark, data_dir, "export_files")
    return run_stream(files, folder, take_in_files, "verdicts", follow=follow)


def stream_daily_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    follow: bool = False,
) -> DataFrame:
    """Maintain order counts and revenue per shop and day as exports, late orders and corrections arrive."""
    folder = f"{resolve_output_dir(spark, out_dir)}/stream_daily_summary"
    exports = stream_table(spark, data_dir, "day_orders")
    return run_stream(
        exports,
        folder,
        lambda path, batch, _: merge_exports(path, batch),
        "summary",
        follow=follow,
    )


def stream_week_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    follow: bool = False,
) -> DataFrame:
    """Maintain distinct order counts per shop and week, with one row for each month the week overlaps."""
    exports = stream_table(spark, data_dir, "day_orders")
    orders = exports.select("shop", week_start("order_day").alias("monday"), "order_no")
    weekly_counts = (
        deduplicate_stream(orders, orders.columns).groupBy("shop", "monday").count()
    )
    counts = weekly_counts.select(
        "shop",
        explode(months_of_week(*week_bounds("monday"))).alias("batch_month"),
        format_date_range(*week_bounds("monday")).alias("batch_label"),
        col("count").alias("orders_in_week"),
    )
    folder = f"{resolve_output_dir(spark, out_dir)}/stream_week_counts"
    return run_stream(
        counts,
        folder,
        update_week_counts,
        "week_counts",
        follow=follow,
        output_mode="update",
    )


def stream_line_costing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    follow: bool = False,
) -> DataFrame:
    """Maintain the costing report, recomputing an order's existing lines whenever a new line arrives."""

    def load_batch(path: str, lines: DataFrame, batch_id: int) -> None:
        vat_rates, rules = (
            read_table(lines.sparkSession, data_dir, name)
            for name in ("vat_rates", "shipping_rules")
        )
        add_costed_lines(path, lines, vat_rates, rules)

    folder = f"{resolve_output_dir(spark, out_dir)}/stream_line_costing"
    lines = settled_lines(stream_table(spark, data_dir, "order_lines")).select(
        _COSTING_INPUT_COLUMNS
    )
    return with_line_totals(
        run_stream(lines, folder, load_batch, "costed_lines", follow=follow)
    ).select(
        *(
            "line_id",
            *ORDER_KEYS,
            "order_month",
            "sku",
            "shipping_label",
            "net",
            "vat_pct",
            "gross",
        ),
        *(*FEE_SHARE_COLUMNS.values(), "total_gross", "total_net"),
    )
