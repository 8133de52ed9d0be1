"""Monthly refresh of each shop's report workbook: base table, lookup tables and both costing reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from orderloom.business import DEFAULT_RUN_DATE, LOOKBACK_MONTHS
from orderloom.functions.dates import parse_day, get_window_start
from orderloom.functions.numbers import sum_or_zero
from orderloom.functions.text import is_not_blank
from orderloom.plans.costing.report import build_settled_and_other_reports
from orderloom.plans.costing.selection import with_report_fields
from orderloom.sinks.published import publish, publish_per_shop
from orderloom.sinks.tables import save_per_shop
from orderloom.sources.tables import read_table
from orderloom.workspace import materialise, resolve_output_dir


def filter_to_report_window(
    lines: DataFrame, run_date: date, months_back: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Keep lines dated from the first of the month `months_back` months ago through the first of the run month."""
    start_date = get_window_start(run_date, months_back)
    end_date = run_date.replace(day=1)
    return lines.filter(parse_day("order_date").between(start_date, end_date))


def publish_lookup_lists(spark: SparkSession, data_dir: str, report_dir: str) -> None:
    """Publish the SKU VAT rate and subscriber category lookup tables alongside the reports."""
    publish(
        read_table(spark, data_dir, "vat_rates").select("row_no", "sku", "vat_pct"),
        f"{report_dir}/vat_rates",
    )
    publish(
        read_table(spark, data_dir, "club_categories"), f"{report_dir}/club_categories"
    )


def summarise_reports(reports: DataFrame) -> DataFrame:
    return reports.groupBy("shop", "report").agg(
        count("*").alias("line_count"),
        count_distinct(when(is_not_blank("order_no"), col("order_no"))).alias("orders"),
        count_if(isnull("vat_pct")).alias("lines_without_vat"),
        sum_or_zero("total_net").alias("total_net"),
        sum_or_zero("total_gross").alias("total_gross"),
    )


def monthly_report_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months_back: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Refresh the reports as of the first of `run_date`'s month, and return their control totals.

    Only the partitions of shops with lines in the period are overwritten; the others keep their previous output.
    """
    report_dir = f"{resolve_output_dir(spark, out_dir)}/monthly"
    vat_rates = read_table(spark, data_dir, "vat_rates")
    shipping_rules = read_table(spark, data_dir, "shipping_rules")
    base_lines = materialise(
        filter_to_report_window(
            read_table(spark, data_dir, "order_lines"), run_date, months_back
        )
    )

    publish_per_shop(base_lines, f"{report_dir}/base")
    publish_lookup_lists(spark, data_dir, report_dir)

    as_of = lit(run_date.replace(day=1))
    reports = build_settled_and_other_reports(
        with_report_fields(base_lines), vat_rates, shipping_rules
    ).withColumn("as_of", as_of)
    saved_reports = save_per_shop(reports, f"{report_dir}/reports", "source_shop")
    return summarise_reports(saved_reports.filter(col("as_of") == as_of))
