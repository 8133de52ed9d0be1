"""Nightly job for the export pipeline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderloom.functions.dates import is_on_or_before
from orderloom.functions.numbers import null_to_zero
from orderloom.operators.joins import bloom_semi_join
from orderloom.operators.upserts import replace_matching
from orderloom.plans.exports.cleaning import clean_records
from orderloom.plans.exports.publishing import publish_summaries
from orderloom.plans.exports.report_books import ReportBooks
from orderloom.plans.exports.routing import (
    RUN_KEYS,
    archive_files_by_shop,
    route_files,
    find_runs_with_new_files,
    with_content,
    select_year_files,
)
from orderloom.plans.exports.summary import extend_summary
from orderloom.sinks.partitioned import Table, day_partition, month_partition
from orderloom.sources.tables import read_table
from orderloom.stages import stage
from orderloom.workspace import materialise, resolve_output_dir


def _ingest_files(files: DataFrame, data_dir: str, folder: str, table: str) -> None:
    spark = files.sparkSession
    with stage("route downloads"):
        routes = route_files(files)
        runs = routes.select(*RUN_KEYS)
        archive_files_by_shop(routes, files, f"{folder}/routed_files")
        replace_matching(
            Table(spark, f"{folder}/routes", month_partition("run_at")), runs, routes
        )

    with stage("clean exports"):
        cleaned = materialise(
            clean_records(
                with_content(select_year_files(routes), files), keep=["run_at"]
            )
        )
        replace_matching(
            Table(spark, f"{folder}/cleaned", day_partition("run_at")), runs, cleaned
        )

    with stage("extend daily summary"):
        summary = extend_summary(folder, routes, files)

    with stage("publish daily summary"):
        affected_summaries = bloom_semi_join(summary, runs.select("shop"))
        publish_summaries(
            affected_summaries,
            f"{folder}/published/daily_summary",
            f"{table}_daily_summary",
        )

    with stage("publish monthly reports"):
        ReportBooks(spark, f"{folder}/published").publish(
            select_year_files(routes), data_dir, table
        )


def summarise_shop_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shop's ingested run count, daily summary totals and published report totals."""
    # Every run has exactly one three-month export.
    runs = (
        select_year_files(Table(spark, f"{folder}/routes").read())
        .groupBy("shop")
        .agg(count("*").alias("runs"))
    )
    summary = (
        Table(spark, f"{folder}/daily_summary")
        .read()
        .groupBy("shop")
        .agg(
            count("*").alias("summary_days"),
            F.sum("orders").alias("summary_orders"),
            F.sum("revenue").alias("summary_revenue"),
        )
    )
    report_totals = (
        ReportBooks(spark, f"{folder}/published")
        .report_totals()
        .select(
            "shop",
            col("file_id").alias("published_file_id"),
            null_to_zero("settled.row_count").alias("settled_lines"),
            null_to_zero("other.row_count").alias("other_lines"),
            null_to_zero("settled.gross").alias("settled_gross"),
        )
    )
    joined = runs.join(summary, "shop", "left").withColumns(
        {name: null_to_zero(name) for name in summary.columns[1:]}
    )
    return joined.join(report_totals, "shop", "left")


def nightly_export_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    table: str = "nightly",
) -> DataFrame:
    """Ingest the download runs that have new files, publish the results, and return each shop's state.

    All runs up to `run_date` (by default, all available runs) are processed in one batch, so missed nights are
    backfilled automatically. Every run extends and publishes its shop's daily summary; a run on the first of a
    month also publishes its report workbook. External table names are prefixed with `table`.

    The job stops at the first failed stage. Files are marked as loaded only after all stages succeed, and every
    stage replaces its previous output for the same runs, so a failed job can safely be rerun.
    """
    folder = f"{resolve_output_dir(spark, out_dir)}/nightly_exports"
    load_log = Table(spark, f"{folder}/loaded")
    due_files = read_table(spark, data_dir, "export_files").filter(
        is_on_or_before("run_at", run_date)
    )
    if (files := find_runs_with_new_files(due_files, load_log)) is not None:
        _ingest_files(files, data_dir, folder, table)
        load_log.append(files.select("file_id"))
    return summarise_shop_states(spark, folder)
