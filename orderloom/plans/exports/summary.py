"""Aggregate daily exports and maintain an incremental daily summary."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from orderloom.business import EXPORT_HEADERS
from orderloom.functions.dates import is_on_or_before
from orderloom.functions.numbers import parse_number, round_to_cents
from orderloom.operators.upserts import AggregateTable, replace_matching
from orderloom.operators.versions import earliest_per_key
from orderloom.plans.daily.summary import order_revenue
from orderloom.plans.exports.routing import (
    RUN_KEYS,
    select_day_files,
    route_files,
    find_runs_with_new_files,
    with_content,
)
from orderloom.sinks.partitioned import Table, month_partition
from orderloom.sinks.tables import save_table
from orderloom.sources.csv_exports import index_of, select_cells, split_files
from orderloom.sources.tables import read_table
from orderloom.workspace import materialise, resolve_output_dir

SUMMARY_DAY_KEYS = ("shop", "summary_day")

_TABLES = ("day_offers", "daily_summary")

# Each pair of amounts is included only if the file has both columns.
_AMOUNT_PAIRS = (("net_total", "discount"), ("shipping_fee", "handling_fee"))


def summarise_files(files: DataFrame) -> DataFrame:
    """Compute the order count and net revenue of each routed daily export."""
    column_indexes = {}
    for pair in _AMOUNT_PAIRS:
        pair_indexes = {name: index_of("header", EXPORT_HEADERS[name]) for name in pair}
        has_both_columns = least(*pair_indexes.values()) >= 0
        column_indexes |= {
            name: when(has_both_columns, index).otherwise(-1)
            for name, index in pair_indexes.items()
        }
    file_keys = ["file_id", *SUMMARY_DAY_KEYS, "run_at"]
    parsed_files = split_files(files.withColumnRenamed("file_day", "summary_day"))
    records = select_cells(
        parsed_files, column_indexes, file_keys, keep_empty_files=True
    )
    return (
        records.withColumns({name: parse_number(name) for name in column_indexes})
        .groupBy(file_keys)
        .agg(
            count("record_no").alias("orders"),
            round_to_cents(F.sum(order_revenue())).alias("revenue"),
        )
    )


def first_summaries(summaries: DataFrame) -> DataFrame:
    """Return the earliest run's summary for each shop and day, with the run timestamp as `added_at`."""
    earliest = earliest_per_key(summaries, SUMMARY_DAY_KEYS, ["run_at"])
    return earliest.select(
        *SUMMARY_DAY_KEYS,
        "orders",
        "revenue",
        "file_id",
        col("run_at").alias("added_at"),
    )


def extend_summary(output_dir: str, routes: DataFrame, files: DataFrame) -> DataFrame:
    """Merge the routed runs' summaries into `<output_dir>/daily_summary` and return the table.

    A later run never overwrites a stored day. Each run's candidate summaries are stored in `day_offers`, so the
    result is the same even if a run arrives late, or in partial batches that shift its inferred dates.
    """
    candidates_table, summary_table = (
        Table(
            routes.sparkSession, f"{output_dir}/{name}", month_partition("summary_day")
        )
        for name in _TABLES
    )
    candidates = materialise(
        summarise_files(with_content(select_day_files(routes), files))
    )
    replace_matching(
        candidates_table,
        routes.select(*RUN_KEYS),
        candidates,
        totals=AggregateTable(summary_table, first_summaries),
    )
    return summary_table.read()


def summarise_downloads(files: DataFrame) -> DataFrame:
    """Route complete runs of downloaded files and summarise their daily exports."""
    return summarise_files(with_content(select_day_files(route_files(files)), files))


def day_file_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the order count and revenue of each downloaded daily export."""
    summaries = summarise_downloads(read_table(spark, data_dir, "export_files"))
    return save_table(summaries.drop("run_at"), out_dir, "day_file_summary")


def summary_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Incrementally update the daily summary from new runs, deferring runs after `run_date`."""
    output_dir = f"{resolve_output_dir(spark, out_dir)}/summary_incremental"
    loaded_table = Table(spark, f"{output_dir}/loaded")
    eligible_files = read_table(spark, data_dir, "export_files").filter(
        is_on_or_before("run_at", run_date)
    )
    if (files := find_runs_with_new_files(eligible_files, loaded_table)) is None:
        return Table(spark, f"{output_dir}/daily_summary").read()
    summary = extend_summary(output_dir, route_files(files), files)
    loaded_table.append(files.select("file_id"))
    return summary
