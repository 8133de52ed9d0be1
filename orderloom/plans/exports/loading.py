"""Load daily exports into a single typed order table."""

import logging
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import transform

from orderloom.business import EXPORT_HEADERS
from orderloom.functions.dates import is_on_or_before, parse_timestamp
from orderloom.functions.numbers import parse_number
from orderloom.functions.text import trimmed
from orderloom.plans.exports.cleaning import AMOUNT_COLUMNS
from orderloom.plans.exports.routing import (
    select_day_files,
    route_files,
    find_runs_with_new_files,
    with_content,
)
from orderloom.sinks.partitioned import Table
from orderloom.sources.csv_exports import index_of, select_cells, split_files
from orderloom.sources.tables import read_table
from orderloom.workspace import resolve_output_dir

log = logging.getLogger(__name__)

WriteMode = Literal["append", "overwrite"]


def parse_typed_orders(parsed_files: DataFrame) -> DataFrame:
    """Select the order-level columns by trimmed header name and convert them to their target types."""
    order_columns = ("order_no", "order_date", "order_status", *AMOUNT_COLUMNS)
    indexes = {name: index_of("header", EXPORT_HEADERS[name]) for name in order_columns}
    trimmed_files = parsed_files.withColumn("header", transform("header", trimmed))
    return select_cells(trimmed_files, indexes, ["file_id", "shop"]).select(
        "file_id",
        "record_no",
        "shop",
        "order_no",
        parse_timestamp("order_date").alias("ordered_at"),
        "order_status",
        *[parse_number(name).alias(name) for name in AMOUNT_COLUMNS],
    )


def load_day_exports(orders: Table, files: DataFrame) -> int:
    """Append the daily exports not yet in `orders` and return their row count. `files` must contain whole runs.

    Adding files to a run never reclassifies a daily export, so existing rows never need to be deleted.
    """
    new_exports = with_content(
        orders.lacking(select_day_files(route_files(files)), ["file_id"]), files
    )
    return orders.append(parse_typed_orders(split_files(new_exports))).count()


def append_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    mode: WriteMode = "append",
) -> DataFrame:
    """Append new daily exports to the typed order table and log the row count. Runs after `run_date` are deferred.

    With `mode="overwrite"` the table is rebuilt from all exports instead.
    """
    folder = f"{resolve_output_dir(spark, out_dir)}/append_load"
    load_log = Table(spark, f"{folder}/loaded")
    orders = Table(spark, f"{folder}/orders")
    if mode == "overwrite":
        load_log.clear()
        orders.clear()
    due_files = read_table(spark, data_dir, "export_files").filter(
        is_on_or_before("run_at", run_date)
    )
    rows_written = 0
    if (files := find_runs_with_new_files(due_files, load_log)) is not None:
        rows_written = load_day_exports(orders, files)
        load_log.append(files.select("file_id"))
    log.info("Load in %s mode wrote %d rows to %s", mode, rows_written, orders.path)
    return orders.read()
