"""Merge overlapping three-month exports into an order lines table, deduplicated by order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft
from pyspark.sql.types import StructType

from orderloom.functions.text import is_not_blank
from orderloom.operators.columns import conform_to_schema
from orderloom.operators.joins import bloom_semi_join, apply_bloom_filter
from orderloom.operators.sequences import with_row_numbers
from orderloom.operators.upserts import replace_matching
from orderloom.operators.versions import latest_per_key
from orderloom.plans.costing.report import ORDER_KEYS
from orderloom.plans.exports.cleaning import select_export_columns
from orderloom.plans.exports.routing import (
    RUN_KEYS,
    find_runs_with_new_files,
    find_three_month_exports,
    with_content,
)
from orderloom.sinks.partitioned import Table, month_partition
from orderloom.sources.tables import SCHEMAS, read_table, table_path
from orderloom.workspace import materialise, resolve_output_dir

# `line_id` packs the file's load sequence number into the high bits and the record number into this many low bits.
_RECORD_BITS = 31


def _append_new_records(records: Table, exports: DataFrame, files: DataFrame) -> None:
    """Append the three-month `exports` not yet in `records`, conformed to the order line schema."""
    max_line_id = (
        records.read().agg(F.max("line_id")).first()[0] if records.exists() else None
    )
    numbered_exports = with_row_numbers(
        records.lacking(exports, ["file_id"]), [], ["file_id"]
    )
    file_no = col("position") + ((max_line_id or 0) >> _RECORD_BITS)
    cleaned = select_export_columns(
        with_content(numbered_exports, files), keep=["run_at", "position"]
    ).withColumns(
        {
            "line_id": shiftleft(file_no, _RECORD_BITS) + col("record_no"),
            "exported_at": col("run_at"),
        }
    )
    schema = StructType.fromDDL(
        f"file_id bigint, record_no bigint, {SCHEMAS['order_lines']}"
    )
    records.append(conform_to_schema(cleaned, schema))


def get_current_lines(
    records: DataFrame, exports: DataFrame, orders: DataFrame
) -> DataFrame:
    """For each order in `orders`, return its records from the latest three-month export that contains it."""
    candidates = apply_bloom_filter(records, orders)
    versions = (
        candidates.select(*ORDER_KEYS, "file_id")
        .distinct()
        .join(exports.select("file_id", "run_at"), "file_id")
    )
    latest_versions = latest_per_key(versions, ORDER_KEYS, ["run_at"]).join(
        orders, list(ORDER_KEYS), "semi"
    )
    return bloom_semi_join(
        candidates, materialise(latest_versions.select(*ORDER_KEYS, "file_id"))
    )


def order_lines_from_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new three-month exports into the `order_lines` table in `out_dir`, for use by line-level reports.

    Each order takes its lines from the latest export that contains it and is retained if later exports omit it.
    Records without an order number are quarantined in `set_aside`. The full record history is also stored, so
    exports can arrive out of order, even one file at a time.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    folder = f"{out_dir}/downloaded_lines"
    load_log, records, quarantine = (
        Table(spark, f"{folder}/{name}") for name in ("loaded", "records", "set_aside")
    )
    exports = Table(spark, f"{folder}/exports", month_partition("run_at"))
    order_lines = Table(
        spark, table_path(out_dir, "order_lines"), month_partition("exported_at")
    )

    if (
        files := find_runs_with_new_files(
            read_table(spark, data_dir, "export_files"), load_log
        )
    ) is not None:
        new_exports = find_three_month_exports(files)
        _append_new_records(records, new_exports, files)
        replace_matching(exports, new_exports.select(*RUN_KEYS), new_exports)

        affected = apply_bloom_filter(
            records.read(),
            new_exports.select("shop", col("run_at").alias("exported_at")),
        )
        quarantine.append_missing(
            affected.filter(~is_not_blank("order_no")), ["line_id"]
        )
        orders = materialise(
            affected.filter(is_not_blank("order_no")).select(*ORDER_KEYS).distinct()
        )
        replace_matching(
            order_lines,
            orders,
            get_current_lines(records.read(), exports.read(), orders),
        )
        load_log.append(files.select("file_id"))
    return order_lines.read()
