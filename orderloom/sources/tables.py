"""Schemas and readers for the landed tables, each stored as `<name>.parquet` in a data directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PAGES_SCHEMA = """page_id bigint, shop string, request_id bigint, page_no int, page_size int,
    fetched_at timestamp_ntz, body string"""

SCHEMAS = {
    "order_lines": """line_id bigint, shop string, order_no string, customer_group string, email string,
        order_date string, shipping_mode string, payment_mode string, order_status string, city string,
        zip string, country string, tax_no string, shipping_fee decimal(18,6), handling_fee decimal(18,6),
        discount decimal(18,6), product_name string, sku string, quantity string, unit_net_price string,
        net_total decimal(18,6), exported_at timestamp_ntz""",
    "day_orders": """export_id bigint, row_no bigint, shop string, order_day date, exported_at timestamp_ntz,
        order_no string, order_status string, net_total decimal(18,6), discount decimal(18,6),
        shipping_fee decimal(18,6), handling_fee decimal(18,6)""",
    "export_files": """file_id bigint, run_at timestamp_ntz, file_name string, modified_at timestamp_ntz,
        size_bytes bigint, csv_text string""",
    "xml_pages": _PAGES_SCHEMA,
    "json_pages": _PAGES_SCHEMA,
    "json_orders": "fetch_id bigint, shop string, order_ref string, fetched_at timestamp_ntz, body string",
    "sheet_rows": "book_id bigint, shop string, sheet_name string, row_no bigint, col_a string",
    "download_files": """file_id bigint, run_at timestamp_ntz, file_name string, modified_at timestamp_ntz,
        content binary""",
    "old_workbooks": "book_id bigint, shop string, file_name string, content binary",
    "feed_runs": "run_id bigint, shop string, feed string, date_from date, date_to date, page_size int",
    "feed_responses": """response_id bigint, run_id bigint, request string, answered_at timestamp_ntz, status int,
        body string""",
    "vat_rates": "row_no bigint, sku string, product_name string, vat_pct decimal(9,4)",
    "shipping_rules": "rule_no bigint, match_text string, shipping_label string",
    "customer_groups": "group_id string, group_name string",
    "shop_list": "entry_no bigint, shop string, shop_title string, feed string",
    "club_categories": "row_no bigint, category string",
}

# Tables with one whole document per row. They compress so well that a single file can take minutes to parse.
_DOCUMENT_TABLES = ("export_files", "xml_pages", "json_orders")

STREAM_BYTES_PER_CORE = 256 * 1024 * 1024


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a landed table or has a different type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Subdirectories are read recursively, without partition discovery."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        table_path(data_dir, name), recursiveFileLookup=True
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files as they arrive, in micro-batches sized to the cluster.

    A micro-batch is often a single file, so document tables are repartitioned across all cores for parsing.
    """
    # The streaming file source requires a directory unless the path is a glob, and a table may be a single file.
    pattern = (
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", data_dir.rstrip("/"))
        + f"/{{{name}}}.parquet"
    )
    num_cores = spark.sparkContext.defaultParallelism
    stream_df = (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", STREAM_BYTES_PER_CORE * num_cores)
        .option(
            "maxFileAge", "36500d"
        )  # Include late-arriving files, which keep their original modification time.
        .parquet(pattern)
    )
    return (
        stream_df.repartition(num_cores, stream_df.columns[0])
        if name in _DOCUMENT_TABLES
        else stream_df
    )


def check_table(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise `SchemaMismatch` unless the stored table has every declared column with its declared type."""
    actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")
