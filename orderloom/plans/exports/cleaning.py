"""Clean three-month exports into a single table, handling schema drift between files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide, when

from orderloom.business import (
    EXPORT_HEADERS,
    NET_TOTAL_ALIASES,
    QUANTITY_ALIASES,
    UNIT_PRICE_ALIASES,
)
from orderloom.functions.dates import format_dotted_month
from orderloom.functions.names import normalise_array
from orderloom.functions.numbers import parse_number, round_to_cents
from orderloom.plans.costing.selection import customer_group_or_marker
from orderloom.plans.exports.routing import find_three_month_exports, with_content
from orderloom.sinks.partitioned import swap_table
from orderloom.sources.csv_exports import (
    index_of,
    index_of_any,
    select_cells,
    split_files,
)
from orderloom.sources.tables import read_table
from orderloom.workspace import resolve_output_dir

AMOUNT_COLUMNS = ("net_total", "discount", "shipping_fee", "handling_fee")


def select_export_columns(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select each record's export columns, shop and file-level `keep` columns, with amounts rounded to cents.

    Columns missing from a file are null. The unit price is read from its canonical column, falling back to the
    best alias and then to line total divided by quantity. The source is chosen once per file, from its header.
    """
    indexes = {
        name: index_of("header", header) for name, header in EXPORT_HEADERS.items()
    }
    price_index = indexes["unit_net_price"]
    alias_index = index_of_any("keys", UNIT_PRICE_ALIASES)
    indexes |= {
        "unit_net_price": when(price_index >= 0, price_index).otherwise(alias_index),
        "any_total": index_of_any("keys", NET_TOTAL_ALIASES),
        "any_quantity": index_of_any("keys", QUANTITY_ALIASES),
    }
    has_price = (indexes["unit_net_price"] >= 0).alias("has_price")
    has_group = (indexes["customer_group"] >= 0).alias("has_group")
    parsed_files = split_files(files).withColumn("keys", normalise_array("header"))
    records = select_cells(
        parsed_files, indexes, ["file_id", "shop", *keep, has_price, has_group]
    )

    source_price = round_to_cents(parse_number("unit_net_price"), 18)
    derived_price = round_to_cents(
        try_divide(parse_number("any_total"), parse_number("any_quantity")), 18
    )
    cleaned_columns = {
        name: round_to_cents(parse_number(name), 18) for name in AMOUNT_COLUMNS
    } | {
        "unit_net_price": when(col("has_price"), source_price).otherwise(derived_price),
        "customer_group": when(col("has_group"), customer_group_or_marker()),
    }
    return records.withColumns(cleaned_columns).select(
        "file_id", "record_no", *EXPORT_HEADERS, "shop", *keep
    )


def clean_records(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply `select_export_columns` and replace `order_date` with `order_month`, as shown in reports."""
    records = select_export_columns(files, keep).withColumn(
        "order_date", format_dotted_month("order_date")
    )
    return records.withColumnRenamed("order_date", "order_month")


def clean_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all three-month exports as one cleaned table."""
    files = read_table(spark, data_dir, "export_files")
    cleaned = clean_records(with_content(find_three_month_exports(files), files))
    return swap_table(cleaned, f"{resolve_output_dir(spark, out_dir)}/clean_export")
