"""Parse orders from landed XML pages and keep the latest version of each."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lower,
    posexplode,
    to_date,
    when,
)

from orderloom.business import (
    DEFAULT_RUN_DATE,
    FEE_ITEM_NAMES,
    LOOKBACK_MONTHS,
    RETAIL_GROUPS,
)
from orderloom.functions.dates import (
    DOTTED_DAY,
    is_on_or_before,
    parse_day,
    parse_timestamp,
    get_window_start,
)
from orderloom.functions.numbers import parse_number
from orderloom.functions.text import contains_any
from orderloom.operators.increments import find_new_documents, parse_incrementally
from orderloom.operators.upserts import AggregateTable, upsert
from orderloom.operators.versions import latest_per_key
from orderloom.plans.order_blocks import Feed, History, get_orders_between
from orderloom.sinks.partitioned import Table, month_partition
from orderloom.sinks.tables import save_partitioned, save_table
from orderloom.sources.tables import read_table
from orderloom.sources.xml_feed import ORDER_FIELDS, read_leaves, read_orders
from orderloom.workspace import materialise, resolve_output_dir

XML_FEED = Feed(
    key="order_key",
    rank=("modified_at", "fetched_at", "page_id", "order_pos"),
    columns=tuple(ORDER_FIELDS),
    day_label_format=DOTTED_DAY,
    counted_per_day="order_key",
    counted_per_week="order_id",
    missing_text="",
)

# Output subfolder for the tables of all jobs that use the stored deliveries.
XML_FOLDER = "xml_shops"

# Fields needed to filter orders and select the latest version of each.
_REQUIRED_FIELDS = ("order_key", "order_date", "order_date_mod", "order_customer_group")


def parse_pages(
    pages: DataFrame,
    fields: Sequence[str] = XML_FEED.columns,
    extras: Sequence[str] = (),
) -> DataFrame:
    """Parse each order's required fields, `fields` and dates. See `read_orders` for malformed or empty pages."""
    selected_fields = [
        field for field in ORDER_FIELDS if field in (*fields, *_REQUIRED_FIELDS)
    ]
    return read_orders(
        pages.select("page_id", "shop", "fetched_at", "body"), selected_fields, extras
    ).withColumns(
        {
            "modified_at": parse_timestamp("order_date_mod"),
            "order_day": parse_day("order_date"),
            "seen_on": to_date("fetched_at"),
        }
    )


def is_retail() -> Column:
    """Return whether an order is from a guest or its customer group exactly matches a retail group."""
    return col("order_customer_group").isin("", *RETAIL_GROUPS)


def build_order_versions(parsed: DataFrame, *, retail_only: bool = True) -> DataFrame:
    """Return the parsed orders with a non-empty key as order versions (see `order_blocks`)."""
    eligible_orders = parsed.filter(is_retail()) if retail_only else parsed
    return eligible_orders.filter(col("order_key") != "")


def current_orders(
    pages: DataFrame, fields: Sequence[str], extras: Sequence[str] = ()
) -> DataFrame:
    """Return the most recently modified version of each retail order, regardless of arrival order."""
    return latest_per_key(
        build_order_versions(parse_pages(pages, fields, extras)),
        XML_FEED.order,
        XML_FEED.rank,
    )


def set_aside(folder: str, parsed: DataFrame) -> None:
    """Quarantine unparseable pages and retail orders without a key in `<folder>/set_aside`, recording each once."""
    reason = when(isnull("order_pos"), "unreadable_page").otherwise("no_order_key")
    invalid_rows = parsed.filter(
        isnull("order_pos") | (is_retail() & (col("order_key") == ""))
    )
    quarantine_rows = invalid_rows.select(
        "page_id", "order_pos", "shop", "fetched_at", reason.alias("reason")
    )
    Table(parsed.sparkSession, f"{folder}/set_aside").append_missing(
        quarantine_rows, ["page_id"]
    )


def parse_new_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Incrementally parse new pages into `<folder>/deliveries` and return the full table."""
    deliveries = parse_incrementally(
        Table(pages.sparkSession, f"{folder}/deliveries"), pages, "page_id", parse_pages
    )
    set_aside(folder, deliveries)
    return deliveries


def build_history(deliveries: DataFrame, *, retail_only: bool = True) -> History:
    versions = build_order_versions(deliveries, retail_only=retail_only)
    return History(XML_FEED, versions, lambda selector: selector(versions))


def merge_pages(
    folder: str,
    pages: DataFrame,
    fields: Sequence[str] = XML_FEED.columns,
    totals: AggregateTable | None = None,
) -> None:
    """Upsert the orders from a batch of pages into `<folder>/orders`, partitioned by the month of `order_day`."""
    parsed = materialise(parse_pages(pages, fields))
    set_aside(folder, parsed)
    orders_table = Table(
        pages.sparkSession, f"{folder}/orders", month_partition("order_day")
    )
    upsert(
        orders_table,
        build_order_versions(parsed),
        XML_FEED.order,
        XML_FEED.rank,
        totals,
    )


def explode_product_items(orders: DataFrame) -> DataFrame:
    """Explode `items` into one row per line item, excluding fees."""
    items = orders.select(*XML_FEED.order, posexplode("items").alias("index", "item"))
    return items.filter(~contains_any(lower("item.item_name"), FEE_ITEM_NAMES)).select(
        *XML_FEED.order,
        (col("index") + 1).alias("item_pos"),
        "item.sku",
        "item.item_name",
        parse_number("item.quantity").alias("quantity"),
        parse_number("item.price_net").alias("price_net"),
    )


def xml_order_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every delivered version of a retail order as a flat row, and record the unparseable pages.

    Orders go to the `readable=true` partition, and one row per unparseable page goes to `readable=false`.
    """
    parsed = parse_pages(read_table(spark, data_dir, "xml_pages")).withColumn(
        "readable", isnotnull("order_pos")
    )
    rows = parsed.filter(is_retail() | ~col("readable")).select(
        "page_id", "order_pos", "shop", "fetched_at", *ORDER_FIELDS, "readable"
    )
    written = save_partitioned(
        rows, f"{resolve_output_dir(spark, out_dir)}/xml_order_scan", "readable"
    )
    return written.filter("readable").drop("readable")


def xml_order_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Upsert new pages into the current orders table, limited to those fetched on or before `run_date` if given."""
    folder = f"{resolve_output_dir(spark, out_dir)}/xml_current_orders"
    loaded_table = Table(spark, f"{folder}/loaded")
    pages = read_table(spark, data_dir, "xml_pages").filter(
        is_on_or_before("fetched_at", run_date)
    )
    if (new_pages := find_new_documents(loaded_table, pages, "page_id")) is not None:
        merge_pages(folder, new_pages)
        loaded_table.append(new_pages.select("page_id"))
    return (
        Table(spark, f"{folder}/orders")
        .read()
        .select("shop", "page_id", "fetched_at", *ORDER_FIELDS)
    )


def date_bounded_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write the orders in an inclusive date range, as of the end of `last_day`.

    `first_day` defaults to the first of the month three months back. Pages that another job
    has parsed into `out_dir` are not parsed again.
    """
    folder = resolve_output_dir(spark, out_dir)
    pages = read_table(spark, data_dir, "xml_pages").filter(
        is_on_or_before("fetched_at", last_day)
    )
    history = build_history(parse_new_pages(pages, f"{folder}/{XML_FOLDER}"))
    orders = get_orders_between(
        history, first_day or get_window_start(last_day, LOOKBACK_MONTHS), last_day
    )
    return save_table(
        orders.select("shop", "order_day", *ORDER_FIELDS), folder, "date_bounded_scan"
    )


def xml_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product line items in each order's current version."""
    return explode_product_items(
        current_orders(read_table(spark, data_dir, "xml_pages"), [], ["items"])
    )


def flatten_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every delivered order into path/value pairs, so that no field is lost to a fixed schema."""
    return read_leaves(
        read_table(spark, data_dir, "xml_pages").select("page_id", "body")
    )
