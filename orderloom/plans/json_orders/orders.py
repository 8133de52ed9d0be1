"""Join the order stubs on the JSON feed's list pages to their order details."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    substring_index,
    to_date,
    when,
)

from orderloom.functions.dates import ISO_DAY, parse_timestamp
from orderloom.functions.numbers import null_to_zero, parse_number
from orderloom.functions.text import extract_last_url_segment
from orderloom.operators.joins import join_lookup
from orderloom.operators.versions import latest_per_key
from orderloom.plans.order_blocks import Feed
from orderloom.sinks.tables import save_table
from orderloom.sources.json_feed import DETAIL_FIELDS, read_details, read_stubs
from orderloom.sources.tables import read_table
from orderloom.stages import run_concurrently
from orderloom.workspace import materialise, resolve_output_dir

JSON_FEED = Feed(
    key="order_ref",
    rank=("fetched_at", "fetch_id"),
    columns=tuple(DETAIL_FIELDS),
    day_label_format=ISO_DAY,
    counted_per_day="inner_id",
    counted_per_week="inner_id",
    missing_text=None,
)
ORDER_KEYS = list(JSON_FEED.order)
UNKNOWN_GROUP = "Unknown"

_FIELD_PARSERS = {
    "shipping_method_tax_rate": parse_number,
    "total": parse_number,
    "date_created": parse_timestamp,
}


def parse_stubs(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse `pages` into order stubs with an `order_ref`. Unreadable pages have a null `stub_pos`."""
    order_ref = coalesce(extract_last_url_segment("link"), "stub_id").alias("order_ref")
    stubs = read_stubs(pages.select("page_id", "shop", "fetched_at", *keep, "body"))
    return stubs.select(
        "page_id", "stub_pos", "shop", "fetched_at", "link", order_ref, *keep
    )


def summarise_order_listings(stubs: DataFrame) -> DataFrame:
    """Return the listing count and earliest listing time for each order."""
    return (
        stubs.filter(isnotnull("order_ref"))
        .groupBy(ORDER_KEYS)
        .agg(count("*").alias("listings"), F.min("fetched_at").alias("first_listed_at"))
    )


def with_group_name(details: DataFrame, groups: DataFrame) -> DataFrame:
    """Look up `group_name` by the last segment of `group_link`, using "Unknown" if no customer group matches."""
    keyed_details = details.withColumn(
        "group_id", substring_index("group_link", "/", -1)
    )
    group_lookup = groups.select("group_id", struct("group_name").alias("group"))
    group_name = when(isnull("group"), UNKNOWN_GROUP).otherwise(col("group.group_name"))
    joined = join_lookup(
        keyed_details, group_lookup, ["group_id"], spread_by="fetch_id"
    )
    return joined.withColumn("group_name", group_name).drop("group_id", "group")


def cast_details(details: DataFrame, groups: DataFrame) -> DataFrame:
    """Filter to readable details, cast their numeric and timestamp fields, and resolve customer group names."""
    customer_group = when(isnull("group_link"), col("customer_group")).otherwise(
        col("group_name")
    )
    typed_columns = {
        name: parser(name)
        for name, parser in _FIELD_PARSERS.items()
        if name in details.columns
    }
    enriched = with_group_name(details.filter("readable"), groups)
    return enriched.withColumns(
        {**typed_columns, "customer_group": customer_group}
    ).drop("readable", "group_link", "group_name")


def build_order_table(
    stubs: DataFrame, details: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the latest readable detail for each listed order, given parsed stubs and details."""
    return latest_per_key(
        cast_details(details, groups), ORDER_KEYS, JSON_FEED.rank
    ).join(summarise_order_listings(stubs), ORDER_KEYS)


def read_current_orders(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    """Run `build_order_table` on the landing tables, reading only `fields` and the customer group."""
    details = read_details(
        read_table(spark, data_dir, "json_orders"), sorted({*fields, "customer_group"})
    )
    stubs = parse_stubs(read_table(spark, data_dir, "json_pages"))
    return build_order_table(
        stubs, details, read_table(spark, data_dir, "customer_groups")
    )


def build_order_versions(
    stubs: DataFrame, details: DataFrame, groups: DataFrame
) -> DataFrame:
    """Build order versions as defined in `order_blocks`.

    A version's `seen_on` is the first date on which both its detail and a matching stub were available.
    """
    typed_details = cast_details(details, groups).withColumn(
        "seen_on", to_date("fetched_at")
    )
    latest_per_day = latest_per_key(
        typed_details, [*ORDER_KEYS, "seen_on"], JSON_FEED.rank
    )
    return latest_per_day.join(summarise_order_listings(stubs), ORDER_KEYS).withColumns(
        {
            "seen_on": greatest("seen_on", to_date("first_listed_at")),
            "order_day": to_date("date_created"),
        }
    )


def find_gaps(stubs: DataFrame, details: DataFrame) -> DataFrame:
    """Find orders in the parsed stubs or details that `build_order_table` excludes, with the reason in `gap`."""
    fetch_summary = details.groupBy(ORDER_KEYS).agg(
        count_distinct("fetch_id").alias("fetches"),
        bool_or("readable").alias("readable"),
    )
    gap_reason = (
        when(isnull("listings"), "unlisted")
        .when(isnull("fetches") & (col("order_ref") != ""), "never_fetched")
        .when(~col("readable"), "unreadable")
    )
    counts = [null_to_zero(name).alias(name) for name in ("listings", "fetches")]
    orders = summarise_order_listings(stubs).join(fetch_summary, ORDER_KEYS, "full")
    return orders.select(
        *ORDER_KEYS, gap_reason.alias("gap"), *counts, "first_listed_at"
    ).filter(isnotnull("gap"))


def _find_invalid_input(stubs: DataFrame, details: DataFrame) -> DataFrame:
    def reason_column(reason: str) -> Column:
        return lit(reason).alias("reason")

    invalid_pages = stubs.filter(isnull("stub_pos")).select(
        reason_column("unreadable_page"), "shop", "page_id"
    )
    invalid_details = details.filter(~col("readable")).select(
        reason_column("unreadable_detail"), *ORDER_KEYS, "fetch_id"
    )
    unmatched_stubs = (
        find_gaps(stubs, details)
        .filter(col("listings") > 0)
        .select(reason_column("no_detail"), *ORDER_KEYS)
    )
    return invalid_pages.unionByName(invalid_details, True).unionByName(
        unmatched_stubs, True
    )


def json_envelope_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the list pages into one row per stub, with its order reference."""
    return parse_stubs(read_table(spark, data_dir, "json_pages")).filter(
        col("stub_pos") > 0
    )


def json_order_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the table of listed orders and a quarantine table of unreadable responses and unmatched stubs."""
    output_dir = resolve_output_dir(spark, out_dir)
    stubs, details = run_concurrently(
        spark,
        lambda: materialise(parse_stubs(read_table(spark, data_dir, "json_pages"))),
        lambda: materialise(
            read_details(read_table(spark, data_dir, "json_orders"), JSON_FEED.columns)
        ),
    )

    def save_orders() -> DataFrame:
        orders = build_order_table(
            stubs, details, read_table(spark, data_dir, "customer_groups")
        )
        return save_table(
            orders.select(*ORDER_KEYS, "fetch_id", "listings", *DETAIL_FIELDS),
            output_dir,
            "json_order_table",
        )

    def save_invalid_input() -> DataFrame:
        return save_table(
            _find_invalid_input(stubs, details), output_dir, "json_set_aside"
        )

    return run_concurrently(spark, save_orders, save_invalid_input)[0]


def stub_detail_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report listed orders without a valid detail and details without a stub, and write the orders to refetch."""
    output_dir = resolve_output_dir(spark, out_dir)
    stubs = parse_stubs(read_table(spark, data_dir, "json_pages"))
    details = read_details(read_table(spark, data_dir, "json_orders"), [])
    gaps = save_table(find_gaps(stubs, details), output_dir, "stub_detail_gaps")
    save_table(
        gaps.filter(col("listings") > 0).select(ORDER_KEYS),
        output_dir,
        "orders_to_fetch",
    )
    return gaps
