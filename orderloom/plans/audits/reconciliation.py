"""Reconcile and unify orders across sources."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from orderloom.functions.dates import parse_timestamp
from orderloom.functions.numbers import null_to_zero, parse_number, sum_or_zero
from orderloom.functions.text import (
    empty_to_null,
    trim_and_lower,
    is_not_blank,
    null_to_empty,
    trimmed,
)
from orderloom.plans.daily.summary import ORDER_KEYS
from orderloom.plans.daily.summary import get_current_orders as current_export_orders
from orderloom.plans.json_orders.orders import (
    read_current_orders as current_json_orders,
)
from orderloom.plans.xml_orders.orders import current_orders as current_xml_orders
from orderloom.sinks.tables import save_table
from orderloom.sources.tables import read_table

TOLERANCE = Decimal("0.01")

# Maps each unified column to its (XML, JSON) source columns.
_UNIFIED_COLUMN_MAP = {
    "ordered_at": ("order_date", "date_created"),
    "email": ("order_customer_email", "email"),
    "customer_group": ("order_customer_group", "customer_group"),
    "city": ("order_shipping_city", "shipping_city"),
    "country": ("order_shipping_country", "shipping_country_name"),
    "payment_mode": ("order_payment_name", "payment_method_name"),
    "gross": ("order_sum_price_gross", "total"),
    "currency": ("order_currency", None),
}
_XML_TO_UNIFIED = {xml: name for name, (xml, _) in _UNIFIED_COLUMN_MAP.items()}
_JSON_TO_UNIFIED = {
    json: name for name, (_, json) in _UNIFIED_COLUMN_MAP.items() if json
}


def reconcile_lines_with_exports(
    lines: DataFrame, exports: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Compare each order's net total between its lines and the daily export, recording the result in `verdict`."""
    line_totals = lines.groupBy(*ORDER_KEYS).agg(
        count("*").alias("line_count"), sum_or_zero("net_total").alias("lines_net")
    )
    export_totals = current_export_orders(
        exports, null_to_zero("net_total").alias("day_net")
    )
    difference = col("lines_net") - col("day_net")
    match_status = (
        when(isnull("day_net"), "only_lines")
        .when(isnull("lines_net"), "only_day")
        .when(F.abs(difference) <= lit(tolerance), "match")
        .otherwise("differs")
    )
    amounts = {
        "lines_net": col("lines_net"),
        "day_net": col("day_net"),
        "difference": difference,
    }
    return (
        line_totals.filter(is_not_blank("order_no"))
        .join(export_totals.filter(is_not_blank("order_no")), list(ORDER_KEYS), "full")
        .select(
            *ORDER_KEYS,
            null_to_zero("line_count").alias("line_count"),
            *[
                amount.cast("decimal(38,6)").alias(name)
                for name, amount in amounts.items()
            ],
            match_status.alias("verdict"),
        )
    )


def reconcile_feed_with_exports(
    feed_orders: DataFrame, exports: DataFrame
) -> DataFrame:
    """Compare each current XML order's day and status with the daily export, recording the result in `verdict`."""
    feed = feed_orders.select("shop", "order_key", "order_day", "order_status")
    export_orders = current_export_orders(exports, "order_day", "order_status")
    match_status = (
        when(isnull("export_day"), "not_exported")
        .when(~col("feed_day").eqNullSafe(col("export_day")), "day_differs")
        .when(col("feed_status") != null_to_empty("export_status"), "status_differs")
        .otherwise("match")
    )
    return (
        feed.toDF("shop", "order_key", "feed_day", "feed_status")
        .join(
            export_orders.toDF("shop", "order_key", "export_day", "export_status"),
            ["shop", "order_key"],
            "left",
        )
        .withColumn("verdict", match_status)
    )


def union_feeds(xml_orders: DataFrame, json_orders: DataFrame) -> DataFrame:
    """Union the current orders of both feeds under a common schema, with null for missing values."""
    xml_df = xml_orders.select(
        lit("xml").alias("feed"), "shop", "order_key", *_XML_TO_UNIFIED
    )
    json_df = json_orders.select(
        lit("json").alias("feed"), "shop", "order_ref", *_JSON_TO_UNIFIED
    )
    typed_cols = {
        "ordered_at": parse_timestamp("ordered_at"),
        "gross": parse_number("gross"),
    }
    normalised_cols = {
        name: empty_to_null(trimmed(name))
        for name in _UNIFIED_COLUMN_MAP
        if name not in typed_cols
    }
    return (
        xml_df.withColumnsRenamed(_XML_TO_UNIFIED)
        .withColumns(typed_cols)
        .unionByName(
            json_df.withColumnsRenamed({"order_ref": "order_key", **_JSON_TO_UNIFIED}),
            True,
        )
        .withColumns(
            {**normalised_cols, "email": empty_to_null(trim_and_lower("email"))}
        )
    )


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile net totals between the line-level and order-level exports."""
    return reconcile_lines_with_exports(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "day_orders"),
    )


def xml_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every XML feed order appears in the daily export with the same day and status."""
    feed_orders = current_xml_orders(
        read_table(spark, data_dir, "xml_pages"), ["order_status"]
    )
    return reconcile_feed_with_exports(
        feed_orders, read_table(spark, data_dir, "day_orders")
    )


def unified_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the orders from the XML and JSON shops to a single typed table."""
    xml_orders = current_xml_orders(
        read_table(spark, data_dir, "xml_pages"), list(_XML_TO_UNIFIED)
    )
    json_orders = current_json_orders(spark, data_dir, list(_JSON_TO_UNIFIED))
    return save_table(union_feeds(xml_orders, json_orders), out_dir, "unified_orders")
