"""Reports on XML orders: status history, campaigns and outstanding payments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    isnotnull,
    lit,
    lower,
    min_by,
    struct,
    to_date,
    when,
)

from orderloom.business import DEFAULT_RUN_DATE
from orderloom.functions.numbers import parse_number, sum_or_zero
from orderloom.functions.text import empty_to_null
from orderloom.operators.sequences import with_running_aggregates
from orderloom.operators.versions import latest_per_key
from orderloom.plans.xml_orders.orders import (
    XML_FEED,
    current_orders,
    build_order_versions,
    parse_pages,
)
from orderloom.sinks.tables import save_table
from orderloom.sources.tables import read_table
from orderloom.workspace import materialise

# Aging bands for unpaid orders, mapped to their maximum age in days. Older orders fall into OLDEST_BAND.
AGE_BANDS = {"0-7": 7, "8-30": 30, "31-90": 90}
OLDEST_BAND = "over 90"

_UTM_TAGS = ("utm_source", "utm_medium", "utm_campaign")


def build_status_periods(versions: DataFrame) -> DataFrame:
    """Build each order's status periods (SCD Type 2), numbered from 1. The last period is open-ended."""
    order_keys = XML_FEED.order
    day = to_date("modified_at")
    dated_versions = versions.select(
        *order_keys, *XML_FEED.rank, "order_status"
    ).filter(isnotnull("modified_at"))
    deduped = materialise(
        latest_per_key(dated_versions, (*order_keys, "modified_at"), XML_FEED.rank)
    )

    lag_agg = {"previous": (F.max, struct("modified_at", "order_status"))}
    lagged = with_running_aggregates(
        deduped, order_keys, ["modified_at"], lag_agg, slice_by=day, include_row=False
    )
    changes = lagged.filter(
        ~col("order_status").eqNullSafe(col("previous.order_status"))
    )
    numbered = with_running_aggregates(
        changes, order_keys, ["modified_at"], {"no": (F.sum, lit(1))}, slice_by=day
    )

    # Each status change starts a new period and ends the previous one.
    boundaries = numbered.withColumn(
        "period_no", explode(array("no", col("no") - 1).cast("array<int>"))
    )
    is_period_start = col("period_no") == col("no")
    return (
        boundaries.filter(col("period_no") > 0)
        .groupBy(*order_keys, "period_no")
        .agg(
            min_by("order_status", "no").alias("order_status"),
            F.min("modified_at").alias("valid_from"),
            F.max(when(~is_period_start, col("modified_at"))).alias("valid_to"),
        )
    )


def compute_campaign_totals(orders: DataFrame) -> DataFrame:
    """Aggregate orders, distinct customers and gross revenue by shop, lowercased UTM tags and currency."""
    utm_cols = [lower(f"order_{tag}").alias(tag) for tag in _UTM_TAGS]
    return orders.groupBy(
        "shop", *utm_cols, col("order_currency").alias("currency")
    ).agg(
        count("*").alias("orders"),
        count_distinct(lower(empty_to_null("order_customer_email"))).alias("customers"),
        sum_or_zero(parse_number("order_sum_price_gross"))
        .cast("decimal(38,6)")
        .alias("gross"),
    )


def compute_unpaid_by_age(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Aggregate outstanding amounts by shop, currency, payment type and aging band."""
    age_days = datediff(lit(as_of_date), "order_day")
    band = when(age_days.isNull(), "unknown")
    for label, max_age_days in AGE_BANDS.items():
        band = band.when(age_days <= max_age_days, label)
    return (
        orders.withColumn("unpaid", parse_number("order_unpaid"))
        .filter(col("unpaid") > 0)
        .groupBy(
            "shop",
            col("order_currency").alias("currency"),
            col("order_payment_type").alias("payment_type"),
            band.otherwise(OLDEST_BAND).alias("age_band"),
        )
        .agg(
            count("*").alias("orders"),
            F.sum("unpaid").cast("decimal(38,6)").alias("unpaid"),
        )
    )


def order_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild and write each order's status history from the versions that the feed delivered."""
    versions = build_order_versions(
        parse_pages(read_table(spark, data_dir, "xml_pages"), ["order_status"])
    )
    return save_table(build_status_periods(versions), out_dir, "order_status_history")


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by marketing source, medium and campaign."""
    fields = [
        f"order_{name}"
        for name in (*_UTM_TAGS, "currency", "customer_email", "sum_price_gross")
    ]
    return compute_campaign_totals(
        current_orders(read_table(spark, data_dir, "xml_pages"), fields)
    )


def unpaid_order_aging(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report outstanding amounts by payment type and order age as of `run_date`."""
    fields = ["order_currency", "order_payment_type", "order_unpaid"]
    return compute_unpaid_by_age(
        current_orders(read_table(spark, data_dir, "xml_pages"), fields), run_date
    )
