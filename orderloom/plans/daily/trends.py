"""Revenue trends: subtotals, rolling metrics, order value quantiles and drift from late-arriving orders."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    date_sub,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    to_date,
    trunc,
    when,
)

from orderloom.business import FEE_NET_FACTOR, FEE_VAT_DIVISOR
from orderloom.functions.dates import ISO_MONTH
from orderloom.functions.numbers import MONEY_TYPE, null_to_zero, round_to_cents
from orderloom.operators.columns import cube_by_shop_and_month
from orderloom.operators.joins import build_hot_key_predicate, get_shuffle_partitions
from orderloom.operators.versions import earliest_per_key, latest_per_key
from orderloom.plans.daily.summary import (
    EXPORT_RANK_COLUMNS,
    ORDER_KEYS,
    SHOP_DAY_KEYS,
    get_current_orders,
    daily_totals,
    daily_aggregates,
    net_goods_amount,
    gross_fees,
    order_revenue,
)
from orderloom.sources.tables import read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The KLL sketch is exact up to this many values. Beyond that, its rank error is about 0.07%.
SKETCH_SIZE = 4096


def _group_by_shop_month(orders: DataFrame):
    return orders.groupBy(
        "shop", date_format("order_day", ISO_MONTH).alias("order_month")
    )


def compute_monthly_subtotals(exports: DataFrame) -> DataFrame:
    """Cube revenue by shop and month, using both the daily summary and the costing report formula for net fees."""
    orders = get_current_orders(
        exports,
        "order_day",
        net_goods_amount().alias("goods"),
        gross_fees().alias("fees"),
    )
    monthly_totals = _group_by_shop_month(orders).agg(
        count("*").alias("orders"),
        F.sum("goods").alias("goods"),
        F.sum("fees").alias("fees"),
    )
    # Summing twice widens the decimal to precision 38. Narrow it so the fee arithmetic has room for more scale.
    total_goods, total_fees = (
        F.sum(column).cast("decimal(29,6)") for column in ("goods", "fees")
    )
    return cube_by_shop_and_month(
        monthly_totals,
        [
            F.sum("orders").alias("orders"),
            round_to_cents(total_goods + total_fees * lit(FEE_NET_FACTOR)).alias(
                "summary_revenue"
            ),
            round_to_cents(total_goods + total_fees / lit(FEE_VAT_DIVISOR)).alias(
                "report_revenue"
            ),
        ],
    )


def compute_rolling_metrics(daily_totals: DataFrame) -> DataFrame:
    """Zero-fill missing days and add the 7-day moving average, week-over-week change and month-to-date revenue.

    Window partitions hold one row per calendar day, regardless of a shop's order volume.
    """
    shop_window = Window.partitionBy("shop").orderBy("order_day")
    gap_end = coalesce(date_sub(lead("order_day").over(shop_window), 1), "order_day")
    date_spine = daily_totals.withColumn("days", sequence("order_day", gap_end)).select(
        "shop", "orders", "revenue", posexplode("days").alias("days_after", "order_day")
    )
    has_data = col("days_after") == 0
    filled = date_spine.withColumns(
        {name: when(has_data, col(name)).otherwise(0) for name in ("orders", "revenue")}
    )

    week_window = shop_window.rowsBetween(-6, 0)
    month_window = Window.partitionBy("shop", trunc("order_day", "month")).orderBy(
        "order_day"
    )
    return filled.select(
        *SHOP_DAY_KEYS,
        "orders",
        "revenue",
        (
            F.sum("revenue").over(week_window).cast("double")
            / count("*").over(week_window)
        ).alias("mean_7d"),
        (col("revenue") - lag("revenue", 7).over(shop_window)).alias("week_change"),
        F.sum("revenue").over(month_window).alias("month_to_date"),
    )


def _repartition_by_order(exports: DataFrame) -> DataFrame:
    """Range-partition `exports` by order key, deduplicating hot keys to the latest row per order day and load day.

    When order numbers are sequential, range partitioning also co-locates each day, so daily totals shuffle less.
    """
    is_hot = build_hot_key_predicate(exports, ORDER_KEYS)
    hot_rows = exports.filter(is_hot).withColumn("load_day", to_date("exported_at"))
    deduped = latest_per_key(
        hot_rows, (*SHOP_DAY_KEYS, "load_day", "order_no"), EXPORT_RANK_COLUMNS
    ).drop("load_day")
    # Pin the partition count: these rows compress well, so coalescing by size would give each task more to sort.
    return (
        exports.filter(~is_hot)
        .unionByName(deduped)
        .repartitionByRange(get_shuffle_partitions(exports), *ORDER_KEYS)
    )


def find_drifted_days(exports: DataFrame) -> DataFrame:
    """Return the days whose first-load totals differ from their current totals. Both reuse one shuffle of orders."""
    amount_columns = ("net_total", "discount", "shipping_fee", "handling_fee")
    partitioned = _repartition_by_order(
        exports.select(*ORDER_KEYS, "order_day", *EXPORT_RANK_COLUMNS, *amount_columns)
    )
    load_keys = (*SHOP_DAY_KEYS, "first_load")
    with_load_day = partitioned.withColumn("first_load", to_date("exported_at"))
    orders = get_current_orders(
        with_load_day, order_revenue().alias("revenue"), keys=(*load_keys, "order_no")
    )
    first_totals = earliest_per_key(
        orders.groupBy(*load_keys).agg(*daily_aggregates()),
        SHOP_DAY_KEYS,
        ["first_load"],
    )
    # Use a union: a join would filter null shops out of only one side's scan, which prevents shuffle reuse.
    combined = first_totals.withColumnsRenamed(
        {"orders": "first_orders", "revenue": "first_revenue"}
    ).unionByName(daily_totals(partitioned), allowMissingColumns=True)
    has_key = isnotnull("shop") & isnotnull("order_day")
    return (
        combined.groupBy(*SHOP_DAY_KEYS)
        .agg(
            F.max("first_load").alias("first_load"),
            F.max("first_orders").alias("first_orders"),
            null_to_zero(when(has_key, F.max("orders"))).alias("final_orders"),
            F.max("first_revenue").alias("first_revenue"),
            null_to_zero(when(has_key, F.max("revenue"))).alias("final_revenue"),
        )
        .filter("first_orders != final_orders OR first_revenue != final_revenue")
    )


def estimate_order_value_quantiles(exports: DataFrame) -> DataFrame:
    """Estimate order value quantiles per shop and month.

    The sketch stores values as integer millionths, so each estimate exactly matches an observed order value.
    """
    orders = get_current_orders(exports, "order_day", "net_total").filter(
        isnotnull("net_total")
    )
    sketch = kll_sketch_agg_bigint(
        (col("net_total") * 1_000_000).cast("bigint"), SKETCH_SIZE
    )
    estimates = {
        name: (
            kll_sketch_get_quantile_bigint("sketch", lit(rank))
            * lit(Decimal("0.000001"))
        ).cast(MONEY_TYPE)
        for name, rank in QUANTILES.items()
    }
    sketches = _group_by_shop_month(orders).agg(
        count("*").alias("orders"), sketch.alias("sketch")
    )
    return sketches.withColumns(estimates).drop("sketch")


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by shop and month, with subtotals."""
    return compute_monthly_subtotals(read_table(spark, data_dir, "day_orders"))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's daily revenue with rolling metrics."""
    return compute_rolling_metrics(
        daily_totals(read_table(spark, data_dir, "day_orders"))
    )


def late_order_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days where late-arriving or corrected orders have made a never-refreshed summary stale."""
    return find_drifted_days(read_table(spark, data_dir, "day_orders"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order values for each shop and month."""
    return estimate_order_value_quantiles(read_table(spark, data_dir, "day_orders"))
