"""Order counts and net revenue per shop and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_format,
    dayofmonth,
    lit,
    map_from_entries,
    struct,
)

from orderloom.business import FEE_NET_FACTOR
from orderloom.functions.dates import ISO_MONTH
from orderloom.functions.numbers import null_to_zero, round_to_cents
from orderloom.operators.versions import latest_per_key
from orderloom.sinks.partitioned import swap_table
from orderloom.sources.tables import read_table
from orderloom.workspace import resolve_output_dir

ORDER_KEYS = ("shop", "order_no")
SHOP_DAY_KEYS = ("shop", "order_day")
EXPORT_RANK_COLUMNS = ("exported_at", "export_id", "row_no")


def net_goods_amount() -> Column:
    return null_to_zero("net_total") + null_to_zero("discount")


def gross_fees() -> Column:
    return null_to_zero("shipping_fee") + null_to_zero("handling_fee")


def order_revenue() -> Column:
    """Return an order's unrounded net revenue: goods after discount plus fees, excluding VAT."""
    return net_goods_amount() + lit(FEE_NET_FACTOR) * gross_fees()


def get_current_orders(
    exports: DataFrame, *columns: Column | str, keys: Sequence[str] = ORDER_KEYS
) -> DataFrame:
    """Return `keys` and `columns` from the latest exported row of each order."""
    return latest_per_key(
        exports.select(*keys, *EXPORT_RANK_COLUMNS, *columns), keys, EXPORT_RANK_COLUMNS
    ).drop(*EXPORT_RANK_COLUMNS)


def daily_aggregates() -> list[Column]:
    """Return the order count and `revenue` aggregate expressions. Revenue is rounded once, after summing."""
    return [
        count("*").alias("orders"),
        round_to_cents(F.sum("revenue")).alias("revenue"),
    ]


def daily_totals(exports: DataFrame) -> DataFrame:
    """Compute `orders` and `revenue` per shop and day, using only the latest version of each order."""
    orders = get_current_orders(exports, "order_day", order_revenue().alias("revenue"))
    return orders.groupBy(*SHOP_DAY_KEYS).agg(*daily_aggregates())


def unpivot_metrics(totals: DataFrame) -> DataFrame:
    """Unpivot `orders` and `revenue` into one row per metric, with the amount as both a number and a string."""
    id_columns = [name for name in totals.columns if name not in ("orders", "revenue")]
    metrics = [
        col("orders").cast("decimal(38,2)").alias("Orders"),
        col("revenue").alias("Revenue"),
    ]
    unpivoted = totals.unpivot(id_columns, metrics, "metric", "amount")
    return unpivoted.withColumn("amount_text", col("amount").cast("string"))


def pivot_by_day(metrics: DataFrame) -> DataFrame:
    """Pivot to one row per shop, month and metric, with day columns `d01` to `d31`."""
    month = date_format("order_day", ISO_MONTH).alias("summary_month")
    amounts_by_day = map_from_entries(
        collect_list(struct(dayofmonth("order_day"), "amount_text"))
    )
    monthly_metrics = metrics.groupBy("shop", month, "metric").agg(
        amounts_by_day.alias("cells")
    )
    return monthly_metrics.withColumns(
        {f"d{day:02d}": col("cells")[day] for day in range(1, 32)}
    ).drop("cells")


def daily_summary_long(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the daily summary with one row per shop, day and metric."""
    summary = unpivot_metrics(daily_totals(read_table(spark, data_dir, "day_orders")))
    return swap_table(summary, f"{resolve_output_dir(spark, out_dir)}/daily_summary")


def daily_summary_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary in the wide format used by staff, with one column per day of the month."""
    return pivot_by_day(
        unpivot_metrics(daily_totals(read_table(spark, data_dir, "day_orders")))
    )
