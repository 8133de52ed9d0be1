"""Forecast daily revenue as a shop's recent level multiplied by its day-of-week seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    sqrt,
    when,
)

from orderloom.functions.numbers import null_to_zero, sum_or_zero
from orderloom.plans.daily.summary import SHOP_DAY_KEYS, daily_totals
from orderloom.plans.models.training import report_metrics
from orderloom.sinks.tables import save_table
from orderloom.sources.tables import read_table
from orderloom.workspace import materialise, resolve_output_dir

FORECAST_FROM = date(2025, 9, 15)
HORIZON_DAYS = 28

# The level is the mean of the last twelve weeks, with daily revenue capped at this quantile of the shop's history.
LEVEL_DAYS = 84
PEAK_QUANTILE = 0.99

# Each shop's weekday distribution is smoothed towards the global one, with a prior weight of this many orders.
PATTERN_PRIOR_ORDERS = 2_000


def forecast_revenue(
    totals: DataFrame, first_day: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return `forecast_revenue` for `horizon_days` days from `first_day`, based on earlier daily totals."""
    history = totals.filter(col("order_day") < first_day)
    weekday_counts = array(
        [
            sum_or_zero(when(F.weekday("order_day") == i, col("orders")))
            for i in range(7)
        ]
    )
    global_counts = history.agg(weekday_counts).first()[0]
    prior = lit(
        [
            PATTERN_PRIOR_ORDERS * (count + 1) / (sum(global_counts) + 7)
            for count in global_counts
        ]
    )

    age_days = datediff(lit(first_day), "order_day")
    revenue_cap = (
        percentile("revenue", PEAK_QUANTILE)
        .over(Window.partitionBy("shop"))
        .cast("decimal(38,2)")
    )
    recent_revenue = sum_or_zero(
        when(age_days <= LEVEL_DAYS, least("revenue", "peak"))
    ).cast("double")
    shop_stats = (
        history.withColumn("peak", revenue_cap)
        .groupBy("shop")
        .agg(
            greatest(
                recent_revenue / least(F.max(age_days), lit(LEVEL_DAYS)), lit(0.0)
            ).alias("level"),
            weekday_counts.alias("by_weekday"),
            F.sum("orders").alias("orders"),
        )
    )
    weekday = F.weekday("order_day")
    weekday_share = (col("by_weekday")[weekday] + prior[weekday]) / (
        col("orders") + PATTERN_PRIOR_ORDERS
    )
    forecast_day = explode(
        sequence(lit(first_day), lit(first_day + timedelta(days=horizon_days - 1)))
    )
    forecast = (7 * weekday_share * col("level")).alias("forecast_revenue")
    return shop_stats.withColumn("order_day", forecast_day).select(
        *SHOP_DAY_KEYS, forecast
    )


def _compute_rmse(
    comparison: DataFrame, totals: DataFrame, first_day: date
) -> DataFrame:
    """Compute the RMSE of the forecast and of a seasonal naive baseline that repeats the week before `first_day`."""
    lag_weeks = floor(datediff("order_day", lit(first_day)) / 7).cast("int") + 1
    shifted = comparison.withColumn("order_day", date_sub("order_day", 7 * lag_weeks))
    predictions = {
        "forecast_rmse": col("forecast_revenue"),
        "repeated_week_rmse": null_to_zero("revenue"),
    }
    return shifted.join(totals, list(SHOP_DAY_KEYS), "left").agg(
        *[
            sqrt(avg(F.pow(pred - col("actual_revenue"), 2))).alias(name)
            for name, pred in predictions.items()
        ],
        F.sum("forecast_revenue").alias("forecast_total"),
        F.sum("actual_revenue").alias("actual_total"),
    )


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date = FORECAST_FROM,
) -> DataFrame:
    """Forecast each shop's revenue for four weeks from `first_day` and write it alongside the actuals."""
    output_dir = resolve_output_dir(spark, out_dir)
    totals = materialise(daily_totals(read_table(spark, data_dir, "day_orders")))
    joined = forecast_revenue(totals, first_day).join(
        totals, list(SHOP_DAY_KEYS), "left"
    )
    comparison = joined.select(
        *SHOP_DAY_KEYS,
        null_to_zero("revenue").alias("actual_revenue"),
        "forecast_revenue",
    )
    saved = save_table(comparison, output_dir, "revenue_forecast")
    report_metrics(
        _compute_rmse(saved, totals, first_day), output_dir, "revenue_forecast_quality"
    )
    return saved
