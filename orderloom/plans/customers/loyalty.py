"""Customer retention: club memberships and monthly cohorts.

Both first deduplicate to each customer's distinct days or months. This limits skew: even for a hot key, such as
an email address shared by a whole marketplace, the rows sent to one task are bounded by the date range.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_format,
    explode,
    isnotnull,
    months_between,
    trunc,
    when,
)

from orderloom.business import DEFAULT_RUN_DATE, MEMBERSHIP_MONTHS
from orderloom.functions.dates import DOTTED_MONTH, parse_day
from orderloom.functions.text import contains_any
from orderloom.plans.costing.selection import is_settled
from orderloom.plans.customers.identity import with_customer
from orderloom.sources.tables import read_table


def build_membership_periods(lines: DataFrame, as_of_date: date) -> DataFrame:
    """Merge each customer's overlapping or adjacent club memberships into periods; `ends_on` is exclusive."""
    duration_months = coalesce(
        *[when(col("sku").contains(sku), n) for sku, n in MEMBERSHIP_MONTHS.items()]
    )
    purchases = (
        with_customer(lines.filter(contains_any("sku", MEMBERSHIP_MONTHS)))
        .withColumn("starts_on", parse_day("order_date"))
        .select(
            "customer",
            "starts_on",
            add_months("starts_on", duration_months).alias("ends_on"),
        )
        .filter(isnotnull("starts_on"))
        .distinct()
    )
    customer_window = Window.partitionBy("customer").orderBy("starts_on", "ends_on")
    max_previous_end = F.max("ends_on").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        purchases.withColumn("after_gap", col("starts_on") > max_previous_end)
        .withColumn("period", count_if("after_gap").over(customer_window))
        .groupBy("customer", "period")
        .agg(
            F.min("starts_on").alias("starts_on"),
            F.max("ends_on").alias("ends_on"),
            count("*").alias("purchases"),
        )
        .withColumn(
            "active", (col("starts_on") <= as_of_date) & (col("ends_on") > as_of_date)
        )
        .drop("period")
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each cohort, defined by month of first purchase."""
    month = trunc(parse_day("order_date"), "month")
    customers = (
        with_customer(lines).groupBy("customer").agg(collect_set(month).alias("months"))
    )
    active_months = customers.select(
        array_min("months").alias("cohort"), explode("months").alias("month")
    )
    counts = active_months.groupBy(
        date_format("cohort", DOTTED_MONTH).alias("cohort_month"),
        months_between("month", "cohort").cast("int").alias("months_since"),
    ).agg(count("*").alias("customers"))
    with_cohort_size = counts.withColumn(
        "cohort_size", F.max("customers").over(Window.partitionBy("cohort_month"))
    )
    return with_cohort_size.withColumn(
        "retention", col("customers") / col("cohort_size")
    )


def club_memberships(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List each customer's continuous membership periods, and whether they are active on `run_date`."""
    return build_membership_periods(
        read_table(spark, data_dir, "order_lines"), run_date
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning customers by the month of their first settled order."""
    return cohort_retention(
        read_table(spark, data_dir, "order_lines").filter(is_settled())
    )
