"""Approximate distinct counts of orders and customers from stored, mergeable HyperLogLog (HLL) sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    when,
)

from orderloom.functions.dates import format_dotted_month
from orderloom.functions.sketches import build_hll_sketch
from orderloom.functions.text import is_not_blank
from orderloom.operators.columns import cube_by_shop_and_month
from orderloom.plans.customers.identity import customer_key
from orderloom.sinks.tables import save_table
from orderloom.sources.tables import read_table


def build_monthly_sketches(lines: DataFrame) -> DataFrame:
    """Compute the line count and HLL sketches of orders and customers per shop and month."""
    order_key = when(
        is_not_blank("order_no"), concat_ws(":", length("shop"), "shop", "order_no")
    )
    month = coalesce(format_dotted_month("order_date"), lit("undated")).alias(
        "order_month"
    )
    return lines.groupBy("shop", month).agg(
        count("*").alias("line_count"),
        build_hll_sketch(order_key).alias("orders"),
        build_hll_sketch(customer_key()).alias("customers"),
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts at every grain. A customer in several shops or months counts once in the total."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("orders", "customers")
    ]
    return cube_by_shop_and_month(
        sketches, [F.sum("line_count").alias("line_count"), *estimates]
    )


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct orders and customers without rescanning lines."""
    sketches = build_monthly_sketches(read_table(spark, data_dir, "order_lines"))
    return merge_sketches(save_table(sketches, out_dir, "monthly_sketches"))
