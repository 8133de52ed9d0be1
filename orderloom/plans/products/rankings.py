"""Best-seller rankings. Spark applies rank limits before the shuffle, so no task gets all of a large shop's SKUs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, min_by, row_number, when

from orderloom.functions.numbers import is_number, round_to_cents
from orderloom.functions.text import is_not_blank
from orderloom.plans.costing.selection import settled_lines
from orderloom.plans.costing.vat import with_net
from orderloom.sources.tables import read_table


def rank_best_sellers(settled_lines: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the `top_k` SKUs by net revenue per shop and month, each with its first non-null product name."""
    priced = with_net(
        settled_lines.filter(
            is_not_blank("sku") & is_number("quantity") & is_number("unit_net_price")
        )
    )
    sales = priced.groupBy("shop", "order_month", "sku").agg(
        min_by("product_name", when(isnotnull("product_name"), col("line_id"))).alias(
            "product_name"
        ),
        F.sum("quantity").cast("decimal(38,6)").alias("units"),
        round_to_cents(F.sum("net")).alias("net"),
    )
    rank = row_number().over(
        Window.partitionBy("shop", "order_month").orderBy(desc("net"), "sku")
    )
    ranked = sales.select(
        "shop",
        "order_month",
        rank.alias("sales_rank"),
        "sku",
        "product_name",
        "units",
        "net",
    )
    return ranked.filter((col("sales_rank") <= top_k) & isnotnull("order_month"))


def find_heavy_hitters(lines: DataFrame, inverse_support: int = 100) -> DataFrame:
    """Return the SKUs that account for at least 1 / `inverse_support` of their shop's order lines.

    Map-side aggregation makes counting per shop and SKU as cheap as a sketch, so exact counts are used.
    """
    counts = (
        lines.groupBy("shop", "sku")
        .agg(count("*").alias("approx_lines"))
        .filter(is_not_blank("sku"))
    )
    totals = counts.groupBy("shop").agg(F.sum("approx_lines").alias("shop_lines"))
    # At most `inverse_support` SKUs per shop can meet the threshold.
    rank = row_number().over(
        Window.partitionBy("shop").orderBy(desc("approx_lines"), "sku")
    )
    candidates = (
        counts.withColumn("rank", rank)
        .filter(col("rank") <= inverse_support)
        .join(totals, "shop")
    )
    heavy_hitters = candidates.filter(
        col("approx_lines") * inverse_support >= col("shop_lines")
    )
    return heavy_hitters.select("shop", "sku", "shop_lines", "approx_lines")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best-selling products of each shop and month by settled net revenue."""
    return rank_best_sellers(settled_lines(read_table(spark, data_dir, "order_lines")))


def approx_heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that make up at least one percent of a shop's order lines."""
    return find_heavy_hitters(read_table(spark, data_dir, "order_lines"))
