"""Market basket analysis. A basket is the set of SKUs in one order."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    length,
    size,
    sort_array,
)

from orderloom.functions.text import is_not_blank
from orderloom.operators.joins import join_lookup, get_shuffle_partitions
from orderloom.operators.overlaps import find_frequent_pairs
from orderloom.sources.tables import read_table
from orderloom.workspace import materialise

MIN_BASKETS = 3


def build_basket_items(lines: DataFrame) -> DataFrame:
    """Materialise and return the distinct (`basket`, `sku`) pairs."""
    valid_lines = lines.filter(is_not_blank("order_no") & is_not_blank("sku"))
    basket_id = concat_ws(":", length("shop"), "shop", "order_no").alias("basket")
    return materialise(valid_lines.select(basket_id, "sku").distinct())


def _find_frequent_skus(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the SKUs that could be part of a frequent itemset, with their `baskets` counts."""
    counts = items.groupBy("sku").agg(count("*").alias("baskets"))
    return materialise(counts.filter(col("baskets") >= min_baskets))


def compute_pair_lift(items: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Compute the lift of SKU pairs that co-occur in at least `min_baskets` baskets."""
    total_baskets = items.select("basket").distinct().count()
    skus = _find_frequent_skus(items, min_baskets)
    candidates = join_lookup(
        items, skus.select("sku"), ["sku"], "semi", spread_by="basket"
    )
    pairs = find_frequent_pairs(candidates.select("basket", "sku"), min_baskets).toDF(
        "sku_a", "sku_b", "baskets"
    )
    # Pairs are already aggregated, so a SKU has one row per co-occurring SKU regardless of its basket count.
    joined = pairs.join(skus.toDF("sku_a", "baskets_a"), "sku_a").join(
        skus.toDF("sku_b", "baskets_b"), "sku_b"
    )
    lift = (
        col("baskets")
        * float(total_baskets)
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return joined.select(*pairs.columns, "baskets_a", "baskets_b", lift.alias("lift"))


def find_frequent_itemsets(
    items: DataFrame, min_baskets: int = MIN_BASKETS, inverse_support: int = 1000
) -> DataFrame:
    """Find multi-SKU itemsets in at least `min_baskets` baskets with support of at least 1 / `inverse_support`."""
    total_baskets = items.select("basket").distinct().count()
    min_count = max(min_baskets, -(-total_baskets // inverse_support))
    # At most (`inverse_support` * mean basket size) SKUs can be this frequent, which bounds each basket's size.
    frequent = join_lookup(
        items,
        _find_frequent_skus(items, min_count).select("sku"),
        ["sku"],
        "semi",
        spread_by="basket",
    )
    baskets = (
        frequent.groupBy("basket")
        .agg(collect_list("sku").alias("items"))
        .filter(size("items") > 1)
    )
    baskets = materialise(baskets.select("items"))

    # FPGrowth takes a fraction. Subtract 0.5 so floating-point error cannot raise the effective minimum count.
    min_support = min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=get_shuffle_partitions(items))
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        sort_array("items").alias("skus"),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
        (col("freq") / total_baskets).alias("support"),
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of products that are bought together, with their lift."""
    return compute_pair_lift(
        build_basket_items(read_table(spark, data_dir, "order_lines"))
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of products, of any size, that are often bought together and could be sold as bundles."""
    return find_frequent_itemsets(
        build_basket_items(read_table(spark, data_dir, "order_lines"))
    )
