"""Recommend products based on purchases by customers with the same signature product.

A customer's signature is their most popular non-staple product. Their other products are paired only with
the signature, not with each other, so the cost is linear in the number of purchases, even for a customer
who has bought the whole catalogue.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from orderloom.functions.dates import parse_day
from orderloom.functions.text import is_not_blank
from orderloom.operators.joins import join_lookup, with_group_aggregates
from orderloom.operators.sequences import with_row_numbers
from orderloom.plans.customers.identity import with_customer
from orderloom.plans.models.training import HOLDOUT_FROM, report_metrics
from orderloom.sinks.tables import save_table
from orderloom.sources.tables import read_table
from orderloom.workspace import materialise, resolve_output_dir

NUM_SUGGESTIONS = 5

# Products bought by more than this share of customers (e.g. gift bags) carry no preference signal.
STAPLE_SHARE = 0.2

# Weight of the global popularity prior, in customers. It dominates for signatures with few customers.
POPULARITY_WEIGHT = 20

# Sentinel key for the global popularity ranking. It cannot collide with a product, as blank SKUs are filtered out.
_GLOBAL_SIGNATURE = ""


def get_first_purchases(lines: DataFrame) -> DataFrame:
    """Return the first purchase date per customer and SKU as `first_day`."""
    grouped = with_customer(lines.filter(is_not_blank("sku"))).groupBy(
        "customer", "sku"
    )
    return grouped.agg(F.min(parse_day("order_date")).alias("first_day")).dropna()


def fit_rankings(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the purchases with each customer's `signature` and `owned` SKU count, and a ranking per signature."""
    num_customers = purchases.select("customer").distinct().count()
    popularity = materialise(
        purchases.groupBy("sku").agg((count("*") / num_customers).alias("share"))
    )
    signature_priority = struct(
        (col("share") <= STAPLE_SHARE).alias("tells"), "share", "sku"
    )
    profile_aggs = {"best": (F.max, signature_priority), "owned": (F.sum, lit(1))}
    with_popularity = join_lookup(purchases, popularity, ["sku"], spread_by="customer")
    profiles = materialise(
        with_group_aggregates(
            with_popularity, ["customer"], profile_aggs, spread_by="sku"
        )
    )

    def make_pair(signature_col: str, sku_col: str, share_col: str) -> Column:
        return struct(
            col(signature_col).alias("signature"),
            col(sku_col).alias("sku"),
            col(share_col).alias("share"),
        )

    pairs = array(
        make_pair("best.sku", "sku", "share"),
        make_pair("sku", "best.sku", "best.share"),
    )
    pair_counts = (
        profiles.filter("sku != best.sku")
        .select(inline(pairs))
        .groupBy("signature", "sku", "share")
        .count()
    )
    fallback = popularity.withColumns(
        {"signature": lit(_GLOBAL_SIGNATURE), "count": lit(0)}
    )
    distance = -(col("count") + POPULARITY_WEIGHT * col("share"))
    scored = pair_counts.unionByName(fallback).select(
        "signature", "sku", distance.alias("distance")
    )
    rankings = materialise(
        with_row_numbers(scored, ["signature"], ["distance", "sku"]).drop("group_rows")
    )
    return (
        profiles.select("customer", "sku", col("best.sku").alias("signature"), "owned"),
        rankings,
    )


def _suggest(
    profiles: DataFrame, rankings: DataFrame, signatures: Column, top_k: int
) -> DataFrame:
    """Return each customer's `top_k` unpurchased SKUs from the rankings for `signatures`.

    The first `owned + top_k` positions of each ranking are guaranteed to contain them.
    """
    lookup_keys = (
        profiles.filter("sku = signature")
        .select("customer", "owned", explode(signatures).alias("signature"))
        .select(
            "customer",
            "signature",
            explode(sequence(lit(1), col("owned") + top_k)).alias("position"),
        )
    )
    candidates = join_lookup(
        lookup_keys, rankings, ["signature", "position"], "inner", spread_by="customer"
    )
    deduplicated = candidates.groupBy("customer", "sku").agg(
        F.min("distance").alias("distance")
    )
    rank = row_number().over(Window.partitionBy("customer").orderBy("distance", "sku"))
    unpurchased = deduplicated.join(profiles, ["customer", "sku"], "anti")
    return unpurchased.select("customer", rank.alias("suggestion_no"), "sku").filter(
        col("suggestion_no") <= top_k
    )


def suggest_personalised(
    profiles: DataFrame, rankings: DataFrame, top_k: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Recommend products by customer signature, falling back to popular products if there are too few."""
    return _suggest(
        profiles, rankings, array("signature", lit(_GLOBAL_SIGNATURE)), top_k
    )


def suggest_popular(
    profiles: DataFrame, rankings: DataFrame, top_k: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Recommend the most popular products each customer has not bought, as an evaluation baseline."""
    return _suggest(
        profiles,
        rankings.filter(col("signature") == _GLOBAL_SIGNATURE),
        lit([_GLOBAL_SIGNATURE]),
        top_k,
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Recommend five products to each customer seen before `holdout_from` and report how many later bought one."""
    output_dir = resolve_output_dir(spark, out_dir)
    purchases = materialise(
        get_first_purchases(read_table(spark, data_dir, "order_lines"))
    )
    profiles, rankings = fit_rankings(
        purchases.filter(col("first_day") < holdout_from).drop("first_day")
    )
    saved = save_table(
        suggest_personalised(profiles, rankings), output_dir, "product_recommendations"
    )

    # Only returning customers can produce hits, so compute the baseline for them only.
    holdout = purchases.filter(col("first_day") >= holdout_from)
    baseline = suggest_popular(
        profiles.join(holdout.select("customer").distinct(), "customer", "semi"),
        rankings,
    )
    recommended = saved.withColumn("personal", lit(True)).unionByName(
        baseline.withColumn("personal", lit(False))
    )
    hits = recommended.join(holdout, ["customer", "sku"], "semi")
    metrics = hits.agg(
        count_distinct(when(col("personal"), col("customer"))).alias("hits"),
        count_distinct(when(~col("personal"), col("customer"))).alias("baseline_hits"),
    )
    report_metrics(metrics, output_dir, "product_recommendations_quality")
    return saved
