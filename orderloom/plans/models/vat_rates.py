"""Predict a product's VAT rate from its name.

The model is a decision list: it uses the token in the name that predicts a rate with the highest confidence
across the other products. It consists only of counts, so a product's own contribution can be subtracted
exactly, making every prediction leave-one-out.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    col,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    min_by,
    split,
    struct,
    upper,
    when,
)

from orderloom.functions.text import is_not_blank, null_to_empty
from orderloom.operators.joins import join_lookup
from orderloom.operators.versions import earliest_per_key
from orderloom.plans.models.training import report_metrics
from orderloom.sinks.tables import save_table
from orderloom.sources.tables import read_table
from orderloom.workspace import materialise, resolve_output_dir

# Smoothing pseudocount added to each token's total product count, to down-weight rare tokens.
DOUBT = 8


def build_product_catalogue(vat_rates: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each SKU's name and `listed_pct` from the product sheet, or just its first sold name if unlisted."""
    listed = (
        earliest_per_key(vat_rates, ["sku"], ["row_no"])
        .drop("row_no")
        .withColumnRenamed("vat_pct", "listed_pct")
    )
    earliest_name = min_by(
        "product_name", when(isnotnull("product_name"), col("line_id"))
    )
    unlisted = (
        lines.groupBy("sku")
        .agg(earliest_name.alias("product_name"))
        .join(vat_rates, "sku", "anti")
    )
    return listed.unionByName(unlisted, allowMissingColumns=True).filter(
        is_not_blank("sku")
    )


def predict_rates(products: DataFrame) -> DataFrame:
    """Add `predicted_pct`, learned from the names and rates of all other products."""
    normalised_name = lower(upper(null_to_empty("product_name")))
    # Add an empty token to every name as a default rule that falls back to the most common rate.
    tokens = array_union(split(normalised_name, r"[^\p{L}\p{M}\p{N}]+"), lit([""]))
    product_tokens = products.withColumn("word", explode(tokens))
    token_stats = (
        product_tokens.filter(isnotnull("listed_pct"))
        .groupBy("word", col("listed_pct").alias("rate"))
        .agg(count("*").alias("votes"))
        .withColumn("voters", F.sum("votes").over(Window.partitionBy("word")))
    )
    rate_count = col("votes") - col("rate").eqNullSafe(col("listed_pct")).cast("int")
    total_count = col("voters") - isnotnull("listed_pct").cast("int")
    scored_rate = when(
        rate_count > 0,
        struct((rate_count / (total_count + DOUBT)).alias("reliability"), "rate"),
    )
    candidates = join_lookup(product_tokens, token_stats, ["word"], spread_by="sku")
    return candidates.groupBy(products.columns).agg(
        F.max(scored_rate)["rate"].alias("predicted_pct")
    )


def predict_missing_vat(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a VAT rate for every product, to fill missing rates in the product sheet and check existing ones."""
    output_dir = resolve_output_dir(spark, out_dir)
    products = build_product_catalogue(
        read_table(spark, data_dir, "vat_rates"),
        read_table(spark, data_dir, "order_lines"),
    )
    predictions = save_table(
        predict_rates(materialise(products)), output_dir, "predicted_vat"
    )
    is_correct = when(
        isnotnull("listed_pct"), col("predicted_pct").eqNullSafe(col("listed_pct"))
    )
    metrics = predictions.agg(
        count(is_correct).alias("held_out_skus"),
        avg(is_correct.cast("int")).alias("accuracy"),
    )
    report_metrics(metrics, output_dir, "predicted_vat_quality")
    return predictions
