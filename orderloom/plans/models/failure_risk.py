"""Predict order cancellation or return risk using logistic regression on features known at purchase time."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    log1p,
    min_by,
    struct,
    substring_index,
)

from orderloom.business import FAILED_STATUSES
from orderloom.functions.dates import parse_day
from orderloom.functions.text import trim_and_lower, is_not_blank
from orderloom.plans.models.training import (
    HOLDOUT_FROM,
    repartition_deterministically,
    report_metrics,
)
from orderloom.sinks.tables import save_table
from orderloom.sources.tables import read_table
from orderloom.workspace import materialise, resolve_output_dir

FEATURES = ["payment", "shipping", "destination", "log_value"]

# L2 penalty per coefficient. Shrinks misspelt and rare categories towards the average.
PRIOR_STRENGTH = 3.0


def build_order_features(lines: DataFrame) -> DataFrame:
    """Return each dated order's day, `failed` label and features. All but the value come from its first line."""
    header = struct(
        "order_date", "order_status", "payment_mode", "shipping_mode", "country"
    )
    orders = (
        lines.filter(is_not_blank("order_no"))
        .groupBy("shop", "order_no")
        .agg(
            min_by(header, "line_id").alias("head"),
            F.sum("net_total").cast("double").alias("value"),
        )
    )
    return orders.select(
        "shop",
        "order_no",
        parse_day("head.order_date").alias("order_day"),
        coalesce(col("head.order_status").isin(*FAILED_STATUSES), lit(False)).alias(
            "failed"
        ),
        trim_and_lower("head.payment_mode").alias("payment"),
        # Strip the pickup point name, which follows the shipping mode in parentheses.
        trim_and_lower(substring_index("head.shipping_mode", "(", 1)).alias("shipping"),
        trim_and_lower("head.country").alias("destination"),
        F.round(log1p(greatest("value", lit(0.0))), 1).alias("log_value"),
    ).filter(isnotnull("order_day"))


def fit_risk_model(orders: DataFrame) -> PipelineModel:
    """Fit on distinct feature rows weighted by count, so iteration cost does not grow with order volume."""
    # A pseudocount of 0.5 per class lets the fit succeed when the training data lacks a class or is empty.
    prior = orders.sparkSession.range(2).select(
        (col("id") == 1).alias("failed"), lit(0.5).alias("count")
    )
    train_df = repartition_deterministically(
        orders.groupBy(*FEATURES, "failed").count().unionByName(prior, True)
    )
    total_weight = train_df.agg(F.sum("count")).first()[0]
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=2**14)
    regression = LogisticRegression(
        weightCol="count", regParam=PRIOR_STRENGTH / total_weight, standardization=False
    )
    return Pipeline(stages=[hasher, regression]).fit(
        train_df.withColumn("label", col("failed").cast("double"))
    )


def score_orders(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Return each order with its predicted failure probability as `risk`."""
    risk = F.round(vector_to_array(col("probability"))[1], 6)
    return model.transform(orders).select(
        "shop", "order_no", "failed", risk.alias("risk")
    )


def _evaluate_scores(scored: DataFrame) -> DataFrame:
    labelled = scored.withColumn("label", col("failed").cast("double"))
    auc = (
        None
        if scored.isEmpty()
        else BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
    )
    return labelled.agg(
        count("*").alias("orders"),
        avg("label").alias("failed_share"),
        avg("risk").alias("mean_risk"),
        lit(auc).cast("double").alias("area_under_roc"),
    )


def order_failure_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Train on orders before `holdout_from`, save the model, and score orders on or after that date."""
    output_dir = resolve_output_dir(spark, out_dir)
    orders = materialise(
        build_order_features(read_table(spark, data_dir, "order_lines"))
    )
    is_train = col("order_day") < holdout_from
    fit_risk_model(orders.filter(is_train)).write().overwrite().save(
        f"{output_dir}/failure_risk_model"
    )
    model = PipelineModel.load(f"{output_dir}/failure_risk_model")
    scored = save_table(
        score_orders(model, orders.filter(~is_train)), output_dir, "failure_risk"
    )
    report_metrics(_evaluate_scores(scored), output_dir, "failure_risk_quality")
    return scored
