"""Segment customers by recency, frequency and monetary value (RFM) using k-means."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_distinct,
    datediff,
    greatest,
    isnotnull,
    lit,
    log1p,
    struct,
)

from orderloom.business import DEFAULT_RUN_DATE
from orderloom.functions.dates import parse_day
from orderloom.functions.numbers import sum_or_zero
from orderloom.functions.text import is_not_blank
from orderloom.plans.customers.identity import with_customer
from orderloom.plans.models.training import repartition_deterministically
from orderloom.sinks.tables import save_table
from orderloom.sources.tables import read_table
from orderloom.workspace import materialise, resolve_output_dir

NUM_SEGMENTS = 5
RFM_COLUMNS = ("recency_days", "orders", "spend")

# K-means only finds a local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def compute_rfm(lines: DataFrame, as_of_date: date) -> DataFrame:
    """Return each customer's days since last order, order count and total spend."""
    dated_lines = with_customer(lines.filter(is_not_blank("order_no"))).withColumn(
        "day", parse_day("order_date")
    )
    return (
        dated_lines.filter(isnotnull("day"))
        .groupBy("customer")
        .agg(
            datediff(lit(as_of_date), F.max("day")).alias("recency_days"),
            count_distinct("shop", "order_no").alias("orders"),
            sum_or_zero("net_total").cast("decimal(38,6)").alias("spend"),
        )
    )


def _standardise_features(customers: DataFrame) -> Column:
    """Scale the log RFM features to zero mean and unit variance. Decimal sums keep the scaling deterministic."""
    log_cols = [
        log1p(greatest(col(name).cast("double"), lit(0.0))).cast("decimal(8,6)")
        for name in RFM_COLUMNS
    ]
    count, *sums = customers.agg(
        F.count("*"), *[struct(F.sum(x), F.sum(x * x)) for x in log_cols]
    ).first()
    scaled_cols = []
    for log_col, (total, sum_squares) in zip(log_cols, sums, strict=True):
        scale = float(count * sum_squares - total * total) ** 0.5 if count else 0.0
        scaled_cols.append(
            (log_col.cast("double") * count - float(total)) / scale
            if scale
            else lit(0.0)
        )
    return array(scaled_cols)


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    """Fit on fine grid cells weighted by customer count, so iteration cost does not grow with the customer base."""
    grid_cell = array(
        [F.round(col("point")[axis], 2) for axis in range(len(RFM_COLUMNS))]
    ).alias("point")
    weighted = repartition_deterministically(
        points.groupBy(grid_cell).count()
    ).withColumn("features", array_to_vector("point"))
    if weighted.count() <= k:
        return sorted(row.point for row in weighted.take(k))
    models = [
        KMeans(k=k, seed=seed, weightCol="count", maxIter=30, tol=0.01).fit(weighted)
        for seed in SEEDS
    ]
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 3))
    return [centroid.round(6).tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = array(
        [
            sum((col("point")[i] - x) ** 2 for i, x in enumerate(centroid))
            for centroid in centroids
        ]
    )
    return array_position(distances, array_min(distances))


def assign_segments(
    customers: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add each customer's `segment`, numbered from 0 in ascending order of mean spend."""
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    points = customers.withColumn("point", _standardise_features(customers))
    clustered = points.withColumn(
        "cluster", _nearest_centroid(_fit_centroids(points, num_segments))
    )
    clusters_by_spend = sorted(
        clustered.groupBy("cluster").agg(avg("spend")).collect(),
        key=lambda row: row[::-1],
    )
    segment = (
        array_position(lit([row.cluster for row in clusters_by_spend]), col("cluster"))
        - 1
    )
    return clustered.select(*customers.columns, segment.cast("int").alias("segment"))


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Cluster customers into five segments and write each segment's size and mean RFM values."""
    output_dir = resolve_output_dir(spark, out_dir)
    customers = materialise(
        compute_rfm(read_table(spark, data_dir, "order_lines"), run_date)
    )
    segmented = save_table(assign_segments(customers), output_dir, "customer_segments")
    means = [avg(name).cast("double").alias(f"mean_{name}") for name in RFM_COLUMNS]
    save_table(
        segmented.groupBy("segment").agg(F.count("*").alias("customers"), *means),
        output_dir,
        "segment_profiles",
    )
    return segmented
