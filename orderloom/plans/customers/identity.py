"""Customer identity resolution: derive customer keys and cluster customers by company."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from orderloom.functions.text import (
    empty_to_null,
    trim_and_lower,
    is_not_blank,
    trimmed,
)
from orderloom.operators.components import connected_components
from orderloom.operators.joins import with_group_aggregates
from orderloom.sources.tables import read_table
from orderloom.workspace import materialise


def customer_key() -> Column:
    """Return the cross-shop customer key: the trimmed, lowercase email address, or null if blank."""
    return empty_to_null(trim_and_lower("email"))


def with_customer(lines: DataFrame) -> DataFrame:
    """Drop lines with a blank email and add the `customer` key."""
    return lines.filter(is_not_blank("email")).withColumn(
        "customer", trim_and_lower("email")
    )


def cluster_by_tax_number(lines: DataFrame) -> DataFrame:
    """Cluster customers transitively by shared tax number, using the smallest customer key as the cluster ID.

    Customers with the same tax number are linked to the one with the smallest key rather than pairwise, so a
    tax number shared by a million customers produces only a million edges.
    """
    tax_no = empty_to_null(trimmed("tax_no")).alias("tax_no")
    customer_tax_pairs = materialise(
        with_customer(lines).select("customer", tax_no).distinct()
    )
    min_customer_agg = {"first_user": (F.min, "customer")}
    edges = materialise(
        with_group_aggregates(
            customer_tax_pairs.dropna(),
            ["tax_no"],
            min_customer_agg,
            spread_by="customer",
        )
    )
    components = connected_components(edges.select("customer", "first_user")).toDF(
        "customer", "cluster_id"
    )

    # Count each tax number once, on its `first_user`; all customers that share it are in the same cluster.
    tax_no_owners = edges.filter("customer = first_user").select(
        "customer", lit(1).alias("own_numbers")
    )
    members = materialise(
        customer_tax_pairs.select("customer")
        .unionByName(tax_no_owners, allowMissingColumns=True)
        .groupBy("customer")
        .agg(count("own_numbers").alias("own_numbers"))
        .join(components, "customer", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "customer"))
    )
    cluster_aggs = {
        "cluster_size": (F.sum, lit(1)),
        "tax_numbers": (F.sum, "own_numbers"),
    }
    clusters = with_group_aggregates(
        members, ["cluster_id"], cluster_aggs, spread_by="customer"
    )
    return clusters.select("customer", "cluster_id", *cluster_aggs)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers that belong to the same company."""
    return cluster_by_tax_number(read_table(spark, data_dir, "order_lines"))
