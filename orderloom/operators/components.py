"""Connected components by alternating star contraction.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the length of the longest path, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    inline,
    least,
    posexplode,
    struct,
)

from orderloom.operators.joins import with_group_aggregates
from orderloom.workspace import materialise


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    aggregates = {"lowest": (F.min, least("node", "neighbour"))}
    return with_group_aggregates(edges, ["node"], aggregates, spread_by="neighbour")


def _emit_edges(edges: DataFrame, *endpoint_cols: tuple[str, str]) -> DataFrame:
    pairs = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in endpoint_cols
    ]
    return edges.select(inline(array(*pairs)))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run large-star then small-star: link each node's larger, then smaller, neighbours to its minimum neighbour."""
    bidirectional = _emit_edges(edges, ("node", "neighbour"), ("neighbour", "node"))
    larger_neighbours = _with_min_neighbour(bidirectional).filter(
        col("neighbour") > col("node")
    )
    large_star = _with_min_neighbour(
        _emit_edges(larger_neighbours, ("neighbour", "lowest")).distinct()
    )
    small_star = _emit_edges(large_star, ("node", "lowest"), ("neighbour", "lowest"))
    return small_star.filter(col("node") != col("neighbour")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.select(
        posexplode(array("node", "neighbour")).alias("side", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), bool_or(col("side") == 0).alias("hangs")
    )
    return degrees.filter("hangs AND edges > 1").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its minimum reachable node as `component`.

    The minimum node of each component has no row in the result.
    """
    oriented = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("neighbour"),
    )
    edges = materialise(oriented.filter("node != neighbour").distinct())
    while not _is_star_forest(edges):
        edges = materialise(_contract_edges(edges))
    return edges.withColumnRenamed("neighbour", "component")
