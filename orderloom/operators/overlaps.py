"""Exact overlap join: find the item pairs that share at least a given number of groups.

A self-join within each group would blow up on a single huge group. This uses the prefix filter of
Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning" (2006): two items that share
n groups still co-occur in the smallest of them after each item's n - 1 largest groups are pruned. The largest
groups therefore generate no candidate pairs; they are only probed for candidates from smaller groups.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from orderloom.operators.joins import with_group_aggregates
from orderloom.workspace import materialise

TILE_SIZE = 64

_PAIR_COLUMNS = ["first", "second"]


def _count_cooccurrences(members: DataFrame, tile_size: int) -> DataFrame:
    """Count co-occurrences per item pair. Large groups are split into blocks, with at most two blocks per tile."""
    num_blocks = ceil(col("size") / tile_size)
    block_pairs = members.withColumn(
        "piece", pmod(xxhash64("item"), num_blocks)
    ).withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
    low_block = least("piece", "partner")
    high_block = greatest("piece", "partner")
    tiles = block_pairs.groupBy(
        "group", low_block.alias("low"), high_block.alias("high")
    ).agg(
        collect_list(when(col("piece") == low_block, col("item"))).alias("rows"),
        collect_list(when(col("piece") == high_block, col("item"))).alias("columns"),
    )
    return (
        tiles.withColumn("a", explode("rows"))
        .withColumn("b", explode("columns"))
        .filter("a < b OR low < high")
        .groupBy(least("a", "b").alias("first"), greatest("a", "b").alias("second"))
        .agg(count("*").alias("groups"))
    )


def _find_missed_cooccurrences(
    candidates: DataFrame, pruned: DataFrame, large_groups: DataFrame
) -> DataFrame:
    """Return a row for each group that contains both items of a candidate pair but was pruned for at least one."""
    pruned_groups = pruned.groupBy("item").agg(collect_list("group"))
    groups_to_probe = array_union(
        coalesce("left_by_first", array()), coalesce("left_by_second", array())
    )
    return (
        candidates.join(pruned_groups.toDF("first", "left_by_first"), "first", "left")
        .join(pruned_groups.toDF("second", "left_by_second"), "second", "left")
        .select(*_PAIR_COLUMNS, explode(groups_to_probe).alias("group"))
        .join(
            large_groups.withColumnRenamed("item", "first"), ["group", "first"], "semi"
        )
        .join(
            large_groups.withColumnRenamed("item", "second"),
            ["group", "second"],
            "semi",
        )
        .select(*_PAIR_COLUMNS, lit(1).alias("groups"))
    )


def find_frequent_pairs(
    members: DataFrame, min_groups: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Given distinct (group, item) rows, return item pairs (`first` < `second`) sharing at least `min_groups`."""
    size_agg = {"size": (F.sum, lit(1))}
    with_sizes = with_group_aggregates(
        members.toDF("group", "item"), ["group"], size_agg, spread_by="item"
    )
    with_sizes = materialise(with_sizes.filter(col("size") > 1))

    large_groups = with_sizes.filter(col("size") > tile_size)
    rank = row_number().over(Window.partitionBy("item").orderBy(desc("size"), "group"))
    pruned = materialise(
        large_groups.withColumn("rank", rank)
        .filter(col("rank") < min_groups)
        .select("group", "item")
    )
    prefixes = with_sizes.filter(col("size") <= tile_size).unionByName(
        large_groups.join(pruned, ["group", "item"], "anti")
    )

    candidates = materialise(_count_cooccurrences(prefixes, tile_size))
    pair_counts = candidates.unionByName(
        _find_missed_cooccurrences(candidates, pruned, large_groups)
    )
    return (
        pair_counts.groupBy(_PAIR_COLUMNS)
        .agg(F.sum("groups").alias("groups"))
        .filter(col("groups") >= min_groups)
    )
