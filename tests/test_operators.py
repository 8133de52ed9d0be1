"""Test the generic operators against window functions and brute-force references on skewed data."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    floor,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from orderloom.operators import columns, joins
from orderloom.operators.columns import conform_to_schema, map_to_columns
from orderloom.operators.components import connected_components
from orderloom.operators.overlaps import find_frequent_pairs
from orderloom.operators.parsing import ROWS_PER_BATCH, explode_parsed
from orderloom.operators.sequences import with_row_numbers, with_running_aggregates
from orderloom.operators.versions import earliest_per_key, latest_per_key
from tests.support.compare import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, half of which have the hot key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 500).alias("key")
    return spark.range(6_000).select(
        "id", key, nullif(col("id") * 7 % 11, lit(0)).alias("value")
    )


def largest_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_latest_and_earliest_rank_nulls_lowest_and_return_whole_rows(spark):
    rows = [
        ("a", None, 9, "undated"),
        ("a", 1, 1, "first"),
        ("a", 1, 2, None),
        (None, 0, 0, "no key"),
    ]
    versions_df = spark.createDataFrame(
        rows, "key string, time int, id int, text string"
    )
    assert set(latest_per_key(versions_df, ["key"], ["time", "id"]).collect()) == {
        rows[2],
        rows[3],
    }
    assert set(earliest_per_key(versions_df, ["key"], ["time", "id"]).collect()) == {
        rows[0],
        rows[3],
    }


def test_group_aggregates_match_window_without_partition_skew(skewed, uncoalesced):
    aggregates = {"total": (F.sum, "value"), "lowest": (F.min, "id")}
    actual_df = joins.with_group_aggregates(skewed, ["key"], aggregates, spread_by="id")
    expected = {
        name: agg(column).over(Window.partitionBy("key"))
        for name, (agg, column) in aggregates.items()
    }
    assert_same_rows(actual_df, skewed.withColumns(expected))
    assert largest_partition_fraction(actual_df) < 0.3


@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_predicate_matches_hot_key_with_few_false_positives(skewed, hot_key):
    df = skewed.replace(0, hot_key, "key")
    match_counts = Counter(
        row.key
        for row in df.filter(joins.build_hot_key_predicate(df, ["key"])).collect()
    )
    assert match_counts.pop(hot_key) == 3_000 and match_counts.total() < 300
    assert df.filter(joins.build_hot_key_predicate(df, ["id"])).isEmpty()


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_lookup_over_broadcast_limit_uses_salted_join(
    spark, skewed, uncoalesced, monkeypatch, how
):
    lookup_df = spark.range(0, 300).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    assert joins.fits_broadcast(lookup_df)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    assert not joins.fits_broadcast(lookup_df)
    actual_df = joins.join_lookup(skewed, lookup_df, ["key"], how, spread_by="id")
    assert_same_rows(actual_df, skewed.join(lookup_df, "key", how))
    assert largest_partition_fraction(actual_df) < 0.3


def test_lookup_is_evaluated_only_when_size_bound_exceeds_broadcast_limit(
    spark, skewed, monkeypatch
):
    lookup_df = spark.range(3).select(
        col("id").alias("key"), assert_true(col("id") < 0, "computed").cast("int")
    )
    bound_df = spark.range(100)
    assert (
        joins.join_lookup(
            skewed, lookup_df, ["key"], spread_by="id", no_larger_than=bound_df
        ).columns[0]
        == "key"
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    with pytest.raises(SparkRuntimeException, match="computed"):
        joins.join_lookup(
            skewed, lookup_df, ["key"], spread_by="id", no_larger_than=bound_df
        )


@pytest.mark.parametrize("length", [0, 3, joins.MAX_IN_LIST_SIZE + 1])
def test_filter_by_allowlist_handles_any_list_size(spark, skewed, length):
    filtered_df = joins.filter_by_allowlist(
        skewed, spark.range(length).toDF("key"), spread_by="id"
    )
    assert_same_rows(filtered_df, skewed.filter(col("key") < length))


@pytest.mark.parametrize("include_row", [True, False])
def test_running_aggregates_match_window_across_slices(skewed, include_row):
    aggregates = {
        "seen": (F.sum, lit(1)),
        "highest": (F.max, "value"),
        "lowest": (F.min, "value"),
    }
    slice_id = floor(col("id") / 700)
    actual_df = with_running_aggregates(
        skewed, ["key"], ["id"], aggregates, slice_by=slice_id, include_row=include_row
    )
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, include_row - 1)
    )
    expected_df = skewed.withColumns(
        {name: agg(column).over(window) for name, (agg, column) in aggregates.items()}
    )
    assert_same_rows(actual_df, expected_df.fillna({"seen": 0}))


def test_row_numbers_are_consecutive_across_partitions(skewed, uncoalesced):
    window = Window.partitionBy("key")
    expected = {
        "position": row_number().over(window.orderBy("value", "id")),
        "group_rows": F.count("*").over(window),
    }
    assert_same_rows(
        with_row_numbers(skewed, ["key"], ["value", "id"]), skewed.withColumns(expected)
    )


def test_connected_components_handles_path_star_and_cycle_graphs(spark):
    path_nodes = Random(0).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(leaf, 1500) for leaf in range(1000, 2000)],
        (3000, 3000),
    ]
    edges += [(4000, 4001), (4001, 4002), (4002, 4000), (4001, 4000)]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    )
    components = {0: range(1, 200), 1000: range(1001, 2000), 4000: [4001, 4002]}
    assert actual == {
        node: min_node for min_node, nodes in components.items() for node in nodes
    }


@pytest.mark.parametrize("min_groups", [1, 3])
def test_frequent_pairs_are_exact_for_groups_larger_than_tile_size(spark, min_groups):
    rng = Random(min_groups)
    groups = [
        sorted(rng.sample(range(60), size))
        for size in [60, 40, 40, 25, 9, 5] + [1, 2, 3, 4] * 20
    ]
    members_df = spark.createDataFrame(
        [(i, item) for i, items in enumerate(groups) for item in items], "g int, i int"
    )
    pair_counts = Counter(pair for items in groups for pair in combinations(items, 2))
    expected = [
        (*pair, count)
        for pair, count in sorted(pair_counts.items())
        if count >= min_groups
    ]
    assert (
        sorted(find_frequent_pairs(members_df, min_groups, tile_size=4).collect())
        == expected
    )


def test_frequent_pairs_avoids_pair_explosion_for_two_large_groups(spark):
    large_df = spark.range(200_000).select(
        (col("id") % 2).alias("group"), floor(col("id") / 2).alias("item")
    )
    small_df = spark.createDataFrame([(2, 5), (2, 77_777)], large_df.schema)
    assert find_frequent_pairs(large_df.union(small_df), 3).collect() == [
        (5, 77_777, 3)
    ]


def test_explode_parsed_preserves_parent_columns_across_batches(spark):
    sizes = {"none": 0, "exact": ROWS_PER_BATCH, "more": ROWS_PER_BATCH + 3}
    parents_df = spark.createDataFrame(
        list(sizes.items()), "name string, size int"
    ).coalesce(1)
    exploded_df = explode_parsed(
        parents_df, "size", lambda size: [(i,) for i in range(size)], "no int"
    )
    assert sorted(exploded_df.collect()) == sorted(
        (name, i) for name, size in sizes.items() for i in range(size)
    )


def test_conform_to_schema_drops_extra_and_fills_missing_columns(spark):
    df = spark.createDataFrame([("x", 1)], "surplus string, kept int")
    schema = StructType.fromDDL("text string, kept bigint, amount double")
    assert conform_to_schema(df, schema).collect() == [(None, 1, None)]
    assert conform_to_schema(df, schema, missing_text="").collect() == [("", 1, None)]


def test_map_to_columns_produces_unique_sanitised_names(spark):
    entries = {"a.b": '{"x"\n', "A.B": "", "id": None, "`": "tick"}
    wide_df = map_to_columns(
        spark.createDataFrame([(1, entries)], "id int, cells map<string,string>"),
        "cells",
    )
    assert wide_df.columns == ["id", "A_B", "_", "a_b_2", "id_2"]
    assert {
        field.metadata["comment"]: wide_df.first()[field.name]
        for field in wide_df.schema[1:]
    } == entries


def test_map_to_columns_handles_thousands_of_keys(spark):
    entries = {f"key{i}": str(i) for i in range(5_001)}
    assert (
        map_to_columns(spark.createDataFrame([(entries,)], ["cells"]), "cells")
        .first()
        .asDict()
        == entries
    )


def test_undersized_bloom_filter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    df = spark.range(5_000)
    keys_df = spark.range(0, 5_000, 25)
    assert joins.apply_bloom_filter(df, keys_df).count() == 200
    monkeypatch.setattr(joins, "_FILTER_ROW_BITS", 3)
    assert 200 < joins.apply_bloom_filter(df, keys_df).count() < 5_000
    assert_same_rows(joins.bloom_semi_join(df, keys_df), keys_df)
