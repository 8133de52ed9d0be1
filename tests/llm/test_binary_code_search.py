"""Test the binary-quantised vector search against exact nearest-neighbour search."""

import numpy as np
import pytest

from orderloom.llm.binary_code_search import BinaryCodeIndex, Shard
from orderloom.llm.queries import nearest_embeddings
from tests.llm.brute_force import find_nearest_neighbours
from tests.support.tables import read_rows

SCHEMA = "vec_id long, embedding array<float>"


def recall(hits: list, expected: dict[int, list[tuple[int, float]]]) -> float:
    true_scores = {
        (query_id, vec_id): score
        for query_id, top_k in expected.items()
        for vec_id, score in top_k
    }
    true_positives = [hit for hit in hits if (hit.query_id, hit.vec_id) in true_scores]
    assert len(hits) == len(true_scores)
    assert all(
        hit.score == pytest.approx(true_scores[hit.query_id, hit.vec_id], rel=1e-12)
        for hit in true_positives
    )
    return len(true_positives) / len(true_scores)


def test_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((2_000, 64)) + 3
    queries = rng.standard_normal((20, 64))
    rotation = np.linalg.qr(rng.standard_normal((64, 64)))[0]
    shard = Shard.encode(np.arange(2_000), vectors, rotation)
    errors = shard.estimate(queries, rotation) - queries @ vectors.T
    deviations = errors / np.outer(np.linalg.norm(queries, axis=1), shard.errors)
    assert shard.codes.shape == (2_000, 8)
    assert abs(deviations.mean()) < 0.05 and np.mean(deviations < -2.5) < 0.01


def test_recall_on_sample_data(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(data_dir, "embeddings")
    ]
    expected = find_nearest_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    assert recall(nearest_embeddings(spark, data_dir).collect(), expected) >= 0.98


def test_recall_across_shards_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3_000, 20)) * rng.lognormal(0, 0.5, (3_000, 1))
    vectors[::3] = 4 * vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = spark.createDataFrame(rows, SCHEMA)
    hits = (
        BinaryCodeIndex.build(df, shard_values=12_000)
        .search(df.filter("vec_id % 100 = 0"), k=5)
        .collect()
    )
    assert (
        recall(hits, find_nearest_neighbours(rows, list(range(0, 3_000, 100)), 5))
        >= 0.98
    )
    assert [hit.vec_id for hit in sorted(hits) if hit.query_id == 300] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_ignores_invalid_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (2, [3.0, 0.0]),
        (2, [3.0, 0.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid, 3),
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'surplus' AS shard", "1 AS score"
    )
    index = BinaryCodeIndex.build(df)
    assert sorted(index.search(df.filter("vec_id NOT IN (1, 2)")).collect()) == [
        (0, 1, 2, 3.0),
        (0, 2, 1, -2.0),
    ]
    assert BinaryCodeIndex.build(df.limit(0)).search(df).collect() == []
