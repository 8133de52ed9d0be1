"""Nearest-neighbour search by inner product, using randomly rotated one-bit codes (Gao and Long, "RaBitQ", 2024).

Each vector is quantised to the signs of its randomly rotated residual from a centroid, plus two correction scalars.
These give an unbiased estimate of any inner product and a bound on its error. Exact products are computed only for
vectors whose upper bound reaches the query's current top-k scores.

The index is partitioned into shards and the queries into blocks, both of bounded size, and each task searches one
shard for one block. No broadcast or training sample is required.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

# Target number of vector components per index shard, and the limit per query block.
VALUES_PER_SHARD = 1 << 20

_INDEX_SCHEMA = """dimensions int, shard long, centre binary, ids binary, codes binary, scales binary, errors binary,
    vectors binary"""
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 32

# Lookup table from a code byte to the eight signs it encodes.
_BYTE_TO_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
)


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id`, `embedding` and `dimensions` for rows with an id and a finite, non-zero vector."""
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    valid_df = df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_df.select(
        col("vec_id").cast("long"), "embedding", size("embedding").alias("dimensions")
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    """Return the embeddings as a matrix, preserving float32 and casting other types to float64."""
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return (
        values if values.dtype == np.float32 else values.astype(np.float64)
    ).reshape(len(table), -1)


def _random_rotation_matrix(dimensions: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    )
    return q * np.sign(np.diag(r))


@dataclass(frozen=True)
class Shard:
    """An index shard holding one-bit `codes` and the original vectors for reranking.

    `scales` convert the product of a rotated query and a code's signs into an inner product estimate. `errors` are
    the standard deviations of these estimates for a unit-norm query.
    """

    centre: np.ndarray
    ids: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    vectors: np.ndarray

    @classmethod
    def encode(
        cls, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray
    ) -> "Shard":
        dimensions = vectors.shape[1]
        centre = vectors.mean(axis=0, dtype=np.float64)
        residuals = (vectors - centre) @ rotation
        squared_norms = np.square(residuals).sum(axis=1)
        l1_norms = np.abs(residuals).sum(axis=1)
        scales = squared_norms / np.where(l1_norms > 0, l1_norms, 1)
        errors = np.sqrt(
            np.maximum(dimensions * scales**2 - squared_norms, 0)
            / max(dimensions - 1, 1)
        )
        return cls(
            centre, ids, np.packbits(residuals > 0, axis=1), scales, errors, vectors
        )

    @classmethod
    def from_row(cls, row: pa.Table) -> "Shard":
        def read_array(name: str, dtype: type = np.float64) -> np.ndarray:
            return np.frombuffer(row[name][0].as_buffer(), dtype)

        centre = read_array("centre")
        ids = read_array("ids", np.int64)
        is_float32 = len(read_array("vectors", np.float32)) == len(ids) * len(centre)
        vectors = read_array(
            "vectors", np.float32 if is_float32 else np.float64
        ).reshape(len(ids), -1)
        codes = read_array("codes", np.uint8).reshape(len(ids), -1)
        return cls(
            centre, ids, codes, read_array("scales"), read_array("errors"), vectors
        )

    def estimate(self, queries: np.ndarray, rotation: np.ndarray) -> np.ndarray:
        """Estimate the inner product of each query with each vector, using one table lookup per code byte."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        n_bytes = self.codes.shape[1]
        rotated = np.pad(
            queries / norms @ rotation, ((0, 0), (0, 8 * n_bytes - len(self.centre)))
        )
        lookup_tables = (_BYTE_TO_SIGNS @ rotated.T.reshape(n_bytes, 8, -1)).astype(
            np.float32
        )
        sign_products = np.zeros((len(self.ids), len(queries)), np.float32)
        for table, code_bytes in zip(lookup_tables, self.codes.T, strict=True):
            sign_products += table.take(code_bytes, axis=0)
        return (
            np.ascontiguousarray(sign_products.T) * self.scales * norms
            + (queries @ self.centre)[:, None]
        )

    def rerank(
        self, query: np.ndarray, upper_bounds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top `k` vectors, excluding those with an upper bound of -inf."""

        def compute_exact_scores(indices: np.ndarray) -> np.ndarray:
            # Unlike a matrix product, this sums every row in the same order, so equal vectors tie exactly.
            return (self.vectors[indices] * query).sum(axis=1)

        candidates = np.flatnonzero(upper_bounds > -np.inf)
        if len(candidates) > 8 * k:
            top_candidates = np.argpartition(upper_bounds, -8 * k)[-8 * k :]
            is_candidate = (
                upper_bounds
                >= np.partition(compute_exact_scores(top_candidates), -k)[-k]
            )
            is_candidate[top_candidates] = True
            candidates = np.flatnonzero(is_candidate)
        scores = compute_exact_scores(candidates)
        top_k = np.lexsort((self.ids[candidates], -scores))[:k]
        return self.ids[candidates[top_k]], scores[top_k]


def _compute_num_partitions(vectors: DataFrame, values_per_partition: int) -> int:
    return max(
        ceil((vectors.agg(F.sum("dimensions")).first()[0] or 0) / values_per_partition),
        1,
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_partitions - 1)))


@dataclass(frozen=True)
class BinaryCodeIndex:
    """A sharded vector index and its rotation seed. `shards` has one row per shard and saves like any DataFrame."""

    shards: DataFrame
    n_shards: int
    seed: int

    @classmethod
    def build(
        cls, df: DataFrame, *, seed: int = 0, shard_values: int = VALUES_PER_SHARD
    ) -> "BinaryCodeIndex":
        """Index every valid `embedding` in `df` by its `vec_id`."""

        def encode_shard(key: tuple, table: pa.Table) -> pa.Table:
            table = table.sort_by("vec_id")
            shard = Shard.encode(
                table["vec_id"].to_numpy(),
                _to_embedding_matrix(table),
                _random_rotation_matrix(key[0].as_py(), seed),
            )
            arrays = {name: [values.tobytes()] for name, values in vars(shard).items()}
            return pa.table({"dimensions": [key[0]], "shard": [key[1]], **arrays})

        vectors = filter_valid_vectors(df)
        n_shards = _compute_num_partitions(vectors, shard_values)
        sharded_df = vectors.distinct().withColumn(
            "shard", _hash_partition_id(n_shards)
        )
        return cls(
            sharded_df.groupBy("dimensions", "shard").applyInArrow(
                encode_shard, _INDEX_SCHEMA
            ),
            n_shards,
            seed,
        )

    def search(
        self, queries: DataFrame, k: int = 20, *, confidence: float = 2.5
    ) -> DataFrame:
        """Find the `k` approximate nearest neighbours of each query (`vec_id`, `embedding`).

        Returns `query_id`, `rank`, `vec_id` and the exact `score`. A vector is reranked if its estimate is within
        `confidence` standard deviations of the k-th best score. At 2.5, even a borderline neighbour is missed less
        than 1% of the time.

        Ties are broken by the smaller id, and a query never matches its own id. Vectors that are null or zero,
        contain a null or non-finite value, or lack an id are excluded. Only vectors of equal dimension are compared,
        and duplicate rows count once. Other columns are ignored. An empty index or query set returns no rows.
        """
        seed = self.seed

        def search_shard(shard_row: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard_row) or not len(block):
                return _HITS_SCHEMA.empty_table()
            shard = Shard.from_row(shard_row)
            query_ids = block["vec_id"].to_numpy()
            vectors = _to_embedding_matrix(block).astype(np.float64)
            rotation = _random_rotation_matrix(len(shard.centre), seed)
            rounding_tolerance = 1e-6 * len(
                shard.centre
            ) * shard.scales + 1e-12 * np.linalg.norm(shard.centre)
            margins = confidence * shard.errors + rounding_tolerance
            hits = []
            for batch_indices in np.array_split(
                np.arange(len(block)), ceil(len(block) / _QUERY_BATCH_SIZE)
            ):
                for row, estimates in zip(
                    batch_indices,
                    shard.estimate(vectors[batch_indices], rotation),
                    strict=True,
                ):
                    upper_bounds = estimates + np.linalg.norm(vectors[row]) * margins
                    upper_bounds[shard.ids == query_ids[row]] = -np.inf
                    ids, scores = shard.rerank(vectors[row], upper_bounds, k)
                    hits.append((np.full(len(ids), query_ids[row]), ids, scores))
            return pa.table(
                [np.concatenate(column) for column in zip(*hits, strict=True)],
                schema=_HITS_SCHEMA,
            )

        valid_queries = filter_valid_vectors(queries)
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(
            _compute_num_partitions(valid_queries, VALUES_PER_SHARD),
            ceil(2 * parallelism / self.n_shards),
        )
        group_keys = ["dimensions", "shard", "block"]
        shards = self.shards.withColumn(
            "block", _explode_partition_ids(n_blocks)
        ).groupBy(group_keys)
        blocks = (
            valid_queries.distinct()
            .withColumn("block", _hash_partition_id(n_blocks))
            .withColumn("shard", _explode_partition_ids(self.n_shards))
        )
        hits = shards.cogroup(blocks.groupBy(group_keys)).applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )
