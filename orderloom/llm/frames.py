"""DataFrame helpers shared by the operators."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, xxhash64

from orderloom.session import unless_set
from orderloom.workspace import shared_root


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files after each write instead of at garbage collection."""
    return unless_set(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared checkpoint directory so that it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint()


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, preventing Catalyst from inlining it into the filters and lambdas that use it."""
    return df.withColumn(name, explode(array(expr)))


def get_passthrough_columns(
    extra_columns: Sequence[str], result_columns: Sequence[str]
) -> list[str]:
    """Return `doc_id` and `extra_columns`, excluding any that a result column replaces."""
    reserved_names = {name.lower() for name in result_columns}
    return [
        name
        for name in dict.fromkeys(["doc_id", *extra_columns])
        if name.lower() not in reserved_names
    ]


def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic uniform sample of at most `limit` rows, selected by the hash of `doc_id`.

    A pre-filter passes only about twice that many to the sort, which would otherwise collect `limit` rows from
    every partition.
    """
    id_hash = xxhash64("doc_id")
    fraction = 2 * (limit + 100) / max(df.count(), 1)
    return (
        df.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, *df.columns)
        .limit(limit)
    )
