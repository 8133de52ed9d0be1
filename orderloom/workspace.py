"""Manage directories for job outputs and intermediate tables on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_scratch_scope: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert `path` to a fully qualified URI that pyarrow can open inside a task."""
    file_system, jvm_path = hadoop_path(spark, path)
    return (
        file_system.makeQualified(jvm_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="orderloom-")


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_root()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir`, or a unique path under the shared root for callers that only need the job's result."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{shared_root(spark)}/output-{uuid.uuid4().hex}"
    )


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table under the shared root and read it back.

    Use this before reusing an expensive result, or to truncate lineage in a loop. Unlike a cache, the table
    survives executor loss, and later scans get column pruning and accurate size statistics. The directory is
    created here and deleted when the application or the enclosing `scratch_scope` exits.
    """
    spark = df.sparkSession
    folder = f"{shared_root(spark)}/scratch-{uuid.uuid4().hex}"
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(folder)
    if (scratch_folders := _scratch_scope.get()) is not None:
        scratch_folders.append(folder)
    else:
        file_system, jvm_path = hadoop_path(spark, folder)
        file_system.deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialised in this block on exit, so long-running streams do not accumulate scratch data."""
    scratch_folders: list[str] = []
    token = _scratch_scope.set(scratch_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scratch_folders:
            file_system, jvm_path = hadoop_path(spark, folder)
            file_system.delete(jvm_path, True)
