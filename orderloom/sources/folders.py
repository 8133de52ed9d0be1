"""Read each file in a directory as one row.

Spark's built-in scan skips empty and hidden files, holds the whole listing in driver memory, and launches a task for
every few files however small they are. Here the listing is a DataFrame, repartitioned based on actual file sizes.
"""

from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pandas_udf, timestamp_millis
from pyspark.sql.types import BinaryType

from orderloom.functions.numbers import sum_or_zero
from orderloom.operators.parsing import explode_parsed
from orderloom.workspace import arrow_uri, materialise

_BYTES_PER_TASK = 32 * 1024 * 1024
_OPEN_COST_BYTES = 4 * 1024


def _list_files(spark: SparkSession, uri: str, pattern: str) -> DataFrame:
    def list_directory(_: int) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(uri)
        for file in fs.get_file_info(FileSelector(root)):
            if file.is_file:
                yield file.base_name, file.mtime_ns // 1_000_000, file.size

    glob_regex = spark._jvm.org.apache.hadoop.fs.GlobPattern.compile(pattern).pattern()
    name_filter = col("name").rlike(rf"(?s)\A(?:{glob_regex})\z") & ~col("name").like(
        ".%.crc"
    )
    files_df = explode_parsed(
        spark.range(0, 1, 1, 1),
        "id",
        list_directory,
        "name string, millis long, size_bytes long",
    )
    return materialise(files_df.where(name_filter))


def read_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Read the `name`, `modified_at`, `size_bytes` and binary `content` of all files matching the glob `pattern`.

    Empty and hidden files are included; only Hadoop checksum files are skipped.
    """
    uri = arrow_uri(spark, directory)

    @pandas_udf(BinaryType())
    def read_contents(names: pd.Series) -> pd.Series:
        fs, root = FileSystem.from_uri(uri)

        def read_file(name: str) -> bytes:
            with fs.open_input_file(f"{root}/{name}") as file:
                return file.read()

        return names.map(read_file)

    files_df = _list_files(spark, uri, pattern)
    total_cost_bytes = files_df.agg(
        sum_or_zero(col("size_bytes") + _OPEN_COST_BYTES)
    ).first()[0]
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_cost_bytes // _BYTES_PER_TASK + 1
    )
    return files_df.repartition(num_partitions, "name").select(
        "name",
        timestamp_millis("millis").cast("timestamp_ntz").alias("modified_at"),
        "size_bytes",
        read_contents("name").alias("content"),
    )
