"""Plain Parquet tables that a job rebuilds in full or per shop partition."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col

from orderloom.functions.text import safe_folder_name
from orderloom.session import unless_set
from orderloom.workspace import resolve_output_dir

SHOP_FOLDER = "shop_folder"


def save_table(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Overwrite the table at `<out_dir>/<name>` with `df`, and read it back."""
    spark = df.sparkSession
    path = f"{resolve_output_dir(spark, out_dir)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def save_partitioned(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Overwrite `path` with `df` partitioned by `partition_column`, splitting it into tables in a single pass."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        partition_column
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rebalance_by_shop(df: DataFrame, shop_column: str = "shop") -> DataFrame:
    """Prepare `df` for a write partitioned by `shop_folder`.

    Rebalancing keeps a small shop in one file and splits a large one across as many tasks as needed.
    """
    return df.withColumn(SHOP_FOLDER, safe_folder_name(col(shop_column))).hint(
        "rebalance", SHOP_FOLDER
    )


def _folder_parallelism(spark: SparkSession) -> int:
    return 4 * spark.sparkContext.defaultParallelism


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing within this context to a few tasks per core, instead of one task per directory."""
    return unless_set(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                _folder_parallelism(spark)
            )
        },
    )


def load_shop_folders(
    spark: SparkSession, reader: DataFrameReader, path: str
) -> DataFrame:
    """Load `path` recursively with `reader`. The task count scales with the number of cores, not shops."""
    with limit_listing_parallelism(spark):
        return reader.load(path, recursiveFileLookup=True).coalesce(
            _folder_parallelism(spark)
        )


def save_per_shop(df: DataFrame, path: str, shop_column: str = "shop") -> DataFrame:
    """Overwrite only the partitions of the shops in `df`, and read the whole table back."""
    writer = rebalance_by_shop(df, shop_column).write.partitionBy(SHOP_FOLDER)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )
