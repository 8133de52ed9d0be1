"""Tables that persist between job runs, stored as plain Parquet partitioned by `part`.

Every change is a Spark dynamic partition overwrite, which writes to a staging directory and then moves each finished
partition into place. Any reader can therefore get the current rows with `spark.read.parquet(path)`. A job that updates
several tables makes each step idempotent and records its progress last, so it can simply be rerun after a failure.
"""

import time
from collections.abc import Collection, Iterator, Sequence
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, to_date, trunc
from pyspark.sql.types import StructType

from orderloom.operators.columns import conform_to_schema
from orderloom.operators.joins import apply_bloom_filter
from orderloom.workspace import hadoop_path, path_exists

PARTITION_COLUMN = "part"

_WHOLE, _UNDATED = "all", "undated"


def month_partition(timestamp_column: str) -> Column:
    return coalesce(trunc(timestamp_column, "month").cast("string"), lit(_UNDATED))


def day_partition(timestamp_column: str) -> Column:
    return coalesce(to_date(timestamp_column).cast("string"), lit(_UNDATED))


class Table:
    """A partitioned Parquet table at `path`. Concurrent writers are not supported.

    If given, `partition_expr` must produce path-safe, low-cardinality strings, such as a month. Without it,
    the table either gains a partition with each `append` or is overwritten in full.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_expr: Column | None = None
    ):
        self.spark = spark
        self.path = path
        self.part = partition_expr
        self._schema: StructType | None = None
        self._finish_interrupted_move()

    def exists(self) -> bool:
        return any(self._children(self.path))

    @property
    def schema(self) -> StructType:
        self._schema = (
            self._schema
            or self.spark.read.parquet(self.path).drop(PARTITION_COLUMN).schema
        )
        return self._schema

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given `partitions` without listing the others."""
        paths = [self.path] if partitions is None else map(self._folder, partitions)
        existing_paths = [path for path in paths if path_exists(self.spark, path)]
        return self.spark.read.schema(self.schema).parquet(
            *existing_paths, recursiveFileLookup=True
        )

    def append(
        self, df: DataFrame, load_id: int | None = None, missing_text: str | None = None
    ) -> DataFrame:
        """Conform `df` to the table schema, append it as one partition and return the written rows.

        Appending again with the same `load_id` overwrites the earlier attempt.
        """
        partition = str(time.time_ns() if load_id is None else load_id)
        conformed_df = (
            conform_to_schema(df, self.schema, missing_text) if self.exists() else df
        )
        self._write(conformed_df.withColumn(PARTITION_COLUMN, lit(partition)))
        return self.read([partition])

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append and return the rows whose `keys` are not yet in the table."""
        return self.append(self.lacking(df, keys))

    def lacking(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose `keys` are not in the table. `df` is evaluated twice."""
        if not self.exists():
            return df
        existing_keys_df = apply_bloom_filter(
            self.read().select(*keys), df.select(*keys)
        ).distinct()
        return df.join(existing_keys_df, list(keys), "anti").select(df.columns)

    def overwrite(self, df: DataFrame, partitions: Collection[str] = (_WHOLE,)) -> None:
        """Overwrite the partitions present in `df`, and truncate any of `partitions` that receive no rows."""
        old_files = {
            partition_dir: next(self._children(partition_dir), None)
            for partition_dir in map(self._folder, partitions)
        }
        if self.part is None:
            self._write(df.withColumn(PARTITION_COLUMN, lit(_WHOLE)))
        else:
            self._write(
                df.withColumn(PARTITION_COLUMN, self.part).hint(
                    "rebalance", PARTITION_COLUMN
                )
            )
        for partition_dir, old_file in old_files.items():
            if old_file and path_exists(self.spark, old_file):
                self._write_empty(partition_dir)

    def clear(self) -> None:
        """Remove all rows and the stored schema."""
        empty_df = self.spark.range(0).withColumn(PARTITION_COLUMN, lit(_WHOLE))
        empty_df.write.option("partitionOverwriteMode", "static").parquet(
            self.path, "overwrite", PARTITION_COLUMN
        )
        self._schema = None

    def _finish_interrupted_move(self) -> None:
        """Complete a commit that was interrupted between deleting a partition and moving in its staged replacement."""
        fs, marker_glob = hadoop_path(
            self.spark, f"{self.path}/.spark-staging-*/_SUCCESS"
        )
        for marker in fs.globStatus(marker_glob) or ():
            for staged_dir in self._children(marker.getPath().getParent().toString()):
                source, target = (
                    hadoop_path(self.spark, path)[1]
                    for path in (staged_dir, f"{self.path}/{basename(staged_dir)}")
                )
                if not fs.exists(target):
                    fs.rename(source, target)

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{PARTITION_COLUMN}={partition}"

    def _write(self, df: DataFrame) -> None:
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", PARTITION_COLUMN
        )
        self._schema = df.drop(PARTITION_COLUMN).schema
        if not self.exists():
            self._write_empty(self._folder(_WHOLE))

    def _write_empty(self, partition_dir: str) -> None:
        """Write an empty Parquet file so that readers can still infer the schema."""
        conform_to_schema(self.spark.range(0).drop("id"), self.schema).write.parquet(
            partition_dir, "overwrite"
        )

    def _children(self, directory: str) -> Iterator[str]:
        fs, location = hadoop_path(self.spark, directory)
        if fs.exists(location):
            listing = fs.listStatusIterator(location)
            while listing.hasNext():
                child = listing.next().getPath()
                if child.getName()[0] not in "._":
                    yield child.toString()


def swap_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at `path` once `df` is fully written, and read it back."""
    table = Table(df.sparkSession, path)
    table.overwrite(df)
    return table.read()
