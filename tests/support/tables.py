"""Helpers for reading and writing test tables without using the library's readers and writers."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderloom.sinks.partitioned import PARTITION_COLUMN
from orderloom.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,6)": pa.decimal128(18, 6),
    "decimal(9,4)": pa.decimal128(9, 4),
}


def _arrow_schema(table_name: str) -> pa.Schema:
    ddl_tokens = [token.rstrip(",") for token in SCHEMAS[table_name].split()]
    return pa.schema(
        zip(ddl_tokens[::2], map(_ARROW_TYPES.get, ddl_tokens[1::2]), strict=True)
    )


class Landing:
    """A landing directory where every table starts empty and each batch is appended as a new Parquet file."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)
        self._deliveries = 0
        self.add(**{table_name: [] for table_name in SCHEMAS})

    def add(self, **tables: list[dict]) -> "Landing":
        """Append rows to the named tables. Missing columns are filled with nulls."""
        self._deliveries += 1
        for table_name, rows in tables.items():
            table_dir = Path(table_path(self.path, table_name))
            table_dir.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(rows, _arrow_schema(table_name))
            pq.write_table(table, table_dir / f"delivery-{self._deliveries}.parquet")
        return self


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def read_output_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's output table with the standard Spark Parquet reader and drop the partition column."""
    return spark.read.parquet(path).drop(PARTITION_COLUMN)


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(table_path(data_dir, table_name))
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def read_visible_files(directory: str | Path, pattern: str = "*") -> dict[Path, bytes]:
    """Return the contents of matching files under `directory` by path, skipping names that start with `.` or `_`."""
    paths = sorted(Path(directory).rglob(pattern))
    return {
        path: path.read_bytes()
        for path in paths
        if path.is_file() and path.name[0] not in "._"
    }
