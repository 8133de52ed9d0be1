"""Helpers for writing to the landing tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderloom.operators.columns import conform_to_schema
from orderloom.operators.joins import apply_bloom_filter
from orderloom.operators.sequences import with_row_numbers
from orderloom.sources.tables import SCHEMAS, read_table, table_path
from orderloom.workspace import path_exists


def with_new_ids(
    df: DataFrame, data_dir: str, table_name: str, order_by: Sequence[str]
) -> DataFrame:
    """Add sequential IDs that continue from the table's maximum ID. `order_by` must uniquely identify each row."""
    spark = df.sparkSession
    id_column = StructType.fromDDL(SCHEMAS[table_name]).names[0]
    max_id = 0
    if path_exists(spark, table_path(data_dir, table_name)):
        max_id = (
            read_table(spark, data_dir, table_name).agg(F.max(id_column)).first()[0]
            or 0
        )
    # Sort only the ordering columns to avoid writing the document payloads a second time.
    ids = with_row_numbers(df.select(*order_by), [], order_by).select(
        *order_by, (col("position") + max_id).alias(id_column)
    )
    return df.join(ids, list(order_by), "left")


def filter_not_landed(
    df: DataFrame, data_dir: str, table_name: str, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose `keys` are not already in the landing table."""
    if not path_exists(df.sparkSession, table_path(data_dir, table_name)):
        return df
    return df.join(
        apply_bloom_filter(
            read_table(df.sparkSession, data_dir, table_name), df.select(*keys)
        ),
        list(keys),
        "anti",
    )


def write_landing_table(
    df: DataFrame, data_dir: str, table_name: str, mode: str = "append"
) -> None:
    """Write `df` to a landing table, conforming it to the table's declared schema."""
    conform_to_schema(df, StructType.fromDDL(SCHEMAS[table_name])).write.mode(
        mode
    ).parquet(table_path(data_dir, table_name))
