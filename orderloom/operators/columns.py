"""Operators for reshaping DataFrame columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    grouping_id,
    lit,
    map_keys,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from orderloom.functions.names import ascii_name, deduplicate_names
from orderloom.functions.text import null_to_empty

ALL = "ALL"

# Approximate limit on the number of columns Spark can plan and write.
MAX_COLUMNS = 30_000


class TooManyColumnsError(ValueError):
    """Raised when a table would have more columns than Spark can handle."""


def conform_to_schema(
    df: DataFrame, schema: StructType, missing_text: str | None = None
) -> DataFrame:
    """Conform `df` to `schema` by column name, dropping extra columns and filling missing ones with null.

    Missing string columns are filled with `missing_text`, for tables that use empty strings instead of nulls.
    """

    def column_or_default(field: StructField):
        if field.name in df.columns:
            return col(field.name)
        return lit(missing_text if field.dataType == StringType() else None)

    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(
        [
            column_or_default(field).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def cast_columns_to_string(df: DataFrame) -> DataFrame:
    """Cast every column to string, replacing nulls with empty strings. Decimals keep their scale."""
    return df.select(
        [null_to_empty(col(name).cast("string")).alias(name) for name in df.columns]
    )


def map_to_columns(
    df: DataFrame, column: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Expand a string map into one column per key, with a sanitised name and the key as the column comment.

    `keys_df` is a single column of keys and may contain duplicates; it defaults to the keys found in the map.
    Raises `TooManyColumnsError` rather than dropping keys.
    """
    keys_df = df.select(explode(map_keys(column))) if keys_df is None else keys_df
    distinct_keys = sorted(row[0] for row in keys_df.distinct().take(MAX_COLUMNS + 1))
    if len(distinct_keys) > MAX_COLUMNS:
        raise TooManyColumnsError(
            f"There are over {MAX_COLUMNS:,} keys. Use a job that gives them as rows: flatten_json or export_scan."
        )

    other_cols = df.drop(column).columns
    names = deduplicate_names(
        [*other_cols, *map(ascii_name, distinct_keys)], ignore_case=True
    )[len(other_cols) :]
    json_schema = StructType()
    output_schema = StructType()
    for key, name in zip(distinct_keys, names, strict=True):
        json_schema.add(key, StringType())
        output_schema.add(name, StringType(), metadata={"comment": key})

    # A JSON round trip populates all columns in one pass over a row's entries, whereas per-key lookups
    # would scan the map once per column.
    fields = from_json(to_json(column), json_schema).cast(output_schema)
    return df.withColumn("_fields", fields).select(*other_cols, "_fields.*")


def cube_by_shop_and_month(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Aggregate per `shop` and `order_month`, per shop, per month and overall.

    `grain` identifies the aggregation level, and rolled-up dimensions are set to `ALL`. The cube replicates every
    row to all four levels, so pre-aggregate the input by shop and month.
    """
    grains = lit(["shop_month", "shop", "month", "all"])
    totals = df.cube("shop", "order_month").agg(
        grains[grouping_id().cast("int")].alias("grain"), *aggregates
    )
    return totals.select(
        "grain",
        when(col("grain").isin("month", "all"), ALL)
        .otherwise(col("shop"))
        .alias("shop"),
        when(col("grain").isin("shop", "all"), ALL)
        .otherwise(col("order_month"))
        .alias("order_month"),
        *totals.columns[3:],
    )
