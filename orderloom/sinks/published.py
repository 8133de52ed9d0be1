"""Tables published as text files, partitioned by shop, for spreadsheets and warehouses to read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_csv
from pyspark.sql.types import StringType, StructField, StructType

from orderloom.functions.text import safe_folder_name
from orderloom.operators.columns import cast_columns_to_string
from orderloom.sinks.shop_files import replace_text_files
from orderloom.sinks.tables import (
    SHOP_FOLDER,
    rebalance_by_shop,
    limit_listing_parallelism,
    load_shop_folders,
)

# RFC 4180, preserving whitespace and line breaks inside cells.
CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    **CSV_OPTIONS,
    "header": "true",
    "multiLine": "true",
    "recursiveFileLookup": "true",
    # Published data has no nulls; this sentinel stops the reader from parsing empty cells as null.
    "nullValue": "no-cell-is-null-5f0c2a9e",
    # Skip blank placeholder rows. Empty cells are written as "", so no other row starts with a comma.
    "comment": ",",
}


def publish(df: DataFrame, path: str) -> None:
    """Overwrite `path` with `df` as CSV with a header row."""
    cast_columns_to_string(df).write.mode("overwrite").options(
        **CSV_OPTIONS, header="true"
    ).csv(path)


def _write_single_files(
    string_df: DataFrame, columns: Sequence[str], path: str
) -> DataFrame:
    """Serialise `columns` as Spark's CSV writer would, and pass the lines to `replace_text_files`."""
    header_df = string_df.sparkSession.range(0, 1, 1, 1).select(
        to_csv(struct(*map(lit, columns)), CSV_OPTIONS)
    )
    lines_df = string_df.withColumns(
        {
            SHOP_FOLDER: safe_folder_name(col("_shop")),
            "_line": to_csv(struct(*columns), CSV_OPTIONS),
        }
    )
    return replace_text_files(
        lines_df, path, "rows.csv", "_line", f"{header_df.first()[0]}\n"
    ).drop("_line")


def publish_per_shop(
    df: DataFrame,
    path: str,
    shop_column: str = "shop",
    shops_df: DataFrame | None = None,
    *,
    one_file: bool = False,
) -> None:
    """Overwrite each shop's partition under `path` with its rows in `df`, as CSV with a header row.

    A shop with no rows keeps its existing data unless it is listed in the single-column `shops_df`. Spark only
    overwrites partitions it writes to, so such a shop gets a file with a header and one blank placeholder row.

    `one_file` never splits a shop and is far cheaper for many shops. Use it when each shop's rows come from one export.
    """
    string_df = cast_columns_to_string(df).withColumn("_shop", col(shop_column))
    if shops_df is not None:
        empty_shops_df = shops_df.toDF("_shop").join(
            string_df.select("_shop").distinct(), "_shop", "anti"
        )
        string_df = string_df.unionByName(empty_shops_df, allowMissingColumns=True)
    pending_df = (
        _write_single_files(string_df, df.columns, path)
        if one_file
        else rebalance_by_shop(string_df, "_shop")
    )
    (
        pending_df.drop("_shop")
        .write.mode("overwrite")
        .options(**CSV_OPTIONS, header="true", partitionOverwriteMode="dynamic")
        .partitionBy(SHOP_FOLDER)
        .csv(path)
    )


def _build_string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def read_published(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the leading `columns` of the CSV files published under `path`."""
    return load_shop_folders(
        spark,
        spark.read.format("csv")
        .schema(_build_string_schema(columns))
        .options(**_READ_OPTIONS),
        path,
    )


def recreate_external_table(
    spark: SparkSession,
    table: str,
    path: str,
    source: str,
    schema: StructType | None,
    **options: str,
) -> DataFrame:
    """Create or replace the external `table` at `path`. Dropping the old catalog entry does not delete its files."""
    with limit_listing_parallelism(spark):
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} exists and is not an external table; dropping it would lose its data."
                )
            spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table})
        return spark.catalog.createTable(table, path, source, schema, **options)


def register_text_table(
    spark: SparkSession, table: str, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Register published CSV as an external table, with `columns` as strings or, if omitted, an inferred schema."""
    if columns is None:
        return recreate_external_table(
            spark,
            table,
            path,
            "csv",
            None,
            **{**_READ_OPTIONS, "nullValue": "", "inferSchema": "true"},
        )
    return recreate_external_table(
        spark, table, path, "csv", _build_string_schema(columns), **_READ_OPTIONS
    )


def register_json_table(
    spark: SparkSession, table: str, path: str, columns: Sequence[str]
) -> DataFrame:
    """Register JSON Lines as an all-string external table. Columns resolve by name, so file schemas may differ."""
    return recreate_external_table(
        spark,
        table,
        path,
        "json",
        _build_string_schema(columns),
        recursiveFileLookup="true",
    )
