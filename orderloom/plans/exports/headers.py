"""Export header handling: column name sanitisation, type inference, schema merging and alignment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    col,
    concat_ws,
    count,
    count_distinct,
    every,
    explode,
    get,
    isnotnull,
    map_from_arrays,
    map_keys,
    posexplode_outer,
    size,
    transform,
    transform_values,
    when,
)

from orderloom.functions.dates import parse_day
from orderloom.functions.names import normalise_array, safe_columns
from orderloom.functions.numbers import is_integer, is_number, null_to_zero
from orderloom.functions.text import empty_to_null, is_not_blank, null_to_empty
from orderloom.operators.columns import map_to_columns
from orderloom.operators.joins import salted_join
from orderloom.operators.parsing import explode_parsed
from orderloom.operators.versions import earliest_per_key
from orderloom.plans.exports.routing import find_three_month_exports, with_content
from orderloom.sinks.tables import save_table
from orderloom.sources.csv_exports import explode_records, index_of, split_files
from orderloom.sources.tables import read_table
from orderloom.workspace import materialise


def build_column_names(files: DataFrame) -> DataFrame:
    """Generate a readable name and an ASCII name for each column, both unique within its file."""
    headers = split_files(files).select("file_id", col("header").alias("cells"))
    schema = "column_no int, header string, readable_name string, safe_name string"
    return explode_parsed(headers, "cells", safe_columns, schema)


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-blank values in each column of each file."""
    records = explode_records(split_files(files), keep_empty_files=True)
    cells = records.select(
        "file_id", "cells", posexplode_outer("header").alias("index", "header")
    )
    cell = get("cells", col("index"))
    cell_type = (
        when(~is_not_blank(cell), None)
        .when(is_number(cell), when(is_integer(cell), "integer").otherwise("decimal"))
        .when(parse_day(cell).isNotNull(), "timestamp")
        .otherwise("string")
    )
    column_type = (
        when(count("kind") == 0, "empty")
        .when(every(col("kind") == "integer"), "integer")
        .when(every(col("kind").isin("integer", "decimal")), "decimal")
        .when(every(col("kind") == "timestamp"), "timestamp")
        .otherwise("string")
    )
    return (
        cells.filter(isnotnull("index"))
        .withColumn("kind", cell_type)
        .groupBy("file_id", (col("index") + 1).alias("column_no"), "header")
        .agg(count("kind").alias("filled_cells"), column_type.alias("inferred_type"))
    )


def with_column_indexes(files: DataFrame) -> DataFrame:
    """Parse files and add `columns`, a map from each normalised header to its first zero-based index."""
    parsed_files = split_files(files).withColumn("keys", normalise_array("header"))
    distinct_keys = array_distinct(array_remove("keys", ""))
    indexes = transform(distinct_keys, lambda key: index_of("keys", key))
    return parsed_files.select(
        "file_id", "records", map_from_arrays(distinct_keys, indexes).alias("columns")
    )


def union_records(indexed_files: DataFrame) -> DataFrame:
    """Return every record with a map from normalised header to cell value. Empty cells become null."""
    cells = transform_values(
        "columns", lambda _, index: empty_to_null(get("cells", index))
    )
    return explode_records(indexed_files).select(
        "file_id", "record_no", cells.alias("cells")
    )


def _header_keys(indexed_files: DataFrame) -> DataFrame:
    return indexed_files.select(explode(map_keys("columns")).alias("header_key"))


def profile_columns(indexed_files: DataFrame) -> DataFrame:
    """Count the source files and the non-null, null and distinct values for each column of the unioned table."""
    file_counts = (
        _header_keys(indexed_files)
        .groupBy("header_key")
        .agg(count("*").alias("file_count"))
    )
    cell_counts = (
        explode_records(indexed_files)
        .select("cells", explode("columns").alias("header_key", "index"))
        .withColumn("cell", empty_to_null(get("cells", col("index"))))
        .groupBy("header_key")
        .agg(count("cell").alias("filled"), count_distinct("cell").alias("distinct"))
    )
    record_count = indexed_files.agg(F.sum(size("records"))).scalar()
    return file_counts.join(cell_counts, "header_key", "left").select(
        "header_key",
        "file_count",
        null_to_zero("filled").alias("filled_cells"),
        (record_count - null_to_zero("filled")).alias("null_cells"),
        null_to_zero("distinct").alias("distinct_values"),
    )


def _number_occurrences(header_col: str) -> Column:
    """Prefix each header name with its zero-based occurrence number to disambiguate duplicates."""

    def prefix_occurrence(name: Column, index: Column) -> Column:
        prior_count = index - size(array_remove(F.slice(header_col, 1, index), name))
        return concat_ws(
            ":",
            when(index_of(header_col, name) == index, 0).otherwise(prior_count),
            name,
        )

    return transform(header_col, prefix_occurrence)


def align_records(routes: DataFrame, files: DataFrame) -> DataFrame:
    """Align the records of the routed files to the column order of each shop's earliest routed file."""
    first_files = with_content(earliest_per_key(routes, ["shop"], ["run_at"]), files)
    target_headers = split_files(first_files).select(
        "shop",
        col("file_id").alias("header_file_id"),
        _number_occurrences("header").alias("stored"),
    )
    joined_files = with_content(
        salted_join(routes, target_headers, ["shop"], spread_by="file_id"), files
    )
    indexes = transform("stored", lambda name: index_of("own", name))
    indexed_files = (
        split_files(joined_files)
        .withColumn("own", _number_occurrences("header"))
        .withColumns(
            {
                "indexes": indexes,
                "missing_columns": size(array_except("stored", "own")),
                "dropped_columns": size(array_except("own", "stored")),
            }
        )
    )
    cells = transform(
        "indexes", lambda index: null_to_empty(get("cells", index))
    ).alias("cells")
    return explode_records(indexed_files).select(
        "file_id",
        "record_no",
        "shop",
        "header_file_id",
        cells,
        "missing_columns",
        "dropped_columns",
    )


def safe_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate warehouse-safe column names for every export, excluding auto-named columns."""
    return build_column_names(read_table(spark, data_dir, "export_files"))


def export_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export from all its values, for loads without a declared schema."""
    return infer_types(read_table(spark, data_dir, "export_files"))


def union_ragged(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the union of all exports as one table with a merged schema, and profile its columns."""
    indexed_files = materialise(
        with_column_indexes(read_table(spark, data_dir, "export_files"))
    )
    unioned = map_to_columns(
        union_records(indexed_files), "cells", _header_keys(indexed_files)
    )
    save_table(unioned, out_dir, "stacked_exports")
    return profile_columns(indexed_files)


def align_to_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each shop's three-month exports to the table header defined by the earliest one."""
    files = read_table(spark, data_dir, "export_files")
    return align_records(find_three_month_exports(files), files)
