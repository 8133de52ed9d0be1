"""Parse CSV exports in which each file has its own header.

Spark's CSV reader applies one schema to all files by position, but shop exports can reorder, duplicate and omit
columns. Each file is therefore loaded as one row and split with built-in expressions. Columns are resolved against
the file's own header once, before its records are exploded.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)

from orderloom.functions.text import empty_to_null
from orderloom.sources.folders import read_files

# RFC 4180. All quantifiers are possessive, which keeps matching linear and avoids stack overflows on long input.
_QUOTED = '(?:"[^"]*+")++(?!")'
_CELL = f"(?:{_QUOTED})?+[^,]*+"
# A row is matched in segments between quotes. Only a quote at the start of a cell opens a quoted section.
_CELLS = rf'(?:{_QUOTED}|(?!"))(?:[^"\r\n]++|(?<=,){_QUOTED}|(?<!,)"|\r(?!\n))*+'
_ROW = rf"(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({_CELLS})(?:(?:\r?\n)++|\z)"
# Malformed input, such as an unterminated quote, is consumed to the end and produces an empty last row.
_ROW_OR_REST = f"{_ROW}|(?s:.++)"


def read_export_folder(
    spark: SparkSession, directory: str, pattern: str = "*.csv"
) -> DataFrame:
    """Read the `name` and `csv_text` of each file in `directory` matching `pattern`. Invalid UTF-8 gives null text."""
    text = try_validate_utf8(col("content").cast("string"))
    return read_files(spark, directory, pattern).select("name", text.alias("csv_text"))


def _unquote(cell: Column) -> Column:
    quoted_pattern = r'\A"((?:[^"]++|"")*+)"'
    unescaped = replace(regexp_extract(cell, quoted_pattern, 1), lit('""'), lit('"'))
    return when(
        cell.startswith('"'),
        concat(unescaped, regexp_replace(cell, quoted_pattern, "")),
    ).otherwise(cell)


def split_cells(row: Column) -> Column:
    """Split a CSV row into cells, unquoted but otherwise unchanged."""
    raw_cells = regexp_extract_all(concat(row, lit(",")), lit(f"({_CELL}),"), 1)
    return when(row.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(row, ",")
    )


def split_files(files_df: DataFrame) -> DataFrame:
    """Replace `csv_text` with a parsed `header` array and an array of unparsed `records`.

    Both are empty if the text is null, has no rows or contains an unterminated quote.
    """
    rows = col("_rows")
    is_well_formed = try_element_at(rows, lit(-1)) != ""
    empty_array = array().cast("array<string>")
    return (
        files_df.withColumn(
            "_rows", regexp_extract_all("csv_text", lit(_ROW_OR_REST), 1)
        )
        .withColumn(
            "header",
            when(is_well_formed, split_cells(get(rows, 0))).otherwise(empty_array),
        )
        .withColumn(
            "records",
            when(is_well_formed, F.slice(rows, 2, size(rows))).otherwise(empty_array),
        )
        .drop("csv_text", "_rows")
    )


def explode_records(
    files_df: DataFrame, *, keep_empty_files: bool = False
) -> DataFrame:
    """Explode the output of `split_files` into one row per record, with a 1-based `record_no` and its `cells`.

    With `keep_empty_files`, a file with no records produces one row in which both are null.
    """
    explode = posexplode_outer if keep_empty_files else posexplode
    # Split inside the generator so Spark cannot inline the split into later lambdas and recompute it per cell.
    records_df = files_df.select(
        "*", explode(transform("records", split_cells)).alias("record_no", "cells")
    )
    return records_df.withColumn("record_no", col("record_no").cast("bigint") + 1).drop(
        "records"
    )


def index_of(header: Column | str, name: Column | str) -> Column:
    """Return the 0-based index of the first occurrence of `name` in `header`, or -1 if absent."""
    return array_position(header, name).cast("int") - 1


def index_of_any(header: Column | str, names: Sequence[str]) -> Column:
    """Return the index in `header` of the first of `names` that is present, or -1 if none is."""
    return index_of(
        header,
        coalesce(get(array_intersect(lit(list(names)), header), 0), lit(names[0])),
    )


def select_cells(
    files_df: DataFrame,
    indexes: Mapping[str, Column],
    passthrough_columns: Sequence[Column | str],
    *,
    keep_empty_files: bool = False,
) -> DataFrame:
    """Explode the output of `split_files` into records, with `passthrough_columns` and one column per index.

    Empty cells, indexes past the end of a record and the index -1 all produce null.
    """
    indexed_df = files_df.select(
        *passthrough_columns, "records", array(*indexes.values()).alias("_indexes")
    )
    selected_cells = transform(
        "_indexes", lambda index: empty_to_null(get("cells", index))
    )
    records_df = explode_records(
        indexed_df, keep_empty_files=keep_empty_files
    ).withColumn("_picked", selected_cells)
    columns = [
        get("_picked", position).alias(name) for position, name in enumerate(indexes)
    ]
    return records_df.select(*indexed_df.columns[:-2], "record_no", *columns)
