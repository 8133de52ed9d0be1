"""Read CSV and workbook export files from a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    size,
)

from orderloom.sinks.tables import save_partitioned, save_table
from orderloom.sources.csv_exports import (
    explode_records,
    read_export_folder,
    split_files,
)
from orderloom.sources.workbooks import WORKBOOK_PATTERN, read_workbooks
from orderloom.workspace import resolve_output_dir


def normalise_record_widths(files: DataFrame) -> DataFrame:
    """Pad or truncate each record to its header's width, flagging adjusted records as `ragged`.

    A file without a header yields one placeholder row with `readable` set to false.
    """
    header_width = size("header")
    record_width = size("cells")
    columns = {
        "cells": concat(
            F.slice("cells", 1, header_width),
            array_repeat(lit(""), header_width - record_width),
        ),
        "ragged": record_width != header_width,
        "readable": header_width > 0,
    }
    records = explode_records(split_files(files), keep_empty_files=True)
    return (
        records.filter(isnotnull("record_no") | (header_width == 0))
        .withColumns(columns)
        .drop("header")
    )


def export_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pattern: str = "*.csv",
) -> DataFrame:
    """Read the CSV exports in `data_dir` into one row per record, using each file's own header.

    Files that have no rows, are not UTF-8 or have an unterminated quote are listed in `unreadable_files`.
    """
    folder = f"{resolve_output_dir(spark, out_dir)}/export_scan"
    records = normalise_record_widths(read_export_folder(spark, data_dir, pattern))
    saved_records = save_partitioned(records, f"{folder}/records", "readable")
    save_table(
        saved_records.filter(~col("readable")).select("name"),
        folder,
        "unreadable_files",
    )
    return saved_records.filter("readable").drop("readable")


def workbook_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pattern: str = WORKBOOK_PATTERN,
) -> DataFrame:
    """Read the non-empty cells of the workbooks in `data_dir`, each with its column header.

    A corrupt workbook does not fail the job; it is listed with its error in `unreadable_books`.
    """
    folder = f"{resolve_output_dir(spark, out_dir)}/workbook_scan"
    cells = read_workbooks(spark, data_dir, pattern).withColumn(
        "readable", isnull("problem")
    )
    saved_cells = save_partitioned(cells, f"{folder}/cells", "readable")
    save_table(
        saved_cells.filter(~col("readable")).select("name", "problem"),
        folder,
        "unreadable_books",
    )
    return saved_cells.filter("readable").drop("readable", "problem")
