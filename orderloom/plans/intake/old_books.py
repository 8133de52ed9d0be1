"""Import the shops' legacy workbooks into the `sheet_rows` table for downstream block parsing."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, substring_index

from orderloom.operators.parsing import explode_parsed
from orderloom.operators.sequences import with_row_numbers
from orderloom.plans.intake.landing import write_landing_table
from orderloom.sources.folders import read_files
from orderloom.sources.tables import read_table
from orderloom.sources.workbooks import (
    WORKBOOK_PATTERN,
    CorruptWorkbookError,
    read_sheets,
)
from orderloom.workspace import materialise, resolve_output_dir


def _read_first_columns(content: bytes | None) -> Iterator[tuple]:
    """Yield column A of each sheet up to the sheet's last non-empty row, or one error row for a corrupt workbook."""
    try:
        sheets = read_sheets(content or b"")
    except CorruptWorkbookError as error:
        yield None, None, None, str(error)
        return
    for sheet_name, cells in sheets.items():
        col_a = {row: text for row, column, text in cells if column == 1}
        last_row = max((row for row, _, _ in cells), default=1)
        yield from (
            (sheet_name, row_no, col_a.get(row_no), None)
            for row_no in range(1, last_row + 1)
        )


def import_workbooks(workbooks: DataFrame, landing_dir: str) -> DataFrame:
    """Rebuild `sheet_rows` from complete workbooks and return a summary of each.

    Corrupt workbooks produce no rows and report their error in `problem`.
    """
    row_schema = "sheet_name string, row_no bigint, col_a string, problem string"
    rows = materialise(
        explode_parsed(workbooks, "content", _read_first_columns, row_schema)
    )
    write_landing_table(
        rows.filter(isnull("problem")), landing_dir, "sheet_rows", "overwrite"
    )
    return rows.groupBy("book_id", "shop", "file_name").agg(
        count_distinct("sheet_name").alias("sheets"),
        count("row_no").alias("sheet_rows"),
        F.max("problem").alias("problem"),
    )


def import_old_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild `sheet_rows` in `out_dir` from every sheet in `old_workbooks` and return a summary per workbook."""
    return import_workbooks(
        read_table(spark, data_dir, "old_workbooks"), resolve_output_dir(spark, out_dir)
    )


def import_workbook_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild `sheet_rows` in `out_dir` from the workbook files in `data_dir` and return a summary of each.

    File names follow the pattern `<shop>_orders.xlsx`. Workbook IDs are assigned in file name order.
    """
    files = read_files(spark, data_dir, WORKBOOK_PATTERN).select(
        col("name").alias("file_name"), "content"
    )
    workbook_ids = with_row_numbers(
        files.select("file_name"), [], ["file_name"]
    ).withColumnRenamed("position", "book_id")
    shop = substring_index("file_name", "_", 1).alias("shop")
    workbooks = files.join(workbook_ids.hint("shuffle_hash"), "file_name").select(
        "book_id", shop, "file_name", "content"
    )
    return import_workbooks(workbooks, resolve_output_dir(spark, out_dir))
