"""Ingest downloaded workbooks into the `export_files` table for the nightly job."""

import csv
import io
from datetime import date
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, length, lit, sha2, when

from orderloom.business import DEFAULT_RUN_DATE
from orderloom.operators.increments import find_new_documents
from orderloom.operators.joins import salted_join, bloom_semi_join, apply_bloom_filter
from orderloom.operators.parsing import explode_parsed
from orderloom.operators.versions import earliest_per_key
from orderloom.plans.intake.landing import (
    write_landing_table,
    filter_not_landed,
    with_new_ids,
)
from orderloom.sinks.partitioned import Table
from orderloom.sources.folders import read_files
from orderloom.sources.tables import read_table
from orderloom.sources.workbooks import CorruptWorkbookError, read_first_sheet
from orderloom.workspace import materialise, resolve_output_dir

# Files that match on all of these columns are duplicates.
_FILE_DEDUP_KEYS = ["file_name", "modified_at", "digest"]


def sheet_to_csv(content: bytes | None) -> str | None:
    """Convert the non-empty rows of a workbook's first sheet to CSV, or return None if it is unreadable."""
    try:
        cells = read_first_sheet(content or b"")
    except CorruptWorkbookError:
        return None
    columns = range(1, max(map(itemgetter(1), cells), default=0) + 1)
    rows = (
        {column: text for _, column, text in row}
        for _, row in groupby(cells, itemgetter(0))
    )
    buffer = io.StringIO()
    csv.DictWriter(buffer, list(columns)).writerows(rows)
    return buffer.getvalue()


def _convert_to_csv(files: DataFrame) -> DataFrame:
    return materialise(
        explode_parsed(
            files,
            "content",
            lambda content: [(sheet_to_csv(content),)],
            "csv_text string",
        )
    )


def _land_new_files(files: DataFrame, ledger: Table, landing_dir: str) -> None:
    content = coalesce("content", lit(b""))
    file_metadata = materialise(
        files.withColumn("digest", sha2(content, 256)).drop("content")
    )
    candidates = file_metadata.withColumn("is_new", lit(True))
    if ledger.exists():
        existing_files = apply_bloom_filter(
            ledger.read().filter("file_id = landed_as"),
            file_metadata.select(_FILE_DEDUP_KEYS),
        )
        candidates = candidates.unionByName(
            existing_files.select(*file_metadata.columns, lit(False).alias("is_new"))
        )
    canonical_files = earliest_per_key(
        candidates, _FILE_DEDUP_KEYS, ["is_new", "run_at", "file_id"]
    ).select(*_FILE_DEDUP_KEYS, "file_id")

    csv_files = _convert_to_csv(
        bloom_semi_join(files, canonical_files.select("file_id")).withColumn(
            "size_bytes", length(content)
        )
    )
    write_landing_table(
        filter_not_landed(csv_files, landing_dir, "export_files", ["file_id"]),
        landing_dir,
        "export_files",
    )

    outcome = (
        when(col("file_id") != col("landed_as"), "found_again")
        .when(col("readable"), "landed")
        .otherwise("unreadable")
    )
    matched_files = salted_join(
        file_metadata,
        canonical_files.withColumnRenamed("file_id", "landed_as"),
        _FILE_DEDUP_KEYS,
        spread_by="file_id",
    )
    ledger_entries = matched_files.join(
        csv_files.select("file_id", isnotnull("csv_text").alias("readable")),
        "file_id",
        "left",
    )
    ledger.append(
        ledger_entries.select(
            *file_metadata.columns, "landed_as", outcome.alias("outcome")
        )
    )


def land_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new `download_files` rows into `export_files` in `out_dir` and return every file's outcome.

    Duplicates by name, modification time and content are only recorded as `found_again`, with `landed_as`
    referencing the original. Invalid workbooks are ingested with a null `csv_text` and marked `unreadable`.
    """
    landing_dir = resolve_output_dir(spark, out_dir)
    ledger = Table(spark, f"{landing_dir}/download_ledger")
    if (
        new_files := find_new_documents(
            ledger, read_table(spark, data_dir, "download_files"), "file_id"
        )
    ) is not None:
        _land_new_files(new_files, ledger, landing_dir)
    return ledger.read()


def land_download_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Ingest the download folder `data_dir` into `out_dir` as the run for `run_date` and list the new files.

    The source folder is not modified. Files already ingested (same name, modification time and size) are skipped.
    """
    landing_dir = resolve_output_dir(spark, out_dir)
    files = read_files(spark, data_dir, "*").withColumnRenamed("name", "file_name")
    csv_files = _convert_to_csv(
        filter_not_landed(
            files,
            landing_dir,
            "export_files",
            ["file_name", "modified_at", "size_bytes"],
        )
    )
    files_with_ids = with_new_ids(
        csv_files, landing_dir, "export_files", ["modified_at", "file_name"]
    )
    write_landing_table(
        files_with_ids.withColumn("run_at", lit(run_date)), landing_dir, "export_files"
    )
    return files_with_ids.select(
        "file_id", "file_name", "size_bytes", isnotnull("csv_text").alias("readable")
    )
