"""Multi-run tests for the export pipeline: idempotency, recovery and overwriting published output."""

import logging
import re
from datetime import date, datetime
from decimal import Decimal
from operator import itemgetter

import pytest

from orderloom.jobs import JOBS
from orderloom.plain_sql import has_statement, render_statement
from orderloom.plans.exports import nightly
from orderloom.plans.exports.folders import export_scan, workbook_scan
from orderloom.plans.exports.headers import union_ragged
from orderloom.plans.exports.loading import append_load
from orderloom.plans.exports.publishing import publish_cleaned, publish_daily_summary
from orderloom.plans.exports.routing import export_file_routing, route_files
from orderloom.plans.exports.summary import summary_incremental
from orderloom.sinks.published import register_text_table
from orderloom.sinks.workbooks import build_workbook_bytes
from orderloom.sources.tables import read_table
from tests.brute_force import REFERENCE_IMPLEMENTATIONS, exports
from tests.support.compare import assert_same_rows
from tests.support.failures import stopped_after_writing
from tests.support.tables import (
    read_visible_files,
    read_rows,
    run_sql,
    read_output_table,
)

DAY_HEADER = "Nettó Összesen,Kedvezmény,Szállítási Díj,Kezelési Költség\n"


def make_export_files(
    first_id: int, shop: str, run_at: datetime, day_rows: str, year_rows: str = "R-1"
) -> list[dict]:
    """Build the two file records of a run: the daily export, then the larger three-month export."""
    csv_texts = [DAY_HEADER + day_rows, f"Rendelés szám\n{year_rows}"]
    metadata = {
        "run_at": run_at,
        "modified_at": run_at,
        "file_name": f"rendeles_{shop}-1.xlsx",
    }
    return [
        {**metadata, "file_id": first_id + i, "size_bytes": i, "csv_text": text}
        for i, text in enumerate(csv_texts)
    ]


def test_stored_daily_summary_is_immutable(spark, landing, out_dir):
    landing.add(
        export_files=make_export_files(
            1, "bolt", datetime(2025, 9, 2, 8), "300,-10,100,0\n50,0,0,20"
        )
    )
    summary_incremental(spark, landing.path, out_dir)
    landing.add(
        export_files=make_export_files(3, "bolt", datetime(2025, 9, 2, 20), "999")
    )
    landing.add(export_files=make_export_files(5, "bolt", datetime(2025, 9, 3), ""))
    summary = summary_incremental(spark, landing.path, out_dir).select(
        "summary_day", "orders", "revenue"
    )
    assert sorted(summary.collect()) == [
        (date(2025, 9, 2), 2, Decimal("427.60")),
        (date(2025, 9, 3), 0, 0),
    ]


def test_daily_export_date_offset_is_configurable(spark, landing):
    landing.add(export_files=make_export_files(1, "bolt", datetime(2025, 9, 2), ""))
    routes = route_files(
        read_table(spark, landing.path, "export_files"), newest_file_offset=0
    )
    assert routes.orderBy("file_id").first().file_day == date(2025, 9, 1)


@pytest.mark.parametrize(
    "name",
    [
        "export_file_routing",
        "append_load",
        "summary_incremental",
        "nightly_export_run",
        "monthly_report_book",
    ],
)
def test_incremental_loads_match_full_load(spark, odd_dir, landing, out_dir, name):
    landing.add(
        **{
            table: read_rows(odd_dir, table)
            for table in ("vat_rates", "shipping_rules", "club_categories")
        }
    )
    files_by_size = sorted(
        read_rows(odd_dir, "export_files"), key=itemgetter("size_bytes")
    )
    midpoint = len(files_by_size) // 2
    for files in (files_by_size[:midpoint], files_by_size[midpoint:]):
        result = JOBS[name](spark, landing.add(export_files=files).path, out_dir)
    assert_same_rows(
        result,
        (
            run_sql(odd_dir, render_statement(name))
            if has_statement(name)
            else REFERENCE_IMPLEMENTATIONS[name](odd_dir)
        ),
    )


def test_order_lines_come_from_latest_download_per_order(spark, data_dir):
    lines = JOBS["order_lines_from_exports"](spark, data_dir)
    assert_same_rows(lines.drop("line_id"), exports.merged_lines(data_dir))


def test_order_lines_support_costing_after_late_files_and_interruption(
    spark, odd_dir, landing, out_dir
):
    job = JOBS["order_lines_from_exports"]
    files = sorted(read_rows(odd_dir, "export_files"), key=itemgetter("size_bytes"))
    job(spark, landing.add(export_files=files[::2]).path, out_dir)
    with stopped_after_writing("exports"):
        job(spark, landing.add(export_files=files[1::2]).path, out_dir)
    lines = job(spark, landing.path, out_dir)
    assert_same_rows(lines.drop("line_id"), exports.merged_lines(odd_dir))
    assert (
        lines.select("line_id").distinct().count()
        == lines.count()
        >= JOBS["settled_orders"](spark, out_dir).count()
    )


def test_report_workbook_updates_only_on_new_first_of_month_export(
    spark, landing, out_dir
):
    def build_base_sheets() -> list[tuple]:
        sheets = JOBS["monthly_report_book"](spark, landing.path, out_dir).filter(
            "sheet_name = 'Sheet1'"
        )
        return sorted(sheets.select("shop", "file_id", "row_count").collect())

    landing.add(
        export_files=make_export_files(1, "a", datetime(2025, 9, 1), "")
        + make_export_files(3, "b", datetime(2025, 9, 1), "")
    )
    assert build_base_sheets() == [("a", 2, 1), ("b", 4, 1)]
    files_before = read_visible_files(f"{out_dir}/report_books/costing/shop_folder=b")
    landing.add(export_files=make_export_files(5, "a", datetime(2025, 10, 1), "", ""))
    landing.add(export_files=make_export_files(7, "b", datetime(2025, 10, 2), ""))
    assert build_base_sheets() == [("a", 6, 0), ("b", 4, 1)]
    assert (
        read_visible_files(f"{out_dir}/report_books/costing/shop_folder=b")
        == files_before
        != {}
    )


def test_routing_is_idempotent(spark, odd_dir, out_dir):
    initial_count = export_file_routing(spark, odd_dir, out_dir).count()
    files_before = read_visible_files(out_dir)
    assert export_file_routing(spark, odd_dir, out_dir).count() == initial_count
    assert read_visible_files(out_dir) == files_before


def test_load_logs_row_counts_in_append_and_overwrite_modes(
    spark, landing, out_dir, caplog
):
    def run_load(mode: str) -> tuple[int, int]:
        caplog.clear()
        with caplog.at_level(logging.INFO, "orderloom"):
            stored_count = append_load(spark, landing.path, out_dir, mode=mode).count()
        return (
            sum(
                int(re.search(r"wrote (\d+) rows", message)[1])
                for message in caplog.messages
            ),
            stored_count,
        )

    landing.add(export_files=make_export_files(1, "bolt", datetime(2025, 9, 2), "1\n2"))
    assert run_load("append") == (2, 2)
    landing.add(export_files=make_export_files(3, "bolt", datetime(2025, 9, 3), "3"))
    assert [run_load("append"), run_load("append"), run_load("overwrite")] == [
        (1, 3),
        (0, 3),
        (3, 3),
    ]


def test_empty_export_clears_published_rows_for_its_shop(spark, landing, out_dir):
    def publish() -> list[tuple]:
        publish_cleaned(spark, landing.path, out_dir, table="cleaned")
        return sorted(
            spark.sql("SELECT bolt_neve, rendeles_szam, datum FROM cleaned").collect()
        )

    landing.add(
        export_files=make_export_files(1, "a", datetime(2025, 9, 1), "")
        + make_export_files(3, "b", datetime(2025, 9, 1), "")
    )
    assert publish() == [("a", "R-1", ""), ("b", "R-1", "")]
    landing.add(
        export_files=make_export_files(5, "a", datetime(2025, 10, 1), "", year_rows="")
    )
    assert publish() == [("b", "R-1", "")]
    assert spark.catalog.getTable("cleaned").tableType == "EXTERNAL"


def test_published_summary_has_one_column_per_day(spark, landing, out_dir):
    landing.add(export_files=make_export_files(1, "a", datetime(2025, 9, 2), "10.5"))
    landing.add(export_files=make_export_files(3, "b", datetime(2025, 9, 3), "7"))
    publish_daily_summary(spark, landing.path, out_dir, table="napi")
    revenue = spark.sql(
        "SELECT shop, col_2025_09_02, col_2025_09_03 FROM napi WHERE metric = 'Revenue' ORDER BY shop"
    )
    assert revenue.collect() == [("a", "10.50", None), ("b", None, "7.00")]


def test_managed_table_is_never_dropped(spark, out_dir):
    spark.range(1).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        register_text_table(spark, "precious", out_dir, ["a"])
    assert spark.table("precious").count() == 1


def test_export_scan_reads_csv_folder_and_reports_unreadable_files(
    spark, odd_dir, tmp_path_factory, out_dir
):
    folder = tmp_path_factory.mktemp("texts")
    files = read_rows(odd_dir, "export_files")
    for file in files:
        (folder / f"{file['file_id']}.csv").write_bytes(
            (file["csv_text"] or "").encode()
        )
    # Synthetic file with the wrong encoding.
    (folder / "latin.csv").write_bytes("Dátum\n1".encode("latin-1"))

    records = export_scan(spark, str(folder), out_dir).select(
        "name", "record_no", "cells", "ragged"
    )
    expected = [
        (f"{r['file_id']}.csv", r["record_no"], r["cells"], r["ragged"])
        for r in exports.records(odd_dir)
    ]
    assert sorted(records.collect()) == sorted(expected)
    unreadable_files = {
        row.name
        for row in spark.read.parquet(
            f"{out_dir}/export_scan/unreadable_files"
        ).collect()
    }
    headerless_files = {
        f"{file['file_id']}.csv"
        for file in files
        if not exports.parse_csv(file["csv_text"] or "")
    }
    assert unreadable_files == headerless_files | {"latin.csv"}


def test_workbook_scan_reads_valid_files_and_reports_corrupt_files(
    spark, tmp_path_factory, out_dir
):
    folder = tmp_path_factory.mktemp("books")
    content = build_workbook_bytes([["Dátum"], [], ["2025-01-02"]])
    (folder / "whole.xlsx").write_bytes(content)
    # Truncate the workbook to simulate a corrupt file.
    (folder / "cut.xlsx").write_bytes(content[:300])
    (folder / "_hidden.xlsx").write_bytes(content)
    (folder / "empty.xlsx").touch()
    cells = sorted(workbook_scan(spark, str(folder), out_dir).collect())
    assert cells == [
        (name, 2, 1, "Dátum", "2025-01-02") for name in ("_hidden.xlsx", "whole.xlsx")
    ]
    unreadable = spark.read.parquet(f"{out_dir}/workbook_scan/unreadable_books")
    assert sorted(workbook.name for workbook in unreadable.collect()) == [
        "cut.xlsx",
        "empty.xlsx",
    ]


def test_ragged_union_preserves_all_cells(spark, odd_dir, out_dir):
    header_keys = {
        row.header_key for row in union_ragged(spark, odd_dir, out_dir).collect()
    }
    table = spark.read.parquet(f"{out_dir}/stacked_exports")
    columns = [field.metadata["comment"] for field in table.schema[2:]]
    assert set(columns) == header_keys
    expected = {
        key: tuple(map(cells.get, columns))
        for key, cells in exports.union_records(odd_dir).items()
    }
    assert {row[:2]: row[2:] for row in table.collect()} == expected


def test_interrupted_and_repeated_nightly_runs_match_single_run(
    spark, odd_dir, out_dir
):
    nightly.nightly_export_run(spark, odd_dir, out_dir, run_date=date(2025, 9, 1))
    with stopped_after_writing("editions"):
        nightly.nightly_export_run(spark, odd_dir, out_dir, run_date=date(2025, 10, 1))
    nightly.nightly_export_run(spark, odd_dir, out_dir)
    expected = list(exports.nightly_export_run(odd_dir))
    assert_same_rows(nightly.nightly_export_run(spark, odd_dir, out_dir), expected)
    assert_same_rows(
        read_output_table(spark, f"{out_dir}/nightly_exports/cleaned").drop("run_at"),
        exports.clean_export(odd_dir),
    )

    line_count = sum(
        shop["settled_lines"] + shop["other_lines"]
        for shop in expected
        if shop["other_lines"] is not None
    )
    assert (
        spark.table("nightly_cleaned").count()
        == spark.table("nightly_costing").count()
        == line_count
    )


def test_nightly_run_publishes_only_summary_unless_first_of_month(
    spark, landing, out_dir
):
    landing.add(export_files=make_export_files(1, "bolt", datetime(2025, 9, 2), "10"))
    assert (
        nightly.nightly_export_run(spark, landing.path, out_dir)
        .first()
        .published_file_id
        is None
    )
    shop_files = read_visible_files(
        f"{out_dir}/nightly_exports/published", "shop_folder=bolt/*"
    )
    assert {path.parts[-3] for path in shop_files} == {"daily_summary"}


def test_nightly_run_aborts_on_first_failed_stage(
    spark, landing, out_dir, monkeypatch, caplog
):
    monkeypatch.setattr(nightly, "clean_records", lambda files, keep: 1 / 0)
    with caplog.at_level(logging.INFO, "orderloom"), pytest.raises(ZeroDivisionError):
        nightly.nightly_export_run(spark, landing.path, out_dir)
    outcomes = [message.rsplit(" ", 3)[0] for message in caplog.messages]
    assert outcomes == [
        "Stage 'route downloads' succeeded",
        "Stage 'clean exports' failed",
    ]
    assert not read_visible_files(f"{out_dir}/nightly_exports/loaded")
