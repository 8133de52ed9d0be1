"""Multi-run tests for the XML and JSON feed jobs and their output files."""

import csv
import io
from datetime import date
from pathlib import Path
from random import Random

import pytest

from orderloom.jobs import JOBS
from orderloom.plans.audits.paging import audit_requests
from orderloom.plans.sheets.blocks import assign_blocks
from orderloom.plans.xml_orders import orders as xml_parsing
from orderloom.plans.xml_orders.archive import write_order_documents
from orderloom.sinks.partitioned import Table
from orderloom.sources.workbooks import read_sheets
from tests.brute_force import json_orders, xml_orders
from tests.support.compare import assert_same_rows
from tests.support.failures import stopped_after_writing
from tests.support.tables import read_visible_files, read_rows, read_output_table

ROLLING_JOBS = [xml_orders.rolling_day_replace, json_orders.rolling_day_replace_json]
WEEKLY_JOBS = [
    (xml_orders.monthly_week_batches, "xml_shops"),
    (json_orders.monthly_week_batches_json, "json_shops"),
]


def read_archived_elements(folder: str) -> list:
    roots = [
        xml_orders.document(content.decode()).documentElement
        for content in read_visible_files(folder).values()
    ]
    assert {root.tagName for root in roots} == {"Orders"}
    return [
        node
        for root in roots
        for node in root.childNodes
        if node.nodeType == node.ELEMENT_NODE
    ]


@pytest.mark.parametrize("expected", ROLLING_JOBS)
def test_daily_runs_recover_from_interruption_and_are_idempotent(
    spark, odd_dir, out_dir, expected
):
    job = JOBS[expected.__name__]
    job(spark, odd_dir, out_dir, run_date=date(2025, 10, 14))
    with stopped_after_writing("day_blocks"):
        job(spark, odd_dir, out_dir)
    job(spark, odd_dir, out_dir)
    blocks = job(spark, odd_dir, out_dir)
    assert_same_rows(blocks, expected(odd_dir))
    labels = [row.batch_label for row in blocks.collect()]
    assert labels == sorted(labels, reverse=True)


def test_daily_run_backfills_missed_days_and_rejects_earlier_run_date(
    spark, odd_dir, out_dir
):
    JOBS["rolling_day_replace"](spark, odd_dir, out_dir, run_date=date(2025, 9, 10))
    assert_same_rows(
        JOBS["rolling_day_replace"](spark, odd_dir, out_dir),
        xml_orders.rolling_day_replace(odd_dir),
    )
    with pytest.raises(ValueError, match="2025-10-15"):
        JOBS["rolling_day_replace"](
            spark, odd_dir, out_dir, run_date=date(2025, 10, 14)
        )


@pytest.mark.parametrize(("expected", "folder"), WEEKLY_JOBS)
def test_weekly_runs_are_append_only(spark, odd_dir, out_dir, expected, folder):
    job = JOBS[expected.__name__]
    job(spark, odd_dir, out_dir, run_date=date(2025, 9, 10), earlier_runs=[])
    files_before = read_visible_files(f"{out_dir}/{folder}/week_blocks")
    with stopped_after_writing("week_blocks", times=2):
        job(spark, odd_dir, out_dir)
    assert_same_rows(job(spark, odd_dir, out_dir), expected(odd_dir))
    assert set(files_before) < set(
        read_visible_files(f"{out_dir}/{folder}/week_blocks")
    )


def test_new_week_blocks_conform_to_existing_schema(spark, odd_dir, out_dir):
    schema = "order_key string, shop string, batch_month string, batch_label string, remark string"
    Table(spark, f"{out_dir}/xml_shops/week_blocks").append(
        spark.createDataFrame([], schema)
    )
    blocks = JOBS["monthly_week_batches"](
        spark, odd_dir, out_dir, months_back=0, earlier_runs=[]
    )
    assert blocks.columns == [
        "order_key",
        "shop",
        "batch_month",
        "batch_label",
        "remark",
    ]
    assert blocks.select("batch_month", "remark").distinct().collect() == [
        ("2025-10", "")
    ]


def test_upsert_is_independent_of_load_order(spark, odd_dir, landing, out_dir):
    pages = read_rows(odd_dir, "xml_pages")
    Random(0).shuffle(pages)
    for batch in (pages[:80], pages[80:], []):
        orders = JOBS["xml_order_upsert"](
            spark, landing.add(xml_pages=batch).path, out_dir
        )
    assert_same_rows(orders, xml_orders.xml_order_upsert(odd_dir))

    quarantined = read_output_table(
        spark, f"{out_dir}/xml_current_orders/set_aside"
    ).collect()
    unreadable_ids = [
        page["page_id"] for page in pages if xml_orders.document(page["body"]) is None
    ]
    assert sorted(
        row.page_id for row in quarantined if row.reason == "unreadable_page"
    ) == sorted(unreadable_ids)
    assert len(set(quarantined)) == len(quarantined) > len(unreadable_ids)


def test_all_shops_run_skips_excluded_shops_and_is_idempotent(spark, odd_dir, out_dir):
    JOBS["all_shops_run"](spark, odd_dir, out_dir)
    assert_same_rows(
        JOBS["all_shops_run"](spark, odd_dir, out_dir),
        xml_orders.all_shops_run(odd_dir),
    )
    for table in (
        "deliveries",
        "set_aside",
        "today",
        "day_blocks",
        "week_blocks",
        "combined",
    ):
        assert (
            read_output_table(spark, f"{out_dir}/xml_shops/{table}")
            .filter("shop IN ('hintarix', '')")
            .isEmpty()
        )
    today_order_count = sum(
        shop["today_orders"] for shop in xml_orders.all_shops_run(odd_dir)
    )
    assert (
        len(read_archived_elements(f"{out_dir}/xml_shops/today_xml"))
        == today_order_count
        > 0
    )


def test_shop_data_is_backfilled_when_included_and_retained_when_excluded(
    spark, odd_dir, out_dir
):
    JOBS["all_shops_run"](spark, odd_dir, out_dir, earlier_runs=[])
    assert_same_rows(
        JOBS["combine_parts"](spark, odd_dir, out_dir),
        xml_orders.combine_parts(odd_dir),
    )
    shop_files = read_visible_files(f"{out_dir}/xml_shops", "shop_folder=hintarix/*")

    JOBS["all_shops_run"](spark, odd_dir, out_dir, earlier_runs=[])
    assert (
        read_visible_files(f"{out_dir}/xml_shops", "shop_folder=hintarix/*")
        == shop_files
        != {}
    )
    blocks = read_output_table(spark, f"{out_dir}/xml_shops/day_blocks")
    assert_same_rows(blocks, xml_orders.rolling_day_replace(odd_dir))
    assert not blocks.filter("shop = 'hintarix'").isEmpty()


def test_parsed_pages_are_reused_across_jobs(spark, odd_dir, out_dir, monkeypatch):
    JOBS["today_orders"](spark, odd_dir, out_dir)
    monkeypatch.setattr(xml_parsing, "parse_pages", None)
    assert_same_rows(
        JOBS["date_bounded_scan"](spark, odd_dir, out_dir),
        xml_orders.date_bounded_scan(odd_dir),
    )


def test_day_sheet_blocks_round_trip_via_marker_rows(spark, odd_dir):
    layout = JOBS["day_sheet_layout"](spark, odd_dir).filter("feed = 'xml'")
    sheets = layout.selectExpr("*", "1 book_id", "shop sheet_name")
    parsed_rows = (
        assign_blocks(sheets)
        .filter("row_role IN ('data', 'blank')")
        .join(sheets, ["sheet_name", "row_no"])
    )
    expected = [
        (row["shop"], row["batch_label"], row["order_key"])
        for row in xml_orders.rolling_day_replace(odd_dir)
    ]
    assert sorted(
        parsed_rows.select("shop", "block_label", "col_b").collect()
    ) == sorted(expected)


def test_archive_contains_complete_orders_and_is_overwritten_on_rerun(
    spark, odd_dir, out_dir
):
    JOBS["weekly_xml_archive"](spark, odd_dir, out_dir)
    JOBS["weekly_xml_archive"](spark, odd_dir, out_dir)
    expected_orders = [
        order["element"]
        for weeks_ago in range(1, 7)
        for order in xml_orders.get_archived_orders(odd_dir, weeks_ago)[1]
    ]
    actual, expected = (
        sorted(sorted(xml_orders.leaves(order)) for order in orders)
        for orders in (
            read_archived_elements(f"{out_dir}/xml_archive/orders"),
            expected_orders,
        )
    )
    assert actual == expected != []
    assert spark.read.parquet(f"{out_dir}/xml_archive/week_ranges").count() == 6


def test_large_week_is_split_into_well_formed_documents(spark, out_dir):
    rows = [
        ("bolt", "week", str(i), f"<Order><Key>{i}</Key></Order>") for i in range(100)
    ]
    orders = spark.createDataFrame(rows, ["shop", "period", "order_key", "markup"])
    write_order_documents(
        orders, orders.select("shop", "period").distinct(), out_dir, document_bytes=600
    )
    assert len(read_visible_files(out_dir)) == 5
    assert sorted(order.toxml() for order in read_archived_elements(out_dir)) == sorted(
        row[3] for row in rows
    )


def test_month_sheets_are_written_in_row_order(spark, odd_dir, out_dir):
    JOBS["month_sheet_layout"](spark, odd_dir, out_dir)
    parts = read_visible_files(
        f"{out_dir}/month_sheets/shop_folder=bodzarix/batch_month=2025-09"
    ).values()
    sheet = list(csv.reader(io.StringIO(b"".join(parts).decode(), newline="")))
    assert [row[28] for row in sheet] == [
        str(row_no) for row_no in range(1, len(sheet) + 1)
    ]
    for row in xml_orders.month_sheet_layout(odd_dir):
        if (row["shop"], row["batch_month"]) == ("bodzarix", "2025-09"):
            assert sheet[row["row_no"] - 1][:2] == [row["col_a"], row["col_b"] or ""]


def test_month_workbooks_repeat_header_and_have_contiguous_rows(
    spark, odd_dir, out_dir
):
    workbooks = JOBS["month_workbooks"](
        spark, odd_dir, out_dir, rows_per_workbook=7
    ).collect()
    assert (
        max(workbook.last_row - workbook.first_row + 1 for workbook in workbooks) == 7
    )
    actual = {}
    for workbook in workbooks:
        cells = read_sheets(
            Path(out_dir, "month_workbooks", workbook.file_name).read_bytes()
        )[workbook.batch_month]
        sheet_key = workbook.shop, workbook.batch_month
        assert cells[0] == (1, 1, "Order_Id")
        for row, column, text in cells:
            if column <= 2:
                actual[
                    *sheet_key, workbook.first_row + row - 2 if row > 1 else 1, column
                ] = text
    assert actual == {
        (row["shop"], row["batch_month"], row["row_no"], column_no): text
        for row in xml_orders.month_sheet_layout(odd_dir)
        for column_no, text in enumerate((row["col_a"], row["col_b"]), 1)
        if text
    }


def test_date_bounded_scan_returns_orders_as_of_end_date(spark, odd_dir):
    date_bounds = {"first_day": date(2025, 8, 31), "last_day": date(2025, 9, 10)}
    expected = list(xml_orders.date_bounded_scan(odd_dir, **date_bounds))
    assert expected
    assert_same_rows(JOBS["date_bounded_scan"](spark, odd_dir, **date_bounds), expected)


def test_invalid_json_input_is_quarantined(spark, odd_dir, out_dir):
    JOBS["json_order_table"](spark, odd_dir, out_dir)
    JOBS["stub_detail_gaps"](spark, odd_dir, out_dir)
    orders_to_fetch = {
        (gap["shop"], gap["order_ref"])
        for gap in json_orders.stub_detail_gaps(odd_dir)
        if gap["listings"]
    }
    quarantined = spark.read.parquet(f"{out_dir}/json_set_aside").collect()
    assert {
        (row.shop, row.order_ref) for row in quarantined if row.reason == "no_detail"
    } == orders_to_fetch
    assert (
        set(spark.read.parquet(f"{out_dir}/orders_to_fetch").collect())
        == orders_to_fetch
    )
    for table, key in (("json_pages", "page_id"), ("json_orders", "fetch_id")):
        unreadable_ids = {
            row[key]
            for row in read_rows(odd_dir, table)
            if json_orders.parse_json_object(row["body"]) is None
        }
        assert {row[key] for row in quarantined} - {None} == unreadable_ids


def test_page_limit_applies_only_to_xml_requests(spark):
    rows = [
        (feed, "bolt", 1, page_no, page_no, 2, 2)
        for feed in ("json", "xml")
        for page_no in range(2_001)
    ]
    pages = spark.createDataFrame(
        rows, ["feed", "shop", "request_id", "page_id", "page_no", "page_size", "size"]
    )
    outcomes = (
        audit_requests(pages)
        .orderBy("feed")
        .select("pages_read", "orders_read", "outcome")
    )
    assert outcomes.collect() == [
        (2_001, 4_002, "incomplete"),
        (2_000, 4_000, "capped"),
    ]
