"""Test that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pytest

from orderloom.jobs import JOBS
from orderloom.plain_sql import has_statement, render_statement
from orderloom.sources.tables import table_path
from tests.brute_force import REFERENCE_IMPLEMENTATIONS, xml_orders
from tests.support.compare import assert_same_rows
from tests.support.failures import stopped_after_writing
from tests.support.tables import read_rows, run_sql, read_output_table

# Maps each streaming job to its input tables and one of its output tables.
STREAMS = {
    "stream_export_intake": (["export_files"], "records"),
    "stream_daily_summary": (["day_orders"], "summary"),
    "stream_week_counts": (["day_orders"], "week_counts"),
    "stream_line_costing": (["order_lines"], "costed_lines"),
    "stream_xml_ingest": (["xml_pages"], "versions"),
    "stream_status_board": (["xml_pages"], "board_by_month"),
    "stream_stub_detail_join": (["json_pages", "json_orders"], "pairs"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_input_and_mid_batch_failures(
    spark, odd_dir, landing, out_dir, name
):
    landing.add(
        **{
            table: read_rows(odd_dir, table)
            for table in ("vat_rates", "shipping_rules", "customer_groups")
        }
    )
    input_tables, output_table = STREAMS[name]
    rows_by_table = {table: read_rows(odd_dir, table) for table in input_tables}
    for rows in rows_by_table.values():
        Random(0).shuffle(rows)

    def land_batch(batch_index: int) -> str:
        return landing.add(
            **{table: rows[batch_index::3] for table, rows in rows_by_table.items()}
        ).path

    with stopped_after_writing(output_table):
        JOBS[name](spark, land_batch(0), out_dir)
    with stopped_after_writing(output_table, times=2):
        JOBS[name](spark, land_batch(1), out_dir)
    result_df = JOBS[name](spark, land_batch(2), out_dir)

    assert Path(out_dir, name, "_checkpoint", "commits", "2").exists()
    assert_same_rows(
        result_df,
        (
            run_sql(odd_dir, render_statement(name))
            if has_statement(name)
            else REFERENCE_IMPLEMENTATIONS[name](odd_dir)
        ),
    )


def test_follow_mode_ingests_files_arriving_while_stream_runs(
    spark, odd_dir, landing, out_dir
):
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            JOBS["stream_daily_summary"], spark, landing.path, out_dir, follow=True
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            for file in Path(table_path(odd_dir, "day_orders")).iterdir():
                Path(
                    table_path(landing.path, "day_orders"), f"late-{file.name}"
                ).hardlink_to(file)
            # The first call can return early because of a directory listing that started before the files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(
        future.result(), run_sql(odd_dir, render_statement("stream_daily_summary"))
    )


def test_stream_resumes_after_table_is_overwritten_in_place(
    spark, odd_dir, landing, out_dir
):
    exports = read_rows(odd_dir, "day_orders")
    path = f"{out_dir}/stream_daily_summary/orders"
    JOBS["stream_daily_summary"](
        spark, landing.add(day_orders=exports[::2]).path, out_dir
    )
    spark.read.parquet(path).write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", "part"
    )
    summary_df = JOBS["stream_daily_summary"](
        spark, landing.add(day_orders=exports[1::2]).path, out_dir
    )
    assert_same_rows(
        summary_df, run_sql(odd_dir, render_statement("stream_daily_summary"))
    )


def test_intake_loads_accepted_files_and_quarantines_invalid_files(
    spark, odd_dir, out_dir
):
    verdicts = JOBS["stream_export_intake"](spark, odd_dir, out_dir).collect()
    records_df, quarantine_df = (
        read_output_table(spark, f"{out_dir}/stream_export_intake/{table}")
        for table in ("records", "quarantine")
    )
    loaded_counts = dict(records_df.groupBy("file_id").count().collect())
    assert loaded_counts == {
        file.file_id: file.records for file in verdicts if file.verdict == "accepted"
    }
    invalid_file_ids = {
        file.file_id
        for file in verdicts
        if file.verdict in ("unreadable", "bad_header")
    }
    expected = [
        file
        for file in read_rows(odd_dir, "export_files")
        if file["file_id"] in invalid_file_ids
    ]
    assert_same_rows(quarantine_df.drop("verdict"), expected)


def test_unreadable_pages_are_quarantined(spark, odd_dir, out_dir):
    JOBS["stream_xml_ingest"](spark, odd_dir, out_dir)
    quarantine_df = read_output_table(spark, f"{out_dir}/stream_xml_ingest/quarantine")
    unreadable_pages = [
        page
        for page in read_rows(odd_dir, "xml_pages")
        if xml_orders.document(page["body"]) is None
    ]
    assert sorted(quarantine_df.collect()) == [
        (page["page_id"], page["shop"]) for page in unreadable_pages
    ]
