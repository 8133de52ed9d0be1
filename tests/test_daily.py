"""Tests for incremental loading of daily exports."""

from datetime import date, datetime
from random import Random

from orderloom.plain_sql import render_statement
from orderloom.plans.daily.loading import day_order_upsert
from orderloom.plans.daily.paging import paginate
from orderloom.plans.daily.trends import late_order_drift
from tests.support.compare import assert_same_rows
from tests.support.failures import stopped_after_writing
from tests.support.shuffles import count_shuffled_rows
from tests.support.tables import read_rows, run_sql, read_output_table


def test_upsert_is_idempotent_after_failure_and_rerun(spark, odd_dir, out_dir):
    day_order_upsert(spark, odd_dir, out_dir, run_date=date(2025, 9, 10))
    with stopped_after_writing("orders"):
        day_order_upsert(spark, odd_dir, out_dir, run_date=date(2025, 10, 14))
    day_order_upsert(spark, odd_dir, out_dir)
    log_df = day_order_upsert(spark, odd_dir, out_dir, run_date=date(2025, 10, 15))

    orders_df = read_output_table(spark, f"{out_dir}/day_orders/orders")
    assert_same_rows(log_df, run_sql(odd_dir, render_statement("day_order_upsert")))
    assert_same_rows(
        read_output_table(spark, f"{out_dir}/day_orders/summary"),
        run_sql(odd_dir, render_statement("daily_totals")),
    )
    current_orders_sql = f"SELECT {', '.join(orders_df.columns)} FROM ({render_statement('current_day_orders')})"
    assert_same_rows(orders_df, run_sql(odd_dir, current_orders_sql))


def test_upsert_merges_late_arriving_export(spark, landing, out_dir):
    def make_order(order_no: int, exported_at: datetime) -> dict:
        common_fields = {"shop": "bolt", "row_no": 1, "order_day": date(2025, 9, 1)}
        return {
            **common_fields,
            "export_id": order_no,
            "order_no": str(order_no),
            "exported_at": exported_at,
        }

    day_order_upsert(
        spark,
        landing.add(day_orders=[make_order(1, datetime(2025, 9, 2, 1))]).path,
        out_dir,
    )
    landing.add(
        day_orders=[
            make_order(2, datetime(2025, 9, 2, 9)),
            make_order(3, datetime(2025, 9, 3)),
        ]
    )
    log_df = day_order_upsert(spark, landing.path, out_dir).select(
        "inserted", "stored_orders"
    )
    assert sorted(log_df.collect()) == [(1, 3), (2, 2)]
    assert sorted(
        row.order_no
        for row in read_output_table(spark, f"{out_dir}/day_orders/orders").collect()
    ) == ["1", "2", "3"]


def test_log_and_summary_are_independent_of_arrival_order(
    spark, odd_dir, landing, out_dir
):
    rows = read_rows(odd_dir, "day_orders")
    Random(0).shuffle(rows)
    for batch in (rows[::2], rows[1::2]):
        log_df = day_order_upsert(spark, landing.add(day_orders=batch).path, out_dir)
    assert_same_rows(log_df, run_sql(odd_dir, render_statement("day_order_upsert")))
    assert_same_rows(
        read_output_table(spark, f"{out_dir}/day_orders/summary"),
        run_sql(odd_dir, render_statement("daily_totals")),
    )


def test_summary_drops_day_when_its_only_order_changes_date(spark, landing, out_dir):
    order = {"shop": "bolt", "order_no": "R-1", "row_no": 1, "net_total": 10}
    for day in (1, 2):
        export = {
            "export_id": day,
            "order_day": date(2025, 9, day),
            "exported_at": datetime(2025, 9, day + 1),
        }
        landing.add(day_orders=[order | export])
    day_order_upsert(spark, landing.path, out_dir)
    assert read_output_table(spark, f"{out_dir}/day_orders/summary").collect() == [
        ("bolt", date(2025, 9, 2), 1, 10)
    ]


def test_paginate_adds_no_empty_page_after_full_last_page(spark):
    orders_df = spark.createDataFrame(
        [("bolt", order_no, date(2025, 1, 1)) for order_no in "dcba"],
        ["shop", "order_no", "order_day"],
    )
    pages_df = (
        paginate(orders_df, page_size=2)
        .orderBy("order_no")
        .select("page_no", "page_pos", "last_page")
    )
    assert pages_df.collect() == [
        (0, 1, False),
        (0, 2, False),
        (1, 1, True),
        (1, 2, True),
    ]


def make_export_rows(*rows: tuple) -> list[dict]:
    """Build export rows from (shop, order_no, order_day, export_day, total) tuples. Days are in October 2025."""
    return [
        {
            "export_id": 1,
            "row_no": row_no,
            "shop": shop,
            "order_no": order_no,
            "net_total": total,
        }
        | {
            "order_day": order_day and date(2025, 10, order_day),
            "exported_at": export_day and datetime(2025, 10, export_day),
        }
        for row_no, (shop, order_no, order_day, export_day, total) in enumerate(rows)
    ]


def test_drift_shuffles_orders_once_for_first_and_final_totals(spark, landing):
    landing.add(
        day_orders=make_export_rows(*[("bolt", str(i), 1, 2, i) for i in range(3000)])
    )
    assert [
        count
        for count in count_shuffled_rows(late_order_drift(spark, landing.path))
        if count > 500
    ] == [3000]


def test_hot_key_is_aggregated_before_shuffle_and_counted_in_each_first_load(
    spark, landing
):
    unique_key_rows = [("bolt", str(i), 1, 4, i) for i in range(3000)]
    hot_key_rows = [("bolt", "hot", 1 + i % 3, 4 + i % 2, i) for i in range(3000)]
    drift_df = late_order_drift(
        spark,
        landing.add(day_orders=make_export_rows(*unique_key_rows, *hot_key_rows)).path,
    )
    assert [count for count in count_shuffled_rows(drift_df) if count > 500] == [
        3000 + 3 * 2
    ]
    assert_same_rows(
        drift_df, run_sql(landing.path, render_statement("late_order_drift"))
    )


def test_drift_ignores_duplicates_and_has_zero_final_totals_for_null_shop_or_day(
    spark, landing
):
    rows = make_export_rows(
        (None, "A", 1, 2, 10),
        ("bolt", "B", None, 2, 20),
        ("bolt", None, 3, 4, 30),
        ("bolt", None, 3, 5, None),
        ("bolt", "C", 6, None, 40),
        ("bolt", "C", 6, 7, 50),
        ("bolt", "D", 8, 9, 60),
    )
    drift_df = late_order_drift(
        spark, landing.add(day_orders=rows).add(day_orders=rows).path
    )
    assert drift_df.orderBy("first_revenue").collect() == [
        (None, date(2025, 10, 1), date(2025, 10, 2), 1, 0, 10, 0),
        ("bolt", None, date(2025, 10, 2), 1, 0, 20, 0),
        ("bolt", date(2025, 10, 3), date(2025, 10, 4), 1, 1, 30, 0),
        ("bolt", date(2025, 10, 6), None, 1, 1, 40, 50),
    ]
