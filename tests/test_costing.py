"""Tests for the costing jobs, covering hand-calculated examples and output files."""

from datetime import date
from decimal import Decimal
from random import Random

import pytest

from orderloom.plain_sql import render_statement
from orderloom.plans.costing import shipping
from orderloom.plans.costing.monthly import monthly_report_refresh
from orderloom.plans.costing.report import order_line_costing, other_orders_costing
from orderloom.plans.costing.rollups import shipping_fee_report
from orderloom.plans.costing.validation import order_line_validation
from tests.brute_force import mixed
from tests.support.compare import assert_same_rows
from tests.support.shuffles import count_shuffled_rows
from tests.support.tables import read_visible_files, read_rows, run_sql


@pytest.fixture
def worked_example(landing):
    pickup_order = {
        "order_no": "100",
        "order_status": "Személyesen átvéve",
        "shipping_mode": "ZPX FIÓKBAN MARADÓ x",
    }
    pickup_order |= {"shipping_fee": 1000, "handling_fee": 200, "discount": -100}
    lines = [
        {**pickup_order, "sku": "A", "quantity": "2", "unit_net_price": "100,05"},
        {**pickup_order, "sku": "B", "quantity": "1", "unit_net_price": "50"},
        {
            "order_no": "101",
            "customer_group": "Más",
            "sku": "KLUBEVES",
            "quantity": "1",
            "unit_net_price": "2000",
        },
        {
            "order_no": "102",
            "order_status": "Új",
            "sku": "A",
            "quantity": "1",
            "unit_net_price": "10",
        },
    ]
    rates = [("A", 27), ("B", 5), ("A", 18)]
    return landing.add(
        order_lines=[
            {"line_id": i, "shop": "bolt", "order_date": "2025-09-05", **line}
            for i, line in enumerate(lines)
        ],
        vat_rates=[
            {"row_no": i, "sku": sku, "vat_pct": rate}
            for i, (sku, rate) in enumerate(rates)
        ],
        shipping_rules=[
            {"rule_no": 1, "match_text": "ZPX fiókban maradó", "shipping_label": "Fiók"}
        ],
        club_categories=[{"row_no": 1, "category": "Ovis"}],
    )


def test_costing_report_matches_worked_example(spark, worked_example):
    report_df = order_line_costing(spark, worked_example.path).orderBy("line_id")
    assert report_df.select(
        "shipping_label", "gross", "shipping_share", "discount_share"
    ).collect() == [
        ("Fiók", Decimal("254.2"), 500, -50),
        ("Fiók", Decimal("52.5"), 500, -50),
        ("Előfizetés", None, 0, 0),
    ]
    assert [row.total_gross for row in report_df.collect()] == [804.2, 602.5, None]
    assert [round(row.total_net, 2) for row in report_df.collect()] == [
        633.17,
        483.07,
        2000,
    ]


def test_literal_filter_includes_settled_lines(spark, worked_example, out_dir):
    assert (
        other_orders_costing(
            spark, worked_example.path, out_dir, line_filter="other_literal"
        ).count()
        == 4
    )
    assert [
        row.order_no
        for row in other_orders_costing(spark, worked_example.path, out_dir).collect()
    ] == ["102"]


@pytest.mark.parametrize("rules_per_pass", [2, 3])
def test_long_rule_lists_are_applied_in_passes(
    spark, odd_dir, monkeypatch, rules_per_pass
):
    monkeypatch.setattr(shipping, "RULES_PER_PASS", rules_per_pass)
    assert_same_rows(
        shipping.classify_shipping(spark, odd_dir),
        run_sql(odd_dir, render_statement("classify_shipping")),
    )
    assert_same_rows(
        shipping.suggest_shipping_labels(spark, odd_dir),
        mixed.suggest_shipping_labels(odd_dir),
    )


def test_suggests_no_label_without_rules(spark, landing):
    landing.add(order_lines=[{"line_id": 1, "shipping_mode": "Posta"}])
    assert shipping.suggest_shipping_labels(spark, landing.path).collect() == [
        ("Posta", 1, None, None, None)
    ]


def test_every_line_is_either_valid_or_quarantined(spark, odd_dir, out_dir):
    invalid_ids = {
        row.line_id for row in order_line_validation(spark, odd_dir, out_dir).collect()
    }
    valid_ids, quarantined_ids = (
        [
            row.line_id
            for row in spark.read.parquet(
                f"{out_dir}/checked_lines/verdict={verdict}"
            ).collect()
        ]
        for verdict in ("sound", "quarantine")
    )
    assert set(quarantined_ids) == invalid_ids
    assert sorted(valid_ids + quarantined_ids) == sorted(
        line["line_id"] for line in read_rows(odd_dir, "order_lines")
    )


def test_monthly_refresh_is_idempotent_and_preserves_inactive_shop_partitions(
    spark, worked_example, out_dir
):
    def refresh(run_date: date) -> list[tuple]:
        totals_df = monthly_report_refresh(
            spark, worked_example.path, out_dir, run_date=run_date
        )
        return sorted(totals_df.select("shop", "report", "line_count").collect())

    assert (
        refresh(date(2025, 10, 1))
        == refresh(date(2025, 10, 1))
        == [("bolt", "other", 1), ("bolt", "settled", 3)]
    )
    original_files = read_visible_files(out_dir, "shop_folder=bolt/*")
    assert sorted(path.suffix for path in original_files) == [".csv", ".parquet"]
    assert (
        b"row_no,category\n1,Ovis\n"
        in read_visible_files(f"{out_dir}/monthly/club_categories").values()
    )

    worked_example.add(
        order_lines=[
            {"line_id": 9, "shop": "masik", "order_date": "2026-01-01 23:59:59"}
        ]
    )
    assert refresh(date(2026, 1, 1)) == [("masik", "other", 1)]
    assert read_visible_files(out_dir, "shop_folder=bolt/*") == original_files


def test_order_count_per_label_avoids_extra_shuffle(spark, landing):
    line = {
        "order_status": "Személyesen átvéve",
        "order_date": "2025-01-02",
        "shipping_mode": "post",
    }
    shops = ["bolt", "bodzarix", "Zsibongo Marketplace"]
    landing.add(
        order_lines=[
            {**line, "line_id": i, "shop": shops[i % 3], "order_no": str(i)}
            for i in range(900)
        ]
    )
    shuffle_row_counts = count_shuffled_rows(shipping_fee_report(spark, landing.path))
    assert [count for count in shuffle_row_counts if count > 100] == [900, 900]


def test_merged_shops_count_shared_order_number_once_but_allocate_fees_separately(
    spark, landing
):
    rng = Random(0)
    choices = {
        "shop": ["bodzarix", "Zsibongo Marketplace", "bolt", "", None]
        + ["bodzarix Zsibongo Marketplace", "Zsibongo Marketplace bodzarix"],
        "order_no": [*map(str, range(40)), "", " ", None],
        "order_status": ["Személyesen átvéve"],
        "order_date": ["2025-01-02", "2025-02-03", None],
        "shipping_mode": ["post", None],
        "shipping_fee": [990, Decimal("0.1"), None],
        "handling_fee": [390, None],
        "quantity": ["2", None],
        "unit_net_price": ["1,5"],
    }
    lines = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(600)
    ]
    landing.add(
        order_lines=[
            {**line, "line_id": i} for i, line in enumerate(lines + lines[:50])
        ]
    )
    assert_same_rows(
        shipping_fee_report(spark, landing.path),
        run_sql(landing.path, render_statement("shipping_fee_report")),
    )
