"""Test jobs on small inputs with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from orderloom.jobs import JOBS

SHEETS = {
    "Napok": [
        "Order_Id",
        "Day: 2025.10.14",
        "7",
        "Orders on day:",
        None,
        "Day: 2025.10.13",
        "Day: 2025.10.14",
    ],
    "2025-10": [
        "Week: 2025.10.06-2025.10.12 ",
        "Week: 2025.10.06-2025.10.12",
        "Week: 2025.10.13-2025.10.14",
    ],
}


@pytest.fixture
def result_of(spark, landing):
    def run_job(
        name: str, options: dict | None = None, **tables: list[dict]
    ) -> list[tuple]:
        return sorted(
            map(
                tuple,
                JOBS[name](
                    spark, landing.add(**tables).path, **options or {}
                ).collect(),
            )
        )

    return run_job


def make_order_lines(columns: str, *rows: tuple) -> list[dict]:
    defaults = {"shop": "bolt", "order_status": "Személyesen átvéve"}
    return [
        {"line_id": i, **defaults, **dict(zip(columns.split(), row, strict=True))}
        for i, row in enumerate(rows)
    ]


def make_export_rows() -> list[dict]:
    """Return export rows for two orders dated 30 September; the next day's export moves the second to 1 October."""
    original_day = date(2025, 9, 30)
    updated_day = date(2025, 10, 1)
    rows = [
        ("A", original_day, 1, 100, 127),
        ("B", original_day, 1, 50, 0),
        ("B", updated_day, 2, 60, 0),
    ]
    return [
        {
            "export_id": export_id,
            "row_no": 1,
            "shop": "bolt",
            "order_no": order_no,
            "order_day": day,
        }
        | {
            "exported_at": datetime(2025, 10, export_day),
            "net_total": total,
            "shipping_fee": fee,
        }
        for export_id, (order_no, day, export_day, total, fee) in enumerate(rows)
    ]


def make_sheet_rows(sheet_name: str) -> list[dict]:
    metadata = {"book_id": 1, "shop": "bolt", "sheet_name": sheet_name}
    return [
        {**metadata, "row_no": row_no, "col_a": text}
        for row_no, text in enumerate(SHEETS[sheet_name], 1)
    ]


def test_contiguous_memberships_merge_into_one_period(result_of):
    purchases = [
        ("2024-11-30", "KLUB3HONAPOS"),
        ("2025-02-28", "KLUB6HONAPOS"),
        ("2025-08-29", "KLUBEVES"),
    ]
    order_lines = make_order_lines(
        "email order_date sku", *[(" A@x.example", *purchase) for purchase in purchases]
    )
    assert result_of("club_memberships", order_lines=order_lines) == [
        ("a@x.example", date(2024, 11, 30), date(2025, 8, 28), 2, False),
        ("a@x.example", date(2025, 8, 29), date(2026, 8, 29), 1, True),
    ]


def test_cohort_retention_counts_customer_returning_after_two_months(result_of):
    order_lines = make_order_lines(
        "email order_date",
        ("a", "2024-12-01"),
        ("b", "2024-12-31"),
        ("A", "2025-02-01"),
    )
    cohorts = result_of("customer_cohorts", order_lines=order_lines)
    assert cohorts == [("2024.12", 0, 2, 2, 1), ("2024.12", 2, 1, 2, 0.5)]


def test_shipping_fee_is_counted_once_per_order(result_of):
    rows = [
        ("A", "post", 990),
        ("A", "post", 990),
        ("B", "post", 10),
        ("C", "van", None),
        ("D", "van", 0),
    ]
    columns = "order_no shipping_mode shipping_fee order_date quantity unit_net_price"
    order_lines = make_order_lines(
        columns, *[(*row, "2025-01-02", "2", "1,5") for row in rows]
    )
    assert result_of("shipping_fee_report", order_lines=order_lines) == [
        ("bolt", "2025.01", "post", 3, 2, 9, 1000, 0, 0.5),
        ("bolt", "2025.01", "van", 2, 2, 6, 0, 0, 0.5),
    ]


def test_drift_is_reported_when_order_moves_to_another_day(result_of):
    expected = (
        "bolt",
        date(2025, 9, 30),
        date(2025, 10, 1),
        2,
        1,
        Decimal("242.71"),
        Decimal("192.71"),
    )
    assert result_of("late_order_drift", day_orders=make_export_rows()) == [expected]


def test_fee_vat_deduction_methods_give_different_totals(result_of):
    rollup = result_of("revenue_rollup", day_orders=make_export_rows())
    assert len(rollup) == 6 and rollup[:3] == [
        ("all", "ALL", "ALL", 2, Decimal("252.71"), 260),
        ("month", "ALL", "2025-09", 1, Decimal("192.71"), 200),
        ("month", "ALL", "2025-10", 1, 60, 60),
    ]


def test_rows_are_assigned_to_preceding_marker(result_of):
    roles = [
        ("header", None),
        ("marker", 2),
        ("data", 2),
        ("footer", 2),
        ("blank", 2),
        ("marker", 6),
        ("marker", 7),
    ]
    assert [
        row[4:6]
        for row in result_of("blocks_from_markers", sheet_rows=make_sheet_rows("Napok"))
    ] == roles


def test_deletes_only_first_block_for_previous_day(result_of):
    assert [
        row[2:4]
        for row in result_of("day_block_delete", sheet_rows=make_sheet_rows("Napok"))
    ] == [(1, 1), (6, 2), (7, 3)]


def test_partially_covered_week_is_reported_as_missing(result_of):
    labels = result_of("existing_labels", sheet_rows=make_sheet_rows("2025-10"))
    assert [row[2:] for row in labels] == [
        ("2025.10.06-2025.10.12", 2),
        ("2025.10.13-2025.10.14", 1),
    ]
    assert [
        row[2:] for row in result_of("missing_week_batches", {"months_back": 0})
    ] == [
        ("2025.10.01-2025.10.05", "2025-10-01T00:00:00", "2025-10-05T23:59:59"),
        ("2025.10.13-2025.10.15", "2025-10-13T00:00:00", "2025-10-15T23:59:59"),
    ]
