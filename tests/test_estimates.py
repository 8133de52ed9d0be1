"""Tests that approximate aggregations stay within their error bounds."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from random import Random

from orderloom.plain_sql import render_statement
from orderloom.plans.customers.reach import approx_distinct_orders
from orderloom.plans.daily.trends import (
    QUANTILES,
    SKETCH_SIZE,
    approx_order_value_quantiles,
)
from tests.brute_force.json_orders import flatten_json
from tests.brute_force.terms import parse_date, trim
from tests.support.tables import read_rows, run_sql


def is_close(estimate: int, values: set) -> bool:
    return abs(estimate - len(values)) <= (max(2, 0.05 * len(values)) if values else 0)


def test_distinct_orders_and_customers_at_every_grain(spark, data_dir):
    groups = defaultdict(list)
    for line in read_rows(data_dir, "order_lines"):
        shop, month = line["shop"], (
            f"{day:%Y.%m}" if (day := parse_date(line["order_date"])) else "undated"
        )
        for key in [
            ("shop_month", shop, month),
            ("shop", shop, "ALL"),
            ("month", "ALL", month),
            ("all", "ALL", "ALL"),
        ]:
            groups[key].append(line)

    estimates = approx_distinct_orders(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(groups)
    for row in estimates:
        lines = groups[row[:3]]
        assert row.line_count == len(lines)
        assert is_close(
            row.approx_orders,
            {(x["shop"], x["order_no"]) for x in lines if trim(x["order_no"])},
        )
        assert is_close(
            row.approx_customers, {trim(line["email"]).lower() for line in lines} - {""}
        )


def check_quantiles(spark, data_dir: str) -> None:
    groups = defaultdict(list)
    for order in run_sql(
        data_dir,
        f"FROM ({render_statement('current_day_orders')}) WHERE net_total IS NOT NULL",
    ):
        groups[order["shop"], f"{order['order_day']:%Y-%m}"].append(order["net_total"])

    estimates = approx_order_value_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(groups)
    for row in estimates:
        values = sorted(groups[row[:2]])
        assert row.orders == len(values)
        for name, rank in QUANTILES.items():
            assert row[name] in values
            assert bisect_left(values, row[name]) <= (rank + 0.005) * len(values)
            assert bisect_right(values, row[name]) >= (rank - 0.005) * len(values)


def test_order_value_quantiles(spark, data_dir):
    check_quantiles(spark, data_dir)


def test_quantiles_when_monthly_order_count_exceeds_sketch_size(spark, landing):
    rng = Random(0)
    export = {
        "export_id": 1,
        "shop": "bolt",
        "order_day": date(2025, 1, 1),
        "exported_at": datetime(2025, 1, 2),
    }
    amounts = [
        Decimal(rng.randrange(1 - 10**18, 10**18)).scaleb(-6)
        for _ in range(10 * SKETCH_SIZE)
    ]
    rows = [
        {**export, "row_no": i, "order_no": str(i), "net_total": amount}
        for i, amount in enumerate(amounts)
    ]
    check_quantiles(spark, landing.add(day_orders=rows).path)
