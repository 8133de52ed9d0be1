"""Tests for the ML jobs: valid output on any input, no data leakage, and model quality on holdout data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from operator import itemgetter

import numpy as np
import pytest

from orderloom.plain_sql import render_statement
from orderloom.plans.models.failure_risk import order_failure_risk
from orderloom.plans.models.forecast import revenue_forecast
from orderloom.plans.models.recommendations import product_recommendations
from orderloom.plans.models.segments import customer_segments
from orderloom.plans.models.vat_rates import predict_missing_vat, predict_rates
from tests.brute_force.terms import TODAY, parse_date, date_range, group_by, trim
from tests.support.tables import read_rows, run_sql

HOLDOUT_START = date(2025, 7, 1)


@pytest.fixture
def large_dir(sample_root) -> str:
    return str(sample_root / "sf0.1")


def read_dated_lines(data_dir: str) -> list[dict]:
    lines = sorted(read_rows(data_dir, "order_lines"), key=itemgetter("line_id"))
    return [
        {
            **line,
            "day": parse_date(line["order_date"]),
            "customer": trim(line["email"]).lower(),
        }
        for line in lines
    ]


def test_every_sku_is_assigned_a_known_vat_rate(spark, data_dir):
    rates = {
        row["sku"]: row["vat_pct"]
        for row in run_sql(data_dir, render_statement("vat_dimension"))
    }
    sold_skus = {
        line["sku"] for line in read_rows(data_dir, "order_lines") if trim(line["sku"])
    }
    products = predict_missing_vat(spark, data_dir).collect()
    assert sorted(product.sku for product in products) == sorted(sold_skus | set(rates))
    assert all(product.listed_pct == rates.get(product.sku) for product in products)
    assert {product.predicted_pct for product in products} <= set(rates.values()) - {
        None
    }


def test_vat_prediction_has_no_label_leakage(spark):
    def predict(*products: tuple) -> dict:
        df = spark.createDataFrame(
            list(products), "sku string, product_name string, listed_pct int"
        )
        return dict(predict_rates(df).select("sku", "predicted_pct").collect())

    assert predict(("a", "könyv", 5), ("b", None, None)) == {"a": None, "b": 5}
    assert predict(("a", "könyv", 5), ("b", "KÖNYV", 27)) == {"a": 27, "b": 5}


def test_vat_accuracy_on_holdout_skus(spark, sample_root, out_dir):
    labeled = (
        predict_missing_vat(spark, str(sample_root / "sf0.01"), out_dir)
        .dropna(subset="listed_pct")
        .collect()
    )
    accuracy = np.mean(
        [product.predicted_pct == product.listed_pct for product in labeled]
    )
    assert accuracy >= 0.88
    assert spark.read.parquet(
        f"{out_dir}/predicted_vat_quality"
    ).first().accuracy == pytest.approx(accuracy)


def test_every_holdout_order_has_a_risk_score(spark, data_dir):
    first_lines = [
        lines[0]
        for lines in group_by(read_dated_lines(data_dir), "shop", "order_no").values()
    ]
    holdout = [
        line
        for line in first_lines
        if trim(line["order_no"]) and (line["day"] or date.min) >= HOLDOUT_START
    ]
    expected = [
        (x["shop"], x["order_no"], x["order_status"] in ("Törölve", "Visszaküldve"))
        for x in holdout
    ]
    scored = order_failure_risk(spark, data_dir).collect()
    assert sorted(order[:3] for order in scored) == sorted(expected)
    assert all(0 <= order.risk <= 1 for order in scored)


def test_risk_is_independent_of_holdout_labels_and_row_order(spark, odd_dir, landing):
    lines = read_dated_lines(odd_dir)[::-1]
    landing.add(
        order_lines=[
            (
                x | {"order_status": "Törölve"}
                if (x["day"] or HOLDOUT_START) >= HOLDOUT_START
                else x
            )
            for x in lines
        ]
    )
    original, perturbed = (
        sorted(order_failure_risk(spark, x).drop("failed").collect())
        for x in (odd_dir, landing.path)
    )
    assert original == perturbed


def test_risk_auc_and_calibration_on_holdout_orders(spark, large_dir, out_dir):
    scored = order_failure_risk(spark, large_dir, out_dir).toPandas()
    n_pos = scored.failed.sum()
    n_neg = (~scored.failed).sum()
    auc = (scored.risk.rank()[scored.failed].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= 0.72
    assert abs(scored.risk.mean() - scored.failed.mean()) <= 0.03
    metrics = spark.read.parquet(f"{out_dir}/failure_risk_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)


def test_forecast_covers_four_weeks_for_every_known_shop(spark, data_dir):
    revenue = {
        (row["shop"], row["order_day"]): row["revenue"]
        for row in run_sql(data_dir, render_statement("daily_totals"))
    }
    days = date_range(date(2025, 9, 15), date(2025, 10, 12))
    shops = {shop for shop, day in revenue if day < days[0]}
    forecast = revenue_forecast(spark, data_dir).collect()
    expected = [
        (shop, day, revenue.get((shop, day), 0))
        for shop in sorted(shops)
        for day in days
    ]
    assert sorted(row[:3] for row in forecast) == expected
    assert all(0 <= row.forecast_revenue < math.inf for row in forecast)


def test_forecast_ignores_data_after_training_cutoff(spark, odd_dir, landing):
    rows = read_rows(odd_dir, "day_orders")
    landing.add(
        day_orders=[
            x | {"net_total": 10**9} if x["order_day"] > date(2025, 9, 14) else x
            for x in rows
        ]
    )
    original, perturbed = (
        revenue_forecast(spark, x).drop("actual_revenue").collect()
        for x in (odd_dir, landing.path)
    )
    assert sorted(original) == sorted(perturbed)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, sample_root, size, out_dir):
    sample_dir = str(sample_root / size)
    revenue = {
        (x["shop"], x["order_day"]): float(x["revenue"])
        for x in run_sql(sample_dir, render_statement("daily_totals"))
    }
    rows = revenue_forecast(spark, sample_dir, out_dir).collect()
    actual, forecast = np.array(
        [(float(row.actual_revenue), row.forecast_revenue) for row in rows]
    ).T
    baseline = [
        revenue.get(
            (row.shop, date(2025, 9, 8) + timedelta(row.order_day.weekday())), 0
        )
        for row in rows
    ]
    rmse_scores = [
        math.sqrt(np.mean((predicted - actual) ** 2))
        for predicted in (forecast, baseline)
    ]
    assert rmse_scores[0] <= rmse_scores[1]
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.3)
    assert spark.read.parquet(f"{out_dir}/revenue_forecast_quality").first()[
        :2
    ] == pytest.approx(rmse_scores)


def check_segments(spark, data_dir: str, out_dir: str) -> None:
    lines = [
        line
        for line in read_dated_lines(data_dir)
        if line["customer"] and line["day"] and trim(line["order_no"])
    ]
    expected = [
        (
            customer,
            (TODAY - max(x["day"] for x in customer_lines)).days,
            len(group_by(customer_lines, "shop", "order_no")),
        )
        + (sum(line["net_total"] or 0 for line in customer_lines),)
        for customer, customer_lines in group_by(lines, "customer").items()
    ]
    rows = customer_segments(spark, data_dir, out_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(expected)
    profiles = (
        spark.read.parquet(f"{out_dir}/segment_profiles")
        .orderBy("mean_spend")
        .collect()
    )
    assert [profile[:2] for profile in profiles] == sorted(
        Counter(row.segment for row in rows).items()
    )
    if len(rows) < 1000:
        return

    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    squared_distances = np.array(
        [
            ((features - features[segments == i].mean(axis=0)) ** 2).sum(axis=1)
            for i in range(5)
        ]
    )
    assert (
        squared_distances[segments, range(len(rows))].sum() <= 0.4 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=0) == segments).mean() >= 0.9


def test_segments_are_compact_and_ordered_by_spend(spark, data_dir, out_dir):
    check_segments(spark, data_dir, out_dir)


def test_segments_are_independent_of_row_order(spark, odd_dir, landing):
    landing.add(order_lines=read_rows(odd_dir, "order_lines")[::-1])
    original, reordered = (
        sorted(customer_segments(spark, folder).collect())
        for folder in (odd_dir, landing.path)
    )
    assert original == reordered


def test_customers_with_identical_features_share_one_segment(spark, landing):
    line = {
        "shop": "bolt",
        "order_no": "R-1",
        "order_date": "2025-01-01",
        "net_total": 10,
    }
    landing.add(
        order_lines=[
            {**line, "line_id": i, "email": f"{i}@posta.example"} for i in range(7)
        ]
    )
    assert {
        row.segment for row in customer_segments(spark, landing.path).collect()
    } == {0}


def test_recommendations_exclude_purchased_skus_and_beat_popularity_baseline(
    spark, data_dir, out_dir
):
    train_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    for line in read_dated_lines(data_dir):
        if line["customer"] and line["day"] and trim(line["sku"]):
            (train_skus if line["day"] < HOLDOUT_START else holdout_skus)[
                line["customer"]
            ].add(line["sku"])
    buyer_counts = Counter(sku for skus in train_skus.values() for sku in skus)
    popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))

    recommendations = group_by(
        product_recommendations(spark, data_dir, out_dir).collect(), "customer"
    )
    assert set(recommendations) <= set(train_skus)
    hits = baseline_hits = 0
    for customer, purchased in train_skus.items():
        skus, expected_count = {row.sku for row in recommendations[customer]}, min(
            5, len(buyer_counts) - len(purchased)
        )
        assert sorted(row.suggestion_no for row in recommendations[customer]) == list(
            range(1, expected_count + 1)
        )
        assert len(skus - purchased) == expected_count and all(
            sku in buyer_counts for sku in skus
        )
        hits += bool(skus & holdout_skus[customer])
        baseline_hits += bool(
            holdout_skus[customer]
            & set(
                [
                    sku
                    for sku in popular_skus[: len(purchased) + 5]
                    if sku not in purchased
                ][:5]
            )
        )

    assert spark.read.parquet(f"{out_dir}/product_recommendations_quality").first() == (
        hits,
        baseline_hits,
    )
    if (
        sum(
            bool(holdout_skus[customer] - purchased)
            for customer, purchased in train_skus.items()
        )
        >= 500
    ):
        assert hits >= 1.15 * baseline_hits
