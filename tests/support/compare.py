"""Order-insensitive row comparison helpers."""

import math
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | Iterable[dict]) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [
        f"{v + 0:.12f}" if isinstance(v, Decimal | int) else repr(v)
        for v in values
        if not isinstance(v, float)
    ]
    return exact_values, [value for value in values if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-7)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that columns and rows match, ignoring order. Only floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row.keys() == expected_row.keys(), row.keys() ^ expected_row.keys()
        differences = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_equal(row[name], expected_row[name])
        }
        assert (
            not differences
        ), f"{differences} in {row}; {len(actual_rows)} rows, expected {len(expected_rows)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus {actual_rows[len(expected_rows) :][:3]}, missing {expected_rows[len(actual_rows) :][:3]}"
