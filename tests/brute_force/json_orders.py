"""Brute-force reference implementations of the JSON feed jobs."""

import json
import re
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cache
from operator import itemgetter

from orderloom.business import NON_ORDER_ID_KEYWORDS, ORDER_ID_NAMES
from orderloom.sources.json_feed import DETAIL_FIELDS
from tests.brute_force.terms import (
    TODAY,
    parse_date,
    group_by,
    moment,
    build_month_sheets,
    parse_decimal,
    select_columns,
    replay_daily_runs,
    replay_weekly_runs,
)
from tests.support.tables import read_rows

LEADING_HEADERS = {"inner_id": "innerId", "invoice_id": "invoiceId"}
ORDER_KEY_COLUMNS = ("shop", "order_ref")


@dataclass
class RawJsonLiteral:
    text: str


def parse_json_object(body: str | None) -> dict | None:
    try:
        value = json.loads(
            body or "",
            parse_int=RawJsonLiteral,
            parse_float=RawJsonLiteral,
            parse_constant=int,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _get_by_path(value: object, path: str) -> object:
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _to_text(value: object) -> str | None:
    match value:
        case RawJsonLiteral(text) | str(text):
            return text
        case bool():
            return str(value).lower()
    return None


@cache
def json_envelope_unnest(data_dir):
    rows = []
    for page in read_rows(data_dir, "json_pages"):
        item_lists = [
            _get_by_path(parse_json_object(page["body"]), path)
            for path in ("items", "response.items")
        ]
        for position, stub in enumerate(
            next((x for x in item_lists if isinstance(x, list) and x), []), 1
        ):
            links = [_get_by_path(stub, path) for path in ("href", "_links.self.href")]
            link = next((x for x in links if isinstance(x, str) and x), None)
            stub_id = (
                None
                if isinstance(_get_by_path(stub, "id"), bool)
                else _to_text(_get_by_path(stub, "id"))
            )
            order_ref = (
                re.split("[?#]", link.rstrip("/"))[0].rpartition("/")[2]
                if link
                else stub_id
            )
            rows.append(
                {
                    **select_columns(page, "page_id", "shop", "fetched_at"),
                    "stub_pos": position,
                    "link": link,
                    "order_ref": order_ref,
                }
            )
    return rows


@cache
def _read_order_details(data_dir: str) -> list[dict]:
    """Return parseable order details, oldest first, deduplicated by fetch ID and with customer groups resolved."""
    group_names = {
        group["group_id"]: group["group_name"]
        for group in read_rows(data_dir, "customer_groups")
    }
    details = {}
    for row in read_rows(data_dir, "json_orders"):
        if (order := parse_json_object(row["body"])) is None:
            continue
        if isinstance(link := _get_by_path(order, "customerGroup.href"), str):
            order["customerGroup"] = group_names.get(link.rpartition("/")[2], "Unknown")
        fields = {name: _to_text(order.get(key)) for name, key in DETAIL_FIELDS.items()}
        typed_fields = {
            name: parse_decimal(fields[name])
            for name in ("total", "shipping_method_tax_rate")
        }
        typed_fields |= {
            "date_created": moment(fields["date_created"]),
            "day": parse_date(fields["date_created"]),
        }
        details[row["fetch_id"]] = {**row, **fields, **typed_fields, "tree": order}
    return sorted(details.values(), key=itemgetter("fetched_at", "fetch_id"))


def _orders(data_dir: str, as_of_date: date = date.max) -> list[dict]:
    stubs, details = (
        group_by(
            [row for row in rows if row["fetched_at"].date() <= as_of_date],
            *ORDER_KEY_COLUMNS,
        )
        for rows in (json_envelope_unnest(data_dir), _read_order_details(data_dir))
    )
    return [
        {**fetches[-1], "listings": len(stubs[order_key])}
        for order_key, fetches in details.items()
        if stubs[order_key]
    ]


def json_order_table(data_dir):
    return [
        select_columns(
            order, *ORDER_KEY_COLUMNS, "fetch_id", "listings", *DETAIL_FIELDS
        )
        for order in _orders(data_dir)
    ]


def stub_detail_gaps(data_dir):
    stubs = group_by(json_envelope_unnest(data_dir), *ORDER_KEY_COLUMNS)
    fetches = group_by(read_rows(data_dir, "json_orders"), *ORDER_KEY_COLUMNS)
    for order_key in ({key for key in stubs if key[1]} | set(fetches)) - set(
        group_by(_orders(data_dir), *ORDER_KEY_COLUMNS)
    ):
        yield dict(zip(ORDER_KEY_COLUMNS, order_key)) | {
            "gap": (
                "unlisted"
                if not stubs[order_key]
                else "unreadable" if fetches[order_key] else "never_fetched"
            ),
            "listings": len(stubs[order_key]),
            "fetches": len(group_by(fetches[order_key], "fetch_id")),
            "first_listed_at": min(
                (stub["fetched_at"] for stub in stubs[order_key]), default=None
            ),
        }


def today_orders_json(data_dir):
    today_by_shop = group_by(
        [order for order in _orders(data_dir, TODAY) if order["day"] == TODAY], "shop"
    )
    for shop in {
        entry["shop"]
        for entry in read_rows(data_dir, "shop_list")
        if entry["feed"] == "json"
    }:
        rows = [
            {**select_columns(order, "order_ref", *DETAIL_FIELDS), "orders": None}
            for order in today_by_shop[shop]
        ]
        for row in rows or [
            {"order_ref": "", "orders": 0, **dict.fromkeys(DETAIL_FIELDS)}
        ]:
            yield {"shop": shop, "created_at": TODAY, **row}


def rolling_day_replace_json(data_dir):
    first_run_date = min(
        (row["fetched_at"].date() for row in _read_order_details(data_dir)),
        default=TODAY,
    )
    for (shop, day), block in replay_daily_runs(
        lambda run_date: _orders(data_dir, run_date), first_run_date
    ).items():
        metadata = {
            "shop": shop,
            "batch_label": str(day),
            "orders_on_day": len(group_by(block, "inner_id")),
        }
        yield from (
            {**metadata, **select_columns(order, "order_ref", *DETAIL_FIELDS)}
            for order in block
        )


def month_sheet_layout_json(data_dir):
    return build_month_sheets(
        monthly_week_batches_json(data_dir), "order_ref", LEADING_HEADERS
    )


def monthly_week_batches_json(data_dir):
    return replay_weekly_runs(
        lambda run_date: _orders(data_dir, run_date),
        "inner_id",
        ["order_ref", *DETAIL_FIELDS],
    )


def stream_stub_detail_join(data_dir):
    details = group_by(_read_order_details(data_dir), *ORDER_KEY_COLUMNS)
    for stub in json_envelope_unnest(data_dir):
        for detail in details[stub["shop"], stub["order_ref"]]:
            fetch_delay = detail["fetched_at"] - stub["fetched_at"]
            if timedelta(0) <= fetch_delay <= timedelta(hours=1):
                fields = select_columns(
                    detail,
                    "fetch_id",
                    *ORDER_KEY_COLUMNS,
                    "inner_id",
                    "total",
                    "customer_group",
                )
                yield {
                    **select_columns(stub, "page_id", "stub_pos"),
                    **fields,
                    "wait_seconds": fetch_delay.seconds,
                }


def _flatten_json(path: str, value: object) -> list[tuple]:
    if isinstance(value, dict):
        return [
            leaf
            for key, child in value.items()
            for leaf in _flatten_json(f"{path}.{key}", child)
        ]
    if isinstance(value, list):
        return [
            leaf
            for position, child in enumerate(value, 1)
            for leaf in _flatten_json(f"{path}[{position}]", child)
        ]
    return [(path[1:], _to_text(value))]


@cache
def flat_orders(data_dir: str) -> list[dict]:
    latest_orders = [
        fetches[-1]
        for fetches in group_by(
            _read_order_details(data_dir), *ORDER_KEY_COLUMNS
        ).values()
    ]
    return [
        {
            **select_columns(order, *ORDER_KEY_COLUMNS, "day"),
            "leaves": dict(_flatten_json("", order["tree"])),
        }
        for order in latest_orders
    ]


def flatten_json(data_dir):
    for order in flat_orders(data_dir):
        for path, value in order["leaves"].items():
            yield {
                **select_columns(order, *ORDER_KEY_COLUMNS),
                "leaf_path": path,
                "leaf_value": value,
            }


def _count_distinct(orders: list[dict], path: str) -> int:
    return len({order["leaves"].get(path) for order in orders})


def _rank_candidate_keys(orders: list[dict]) -> list[str]:
    paths = {
        path
        for order in orders
        for path in order["leaves"]
        if path.lower().endswith("id")
    }
    candidates = [
        path
        for path in paths
        if not re.search("|".join(NON_ORDER_ID_KEYWORDS), path.lower())
    ]
    return sorted(
        candidates, key=lambda path: (_count_distinct(orders, path), path), reverse=True
    )


def best_id_column(data_dir):
    for shop, orders in group_by(flat_orders(data_dir), "shop").items():
        for rank, path in enumerate(_rank_candidate_keys(orders), 1):
            yield {
                "shop": shop,
                "leaf_path": path,
                "distinct_values": _count_distinct(orders, path),
                "id_rank": rank,
            }


def distinct_order_estimate(data_dir):
    for (shop, day), orders in group_by(flat_orders(data_dir), "shop", "day").items():
        paths = sorted(
            {path for order in orders for path in order["leaves"]}, reverse=True
        )
        candidates = [
            ("name", path)
            for name in ORDER_ID_NAMES
            for path in paths
            if path.lower() == name.lower()
        ]
        candidates += [("cardinality", path) for path in _rank_candidate_keys(orders)]
        found_by, path = candidates[0] if candidates else ("rows", None)
        estimate = {
            "id_path": path,
            "orders": _count_distinct(orders, path) if candidates else len(orders),
        }
        yield {
            "shop": shop,
            "batch_label": str(day or "undated"),
            "found_by": found_by,
            **estimate,
        }
