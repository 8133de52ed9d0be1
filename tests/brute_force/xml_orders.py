"""Brute-force reference implementations of the XML feed jobs, using a DOM parser."""

from datetime import date, datetime, timedelta
from functools import cache
from itertools import groupby
from operator import itemgetter
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from orderloom.plain_sql import render_statement
from orderloom.sources.xml_feed import ORDER_FIELDS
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
    trim,
)
from tests.support.tables import read_rows, run_sql

FIRST_TITLES = {"order_id": "Order_Id", "order_key": "Order_Key"}
RETAIL_GROUPS = ("", "Alapértelmezett", "SAP9-Törzsvásárló")


def document(body: str | None) -> minidom.Document | None:
    try:
        return minidom.parseString(body or "")
    except ExpatError:
        return None


def _children(element) -> list:
    return [node for node in element.childNodes if node.nodeType == node.ELEMENT_NODE]


def _find_elements(element, path: str) -> list:
    matches = [element]
    for tag in path.split("/"):
        matches = [
            child
            for parent in matches
            for child in _children(parent)
            if child.tagName == tag
        ]
    return matches


def _get_direct_text(element) -> str:
    text = ""
    for node in element.childNodes:
        if node.nodeType == node.ELEMENT_NODE:
            break
        text += (
            node.data
            if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
            else ""
        )
    return trim(text)


def _find_text(element, path: str) -> str:
    return next(map(_get_direct_text, _find_elements(element, path)), "")


@cache
def _deliveries(data_dir: str) -> list[dict]:
    rows = []
    for page in read_rows(data_dir, "xml_pages"):
        tree = document(page["body"])
        for position, order in enumerate(
            tree.getElementsByTagName("Order") if tree else [], 1
        ):
            row = {**page, "order_pos": position} | {
                name: _find_text(order, path) for name, path in ORDER_FIELDS.items()
            }
            sort_key = (
                moment(row["order_date_mod"]) or datetime.min,
                page["fetched_at"],
                page["page_id"],
                position,
            )
            rows.append(
                {
                    **row,
                    "element": order,
                    "rank": sort_key,
                    "day": parse_date(row["order_date"]),
                }
            )
    return sorted(rows, key=itemgetter("rank"))


def _read_retail_orders(data_dir: str) -> list[dict]:
    return [
        row
        for row in _deliveries(data_dir)
        if row["order_customer_group"] in RETAIL_GROUPS
    ]


def _get_latest_orders(rows: list[dict], as_of_date: date = date.max) -> list[dict]:
    eligible_rows = [
        row
        for row in rows
        if row["order_key"] and row["fetched_at"].date() <= as_of_date
    ]
    return list(
        {(row["shop"], row["order_key"]): row for row in eligible_rows}.values()
    )


def _read_xml_shops(data_dir: str) -> set[str]:
    return {
        entry["shop"]
        for entry in read_rows(data_dir, "shop_list")
        if entry["feed"] == "xml"
    }


def xml_order_scan(data_dir):
    return [
        select_columns(row, "page_id", "order_pos", "shop", "fetched_at", *ORDER_FIELDS)
        for row in _read_retail_orders(data_dir)
    ]


def xml_order_upsert(data_dir):
    return [
        select_columns(row, "shop", "page_id", "fetched_at", *ORDER_FIELDS)
        for row in _get_latest_orders(_read_retail_orders(data_dir))
    ]


def date_bounded_scan(data_dir, first_day=date(2025, 7, 1), last_day=TODAY):
    for order in _get_latest_orders(_read_retail_orders(data_dir), last_day):
        if order["day"] and first_day <= order["day"] <= last_day:
            yield {
                "order_day": order["day"],
                **select_columns(order, "shop", *ORDER_FIELDS),
            }


def xml_order_items(data_dir):
    for order in _get_latest_orders(_read_retail_orders(data_dir)):
        for position, item in enumerate(
            _find_elements(order["element"], "Items/Item"), 1
        ):
            name = _find_text(item, "Name")
            if (
                "szállítási költség" not in name.lower()
                and "utánvét kezelési költség" not in name.lower()
            ):
                amounts = {
                    "quantity": parse_decimal(_find_text(item, "Quantity")),
                    "price_net": parse_decimal(_find_text(item, "PriceNet")),
                }
                item_key = {
                    **select_columns(order, "shop", "order_key"),
                    "item_pos": position,
                }
                yield {
                    **item_key,
                    "sku": _find_text(item, "Sku"),
                    "item_name": name,
                    **amounts,
                }


def leaves(element, path_segments: tuple[str, ...] = ()):
    for name, value in element.attributes.items():
        yield "/".join([*path_segments, f"@{name}"]), value
    if not _children(element):
        yield "/".join(path_segments), _get_direct_text(element)
    for tag in {child.tagName for child in _children(element)}:
        siblings = _find_elements(element, tag)
        for position, child in enumerate(siblings, 1):
            yield from leaves(
                child,
                (*path_segments, f"{tag}[{position}]" if len(siblings) > 1 else tag),
            )


def flatten_xml(data_dir):
    for order in _deliveries(data_dir):
        for path, value in leaves(order["element"]):
            yield {
                **select_columns(order, "page_id", "order_pos"),
                "leaf_path": path,
                "leaf_value": value,
            }


def today_orders(data_dir):
    today_by_shop = group_by(
        [
            order
            for order in _get_latest_orders(_read_retail_orders(data_dir), TODAY)
            if order["day"] == TODAY
        ],
        "shop",
    )
    for shop in _read_xml_shops(data_dir):
        yield from (
            {"orders": None, **select_columns(order, "shop", *ORDER_FIELDS)}
            for order in today_by_shop[shop]
        )
        if not today_by_shop[shop]:
            yield {"shop": shop, "orders": 0, **dict.fromkeys(ORDER_FIELDS, "")}


def rolling_day_replace(data_dir):
    rows = _read_retail_orders(data_dir)
    first_run_date = min((row["fetched_at"].date() for row in rows), default=TODAY)
    for (shop, day), block in replay_daily_runs(
        lambda run_date: _get_latest_orders(rows, run_date), first_run_date
    ).items():
        metadata = {
            "shop": shop,
            "batch_label": f"{day:%Y.%m.%d}",
            "orders_on_day": len(block),
        }
        yield from (
            {**metadata, **select_columns(order, *ORDER_FIELDS)} for order in block
        )


def monthly_week_batches(data_dir):
    return replay_weekly_runs(
        lambda run_date: _get_latest_orders(_read_retail_orders(data_dir), run_date),
        "order_id",
        list(ORDER_FIELDS),
    )


def combine_parts(data_dir):
    yield from (
        {**row, "section": "Ma", "batch_label": "", "orders_on_day": None}
        for row in today_orders(data_dir)
    )
    yield from (
        {**row, "section": "Napok", "orders": None}
        for row in rolling_day_replace(data_dir)
    )


def all_shops_run(data_dir):
    jobs = today_orders, rolling_day_replace, monthly_week_batches, combine_parts
    today_rows, day_rows, week_rows, combined_rows = (
        group_by(job(data_dir), "shop") for job in jobs
    )
    for shop in _read_xml_shops(data_dir) - {"hintarix"}:
        yield {
            "shop": shop,
            "today_orders": sum(row["orders"] is None for row in today_rows[shop]),
            "day_blocks": len(group_by(day_rows[shop], "batch_label")),
            "day_rows": len(day_rows[shop]),
            "week_blocks": len(group_by(week_rows[shop], "batch_month", "batch_label")),
            "week_rows": len(week_rows[shop]),
            "combined_rows": len(combined_rows[shop]),
        }


def month_sheet_layout(data_dir):
    return build_month_sheets(monthly_week_batches(data_dir), "order_key", FIRST_TITLES)


def daily_xml_archive(data_dir):
    orders_by_shop_day = group_by(
        _get_latest_orders(_deliveries(data_dir), TODAY), "shop", "day"
    )
    fields = "order_key", "order_date_mod", "order_status"
    for shop in _read_xml_shops(data_dir):
        for name, day in (("today", TODAY), ("yesterday", TODAY - timedelta(days=1))):
            metadata = {
                "shop": shop,
                "document": name,
                "order_day": day,
                "element_count": None,
                "attribute_count": None,
            }
            for order in orders_by_shop_day[shop, day]:
                descendants = order["element"].getElementsByTagName("*")
                attribute_count = sum(
                    len(element.attributes)
                    for element in (order["element"], *descendants)
                )
                yield {
                    **metadata,
                    **select_columns(order, *fields),
                    "element_count": len(descendants),
                    "attribute_count": attribute_count,
                }
            if not orders_by_shop_day[shop, day]:
                yield {**metadata, **dict.fromkeys(fields), "order_key": ""}


def get_archived_orders(data_dir: str, weeks_ago: int) -> tuple[str, list[dict]]:
    monday = date(2025, 10, 13) - timedelta(weeks=weeks_ago)
    sunday = monday + timedelta(days=6)
    orders = [
        order
        for order in _get_latest_orders(_deliveries(data_dir))
        if monday <= (order["day"] or date.min) <= sunday
    ]
    return f"{monday:%Y.%m.%d}-{sunday:%Y.%m.%d}", orders


def weekly_xml_archive(data_dir):
    for weeks_ago in range(1, 7):
        label, week_orders = get_archived_orders(data_dir, weeks_ago)
        for shop in {page["shop"] for page in read_rows(data_dir, "xml_pages")}:
            item_counts = [
                len(_find_elements(order["element"], "Items/Item"))
                for order in week_orders
                if order["shop"] == shop
            ]
            counts = {"orders": len(item_counts), "item_count": sum(item_counts)}
            yield {"shop": shop, "weeks_ago": weeks_ago, "week_label": label, **counts}


def order_status_history(data_dir):
    timestamped_rows = [
        row
        for row in _read_retail_orders(data_dir)
        if row["order_key"] and moment(row["order_date_mod"])
    ]
    for (shop, key), versions in group_by(
        timestamped_rows, "shop", "order_key"
    ).items():
        status_by_time = {
            version["rank"][0]: version["order_status"] for version in versions
        }
        start_times = [
            next(times) for _, times in groupby(status_by_time, status_by_time.get)
        ]
        for period_no, (start, end) in enumerate(
            zip(start_times, [*start_times[1:], None]), 1
        ):
            period = {
                "period_no": period_no,
                "order_status": status_by_time[start],
                "valid_from": start,
                "valid_to": end,
            }
            yield {"shop": shop, "order_key": key, **period}


def _aggregate_totals(rows: list[dict], keys: list[str], amount_column: str):
    for group in group_by(rows, *keys).values():
        yield group, {
            **select_columns(group[0], *keys),
            "orders": len(group),
            amount_column: sum(row[amount_column] for row in group),
        }


def _read_orders_with_amounts(data_dir: str) -> list[dict]:
    return [
        {
            **order,
            "currency": order["order_currency"],
            "payment_type": order["order_payment_type"],
        }
        | {
            "gross": parse_decimal(order["order_sum_price_gross"]) or 0,
            "unpaid": parse_decimal(order["order_unpaid"]) or 0,
        }
        for order in _get_latest_orders(_read_retail_orders(data_dir))
    ]


def campaign_revenue(data_dir):
    utm_tags = ["utm_source", "utm_medium", "utm_campaign"]
    orders = [
        order | {tag: order[f"order_{tag}"].lower() for tag in utm_tags}
        for order in _read_orders_with_amounts(data_dir)
    ]
    for group, totals in _aggregate_totals(
        orders, ["shop", *utm_tags, "currency"], "gross"
    ):
        yield {
            **totals,
            "customers": len(
                {order["order_customer_email"].lower() for order in group} - {""}
            ),
        }


def unpaid_order_aging(data_dir):
    def get_age_band(day: date | None) -> str:
        if day is None:
            return "unknown"
        age_days = (TODAY - day).days
        return ["0-7", "8-30", "31-90", "over 90"][
            (age_days > 7) + (age_days > 30) + (age_days > 90)
        ]

    unpaid_orders = [
        {**order, "age_band": get_age_band(order["day"])}
        for order in _read_orders_with_amounts(data_dir)
        if order["unpaid"] > 0
    ]
    return [
        totals
        for _, totals in _aggregate_totals(
            unpaid_orders, ["shop", "currency", "payment_type", "age_band"], "unpaid"
        )
    ]


def stream_status_board(data_dir):
    return [
        totals
        for _, totals in _aggregate_totals(
            _read_orders_with_amounts(data_dir),
            ["shop", "order_status", "currency"],
            "unpaid",
        )
    ]


def stream_xml_ingest(data_dir):
    columns = ["shop", *ORDER_FIELDS]
    return [
        dict(zip(columns, version))
        for version in group_by(_read_retail_orders(data_dir), *columns)
    ]


def xml_export_reconciliation(data_dir):
    exported_orders = {
        (row["shop"], row["order_no"]): row
        for row in run_sql(data_dir, render_statement("current_day_orders"))
    }
    for order in _get_latest_orders(_read_retail_orders(data_dir)):
        export_row = exported_orders.get((order["shop"], order["order_key"]), {})
        verdicts = {
            "not_exported": not export_row,
            "day_differs": order["day"] != export_row.get("order_day"),
            "status_differs": order["order_status"]
            != (export_row.get("order_status") or ""),
            "match": True,
        }
        yield select_columns(order, "shop", "order_key") | {
            "feed_day": order["day"],
            "feed_status": order["order_status"],
            "export_day": export_row.get("order_day"),
            "export_status": export_row.get("order_status"),
            "verdict": next(
                verdict for verdict, applies in verdicts.items() if applies
            ),
        }
