"""Brute-force reference implementations of cross-feed jobs and order line jobs not expressible in SQL."""

from collections import defaultdict
from operator import itemgetter

from orderloom.plain_sql import render_statement
from tests.brute_force import json_orders, xml_orders
from tests.brute_force.terms import (
    TODAY,
    to_ascii_identifier,
    parse_date,
    date_range,
    group_by,
    moment,
    normalised,
    parse_decimal,
    sheet_rows,
    trim,
)
from tests.support.tables import read_rows, run_sql


def paged_fetch_audit(data_dir, xml_page_cap=2000):
    stubs = group_by(json_orders.json_envelope_unnest(data_dir), "page_id")

    def count_orders(feed: str, page: dict) -> int | None:
        if feed == "json":
            body = json_orders.parse_json_object(page["body"])
            return (
                None if body is None or "error" in body else len(stubs[page["page_id"]])
            )
        tree = xml_orders.document(page["body"])
        return (
            len(tree.getElementsByTagName("Order"))
            if tree and tree.documentElement.tagName != "Error"
            else None
        )

    for feed in ("xml", "json"):
        landed_pages = sorted(
            read_rows(data_dir, f"{feed}_pages"), key=itemgetter("page_id")
        )
        for (shop, request_id), pages in group_by(
            landed_pages, "shop", "request_id"
        ).items():
            valid_pages = {
                page["page_no"]: page
                for page in pages
                if count_orders(feed, page) is not None
            }
            order_counts, outcome = [], "incomplete"
            while outcome == "incomplete" and (
                page := valid_pages.get(len(order_counts))
            ):
                order_counts.append(count_orders(feed, page))
                if order_counts[-1] < page["page_size"]:
                    outcome = "complete"
                elif feed == "xml" and len(order_counts) == xml_page_cap:
                    outcome = "capped"
            counts = {
                "landed_pages": len(pages),
                "pages_read": len(order_counts),
                "orders_read": sum(order_counts),
            }
            yield {
                "feed": feed,
                "shop": shop,
                "request_id": request_id,
                **counts,
                "outcome": outcome,
            }


def unified_orders(data_dir):
    def build_row(
        feed: str, order: dict, key_column: str, ordered_at, gross, source_columns: str
    ) -> dict:
        target_columns = [
            "email",
            "customer_group",
            "city",
            "country",
            "payment_mode",
            "currency",
        ]
        text_fields = {
            target: trim(order.get(source)) or None
            for target, source in zip(target_columns, source_columns.split())
        }
        text_fields["email"] = text_fields["email"] and text_fields["email"].lower()
        typed_fields = {"ordered_at": ordered_at, "gross": gross}
        return {
            "feed": feed,
            "shop": order["shop"],
            "order_key": order[key_column],
            **typed_fields,
            **text_fields,
        }

    for order in xml_orders.xml_order_upsert(data_dir):
        source_columns = """order_customer_email order_customer_group order_shipping_city order_shipping_country
            order_payment_name order_currency"""
        gross = parse_decimal(order["order_sum_price_gross"])
        yield build_row(
            "xml",
            order,
            "order_key",
            moment(order["order_date"]),
            gross,
            source_columns,
        )
    for order in json_orders.json_order_table(data_dir):
        source_columns = "email customer_group shipping_city shipping_country_name payment_method_name nothing"
        yield build_row(
            "json",
            order,
            "order_ref",
            order["date_created"],
            order["total"],
            source_columns,
        )


def normalise_text(data_dir):
    spellings_by_city = defaultdict(list)
    for line in sorted(read_rows(data_dir, "order_lines"), key=itemgetter("line_id")):
        spellings_by_city[normalised(line["city"])].append(line["city"])
    for key, spellings in spellings_by_city.items():
        counts = {
            "spellings": len(set(spellings) - {None}),
            "line_count": len(spellings),
        }
        yield {
            "city_key": key,
            "first_spelling": spellings[0],
            "ascii_key": to_ascii_identifier(key),
            **counts,
        }


def _edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def suggest_shipping_labels(data_dir):
    rules = read_rows(data_dir, "shipping_rules")
    classified_lines = run_sql(data_dir, render_statement("classify_shipping"))
    unmatched_ids = {
        line["line_id"] for line in classified_lines if line["outcome"] == "unmatched"
    }
    lines = [
        line
        for line in read_rows(data_dir, "order_lines")
        if line["line_id"] in unmatched_ids
    ]
    for mode, mode_lines in group_by(
        [line for line in lines if trim(line["shipping_mode"])], "shipping_mode"
    ).items():
        candidates = [
            (
                _edit_distance(trim(mode).lower(), rule["match_text"].lower()),
                rule["rule_no"],
                rule["shipping_label"],
            )
            for rule in rules
        ]
        best_match = dict(
            zip(
                ["distance", "rule_no", "suggested_label"],
                min(candidates, default=[None] * 3),
            )
        )
        yield {"shipping_mode": mode, "line_count": len(mode_lines), **best_match}


def frequent_baskets(data_dir):
    orders_by_sku = defaultdict(set)
    for line in read_rows(data_dir, "order_lines"):
        if trim(line["order_no"]) and trim(line["sku"]):
            orders_by_sku[line["sku"]].add((line["shop"], line["order_no"]))
    basket_count = len(set().union(*orders_by_sku.values()))
    min_support_count = max(3, basket_count / 1000)
    frequent_items = {
        sku: orders
        for sku, orders in orders_by_sku.items()
        if len(orders) >= min_support_count
    }
    itemsets = [([sku], orders) for sku, orders in frequent_items.items()]
    while itemsets:
        candidates = [
            ([*skus, sku], orders & frequent_items[sku])
            for skus, orders in itemsets
            for sku in frequent_items
            if sku > skus[-1]
        ]
        itemsets = [
            (skus, orders)
            for skus, orders in candidates
            if len(orders) >= min_support_count
        ]
        for skus, orders in itemsets:
            yield {
                "skus": skus,
                "set_size": len(skus),
                "baskets": len(orders),
                "support": len(orders) / basket_count,
            }


def day_sheet_layout(data_dir):
    feeds = [
        (
            "xml",
            xml_orders.rolling_day_replace,
            xml_orders.FIRST_TITLES,
            "order_key",
            "%Y.%m.%d",
        ),
        (
            "json",
            json_orders.rolling_day_replace_json,
            json_orders.LEADING_HEADERS,
            "order_ref",
            "%Y-%m-%d",
        ),
    ]
    for feed, build_blocks, header, key_column, day_format in feeds:
        for shop, orders in group_by(
            sorted(build_blocks(data_dir), key=itemgetter(key_column)), "shop"
        ).items():
            orders_by_label, blocks = group_by(orders, "batch_label"), []
            for day in reversed(date_range(parse_date(min(orders_by_label)), TODAY)):
                day_orders = orders_by_label[f"{day:{day_format}}"]
                cells = list(map(itemgetter(*header), day_orders))
                count = day_orders[0]["orders_on_day"] if day_orders else 0
                blocks.append(
                    (f"Day: {day:{day_format}}", cells, "Orders on day:", count)
                )
            yield from (
                {"feed": feed, "shop": shop, **row}
                for row in sheet_rows(tuple(header.values()), blocks, 3)
            )
