"""Brute-force reference implementations of the export file jobs."""

from collections import Counter
from decimal import ROUND_UP, Decimal
from functools import cache
from itertools import count
from operator import itemgetter

from orderloom import business
from orderloom.business import EXPORT_HEADERS
from orderloom.plain_sql import render_statement
from tests.brute_force.terms import (
    to_ascii_identifier,
    round_to_cents,
    group_by,
    moment,
    normalised,
    parse_decimal,
    select_columns,
    trim,
)
from tests.support.tables import read_rows, run_sql

AMOUNT_COLUMNS = ("net_total", "discount", "shipping_fee", "handling_fee")
PUBLISHED_COLUMNS = """
    rendeles_szam vasarlo_csoport e_mail datum szallitasi_mod fizetesi_mod megrendeles_statusz szall__varos
    szall__ir_ szall__orszag adoszam szallitasi_dij kezelesi_koltseg kedvezmeny termek_nev cikkszam mennyiseg
    termek_egysegara netto_osszesen bolt_neve
""".split()


def parse_csv(text: str) -> list[list[str]]:
    """Parse CSV text one character at a time. Return no rows if a quoted field is unterminated."""
    text = text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    rows = []
    row = []
    cell = ""
    state = "fresh"
    pos = 0
    while pos < len(text):
        char, pair = text[pos], text[pos : pos + 2]
        pos += 1
        if state == "quoted":
            if pair == '""':
                cell, pos = cell + '"', pos + 1
            elif char == '"':
                state = "plain"
            else:
                cell += char
        elif char == "\n":
            rows += [[*row, cell]] if row or state != "fresh" else []
            row, cell, state = [], "", "fresh"
        elif char == ",":
            row, cell, state = [*row, cell], "", "fresh"
        elif char == '"' and state == "fresh":
            state = "quoted"
        elif pair != "\r\n":
            cell, state = cell + char, "plain"
    return (
        []
        if state == "quoted"
        else rows + ([[*row, cell]] if row or state != "fresh" else [])
    )


@cache
def _read_export_files(data_dir: str) -> list[dict]:
    routes = {
        route["file_id"]: route
        for route in run_sql(data_dir, render_statement("export_file_routing"))
    }
    files = []
    for file in read_rows(data_dir, "export_files"):
        header, *raw_records = parse_csv(file["csv_text"] or "") or [[]]
        records = [
            (record + [""] * len(header))[: len(header)] for record in raw_records
        ]
        route = routes.get(file["file_id"], {"file_role": None})
        files.append(
            {**file, **route, "header": header, "raw": raw_records, "records": records}
        )
    return sorted(files, key=itemgetter("run_at"))


def _read_files_with_role(data_dir: str, role: str) -> list[dict]:
    return [file for file in _read_export_files(data_dir) if file["file_role"] == role]


def _record_to_dict(header: list[str], record: list[str]) -> dict[str, str | None]:
    return {name: cell or None for name, cell in reversed(list(zip(header, record)))}


def records(data_dir):
    for file in _read_export_files(data_dir):
        for record_no, (cells, raw_cells) in enumerate(
            zip(file["records"], file["raw"]), 1
        ):
            yield {
                **select_columns(file, "file_id", "file_name"),
                "record_no": record_no,
                "cells": cells,
                "ragged": cells != raw_cells,
            }


def filled_cells(data_dir):
    for file in _read_export_files(data_dir):
        for record_no, record in enumerate(file["records"], 1):
            for column_no, (header, text) in enumerate(zip(file["header"], record), 1):
                if text:
                    cell_key = {
                        "file_id": file["file_id"],
                        "record_no": record_no,
                        "column_no": column_no,
                    }
                    yield {**cell_key, "header": header, "cell_text": text}


def safe_headers(data_dir):
    def reserve_unique_name(name: str, used_names: set[str]) -> str:
        unique_name = (
            name
            if name not in used_names
            else next(
                f"{name}_{n}" for n in count(2) if f"{name}_{n}" not in used_names
            )
        )
        used_names.add(unique_name)
        return unique_name

    for file in _read_export_files(data_dir):
        readable_names, safe_names = set(), set()
        for column_no, header in enumerate(file["header"], 1):
            if header and not header.startswith("Unnamed"):
                readable_name = reserve_unique_name(
                    header.replace(" ", "_"), readable_names
                )
                names = {
                    "readable_name": readable_name,
                    "safe_name": reserve_unique_name(
                        to_ascii_identifier(readable_name), safe_names
                    ),
                }
                yield {
                    "file_id": file["file_id"],
                    "column_no": column_no,
                    "header": header,
                    **names,
                }


def export_type_inference(data_dir):
    type_checks = {
        "empty": lambda cell: False,
        "integer": lambda cell: parse_decimal(cell) is not None
        and not set(cell) & set(".,"),
        "decimal": lambda cell: parse_decimal(cell) is not None,
        "timestamp": moment,
        "string": lambda cell: True,
    }
    for file in _read_export_files(data_dir):
        for index, header in enumerate(file["header"]):
            cells = [record[index] for record in file["records"] if trim(record[index])]
            inferred_type = next(
                name for name, check in type_checks.items() if all(map(check, cells))
            )
            column = {
                "file_id": file["file_id"],
                "column_no": index + 1,
                "header": header,
            }
            yield {**column, "filled_cells": len(cells), "inferred_type": inferred_type}


def union_records(data_dir) -> dict[tuple, dict]:
    return {
        (file["file_id"], record_no): _record_to_dict(
            [normalised(name) for name in file["header"]], record
        )
        for file in _read_export_files(data_dir)
        for record_no, record in enumerate(file["records"], 1)
    }


def union_ragged(data_dir):
    all_records = union_records(data_dir).values()
    file_counts = Counter(
        key
        for file in _read_export_files(data_dir)
        for key in set(map(normalised, file["header"]))
        if key
    )
    for key, file_count in file_counts.items():
        cells = [record[key] for record in all_records if record.get(key)]
        counts = {
            "filled_cells": len(cells),
            "null_cells": len(all_records) - len(cells),
        }
        yield {
            "header_key": key,
            "file_count": file_count,
            **counts,
            "distinct_values": len(set(cells)),
        }


def align_to_header(data_dir):
    def build_column_keys(header: list[str]) -> list[tuple]:
        return [(name, header[:index].count(name)) for index, name in enumerate(header)]

    for files in group_by(_read_files_with_role(data_dir, "year"), "shop").values():
        target_columns = build_column_keys(files[0]["header"])
        for file in files:
            source_columns = build_column_keys(file["header"])
            for record_no, record in enumerate(file["records"], 1):
                yield select_columns(file, "file_id", "shop") | {
                    "record_no": record_no,
                    "header_file_id": files[0]["file_id"],
                    "cells": [
                        dict(zip(source_columns, record)).get(column, "")
                        for column in target_columns
                    ],
                    "missing_columns": len(set(target_columns) - set(source_columns)),
                    "dropped_columns": len(set(source_columns) - set(target_columns)),
                }


def _unit_price(exact: dict, normalised_row: dict) -> Decimal | None:
    def parse_first_match(aliases: tuple[str, ...]) -> Decimal | None:
        return parse_decimal(
            next(
                (normalised_row[alias] for alias in aliases if alias in normalised_row),
                None,
            )
        )

    if "Termék egységára" in exact:
        return parse_decimal(exact["Termék egységára"])
    if set(normalised_row) & set(business.UNIT_PRICE_ALIASES):
        return parse_first_match(business.UNIT_PRICE_ALIASES)
    total = parse_first_match(business.NET_TOTAL_ALIASES)
    quantity = parse_first_match(business.QUANTITY_ALIASES)
    return total / quantity if total is not None and quantity else None


def _cleaned(file: dict):
    for record_no, record in enumerate(file["records"], 1):
        raw_row = _record_to_dict(file["header"], record)
        row = {
            name.replace("order_date", "order_month"): raw_row.get(header)
            for name, header in EXPORT_HEADERS.items()
        }
        row |= {
            name: round_to_cents(parse_decimal(row[name])) for name in AMOUNT_COLUMNS
        }
        row["unit_net_price"] = round_to_cents(
            _unit_price(
                raw_row, _record_to_dict(list(map(normalised, file["header"])), record)
            )
        )
        row["order_month"] = (
            ordered_at := moment(row["order_month"])
        ) and f"{ordered_at:%Y.%m}"
        if "Vásárló csoport" in raw_row and not trim(row["customer_group"]):
            row["customer_group"] = "|"
        yield {
            "file_id": file["file_id"],
            "record_no": record_no,
            **row,
            "shop": file["shop"],
        }


def clean_export(data_dir):
    return [
        row
        for file in _read_files_with_role(data_dir, "year")
        for row in _cleaned(file)
    ]


def publish_cleaned(data_dir):
    for files in group_by(_read_files_with_role(data_dir, "year"), "shop").values():
        for row in _cleaned(files[-1]):
            yield dict(
                zip(
                    PUBLISHED_COLUMNS,
                    ["" if value is None else str(value) for value in row.values()][2:],
                )
            )


def day_file_summary(data_dir):
    for file in _read_files_with_role(data_dir, "day"):
        records = [
            _record_to_dict(file["header"], record) for record in file["records"]
        ]
        goods_total, fees_total = (
            sum(
                parse_decimal(record[name]) or 0
                for record in records
                for name in columns
                if set(columns) <= set(record)
            )
            for columns in (
                ("Nettó Összesen", "Kedvezmény"),
                ("Szállítási Díj", "Kezelési Költség"),
            )
        )
        totals = {
            "orders": len(records),
            "revenue": round_to_cents(goods_total + Decimal("0.73") * fees_total),
        }
        yield {
            **select_columns(file, "file_id", "shop"),
            "summary_day": file["file_day"],
            **totals,
        }


def summary_incremental(data_dir):
    summary = {}
    for file, row in zip(
        _read_files_with_role(data_dir, "day"), day_file_summary(data_dir)
    ):
        summary.setdefault(
            (row["shop"], row["summary_day"]), {**row, "added_at": file["run_at"]}
        )
    return list(summary.values())


def publish_daily_summary(data_dir):
    sorted_rows = sorted(
        summary_incremental(data_dir), key=itemgetter("added_at", "summary_day")
    )
    for shop, daily_rows in group_by(sorted_rows, "shop").items():
        column_names = [f"col_{row['summary_day']:%Y_%m_%d}" for row in daily_rows]
        for metric in ("Orders", "Revenue"):
            cells = [f"{row[metric.lower()]:.2f}" for row in daily_rows]
            yield {
                "shop": shop,
                "table_name": f"{shop}-napi",
                "metric": metric,
                "column_names": column_names,
                "cells": cells,
            }


def append_load(data_dir):
    for file in _read_files_with_role(data_dir, "day"):
        for record_no, record in enumerate(file["records"], 1):
            cells = _record_to_dict(list(map(trim, file["header"])), record)
            row = {name: cells.get(header) for name, header in EXPORT_HEADERS.items()}
            typed_fields = {
                "ordered_at": moment(row["order_date"]),
                **{name: parse_decimal(row[name]) for name in AMOUNT_COLUMNS},
            }
            yield {
                **select_columns(file, "file_id", "shop"),
                "record_no": record_no,
                **select_columns(row, "order_no", "order_status"),
                **typed_fields,
            }


def _is_settled(row: dict) -> bool:
    def contains_any(text: str | None, substrings: tuple[str, ...]) -> bool:
        return any(substring in (text or "") for substring in substrings)

    is_retail = contains_any(
        row["customer_group"] or "|", (*business.RETAIL_GROUPS, "|")
    )
    return (
        contains_any(row["sku"], business.CLUB_SKUS)
        or is_retail
        and contains_any(row["order_status"], business.SETTLED_STATUSES)
    )


@cache
def _load_vat_rates(data_dir: str) -> dict[str, Decimal | None]:
    return {
        row["sku"]: row["vat_pct"]
        for row in run_sql(data_dir, render_statement("vat_dimension"))
    }


def _compute_net_and_gross(
    row: dict, data_dir: str
) -> tuple[Decimal | None, Decimal | None]:
    """Return the net and gross amounts of a cleaned record."""
    quantity = parse_decimal(row["quantity"])
    price = parse_decimal(str(row["unit_net_price"]))
    vat_rate = _load_vat_rates(data_dir).get(row["sku"])
    net = None if None in (quantity, price) else quantity * price
    return net, (
        None
        if None in (net, vat_rate)
        else (net * (1 + vat_rate / 100)).quantize(Decimal("0.1"), ROUND_UP)
    )


def _compute_report_totals(rows: list[dict], data_dir: str) -> dict:
    line_counts = Counter(row["order_no"] for row in rows)
    total_net = 0
    total_gross = 0
    for row in filter(lambda row: trim(row["order_no"]), rows):
        net, gross = _compute_net_and_gross(row, data_dir)
        allocated_fees = (
            Decimal(sum(row[name] or 0 for name in AMOUNT_COLUMNS[1:]))
            / line_counts[row["order_no"]]
        )
        total_net += 0 if net is None else net + allocated_fees / Decimal("1.27")
        total_gross += 0 if gross is None else gross + allocated_fees
    missing_vat_count = sum(
        _load_vat_rates(data_dir).get(row["sku"]) is None for row in rows
    )
    return {
        "lines_without_vat": missing_vat_count,
        "total_net": float(total_net),
        "total_gross": float(total_gross),
    }


def monthly_report_book(data_dir):
    month_start_files = [
        file
        for file in _read_files_with_role(data_dir, "year")
        if file["run_at"].day == 1
    ]
    for *_, file in group_by(month_start_files, "shop").values():
        rows, year = list(_cleaned(file)), file["run_at"].year
        report_sheets = {
            f"{year}-Korrigalt": [row for row in rows if _is_settled(row)],
            f"{year}-minden_mas": [row for row in rows if not _is_settled(row)],
        }
        lookup_sheets = {
            "ÁFA kulcsok": read_rows(data_dir, "vat_rates"),
            "Klubtagsag": read_rows(data_dir, "club_categories"),
        }
        for name, sheet_rows in {
            "Sheet1": rows,
            **report_sheets,
            **lookup_sheets,
        }.items():
            totals = (
                _compute_report_totals(sheet_rows, data_dir)
                if name in report_sheets
                else dict.fromkeys(_compute_report_totals([], data_dir))
            )
            yield {
                **select_columns(file, "shop", "file_id"),
                "sheet_name": name,
                "row_count": len(sheet_rows),
                **totals,
            }


def merged_lines(data_dir):
    lines_by_order = {}
    for file in _read_files_with_role(data_dir, "year"):
        lines = []
        for row, record in zip(_cleaned(file), file["records"]):
            del row["order_month"]
            row["unit_net_price"] = (
                None if row["unit_net_price"] is None else str(row["unit_net_price"])
            )
            row["order_date"] = _record_to_dict(file["header"], record).get("Dátum")
            lines.append(row | {"exported_at": file["run_at"]})
        lines_by_order |= group_by(
            [line for line in lines if trim(line["order_no"])], "shop", "order_no"
        )
    return [line for lines in lines_by_order.values() for line in lines]


def nightly_export_run(data_dir):
    def compute_gross(row: dict) -> Decimal:
        return _compute_net_and_gross(row, data_dir)[1] or Decimal(0)

    summary_by_shop = group_by(summary_incremental(data_dir), "shop")
    for shop, files in group_by(
        _read_files_with_role(data_dir, "year"), "shop"
    ).items():
        published_stats = [None] * 4
        for file in files:
            if file["run_at"].day == 1:
                settled_rows = list(filter(_is_settled, _cleaned(file)))
                other_count = len(file["records"]) - len(settled_rows)
                published_stats = [
                    file["file_id"],
                    len(settled_rows),
                    other_count,
                    sum(map(compute_gross, settled_rows)),
                ]
        yield dict(
            zip(
                ["published_file_id", "settled_lines", "other_lines", "settled_gross"],
                published_stats,
            )
        ) | {
            "shop": shop,
            "runs": len(files),
            "summary_days": len(summary_by_shop[shop]),
            "summary_orders": sum(row["orders"] for row in summary_by_shop[shop]),
            "summary_revenue": sum(row["revenue"] for row in summary_by_shop[shop]),
        }


def stream_export_intake(data_dir):
    required_headers = {
        "Rendelés szám",
        "Dátum",
        "Kedvezmény",
        "Szállítási Díj",
        "Kezelési Költség",
    }
    for file in _read_export_files(data_dir):
        shop = (file["file_name"].split("_") + [""])[1].split("-")[0]
        verdicts = {
            "not_workbook": not file["file_name"].lower().endswith(".xlsx"),
            "unreadable": file["csv_text"] is None,
            "bad_header": not required_headers <= set(file["header"]),
            "empty": not file["records"],
            "accepted": True,
        }
        yield {
            "file_id": file["file_id"],
            "shop": business.RENAMED_SHOPS.get(shop, shop or "unknown"),
            "records": None if file["csv_text"] is None else len(file["records"]),
            "verdict": next(
                verdict for verdict, applies in verdicts.items() if applies
            ),
        }
