"""Shared helpers for parsing text, numbers and dates, and for batching orders by day and week."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter

TODAY = date(2025, 10, 15)
WEEKLY_RUNS = {date(2025, 9, 10): date(2025, 6, 1), TODAY: date(2025, 7, 1)}

_WHITESPACE_CHARS = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)


def trim(text: str | None) -> str:
    return (text or "").strip(_WHITESPACE_CHARS)


def normalised(text: str | None) -> str:
    return trim(unicodedata.normalize("NFKC", text or "")).lower()


def to_ascii_identifier(text: str) -> str:
    base_chars = [
        char
        for char in unicodedata.normalize("NFKD", text)
        if unicodedata.category(char) != "Mn"
    ]
    name = "".join(
        char if char.isascii() and char.isalnum() else "_" for char in base_chars
    )
    return f"col_{name}" if name[:1].isdigit() else name or "col"


def parse_decimal(text: str | None) -> Decimal | None:
    match = re.fullmatch(r"[+-]?\d{1,12}([.,]\d{1,6})?", trim(text), re.ASCII)
    return Decimal(trim(text).replace(",", ".")) if match else None


def moment(text: str | None) -> datetime | None:
    match = re.fullmatch(
        r"(\d{4})([-.])(\d\d)\2(\d\d)(?:[ T](\d\d):(\d\d):(\d\d))?",
        trim(text),
        re.ASCII,
    )
    try:
        return match and datetime(
            *[int(part) for part in match.groups("0") if part.isdigit()]
        )
    except ValueError:
        return None


def parse_date(text: str | None) -> date | None:
    return (timestamp := moment(text)) and timestamp.date()


def round_to_cents(amount: Decimal | int | None) -> Decimal | None:
    return (
        None
        if amount is None
        else Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
    )


def group_by(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def select_columns(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def date_range(first_day: date, last_day: date) -> list[date]:
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def replay_daily_runs(
    get_orders_as_of: Callable[[date], list[dict]], first_run_date: date
) -> dict[tuple, list[dict]]:
    """Replay every daily run and return the order blocks keyed by shop and day.

    `get_orders_as_of` returns the orders available on a given run date.
    """
    blocks = {}
    for run_date in date_range(first_run_date, TODAY):
        refresh_days = (run_date - timedelta(days=1), run_date)
        blocks = {
            key: block for key, block in blocks.items() if key[1] not in refresh_days
        }
        blocks |= group_by(
            [
                order
                for order in get_orders_as_of(run_date)
                if order["day"] in refresh_days
            ],
            "shop",
            "day",
        )
    return blocks


def replay_weekly_runs(
    get_orders_as_of: Callable[[date], list[dict]], id_column: str, columns: list[str]
) -> list[dict]:
    blocks = {}
    for run_date, first_day in WEEKLY_RUNS.items():
        days_by_week, orders = defaultdict(list), get_orders_as_of(run_date)
        for day in date_range(first_day, run_date):
            days_by_week[day.isocalendar()[:2]].append(day)
        for days in days_by_week.values():
            label = f"{days[0]:%Y.%m.%d}-{days[-1]:%Y.%m.%d}"
            for shop, block in group_by(
                [order for order in orders if order["day"] in days], "shop"
            ).items():
                for month in {f"{day:%Y-%m}" for day in days}:
                    blocks.setdefault((shop, month, label), (run_date, block))
    return [
        {
            "shop": shop,
            "batch_month": month,
            "batch_label": label,
            "added_on": run_date,
            **select_columns(order, *columns),
        }
        | {"orders_in_week": len({row[id_column] for row in block})}
        for (shop, month, label), (run_date, block) in blocks.items()
        for order in block
    ]


def sheet_rows(
    header: tuple, blocks: Iterable[tuple[str, list[tuple], str, int]], spacers: int
) -> list[dict]:
    """Build numbered sheet rows from (label, leading cells of each order, footer, count) blocks.

    Spacer rows count towards the row numbers but are not returned.
    """
    sheet = [header]
    for label, orders, footer, count in blocks:
        sheet += [(label, None), *orders, (footer, str(count)), *[None] * spacers]
    return [
        {"row_no": row_no, "col_a": cells[0], "col_b": cells[1]}
        for row_no, cells in enumerate(sheet, 1)
        if cells
    ]


def build_month_sheets(
    block_rows: list[dict], key_column: str, header: dict[str, str]
) -> Iterable[dict]:
    sorted_rows = sorted(
        block_rows, key=itemgetter("added_on", "batch_label", key_column)
    )
    for (shop, month), orders in group_by(sorted_rows, "shop", "batch_month").items():
        week_blocks = [
            (
                f"Week: {label}",
                list(map(itemgetter(*header), block)),
                "Orders in week:",
                block[0]["orders_in_week"],
            )
            for label, block in group_by(orders, "batch_label").items()
        ]
        rows = sheet_rows(
            tuple(header.values()),
            week_blocks,
            spacers=5 if key_column == "order_key" else 10,
        )
        yield from ({"shop": shop, "batch_month": month, **row} for row in rows)
