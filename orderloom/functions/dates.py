"""Helpers for dates, months and Monday-to-Sunday weeks. All timestamps are shop-local, with no time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    date_add,
    date_format,
    date_sub,
    expr,
    greatest,
    least,
    lit,
    regexp_extract,
    replace,
    sequence,
    weekday,
)

from orderloom.functions.text import WHITESPACE_PATTERN, empty_to_null

DOTTED_DAY = "yyyy.MM.dd"
DOTTED_MONTH = "yyyy.MM"
ISO_DAY = "yyyy-MM-dd"
ISO_MONTH = "yyyy-MM"

_DAY_PATTERN = r"(?!0000)[0-9]{4}(?:-[0-9]{2}-|\.[0-9]{2}\.)[0-9]{2}"
_TIME_PATTERN = "[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATETIME_PATTERN = rf"\A{WHITESPACE_PATTERN}*+(({_DAY_PATTERN})(?:{_TIME_PATTERN})?){WHITESPACE_PATTERN}*+\z"


def _extract_iso_part(text: Column | str, group: int) -> Column:
    return replace(
        empty_to_null(regexp_extract(text, _DATETIME_PATTERN, group)),
        lit("."),
        lit("-"),
    )


def parse_timestamp(text: Column | str) -> Column:
    """Parse `YYYY-MM-DD` or `YYYY.MM.DD` with optional `HH:MM:SS`. Return null for invalid dates or other formats."""
    return _extract_iso_part(text, 1).try_cast("timestamp_ntz")


def parse_day(text: Column | str) -> Column:
    """Parse the date part of `text`, accepting the same formats as `parse_timestamp`."""
    return _extract_iso_part(text, 2).try_cast("date")


def format_dotted_month(text: Column | str) -> Column:
    """Format a date string as `YYYY.MM`."""
    return date_format(parse_day(text), DOTTED_MONTH)


def is_on_or_before(timestamp_col: str, day: date | None) -> Column:
    """Check that `timestamp_col` is on or before `day`, if given. Supports Parquet predicate pushdown."""
    return (
        col(timestamp_col) < lit(day + timedelta(days=1)).cast("timestamp_ntz")
        if day
        else lit(True)
    )


def get_window_start(run_date: date, months_back: int) -> date:
    """Return the first day of the month `months_back` months before `run_date`."""
    year, month = divmod(run_date.year * 12 + run_date.month - 1 - months_back, 12)
    return date(year, month + 1, 1)


def week_start(day: Column | str) -> Column:
    return date_sub(day, weekday(day))


def week_bounds(
    day: Column | str, window: tuple[date, date] | None = None
) -> tuple[Column, Column]:
    """Return the start and end dates of the week containing `day`, clipped to `window` if given."""
    monday = week_start(day)
    sunday = date_add(monday, 6)
    if window is None:
        return monday, sunday
    return greatest(monday, lit(window[0])), least(sunday, lit(window[1]))


def week_starts_between(start_date: date, end_date: date) -> Column:
    """Return an array of the Mondays of all weeks overlapping the inclusive date range."""
    return sequence(week_start(lit(start_date)), lit(end_date), expr("interval 7 days"))


def format_date_range(start_date: Column, end_date: Column) -> Column:
    """Format a date range as `YYYY.MM.DD-YYYY.MM.DD`."""
    return concat(
        date_format(start_date, DOTTED_DAY), lit("-"), date_format(end_date, DOTTED_DAY)
    )


def months_of_week(start_date: Column, end_date: Column) -> Column:
    """Return the one or two months a week overlaps, as a sorted array of `YYYY-MM` strings."""
    return array_distinct(
        array(date_format(start_date, ISO_MONTH), date_format(end_date, ISO_MONTH))
    )


def day_bounds(start_date: Column, end_date: Column) -> tuple[Column, Column]:
    """Return the first and last second of a date range as the ISO strings the feeds expect."""
    return date_format(start_date, f"{ISO_DAY}'T00:00:00'"), date_format(
        end_date, f"{ISO_DAY}'T23:59:59'"
    )
