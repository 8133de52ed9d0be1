"""Numeric and monetary expressions. Amounts stay decimal until a report needs a floating-point value."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    floor,
    isnotnull,
    lit,
    regexp_extract,
    regexp_like,
    replace,
    when,
)

from orderloom.functions.text import WHITESPACE_PATTERN, empty_to_null

MONEY_TYPE = "decimal(18,6)"

_INTEGER_PART_PATTERN = "[+-]?[0-9]{1,12}"
_NUMBER_PATTERN = rf"\A{WHITESPACE_PATTERN}*+({_INTEGER_PART_PATTERN}(?:[.,][0-9]{{1,6}})?){WHITESPACE_PATTERN}*+\z"
_INTEGER_PATTERN = (
    rf"\A{WHITESPACE_PATTERN}*+{_INTEGER_PART_PATTERN}{WHITESPACE_PATTERN}*+\z"
)


def parse_number(text: Column | str) -> Column:
    """Parse up to 12 integer digits and 6 decimals, separated by `.` or `,`. Return null otherwise (e.g. `2 db`)."""
    number_str = empty_to_null(regexp_extract(text, _NUMBER_PATTERN, 1))
    return replace(number_str, lit(","), lit(".")).cast(MONEY_TYPE)


def is_number(text: Column | str) -> Column:
    """Check whether `parse_number` can parse `text`."""
    return isnotnull(text) & regexp_like(text, lit(_NUMBER_PATTERN))


def is_integer(text: Column | str) -> Column:
    """Check whether `text` is a number written without a decimal part."""
    return isnotnull(text) & regexp_like(text, lit(_INTEGER_PATTERN))


def null_to_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0).cast("tinyint"))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return null_to_zero(F.sum(amount))


def round_to_cents(amount: Column | str, precision: int = 38) -> Column:
    """Round `amount` to two decimals, half away from zero. Return null if it overflows `precision` digits."""
    return F.round(amount, 2).try_cast(f"decimal({precision},2)")


def gross_rounded_up(net: Column, vat_pct: Column) -> Column:
    """Add VAT to `net` and round away from zero to one decimal place.

    Net amounts have scale 12, so multiplying by the VAT factor would exceed precision 38. Spark would then
    silently round to scale 6, which could produce an exact multiple of 0.1 and change the result. Multiplying
    the integer and fractional parts of `net` separately keeps both products exact.
    """
    factor = (1 + vat_pct * lit(Decimal("0.01"))).cast("decimal(10,6)")
    integer_part = floor(F.abs(net), 0).cast("decimal(24,0)")
    fractional_part = (F.abs(net) - integer_part).cast("decimal(12,12)")
    abs_gross = ceil(
        integer_part * F.abs(factor) + ceil(fractional_part * F.abs(factor), 6), 1
    )
    return (
        when((net < 0) != (factor < 0), -abs_gross)
        .otherwise(abs_gross)
        .cast("decimal(38,1)")
    )
