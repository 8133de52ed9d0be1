"""Unicode-aware normalisation of column and place names.

Spark has no Unicode normalisation, so these helpers run in Python. Jobs call them once per header row or
distinct value, never once per order.
"""

import re
import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from orderloom.functions.text import WHITESPACE_CHARS


def normalise(text: str) -> str:
    """Apply NFKC normalisation to `text`, then trim and lowercase it."""
    return unicodedata.normalize("NFKC", text).strip(WHITESPACE_CHARS).lower()


def ascii_name(text: str) -> str:
    """Return a non-empty, warehouse-safe identifier with no accents, punctuation or leading digit."""
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFKD", text)
        if not unicodedata.combining(char)
    )
    return (
        re.sub(r"\A(?=[0-9])", "col_", re.sub("[^A-Za-z0-9_]", "_", unaccented))
        or "col"
    )


def deduplicate_names(names: Iterable[str], *, ignore_case: bool = False) -> list[str]:
    """Make `names` unique, preserving order. Duplicates get the lowest unused suffix (`_2`, `_3`, ...)."""
    key_fn = str.lower if ignore_case else str
    names_by_key: dict[str, str] = {}
    last_suffix: dict[str, int] = {}
    for name in names:
        candidate = name
        while key_fn(candidate) in names_by_key:
            last_suffix[name] = last_suffix.get(name, 1) + 1
            candidate = f"{name}_{last_suffix[name]}"
        names_by_key[key_fn(candidate)] = candidate
    return list(names_by_key.values())


def safe_columns(header: Iterable[str]) -> list[tuple[int, str, str, str]]:
    """Return (1-based position, header, readable name, ASCII name) tuples, skipping empty and `Unnamed*` headers."""
    named_cols = {
        pos: text
        for pos, text in enumerate(header, 1)
        if text and not text.startswith("Unnamed")
    }
    names = deduplicate_names(text.replace(" ", "_") for text in named_cols.values())
    return list(
        zip(
            named_cols,
            named_cols.values(),
            names,
            deduplicate_names(map(ascii_name, names)),
            strict=True,
        )
    )


@pandas_udf(StringType())
def _normalise_udf(texts: pd.Series) -> pd.Series:
    return texts.fillna("").map(normalise)


@pandas_udf(ArrayType(StringType()))
def _normalise_array_udf(headers: pd.Series) -> pd.Series:
    return headers.map(lambda header: [normalise(text) for text in header])


@pandas_udf(StringType())
def _ascii_identifier_udf(texts: pd.Series) -> pd.Series:
    return texts.fillna("").map(ascii_name)


def normalise_column(text: Column | str) -> Column:
    """Apply `normalise` to a column. Nulls become empty strings."""
    return _normalise_udf(text)


def normalise_array(header: Column | str) -> Column:
    """Apply `normalise` to each element of an array column, which must not contain nulls."""
    return _normalise_array_udf(header)


def to_ascii_identifier(text: Column | str) -> Column:
    """Apply `ascii_name` to a column."""
    return _ascii_identifier_udf(text)
