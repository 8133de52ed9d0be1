"""String expressions. Whitespace always means Unicode whitespace, including the no-break space."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    contains,
    isnotnull,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    rtrim,
    sha2,
    substring_index,
    unhex,
    when,
)

# Every character with the Unicode White_Space property, and the equivalent Java regex.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in `trim` only strips ASCII spaces."""
    return regexp_extract(
        text, f"(?s){_NON_WHITESPACE_PATTERN}(?:.*{_NON_WHITESPACE_PATTERN})?", 0
    )


def is_not_blank(text: Column | str) -> Column:
    """Check whether `text` contains a non-whitespace character. False for null."""
    return isnotnull(text) & regexp_like(text, lit(_NON_WHITESPACE_PATTERN))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def trim_and_lower(text: Column | str) -> Column:
    """Trim and lowercase `text`. Used to compare email addresses and titles."""
    return lower(trimmed(text))


def whitespace_to_underscores(text: Column | str) -> Column:
    """Trim `text` and replace each run of whitespace with a single underscore."""
    return regexp_replace(trimmed(text), f"{WHITESPACE_PATTERN}+", "_")


def contains_any(text: Column | str, substrings: Iterable[str]) -> Column:
    """Check whether `text` contains any of the literal `substrings`. False for null, so it is safe to negate."""
    return isnotnull(text) & reduce(
        or_, (contains(text, lit(substr)) for substr in substrings), lit(False)
    )


def contains_all(text: Column | str, substrings: Iterable[str]) -> Column:
    """Check whether `text` contains all of the literal `substrings`. False for null."""
    return reduce(
        and_, (contains(text, lit(substr)) for substr in substrings), isnotnull(text)
    )


def replace_substrings(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace every occurrence of each `replacements` key in `text` with its value."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def extract_last_url_segment(url: Column | str) -> Column:
    """Extract the id at the end of a URL. Trailing slashes are stripped first, then the query and fragment."""
    path = substring_index(substring_index(rtrim(url, lit("/")), "?", 1), "#", 1)
    return substring_index(path, "/", -1)


def hash_columns(columns: Iterable[str]) -> Column:
    """Return a 32-byte SHA-256 hash of `columns`, a compact key for comparing wide rows."""
    string_cols = [col(name).cast("string") for name in columns]
    # Include the lengths to disambiguate value boundaries and nulls.
    lengths = [coalesce(octet_length(text), lit(-1)) for text in string_cols]
    return unhex(sha2(concat_ws(",", *lengths, *string_cols), 256))


def safe_folder_name(text: Column) -> Column:
    """Return a filesystem-safe directory name: `text` if it is a simple lowercase name, otherwise its hash."""
    return when(text.rlike(r"\A[a-z0-9][a-z0-9_-]{0,62}\z"), text).otherwise(
        sha2(text, 256)
    )
