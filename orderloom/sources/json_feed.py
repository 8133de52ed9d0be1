"""Parse landed list pages and order details from the JSON feed.

Bodies are parsed in Arrow batches by the standard library's C parser. Spark's JSON functions normalise numbers
(`1.50` becomes `1.5`), which would alter IDs, and accept trailing garbage after the closing brace.
"""

import json
import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from orderloom.operators.parsing import explode_parsed

# Order detail keys that are stored in the order table.
DETAIL_KEYS = """
    innerId invoiceId invoicePrefix firstname lastname phone fax email
    shippingFirstname shippingLastname shippingCompany shippingAddress1 shippingAddress2 shippingCity
    shippingPostcode shippingZoneName shippingCountryName shippingAddressFormat
    shippingMethodName shippingMethodLocalizedName shippingMethodTaxRate shippingMethodTaxName
    shippingMethodExtension shippingReceivingPointId
    paymentFirstname paymentLastname paymentCompany paymentAddress1 paymentAddress2 paymentCity
    paymentPostcode paymentZoneName paymentCountryName paymentAddressFormat
    paymentMethodName paymentMethodCode
    comment total dateCreated customerGroup
""".split()
DETAIL_FIELDS = {re.sub("(?=[A-Z])", "_", key).lower(): key for key in DETAIL_KEYS}
GROUP_KEY = "customerGroup"

_SURROGATE = re.compile(r"\\u[dD][89a-fA-F]")
_ESCAPE = re.compile(
    r"\\\\|\\ud[89ab][0-9a-f]{2}\\ud[c-f][0-9a-f]{2}|(\\ud[89a-f][0-9a-f]{2})", re.I
)


class _Number(str):
    """A JSON number that preserves its original text representation."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def parse_object(body: str | None, objects_as: type = dict) -> Any:
    """Parse `body`, returning None unless it is exactly one complete JSON object.

    With `objects_as=tuple`, objects become tuples of key-value pairs, which preserves duplicate keys.
    """
    if body and _SURROGATE.search(body):
        # An unpaired surrogate is valid JSON but cannot be encoded as UTF-8; substitute the replacement character.
        body = _ESCAPE.sub(lambda match: "\ufffd" if match[1] else match[0], body)
    hooks = {} if objects_as is dict else {"object_pairs_hook": objects_as}
    try:
        value = json.loads(
            body or "",
            parse_int=_Number,
            parse_float=_Number,
            parse_constant=_reject_constant,
            **hooks,
        )
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, objects_as) else None


def _get_nested(value: Any, expected_type: type, *keys: str) -> Any:
    """Return the value at the nested `keys`, or None if it is missing or not exactly of `expected_type`."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value if type(value) is expected_type else None


def _to_text(value: Any) -> str | None:
    if isinstance(value, str):
        return value
    return str(value).lower() if isinstance(value, bool) else None


def extract_page_stubs(page: dict | None) -> list[tuple[str | None, str | None]]:
    """Return the link and ID of each stub on a parsed page, for either response envelope."""
    return [
        (
            _get_nested(stub, str, "href")
            or _get_nested(stub, str, "_links", "self", "href")
            or None,
            _get_nested(stub, _Number, "id") or _get_nested(stub, str, "id"),
        )
        for stub in _get_nested(page, list, "items")
        or _get_nested(page, list, "response", "items")
        or []
    ]


def count_stubs(body: str | None) -> int | None:
    """Count the stubs on a page, or return None if it is malformed or an error response."""
    page = parse_object(body)
    return None if page is None or "error" in page else len(extract_page_stubs(page))


def read_stubs(pages_df: DataFrame) -> DataFrame:
    """Explode `body` into one row per stub, with a 1-based `stub_pos`, `link` and `stub_id`.

    Every page produces at least one row: an empty page gives a row of nulls with `stub_pos` 0, and a malformed
    page gives a row in which `stub_pos` is also null.
    """

    def parse_stubs(body: str | None) -> list[tuple]:
        page = parse_object(body)
        stub_rows = [
            (position, *stub)
            for position, stub in enumerate(extract_page_stubs(page), 1)
        ]
        return stub_rows or [(None if page is None else 0, None, None)]

    return explode_parsed(
        pages_df, "body", parse_stubs, "stub_pos int, link string, stub_id string"
    )


def read_details(details_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace `body` with a `readable` flag, its `group_link` and the top-level `fields` as strings."""
    keys = [DETAIL_FIELDS[field] for field in fields]

    def parse_detail(body: str | None) -> list[tuple]:
        order = parse_object(body)
        values = map((order or {}).get, keys)
        return [
            (
                order is not None,
                _get_nested(order, str, GROUP_KEY, "href"),
                *map(_to_text, values),
            )
        ]

    columns = [
        "readable boolean",
        "group_link string",
        *[f"`{field}` string" for field in fields],
    ]
    return explode_parsed(details_df, "body", parse_detail, ", ".join(columns))


def _flatten_body(
    body: str | None, endings: tuple[str, ...]
) -> Iterator[tuple[str | None, dict]]:
    order = parse_object(body, objects_as=tuple)
    if order is None:
        return
    group_link = _get_nested(
        dict(_get_nested(dict(order), tuple, GROUP_KEY) or ()), str, "href"
    )
    leaves = {}
    stack = [
        member
        for member in reversed(order)
        if group_link is None or member[0] != GROUP_KEY
    ]
    while stack:
        path, value = stack.pop()
        if isinstance(value, str):
            leaves[path] = value
        elif isinstance(value, tuple):
            stack += [(f"{path}.{key}", child) for key, child in reversed(value)]
        elif isinstance(value, list):
            stack += [
                (f"{path}[{position}]", value[position - 1])
                for position in range(len(value), 0, -1)
            ]
        else:
            leaves[path] = _to_text(value)
    if endings:
        leaves = {
            path: value
            for path, value in leaves.items()
            if path.lower().endswith(endings)
        }
    yield group_link, leaves


def read_leaves(details_df: DataFrame, endings: Sequence[str] = ()) -> DataFrame:
    """Flatten each valid `body` into a `leaves` map from paths like `tags[3].name` to string values.

    A customer group given as a link is excluded from the map and returned as `group_link`. With
    `endings`, only paths that end in one of those suffixes (case-insensitive) are kept.
    """
    flatten = partial(
        _flatten_body, endings=tuple(suffix.lower() for suffix in endings)
    )
    return explode_parsed(
        details_df, "body", flatten, "group_link string, leaves map<string,string>"
    )
