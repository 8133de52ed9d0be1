"""Parse raw pages of the XML feed.

Pages are parsed in Arrow batches by the standard library's C parser. Spark's XML reader would keep the
intact orders of a truncated page, `from_xml` cannot find elements at arbitrary depth, and `xpath` fails the
task on a malformed page and reparses the page for every field.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import suppress
from itertools import count
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

from pyspark.sql import DataFrame

from orderloom.functions.text import WHITESPACE_CHARS
from orderloom.operators.parsing import explode_parsed

# Maps each order table column to its path relative to an Order element.
ORDER_FIELDS = {
    "order_id": "Id",
    "order_key": "Key",
    "order_date": "Date",
    "order_date_mod": "DateMod",
    "order_status": "Status",
    "order_status_id": "StatusID",
    "order_currency": "Currency",
    "order_sum_price_gross": "SumPriceGross",
    "order_referer": "Referer",
    "order_customer_email": "Customer/Email",
    "order_customer_name": "Customer/Contact/Name",
    "order_customer_lang": "Customer/Contact/Lang",
    "order_customer_group": "Customer/Group/Name",
    "order_invoice_zip": "Customer/Addresses/Invoice/ZIP",
    "order_invoice_city": "Customer/Addresses/Invoice/City",
    "order_invoice_country": "Customer/Addresses/Invoice/Country",
    "order_shipping_zip": "Customer/Addresses/Shipping/ZIP",
    "order_shipping_city": "Customer/Addresses/Shipping/City",
    "order_shipping_country": "Customer/Addresses/Shipping/Country",
    "order_payment_name": "Payment/Name",
    "order_payment_type": "Payment/Type",
    "order_payment_status": "Payment/Status",
    "order_paid": "Payment/Paid",
    "order_unpaid": "Payment/Unpaid",
    "order_utm_source": "UTM/Source",
    "order_utm_medium": "UTM/Medium",
    "order_utm_campaign": "UTM/Campaign",
    "order_utm_content": "UTM/Content",
}
_ITEM_TAGS = ("Sku", "Name", "Quantity", "PriceNet")


def parse_page(body: str | None) -> Element | None:
    """Return the page's root element, or None if it is malformed. Namespaces are not expanded in names."""
    if body and "xmlns" not in body and "xml:" not in body:
        # This parser is 25% faster, but it expands namespaced names and rejects undeclared prefixes.
        with suppress(ElementTree.ParseError):
            return ElementTree.fromstring(body)
    tree = ElementTree.TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.ExternalEntityRefHandler = lambda *args: False
    (
        parser.StartElementHandler,
        parser.EndElementHandler,
        parser.CharacterDataHandler,
    ) = (tree.start, tree.end, tree.data)
    try:
        parser.Parse(body or "", True)
    except expat.ExpatError:
        return None
    return tree.close()


def count_orders(body: str | None) -> int | None:
    """Return the number of orders on a page, or None if it is malformed or an error response."""
    root = parse_page(body)
    return (
        None
        if root is None or root.tag == "Error"
        else sum(1 for _ in root.iter("Order"))
    )


def _build_path_tree(fields: Sequence[str]) -> dict:
    """Build a nested dict from the XML paths of `fields`, with each field's index as the leaf value."""
    tree: dict = {}
    for index, field in enumerate(fields):
        *parents, tag = ORDER_FIELDS[field].split("/")
        node = tree
        for parent in parents:
            node = node.setdefault(parent, {})
        node[tag] = index
    return tree


def _fill_field_values(values: list[str], element: Element, tree: dict) -> list[str]:
    """Populate `values` in one traversal, iterating in reverse so a repeated element's first occurrence is kept."""
    for child in element[::-1]:
        node = tree.get(child.tag)
        if isinstance(node, int):
            values[node] = (child.text or "").strip(WHITESPACE_CHARS)
        elif node:
            _fill_field_values(values, child, node)
    return values


def _extract_items(order: Element) -> list[tuple[str, ...]]:
    return [
        tuple(item.findtext(tag, "").strip(WHITESPACE_CHARS) for tag in _ITEM_TAGS)
        for item in order.iterfind("Items/Item")
    ]


def _serialise_order(order: Element) -> str:
    """Serialise the order without its tail text. Escape carriage returns, which would be parsed as line feeds."""
    order_copy = Element(order.tag, order.attrib)
    order_copy.text = order.text
    order_copy.extend(order)
    return ElementTree.tostring(order_copy, encoding="unicode").replace("\r", "&#13;")


# Optional columns derived from an order, as name -> (Spark type, extractor function).
_EXTRAS = {
    "items": (
        "array<struct<sku string, item_name string, quantity string, price_net string>>",
        _extract_items,
    ),
    "markup": ("string", _serialise_order),
    "element_count": ("bigint", lambda order: sum(map(len, order.iter()))),
    "attribute_count": (
        "bigint",
        lambda order: sum(len(element.keys()) for element in order.iter()),
    ),
}


def read_orders(
    pages: DataFrame,
    fields: Sequence[str],
    extras: Sequence[str] = (),
    *,
    any_depth: bool = True,
) -> DataFrame:
    """Explode `body` into one row per Order element, with its 1-based `order_pos` and the trimmed `fields`.

    Missing fields are empty strings. `extras` selects optional columns: `items`, `markup` (the order's full XML),
    `element_count` and `attribute_count`. If `any_depth` is False, only direct children of the root are matched.

    Every page produces at least one row: a page without orders yields null fields with `order_pos` 0, and a
    malformed page yields null fields with a null `order_pos`.
    """
    tree = _build_path_tree(fields)
    num_fields = len(fields)
    readers = [_EXTRAS[name][1] for name in extras]

    def parse_orders(body: str | None) -> Iterator[tuple]:
        root = parse_page(body)
        orders = (
            []
            if root is None
            else list(root.iter("Order")) if any_depth else root.findall("Order")
        )
        if not orders:
            yield None if root is None else 0, *[None] * (num_fields + len(readers))
        for position, order in enumerate(orders, 1):
            yield position, *_fill_field_values([""] * num_fields, order, tree), *(
                read(order) for read in readers
            )

    columns = [f"{name} string" for name in fields] + [
        f"{name} {_EXTRAS[name][0]}" for name in extras
    ]
    return explode_parsed(
        pages, "body", parse_orders, ", ".join(["order_pos int", *columns])
    )


def _child_path_segments(parent: Element) -> list[str]:
    """Return the tags of an element's children, adding a 1-based index to repeated tags."""
    tags = [child.tag for child in parent]
    if len(set(tags)) == len(tags):
        return tags
    counters = {
        tag: count(1) for tag, occurrences in Counter(tags).items() if occurrences > 1
    }
    return [f"{tag}[{next(counters[tag])}]" if tag in counters else tag for tag in tags]


def _iter_leaves(body: str | None) -> Iterator[tuple[int, str, str]]:
    root = parse_page(body)
    for position, order in enumerate(() if root is None else root.iter("Order"), 1):
        stack = [("", [""], [order])]
        while stack:
            prefix, segments, siblings = stack.pop()
            for segment, element in zip(segments, siblings, strict=True):
                path = prefix + segment
                for name, value in element.items():
                    yield position, f"{path}/@{name}" if path else f"@{name}", value
                if len(element):
                    stack.append(
                        (
                            f"{path}/" if path else "",
                            _child_path_segments(element),
                            element,
                        )
                    )
                else:
                    yield position, path, (element.text or "").strip(WHITESPACE_CHARS)


def read_leaves(pages: DataFrame) -> DataFrame:
    """Flatten `body` into one row per attribute and leaf element of each order, with paths like `Item[2]/@id`."""
    return explode_parsed(
        pages,
        "body",
        _iter_leaves,
        "order_pos int, leaf_path string, leaf_value string",
    )
