"""Small edge-case tables with many ties, nulls, unusual Unicode characters and malformed documents.

All data is synthetic, including the names, addresses and corrupted text.
"""

import json
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from orderloom.business import CLUB_SKUS, EXPORT_HEADERS, SETTLED_STATUSES

NBSP = "\N{NO-BREAK SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
FULLWIDTH_A = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"

SHOPS = [
    "bodzarix",
    "bodzarix",
    "hintarix",
    "Zsibongo Marketplace",
    "Új/bolt=1 %",
    "",
    "007",
]
BLANKS = [None, "", " ", f"{NBSP}\t"]
CUSTOMER_GROUPS = [
    "Alapértelmezett",
    "SAP9-Törzsvásárló",
    f"{NBSP}Alapértelmezett ",
    "alapértelmezett",
    "Nagyker | A",
]
CUSTOMER_GROUPS += [unicodedata.normalize("NFD", "Alapértelmezett"), *BLANKS]
STATUSES = [
    *SETTLED_STATUSES,
    " / ".join(SETTLED_STATUSES),
    "Új",
    "Törölve",
    "Visszaküldve",
    "",
    None,
]
SKUS = [
    "A",
    "A",
    "B",
    "B",
    "C",
    "a ",
    " A",
    "NORATE",
    "😀",
    FULLWIDTH_A,
    *CLUB_SKUS,
    *BLANKS,
]
SKUS += ["+".join(CLUB_SKUS), "+".join(CLUB_SKUS[1:])]
VALID_NUMBERS = [
    "1",
    "2",
    "3",
    "100.05",
    "-1",
    "0",
    "+7",
    "12,5",
    f"{NBSP}4 ",
    "0.000001",
    "007",
    "1.005",
    "-2.675",
]
INVALID_NUMBERS = [
    "2 db",
    "1e3",
    "1.",
    ".5",
    "1.1234567",
    "1234567890123",
    "٣",
    "1\n2",
    *BLANKS,
]
INVALID_DATES = [
    "2025-02-30",
    "2025.10-15",
    "2025-10-15 24:00:00",
    "2025-10-15 10:00",
    "0000-01-01",
    "ma",
    *BLANKS,
]
AMOUNTS = [
    None,
    *map(
        Decimal, ["0", "990", "990", "1590.5", "-100.005", "0.004999", "123456.654321"]
    ),
]
TEXTS = [
    "Győr",
    " győr ",
    "GYŐR",
    unicodedata.normalize("NFD", "Győr"),
    f"{FULLWIDTH_A}ba",
    "1. kerület",
    "ß½",
]
TEXTS += ['say "hi", \\ \r\nbye\r', "#1\n\n<&>", ",", "_x000D_\x01", "😀", *BLANKS]
SHIPPING_MODES = [
    "FCS Futár (2)",
    "fcs futár",
    "x ZPX pont + FCS Futár",
    "Külföld 1.",
    "Külföld 1x",
    "FSC Futár",
    *BLANKS,
]
DAYS = [
    date(2025, 5, 31),
    date(2025, 6, 1),
    date(2025, 6, 30),
    date(2025, 7, 1),
    date(2025, 8, 31),
]
DAYS += [date(2025, 9, day) for day in (8, 10, 11, 30)] + [
    date(2025, 10, day) for day in (1, 13, 14, 15, 15, 16)
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(hours=1),
    timedelta(hours=1, microseconds=1),
    timedelta(days=1, microseconds=-1),
]


class _EdgeCaseGenerator(Random):
    def moment(self, day: date | None = None) -> datetime:
        return datetime.combine(
            day or self.choice(DAYS), datetime.min.time()
        ) + self.choice(TIME_OFFSETS)

    def date_text(self, day: date | None = None) -> str | None:
        if self.random() < 0.12:
            return self.choice(INVALID_DATES)
        date_format = self.choice(
            ["%Y-%m-%d", "%Y.%m.%d %H:%M:%S", f"{NBSP}%Y-%m-%dT%H:%M:%S\n"]
        )
        return self.moment(day).strftime(date_format)

    def number_text(self) -> str | None:
        return self.choice(INVALID_NUMBERS if self.random() < 0.15 else VALID_NUMBERS)

    def near(self, day: date) -> date:
        return day + timedelta(days=self.choice([0, 0, 0, 0, -1, -1, -2, 1, -9]))

    def order_lines(self) -> list[dict]:
        lines = []
        for _ in range(600):
            customer_id = self.randrange(30)
            choices = {
                "shop": SHOPS,
                "order_no": [f"R-{number}" for number in range(14)] + BLANKS,
                "customer_group": CUSTOMER_GROUPS,
                "email": [f"vevo{customer_id}@posta.example"] * 4
                + [f" VEVO{customer_id}@posta.example{NBSP}", None, " "],
                "tax_no": [None] * 12 + [" ", f"{customer_id}", f" {customer_id + 1} "],
                "shipping_mode": SHIPPING_MODES,
                "order_status": STATUSES,
                "sku": SKUS,
                **dict.fromkeys(
                    ["payment_mode", "city", "zip", "country", "product_name"], TEXTS
                ),
                **dict.fromkeys(
                    ["shipping_fee", "handling_fee", "discount"],
                    AMOUNTS[:2] * 9 + AMOUNTS,
                ),
                "net_total": AMOUNTS,
            }
            line = {name: self.choice(values) for name, values in choices.items()}
            day = self.choice(
                [
                    *DAYS,
                    date(2024, 8, 31),
                    date(2024, 11, 30),
                    date(2025, 2, 28),
                    date(2025, 7, 15),
                ]
            )
            raw_fields = {
                "order_date": self.date_text(day),
                "quantity": self.number_text(),
            }
            lines.append({**line, **raw_fields, "unit_net_price": self.number_text()})
        lines += self.sample(lines, 30)
        line_ids = self.sample(range(-500, 50_000), len(lines))
        return [
            {**line, "line_id": line_id, "exported_at": self.moment()}
            for line_id, line in zip(line_ids, lines)
        ]

    def day_orders(self) -> list[dict]:
        rows = []
        for row_no in range(300):
            amounts = {
                name: self.choice(AMOUNTS)
                for name in ("net_total", "discount", "shipping_fee", "handling_fee")
            }
            order_no = self.choice(
                [f"R-{self.randrange(20)}"] * 9 + ["", " ", "😀", FULLWIDTH_A]
            )
            row = {
                "shop": self.choice(SHOPS),
                "order_no": order_no,
                "order_status": self.choice(STATUSES[-5:]),
            }
            row = (
                self.choice(rows)
                if row_no % 4 == 3
                else {**row, **amounts, "order_day": self.choice(DAYS)}
            )
            rows.append(
                {
                    **row,
                    "export_id": self.randrange(5),
                    "row_no": row_no,
                    "exported_at": self.moment(),
                }
            )
        return rows + self.sample(rows, 20)

    def _cell(self, header: str) -> str:
        choices = {
            "Vásárló csoport": CUSTOMER_GROUPS,
            "Megrendelés státusz": STATUSES,
            "Cikkszám": SKUS,
            "Száll. Ir.": ["01"],
        }
        if header in choices or header in (
            "Termék Név",
            "Rendelés szám",
            "Száll. Város",
            "",
        ):
            return self.choice(choices.get(header, TEXTS)) or ""
        return (self.date_text() if "Dátum" in header else self.number_text()) or ""

    def _csv_text(self) -> str | None:
        if self.random() < 0.12:
            return self.choice(
                [
                    None,
                    None,
                    "",
                    f"{BOM}\r\n\n",
                    'a,b\n1,"cut off\n2,3\n',
                    '""\n""\n \n',
                    ",\n,,\n",
                ]
            )
        header = [name for name in EXPORT_HEADERS.values() if self.random() < 0.9]
        header = [
            name for name in header if name != "Termék egységára" or self.random() < 0.3
        ]
        extra_columns = [
            "",
            "",
            "Unnamed: 0",
            "Nettó Ár ",
            f"Unit{NBSP}net price",
            "NETTO OSSZESEN",
            "mennyiseg",
            " Dátum",
        ]
        header += self.sample(
            [*extra_columns, "Kedvezmény", "Kedvezmény_2", "Kedvezmeny", "1 ár", " "],
            self.randrange(5),
        )
        self.shuffle(header)
        rows = [header]
        for _ in range(self.choice([0, 1, 3, 8])):
            record = [self._cell(name) for name in header]
            rows.append(self.choice([record] * 5 + [record[:4], [*record, "surplus"]]))

        def quote_cell(cell: str) -> str:
            should_quote = set(cell) & set(',"\r\n') or self.random() < 0.1
            return '"' + cell.replace('"', '""') + '"' if should_quote else cell

        line_ending = self.choice(["\n", "\r\n", "\n\n"])
        text = line_ending.join(",".join(map(quote_cell, row)) for row in rows)
        return self.choice(["", "", BOM, "\n"]) + text + self.choice([line_ending, ""])

    def export_files(self) -> list[dict]:
        shops = ["csigarix", "probabolt", "regidongo", 'Új "bolt", 1%', "Csigarix", ""]
        file_names = [
            f"rendeles_{shop}-1_2.{extension}"
            for shop in shops
            for extension in ("xlsx", "xlsx", "XLSX")
        ]
        file_names += [
            "day-1_a.xlsx",
            "year-2025.xlsx",
            "Daily-Summary.xlsx",
            "egy.xlsx",
            "a_b.xlsx",
            "a_b-1.xlsx.part",
        ]
        run_times = [
            datetime(2025, 9, 1, 6),
            datetime(2025, 10, 1, 6),
            datetime(2025, 10, 1, 23),
            datetime(2025, 10, 2),
        ]
        run_times += [
            datetime(2025, 10, 14, 23, 59, 59),
            datetime(2025, 10, 15),
            datetime(2025, 10, 16),
        ]
        return [
            {
                "file_id": file_id,
                "run_at": (run_at := self.choice(run_times)),
                "file_name": self.choice(file_names),
                "modified_at": run_at + timedelta(seconds=self.randrange(3)),
                "size_bytes": self.randrange(3),
                "csv_text": self._csv_text(),
            }
            for file_id in range(-3, 160)
        ]

    def _xml_order(self, day: date) -> str:
        def tag(name: str, text: str | None) -> str:
            if text is None:
                return ""
            text = text.replace("\x01", "")
            escaped = (
                text.replace("&", "&amp;").replace("<", "&lt;").replace("\r", "&#13;")
            )
            body = self.choice(
                [escaped] * 6
                + [f"<![CDATA[{text}]]>", f"<!-- note -->{escaped}<b k=' v '/>late"]
            )
            return f"<{name}>{body}</{name}>" + self.choice(
                [""] * 9 + [f"<{name}>second</{name}>"]
            )

        item_names = [
            "Plüss",
            "SZÁLLÍTÁSI KÖLTSÉG (x)",
            "Utánvét kezelési költség",
            "szallitasi koltseg",
            None,
        ]
        items = "".join(
            f"<Item>{tag('Sku', self.choice(SKUS))}{tag('Name', self.choice(item_names))}"
            f"{tag('Quantity', self.number_text())}{tag('PriceNet', self.number_text())}</Item>"
            for _ in range(self.randrange(4))
        )
        email = self.choice(
            ["Vevo@posta.example", "vevo@posta.example", "masik@posta.example", ""]
        )
        elements = [
            tag("Id", self.choice(["1", "2", "3", "4", "", None])),
            tag(
                "Key",
                self.choice(
                    [f"R-{self.randrange(40)}"] * 12
                    + [" R-1 ", "😀", FULLWIDTH_A, "", None]
                ),
            ),
            tag("Date", self.date_text(self.near(day))),
            tag("DateMod", self.date_text(self.near(day))),
            tag("Status", self.choice(STATUSES[-5:])),
            tag("Currency", self.choice(["HUF", "EUR", None])),
            tag("SumPriceGross", self.number_text()),
            tag("Referer", self.choice(TEXTS)),
            f"<Customer>{tag('Email', email)}<Group>{tag('Name', self.choice(CUSTOMER_GROUPS))}</Group></Customer>",
            f"<Payment>{tag('Type', self.choice(['cod', 'card', None]))}</Payment>",
            f"<Payment>stray<Type>later</Type>{tag('Unpaid', self.number_text())}</Payment>",
            f"<UTM>{tag('Source', self.choice(['Hírlevél', 'HÍRLEVÉL', None]))}</UTM>",
            f"<Items>{items}</Items>",
            self.choice(
                [""] * 9 + ["<Related><Order><Key>inner</Key></Order></Related>"]
            ),
        ]
        return self.choice(
            [f"<Order channel='a &amp; b'>{''.join(elements)}</Order>tail"] * 20
            + ["<Order/>"]
        )

    def _page(
        self, page_id: int, day: date, body: str | None, shops: list[str]
    ) -> dict:
        return {
            "page_id": page_id,
            "shop": self.choice(shops),
            "request_id": self.randrange(6),
            "page_no": self.choice([0, 0, 1, 1, 2, 3, -1]),
            "page_size": self.choice([1, 3, 500]),
            "fetched_at": self.moment(day),
            "body": body,
        }

    def xml_pages(self) -> list[dict]:
        pages = []
        for page_id in range(160):
            day = self.choice(DAYS)
            body = f"<Orders>{''.join(self._xml_order(day) for _ in range(self.randrange(7)))}</Orders>"
            wrapped_body = (
                f'<?xml version="1.0" encoding="UTF-8"?>\n<Response>{body}</Response>'
            )
            invalid_bodies = [
                None,
                " ",
                body[:-3],
                body + "<x>",
                "<Error>Try later</Error>",
            ]
            pages.append(
                self._page(
                    page_id,
                    day,
                    self.choice([body, wrapped_body] * 12 + invalid_bodies),
                    SHOPS[:3] + SHOPS[4:6],
                )
            )
        return pages

    def json_pages(self) -> list[dict]:
        def make_order_stub() -> object:
            order_ref = str(self.randrange(45))
            url = f"https://bolt.example/orders/{order_ref}" + self.choice(
                ["", "", "//", "?x=1/2", "#a/b?c", "/?x=1"]
            )
            edge_case_stubs = [
                {"href": 5, "id": int(order_ref)},
                {"id": True},
                {"href": None},
                {},
                "text",
                None,
                {"id": f" {order_ref}"},
            ]
            typical_stubs = [
                {"href": url},
                {"href": "", "_links": {"self": {"href": url}}},
                {"id": order_ref},
            ]
            return self.choice(typical_stubs * 5 + edge_case_stubs)

        pages = []
        for page_id in range(160):
            stubs = [make_order_stub() for _ in range(self.randrange(8))]
            envelopes = [
                {"items": stubs},
                {"items": [], "response": {"items": stubs}},
            ] * 6
            envelopes += [
                {"items": "x", "response": None},
                {"error": None, "items": stubs},
                stubs,
            ]
            body = json.dumps(self.choice(envelopes))
            body = self.choice([body] * 20 + [None, "", body[:-1], body + "}"])
            pages.append(
                self._page(
                    page_id,
                    self.choice(DAYS),
                    body,
                    ["lepke", "Új/bolt=1 %", "unlisted"],
                )
            )
        return pages

    def json_orders(self) -> list[dict]:
        json_values = [
            "1.50",
            "1e3",
            "-0",
            "12345678901234567890",
            "true",
            "null",
            '"7"',
            '"12,5"',
            '""',
            "[1]",
            "{}",
        ]
        groups = [
            '{"href": "x/g1"}',
            '{"href": "g2", "id": 1}',
            '{"href": "x/g1/"}',
            '{"href": 5}',
            '"Sima"',
            "null",
        ]
        id_keys = [
            "innerId",
            "INNERID",
            "OrderID",
            "orderId",
            "cartId",
            "sessionID",
            "customerId",
            "Total",
        ]
        nested_fields = [
            '"a.b": 1, "a": {"b": 2}',
            '"a": {"b": 2}, "a.b": 1',
            '"tags": [[], ["x", null], {"": 0}]',
        ]
        order_details = []
        for fetch_id in range(220):
            day = self.choice(DAYS)
            fields = [
                f'"{key}": {self.choice(json_values)}'
                for key in self.sample(id_keys, self.choice([0, 0, 1, 2]))
            ]
            fields += [
                f'"dateCreated": {json.dumps(self.date_text(self.near(day)))}',
                f'"comment": {json.dumps(self.choice(TEXTS), ensure_ascii=self.random() < 0.5)}',
                f'"total": {self.choice(json_values)}',
                f'"invoiceId": {self.choice(json_values)}',
                f'"email": {json.dumps(self.choice([" Vevo@Posta.example", *BLANKS]))}',
                f'"customerGroup": {self.choice(groups)}',
                self.choice(nested_fields),
            ]
            body = "{" + self.choice([", ", ",\r\n  "]).join(fields) + "}"
            body = self.choice(
                [body] * 25
                + [None, body[:-1], body + " x", f"[{body}]", '{"total": NaN}']
            )
            shop = self.choice(["lepke", "Új/bolt=1 %", "unlisted"])
            order_ref = self.choice([str(self.randrange(5, 50))] * 40 + [""])
            fetch_metadata = {"fetch_id": fetch_id, "fetched_at": self.moment(day)}
            order_details.append(
                {**fetch_metadata, "shop": shop, "order_ref": order_ref, "body": body}
            )
        return order_details + self.sample(order_details, 20)

    def sheet_rows(self) -> list[dict]:
        cell_values = [
            "Day: 2025.10.14",
            "Day: 2025.10.14 ",
            "Day: 2025.10.13",
            "Day: ",
            "day: x",
            " Day: x",
            "Week: ",
        ]
        cell_values += [
            f"Week: {NBSP}2025.09.29-2025.10.05",
            "Week: 2025.07.01-2025.07.06",
            "Week: 2025.10.13-2025.10.14",
        ]
        cell_values += [
            "Orders on day:",
            "Orders in week:",
            "Orders on day: ",
            "note",
            "٣",
            *BLANKS,
        ]
        cell_values += ["1", " 1 ", "01", "2", "3"] * 4
        return [
            {
                "book_id": book_id,
                "shop": "bolt",
                "sheet_name": name,
                "row_no": row_no,
                "col_a": self.choice(cell_values),
            }
            for book_id in range(4)
            for name in ["Napok", "2025-09\n", "2025-10", "2025-07", "2025-09"][
                : book_id + 2
            ]
            for row_no in self.sample(range(1, self.choice([60, 200_000])), 50)
        ]


def _build_numbered_rows(
    index_column: str, columns: list[str], rows: list[tuple]
) -> list[dict]:
    return [
        {index_column: i, **dict(zip(columns, row))} for i, row in enumerate(rows, 1)
    ][::-1]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    rates = [
        ("A", "Mesekönyv", 27),
        ("B", "MESEKÖNYV", 5),
        ("A", "x", 18),
        ("NORATE", None, None),
        ("C", "", 0),
    ]
    rates += [
        ("NORATE", "y", 5),
        ("norate", "z", Decimal("5.5")),
        (" ", "", 5),
        (None, "", 5),
        ("KLUBEVES", "K", 27),
    ]
    rules = [
        ("FCS Futár", "Futár"),
        ("ZPX PONT", "Pont"),
        ("zpx pont", "Never"),
        ("Külföld 1.", "Külföld"),
    ]
    shops = [
        ("bodzarix", f" Bodza {NBSP}Bolt ", "xml"),
        ("bodzarix", f"BODZA {NBSP}BOLT", "xml"),
    ]
    shops += [
        ("hintarix", None, "xml"),
        ("quiet", NBSP, "xml"),
        ("Új/bolt=1 %", "Új", "xml"),
        ("quiet", "Q", "json"),
    ]
    shops += [
        ("lepke", " Csigavenda.Example", "json"),
        ("Új/bolt=1 %", "új 2", "json"),
        ("007", "Hét", "export"),
    ]
    table_names = (
        "order_lines",
        "day_orders",
        "export_files",
        "xml_pages",
        "json_pages",
        "json_orders",
        "sheet_rows",
    )
    return {name: getattr(generator, name)() for name in table_names} | {
        "vat_rates": _build_numbered_rows(
            "row_no", ["sku", "product_name", "vat_pct"], rates
        ),
        "shipping_rules": _build_numbered_rows(
            "rule_no", ["match_text", "shipping_label"], rules
        ),
        "shop_list": _build_numbered_rows(
            "entry_no", ["shop", "shop_title", "feed"], shops
        ),
        "club_categories": _build_numbered_rows(
            "row_no", ["category"], [("Ovis",), (None,), ("Ovis",)]
        ),
        "customer_groups": [
            {"group_id": "g1", "group_name": " Törzs "},
            {"group_id": "g2", "group_name": None},
        ],
    }
