"""Business constants for the shop group: statuses, rates and names used by the jobs."""

from datetime import date
from decimal import Decimal

# Default reporting date and the weekly run dates that precede it.
DEFAULT_RUN_DATE = date(2025, 10, 15)
WEEKLY_RUNS_BEFORE_DEFAULT = (date(2025, 9, 10),)

# Months of history covered by the weekly blocks and the monthly reports.
LOOKBACK_MONTHS = 3

# Retail customer groups. Guests have no group, so reports show a placeholder instead.
RETAIL_GROUPS = ("Alapértelmezett", "SAP9-Törzsvásárló")
NO_GROUP_MARKER = "|"

# Statuses of invoiced or handed-over orders.
SETTLED_STATUSES = (
    "Számlázva, átadva a futárnak",
    "Személyesen átvéve",
    "Részben számlázva, átadva a futárnak",
    "Előfizetés számlázva",
)

# Statuses of cancelled and returned orders.
FAILED_STATUSES = ("Törölve", "Visszaküldve")

# Club SKUs, which count as settled immediately, and their membership durations in months, longest first.
WELCOME_SKU = "WELCOMEPACK"
CLUB_SKUS = (WELCOME_SKU, "KLUBEVES", "KLUB3HONAPOS", "KLUB6HONAPOS")
MEMBERSHIP_MONTHS = {"KLUBEVES": 12, "KLUB6HONAPOS": 6, "KLUB3HONAPOS": 3}

# Fallback labels for lines with no shipping mode: courier for welcome packs, subscription otherwise.
WELCOME_SHIPPING_LABEL = "FCS Futárszolgálat"
SUBSCRIPTION_SHIPPING_LABEL = "Előfizetés"

# Item names that identify shipping and cash-on-delivery fees rather than products.
FEE_ITEM_NAMES = ("szállítási költség", "utánvét kezelési költség")

# Fees include VAT. Daily summaries convert to net with the factor; costing reports use the divisor.
FEE_NET_FACTOR = Decimal("0.73")
FEE_VAT_DIVISOR = Decimal("1.27")

# Marketplace sales are attributed to the shop that fulfils them.
MARKETPLACE_SHOPS = {"Zsibongo Marketplace": "bodzarix"}

# Legacy shop names that still appear in downloaded file names.
RENAMED_SHOPS = {"probabolt": "csigarix", "regidongo": "dongorix"}

# Shop selector titles that are always skipped, and shops excluded from the XML run.
EXCLUDED_TITLES = ("csigavenda.example", "gombalomb.example", "dongotura.example")
EXCLUDED_XML_SHOPS = ("hintarix",)

# Maps each column of a line-level export to its header in the source files.
EXPORT_HEADERS = {
    "order_no": "Rendelés szám",
    "customer_group": "Vásárló csoport",
    "email": "E-mail",
    "order_date": "Dátum",
    "shipping_mode": "Szállítási Mód",
    "payment_mode": "Fizetési Mód",
    "order_status": "Megrendelés státusz",
    "city": "Száll. Város",
    "zip": "Száll. Ir.",
    "country": "Száll. Ország",
    "tax_no": "Adószám",
    "shipping_fee": "Szállítási Díj",
    "handling_fee": "Kezelési Költség",
    "discount": "Kedvezmény",
    "product_name": "Termék Név",
    "sku": "Cikkszám",
    "quantity": "Mennyiség",
    "unit_net_price": "Termék egységára",
    "net_total": "Nettó Összesen",
}
SHOP_HEADER = "Bolt neve"

# Normalised aliases for three headers, in priority order.
UNIT_PRICE_ALIASES = (
    "nettó ár",
    "netto ár",
    "netto ar",
    "nettó ar",
    "nettó egységár",
    "egységár (nettó)",
    "egysegar (netto)",
    "unit net price",
    "net unit price",
    "unit price (net)",
)
NET_TOTAL_ALIASES = ("nettó összesen", "netto osszesen", "netto összesen")
QUANTITY_ALIASES = ("mennyiség", "mennyiseg")

# Known order id keys in priority order, and keywords indicating that an id belongs to another entity.
ORDER_ID_NAMES = (
    "innerId",
    "id",
    "order.id",
    "orderId",
    "order_id",
    "number",
    "incrementId",
    "code",
    "Order_Key",
)
NON_ORDER_ID_KEYWORDS = (
    "customer",
    "buyer",
    "user",
    "address",
    "billing",
    "shipping",
    "product",
    "item",
    "line",
    "sku",
    "variant",
)
