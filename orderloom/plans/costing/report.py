"""Costing reports: net, VAT, gross and allocated order fees for each order line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, when

from orderloom.business import FEE_VAT_DIVISOR, MARKETPLACE_SHOPS
from orderloom.functions.numbers import null_to_zero
from orderloom.functions.text import is_not_blank, replace_substrings
from orderloom.operators.joins import with_group_aggregates
from orderloom.plans.costing.selection import (
    is_settled,
    build_line_filters,
    settled_lines,
    with_report_fields,
)
from orderloom.plans.costing.shipping import with_shipping_label
from orderloom.plans.costing.vat import with_prices
from orderloom.sinks.tables import save_table
from orderloom.sources.tables import read_table
from orderloom.workspace import resolve_output_dir

ORDER_KEYS = ("shop", "order_no")

# Maps each order-level amount, which exports repeat on every line, to its per-line share column.
FEE_SHARE_COLUMNS = {
    "shipping_fee": "shipping_share",
    "handling_fee": "handling_share",
    "discount": "discount_share",
}

REPORT_COLUMNS = """
    line_id order_no customer_group email unit_net_price order_month shipping_label payment_mode order_status
    zip country city tax_no quantity sku unit_price net vat_pct gross shipping_share handling_share
    discount_share total_gross product_name total_net shop
""".split()


def reporting_shop() -> Column:
    """Return the shop shown in reports, mapping each marketplace to its underlying shop."""
    return replace_substrings(col("shop"), MARKETPLACE_SHOPS)


def ingestion_range_salt() -> Column:
    """Return a salt based on `line_id` ranges: a typical order falls in one bucket, a very large one spans many."""
    return shiftright("line_id", 8)


def with_fee_shares(
    lines: DataFrame, order_keys: Sequence[str] = ORDER_KEYS
) -> DataFrame:
    """Allocate each order's fees and discount evenly across its rows in `lines`."""
    with_counts = with_group_aggregates(
        lines, order_keys, {"_lines": (F.sum, lit(1))}, spread_by=ingestion_range_salt()
    )
    divisor = when(is_not_blank("order_no"), col("_lines"))
    shares = {
        share: null_to_zero(fee).cast("double") / divisor
        for fee, share in FEE_SHARE_COLUMNS.items()
    }
    return with_counts.withColumns(shares).drop("_lines")


def with_line_totals(costed_lines: DataFrame) -> DataFrame:
    """Add net and gross totals to lines with prices and fee shares, and map `shop` to the reporting shop."""
    fees = col("shipping_share") + col("handling_share") + col("discount_share")
    totals = {
        "total_gross": col("gross").cast("double") + fees,
        "total_net": col("net") + fees / float(FEE_VAT_DIVISOR),
        "shop": reporting_shop(),
        "source_shop": col("shop"),
    }
    return costed_lines.withColumn("net", col("net").cast("double")).withColumns(totals)


def format_report(costed_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Add line totals and select the report columns, followed by `extra_columns`."""
    return with_line_totals(costed_lines).select(*REPORT_COLUMNS, *extra_columns)


def cost_lines(
    lines: DataFrame,
    vat_rates: DataFrame,
    rules: DataFrame,
    order_keys: Sequence[str] = ORDER_KEYS,
) -> DataFrame:
    """Add fee shares, prices and shipping labels. The only shuffle runs first, while rows are narrowest."""
    return with_shipping_label(
        with_prices(with_fee_shares(lines, order_keys), vat_rates), rules
    )


def build_settled_and_other_reports(
    lines: DataFrame, vat_rates: DataFrame, rules: DataFrame
) -> DataFrame:
    """Build both reports in one pass. `report` is "settled" or "other"; `source_shop` is the original shop."""
    classified_lines = lines.withColumn(
        "report", when(is_settled(), "settled").otherwise("other")
    )
    costed_lines = cost_lines(
        classified_lines, vat_rates, rules, (*ORDER_KEYS, "report")
    )
    return format_report(costed_lines, "report", "source_shop")


def _build_report(spark: SparkSession, data_dir: str, lines: DataFrame) -> DataFrame:
    vat_rates = read_table(spark, data_dir, "vat_rates")
    rules = read_table(spark, data_dir, "shipping_rules")
    return format_report(cost_lines(lines, vat_rates, rules))


def order_line_costing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the main costing report, covering all settled order lines."""
    lines = settled_lines(read_table(spark, data_dir, "order_lines"))
    return save_table(
        _build_report(spark, data_dir, lines), out_dir, "order_line_costing"
    )


def other_orders_costing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    line_filter: str = "other_complement",
) -> DataFrame:
    """Write the costing report for lines that are not settled: open, cancelled and wholesale orders.

    `line_filter` is a key of `build_line_filters()`; "other_literal" is the legacy spreadsheet's filter.
    """
    lines = with_report_fields(
        read_table(spark, data_dir, "order_lines").filter(
            build_line_filters()[line_filter]
        )
    )
    return save_table(
        _build_report(spark, data_dir, lines), out_dir, "other_orders_costing"
    )


def other_orders_literal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the "other orders" report with the legacy spreadsheet's filter, to reconcile historical figures.

    That filter matches nearly every line, including settled ones.
    """
    legacy_dir = f"{resolve_output_dir(spark, out_dir)}/as_in_spreadsheet"
    return other_orders_costing(
        spark, data_dir, legacy_dir, line_filter="other_literal"
    )
