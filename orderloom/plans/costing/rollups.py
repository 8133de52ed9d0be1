"""Costing rollups of settled order lines.

These aggregate the priced lines directly rather than the final report: sums remain exact decimals, and fees
are allocated after aggregation, which avoids shuffling individual lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    nullif,
    try_divide,
    when,
)

from orderloom.business import FEE_VAT_DIVISOR
from orderloom.functions.numbers import null_to_zero, sum_or_zero
from orderloom.functions.text import trim_and_lower, is_not_blank
from orderloom.operators.versions import earliest_per_key
from orderloom.plans.costing.report import ORDER_KEYS, reporting_shop
from orderloom.plans.costing.selection import settled_lines
from orderloom.plans.costing.shipping import with_shipping_label
from orderloom.plans.costing.vat import deduplicate_vat_rates, with_net, with_prices
from orderloom.sources.tables import read_table


def _sum_as_double(amount: Column | str) -> Column:
    return sum_or_zero(amount).cast("double")


def aggregate_by_order(priced_lines: DataFrame) -> DataFrame:
    """Sum the report amounts into one row per order."""
    fees = (
        null_to_zero("shipping_fee")
        + null_to_zero("handling_fee")
        + null_to_zero("discount")
    )
    line_count = count("*")

    def sum_fee_shares_where_not_null(amount_column: str) -> Column:
        return _sum_as_double(when(isnotnull(amount_column), fees)) / line_count

    return (
        priced_lines.filter(is_not_blank("order_no"))
        .groupBy(*ORDER_KEYS)
        .agg(
            line_count.alias("line_count"),
            (line_count - count("gross")).alias("unpriced_lines"),
            _sum_as_double("net").alias("net"),
            (_sum_as_double("shipping_fee") / line_count).alias("shipping"),
            (_sum_as_double("handling_fee") / line_count).alias("handling"),
            (_sum_as_double("discount") / line_count).alias("discount"),
            (
                _sum_as_double("net")
                + sum_fee_shares_where_not_null("net") / float(FEE_VAT_DIVISOR)
            ).alias("total_net"),
            (_sum_as_double("gross") + sum_fee_shares_where_not_null("gross")).alias(
                "total_gross"
            ),
        )
    )


def aggregate_by_vat_rate(priced_lines: DataFrame) -> DataFrame:
    """Sum net, gross and VAT, excluding fees, per reporting shop, month and VAT rate."""
    totals = priced_lines.groupBy(
        reporting_shop().alias("shop"), "order_month", "vat_pct"
    ).agg(
        count("net").alias("line_count"),
        F.sum("net").alias("net"),
        F.sum("gross").alias("gross"),
    )
    # Cast both operands to precision 37 so the subtraction keeps a scale of 12.
    vat = col("gross").cast("decimal(37,12)") - col("net").cast("decimal(37,12)")
    amounts = {"net": col("net").cast("double"), "vat": vat.cast("double")}
    return totals.filter(col("line_count") > 0).withColumns(amounts)


def _with_reporting_shop_and_order_sizes(order_subtotals: DataFrame) -> DataFrame:
    """Map order subtotals to their reporting shop, and add the `order_lines` count and `is_shared` flag.

    A marketplace and its underlying shop may share an order number. Reports count that number once.
    """
    remapped = order_subtotals.withColumns(
        {"shop": reporting_shop(), "marketplace": nullif("shop", reporting_shop())}
    )
    total_lines = F.sum("line_count")
    # Ordering the wider window by marketplace lets both windows share one shuffle and one sort.
    order_no_window = Window.partitionBy(*ORDER_KEYS).orderBy("marketplace")
    lines_per_order_no = total_lines.over(
        order_no_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    lines_per_order = when(
        isnotnull("order_no"),
        total_lines.over(Window.partitionBy(*ORDER_KEYS, "marketplace")),
    )
    with_counts = remapped.withColumn("number_lines", lines_per_order_no).withColumn(
        "order_lines", lines_per_order
    )
    return with_counts.withColumn("is_shared", col("number_lines") > col("order_lines"))


def aggregate_by_shipping_label(labelled_lines: DataFrame) -> DataFrame:
    """Aggregate order counts, net amounts and fee shares per reporting shop, month and shipping label."""
    order_no = when(is_not_blank("order_no"), col("order_no")).alias("order_no")
    order_subtotals = labelled_lines.groupBy(
        "shop", order_no, "order_month", "shipping_label"
    ).agg(
        count("*").alias("line_count"),
        *[
            F.sum(fee).cast("double").alias(fee)
            for fee in ("shipping_fee", "handling_fee")
        ],
        F.sum("net").alias("net"),
    )
    # Each order now has one row per month and label, regardless of its line count. Only shared order numbers
    # need a distinct count, which shuffles each of its values again.
    unshared_order_count = count(when(~col("is_shared"), col("order_no")))
    shared_order_count = count_distinct(when(col("is_shared"), col("order_no")))
    totals = (
        _with_reporting_shop_and_order_sizes(order_subtotals)
        .groupBy("shop", "order_month", "shipping_label")
        .agg(
            F.sum("line_count").alias("line_count"),
            (unshared_order_count + shared_order_count).alias("orders"),
            _sum_as_double("net").alias("net"),
            _sum_as_double(col("shipping_fee") / col("order_lines")).alias(
                "shipping_fees"
            ),
            _sum_as_double(col("handling_fee") / col("order_lines")).alias(
                "handling_fees"
            ),
        )
    )
    monthly_order_count = F.sum("orders").over(
        Window.partitionBy("shop", "order_month")
    )
    return totals.withColumn("order_share", try_divide("orders", monthly_order_count))


def find_skus_without_vat_rate(lines: DataFrame, vat_rates: DataFrame) -> DataFrame:
    """Find sold SKUs with no VAT rate, suggesting a SKU that has one and differs only in case or padding."""
    sku_sales = lines.groupBy("sku").agg(
        count("*").alias("line_count"), _sum_as_double("net").alias("net")
    )
    rates = deduplicate_vat_rates(vat_rates).select("sku", "row_no", "vat_pct")
    known_rates = rates.filter(isnotnull("vat_pct")).select(trim_and_lower("sku"), "*")
    similar_skus = earliest_per_key(
        known_rates.toDF("spelling", "similar_sku", "first", "similar_pct"),
        ["spelling"],
        ["first"],
    )
    reason = when(isnull("row_no"), "unlisted").otherwise("no_rate")
    return (
        sku_sales.join(rates, "sku", "left")
        .filter(is_not_blank("sku") & isnull("vat_pct"))
        .join(similar_skus, trim_and_lower("sku") == col("spelling"), "left")
        .select(
            "sku",
            reason.alias("reason"),
            "line_count",
            "net",
            "similar_sku",
            "similar_pct",
        )
    )


def _read_settled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled_lines(read_table(spark, data_dir, "order_lines"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-order totals from settled lines."""
    return aggregate_by_order(
        with_prices(
            _read_settled_lines(spark, data_dir),
            read_table(spark, data_dir, "vat_rates"),
        )
    )


def vat_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tax return figures: net, gross and VAT per shop, month and rate."""
    return aggregate_by_vat_rate(
        with_prices(
            _read_settled_lines(spark, data_dir),
            read_table(spark, data_dir, "vat_rates"),
        )
    )


def shipping_fee_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order volume, net sales and fees per shop, month and shipping label."""
    rules = read_table(spark, data_dir, "shipping_rules")
    return aggregate_by_shipping_label(
        with_shipping_label(with_net(_read_settled_lines(spark, data_dir)), rules)
    )


def missing_vat_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sold SKUs with no VAT rate, with the affected revenue and a suggested match."""
    return find_skus_without_vat_rate(
        with_net(_read_settled_lines(spark, data_dir)),
        read_table(spark, data_dir, "vat_rates"),
    )
