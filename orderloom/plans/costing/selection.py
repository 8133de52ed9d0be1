"""Filters that determine which order lines count as settled."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from orderloom.business import (
    CLUB_SKUS,
    NO_GROUP_MARKER,
    RETAIL_GROUPS,
    SETTLED_STATUSES,
    WELCOME_SKU,
)
from orderloom.functions.dates import format_dotted_month
from orderloom.functions.text import contains_all, contains_any, is_not_blank
from orderloom.sources.tables import read_table


def customer_group_or_marker() -> Column:
    """Return the customer group, or the guest placeholder if it is blank."""
    return when(is_not_blank("customer_group"), col("customer_group")).otherwise(
        NO_GROUP_MARKER
    )


def _is_retail() -> Column:
    has_retail_group = contains_any("customer_group", (*RETAIL_GROUPS, NO_GROUP_MARKER))
    return has_retail_group | ~is_not_blank("customer_group")


def is_settled() -> Column:
    """Return whether a line is a club purchase or a retail sale that was invoiced or handed over. Never null."""
    return (
        contains_any("order_status", SETTLED_STATUSES) & _is_retail()
    ) | contains_any("sku", CLUB_SKUS)


def build_line_filters() -> dict[str, Column]:
    """Return the filter predicates used by the legacy spreadsheet reports, keyed by name.

    Those reports filtered each column separately, with slightly different predicates. Costing now applies
    one predicate to entire rows; the others are retained to reconcile historical figures.
    """
    is_retail = _is_retail()
    has_settled_status = contains_any("order_status", SETTLED_STATUSES)
    retail_missing_any_status = is_retail & ~contains_all(
        "order_status", SETTLED_STATUSES
    )
    has_all_club_skus = contains_all("sku", CLUB_SKUS)
    has_welcome_sku = contains_any("sku", [WELCOME_SKU])
    membership_skus = [sku for sku in CLUB_SKUS if sku != WELCOME_SKU]
    return {
        "settled": is_settled(),
        "settled_strict": (is_retail & has_settled_status) | has_all_club_skus,
        "other_complement": ~is_settled(),
        "other_literal": retail_missing_any_status | ~has_all_club_skus,
        "other_price": retail_missing_any_status | ~contains_any("sku", CLUB_SKUS),
        "other_shipping": retail_missing_any_status
        | ~has_welcome_sku
        | contains_any("sku", membership_skus),
        "other_fees": retail_missing_any_status
        | (~has_welcome_sku & contains_all("sku", membership_skus)),
        "other_label": is_retail & ~has_settled_status & ~has_all_club_skus,
    }


def with_report_fields(lines: DataFrame) -> DataFrame:
    """Fill blank customer groups and add `order_month`, as shown in all line-level reports."""
    return lines.withColumns(
        {
            "customer_group": customer_group_or_marker(),
            "order_month": format_dotted_month("order_date"),
        }
    )


def settled_lines(lines: DataFrame) -> DataFrame:
    return with_report_fields(lines.filter(is_settled()))


def count_filter_matches(lines: DataFrame) -> DataFrame:
    """Count matching lines, and how many of them are settled, per shop and `build_line_filters` predicate."""
    predicates = build_line_filters()
    outcome_counts = lines.groupBy(
        "shop", *[predicate.alias(name) for name, predicate in predicates.items()]
    ).count()
    by_variant = outcome_counts.withColumn("is_settled", col("settled")).unpivot(
        ["shop", "count", "is_settled"], list(predicates), "variant", "kept"
    )
    match_count = when(col("kept"), col("count")).otherwise(0)
    return by_variant.groupBy("shop", "variant").agg(
        F.sum(match_count).alias("kept_lines"),
        F.sum(when(col("is_settled"), match_count).otherwise(0)).alias("also_settled"),
    )


def settled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order lines that count as settled sales."""
    return settled_lines(read_table(spark, data_dir, "order_lines")).select(
        "line_id",
        "shop",
        "order_no",
        "customer_group",
        "order_month",
        "order_status",
        "sku",
    )


def filter_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the legacy reports' column filters by counting the lines each one matches."""
    return count_filter_matches(read_table(spark, data_dir, "order_lines"))
