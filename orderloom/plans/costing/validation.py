"""Validate raw order lines before costing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    isnull,
    lit,
    size,
    when,
)

from orderloom.functions.dates import parse_day
from orderloom.functions.numbers import is_number, null_to_zero
from orderloom.functions.text import hash_columns, is_not_blank
from orderloom.operators.joins import join_lookup
from orderloom.plans.costing.report import FEE_SHARE_COLUMNS, ORDER_KEYS
from orderloom.plans.costing.vat import with_vat_rate
from orderloom.sinks.tables import save_partitioned
from orderloom.sources.tables import check_table, read_table
from orderloom.workspace import materialise, resolve_output_dir


def _find_fee_conflicts(lines: DataFrame) -> DataFrame:
    """Return all lines of orders with conflicting values for a fee or discount."""
    min_fees, max_fees = (
        array(*[agg_fn(null_to_zero(fee)) for fee in FEE_SHARE_COLUMNS])
        for agg_fn in (F.min, F.max)
    )
    orders = (
        lines.filter(is_not_blank("order_no"))
        .groupBy(*ORDER_KEYS)
        .agg((min_fees != max_fees).alias("_conflict"))
    )
    return join_lookup(
        lines,
        materialise(orders.filter("_conflict")),
        ORDER_KEYS,
        "inner",
        spread_by="line_id",
    )


def _find_duplicates(lines: DataFrame) -> DataFrame:
    """Return lines with the same content hash as an earlier line."""
    hash_groups = lines.groupBy("content").agg(
        F.min("line_id").alias("first_id"), (count("*") > 1).alias("_repeat")
    )
    duplicates = join_lookup(
        lines,
        materialise(hash_groups.filter("_repeat")),
        ["content"],
        "inner",
        spread_by="line_id",
    )
    return duplicates.filter(col("line_id") > col("first_id"))


def with_validation_errors(lines: DataFrame, vat_rates: DataFrame) -> DataFrame:
    """Add `reasons`, an array of the validation checks that each line fails.

    The two cross-row checks run on a narrow projection and return only the failing IDs. The full rows
    are shuffled at most once, and not at all when there are few failing IDs.
    """
    content_hash = hash_columns(
        name for name in lines.columns if name not in ("line_id", "exported_at")
    )
    projected = materialise(
        lines.select(
            "line_id", *ORDER_KEYS, *FEE_SHARE_COLUMNS, content_hash.alias("content")
        )
    )
    conflicts = _find_fee_conflicts(projected).select("line_id", "_conflict")
    failed_ids = materialise(
        conflicts.join(
            _find_duplicates(projected).select("line_id", "_repeat"), "line_id", "full"
        )
    )
    checks: dict[str, Column] = {
        "no_order_no": ~is_not_blank("order_no"),
        "bad_date": parse_day("order_date").isNull(),
        "bad_quantity": ~is_number("quantity"),
        "bad_price": ~is_number("unit_net_price"),
        "no_vat": isnull("vat_pct"),
        "fee_conflict": col("_conflict"),
        "repeated": col("_repeat"),
    }
    reasons = concat(
        *[
            when(failed, lit([reason])).otherwise(array())
            for reason, failed in checks.items()
        ]
    )
    flagged_lines = with_vat_rate(lines, vat_rates).join(failed_ids, "line_id", "left")
    return flagged_lines.select(*lines.columns, reasons.alias("reasons"))


def order_line_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split order lines into valid and quarantined records, and return one row per validation error.

    A single write produces both `checked_lines/verdict=sound` and `checked_lines/verdict=quarantine`, so every
    line is in exactly one of the two partitions.
    """
    check_table(spark, data_dir, "order_lines")
    validated = with_validation_errors(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "vat_rates"),
    )
    classified_lines = validated.withColumn(
        "verdict", when(size("reasons") > 0, "quarantine").otherwise("sound")
    )
    saved_lines = save_partitioned(
        classified_lines,
        f"{resolve_output_dir(spark, out_dir)}/checked_lines",
        "verdict",
    )
    quarantined_lines = saved_lines.filter(col("verdict") == "quarantine")
    return quarantined_lines.select(
        "line_id", explode("reasons").alias("reason"), *ORDER_KEYS
    )
