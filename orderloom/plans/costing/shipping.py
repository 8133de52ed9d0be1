"""Map free-text shipping modes to standard labels using an ordered list of rules."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    lower,
    struct,
    when,
)

from orderloom.business import (
    SUBSCRIPTION_SHIPPING_LABEL,
    WELCOME_SHIPPING_LABEL,
    WELCOME_SKU,
)
from orderloom.functions.text import empty_to_null, trim_and_lower, is_not_blank
from orderloom.sources.tables import read_table
from orderloom.workspace import materialise

RULES_PER_PASS = 100

_RULE_MATCH_TYPE = "struct<distance int, rule_no bigint, label string>"


def _build_rule_match(rule: Row, distance: Column) -> Column:
    return struct(distance, lit(rule.rule_no), lit(rule.shipping_label)).cast(
        _RULE_MATCH_TYPE
    )


def _first_substring_match(rules: Sequence[Row]) -> Column:
    mode, zero_distance = col("_mode"), lit(0)
    first_match = when(mode.isNull(), None)
    for rule in rules:
        first_match = first_match.when(
            mode.contains(rule.match_text), _build_rule_match(rule, zero_distance)
        )
    return first_match


def _closest_match(rules: Sequence[Row]) -> Column:
    candidates = [
        _build_rule_match(rule, levenshtein("_mode", lit(rule.match_text)))
        for rule in rules
    ]
    return array_min(array(candidates))


def _with_best_rule(
    df: DataFrame, rules: DataFrame, best: Callable[[Sequence[Row]], Column]
) -> DataFrame:
    """Add `_rule`, the match that `best` selects for the lowercase text in `_mode`.

    Rules are compiled into the projection, so labelling needs neither a join nor a shuffle. A rule list that is
    too long for one expression is applied in batches, keeping the best match so far.
    """
    remaining_rules = rules.withColumn("match_text", lower("match_text"))
    current_match = lit(None).cast(_RULE_MATCH_TYPE)
    while True:
        batch = remaining_rules.orderBy("rule_no").limit(RULES_PER_PASS).collect()
        df = df.withColumn(
            "_rule", least(current_match, best(batch)) if batch else current_match
        )
        if len(batch) < RULES_PER_PASS:
            return df
        df = materialise(df)
        current_match = col("_rule")
        remaining_rules = remaining_rules.filter(col("rule_no") > batch[-1].rule_no)


def _with_first_matching_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    normalised = df.withColumn("_mode", lower(empty_to_null("shipping_mode")))
    return _with_best_rule(normalised, rules, _first_substring_match)


def with_shipping_label(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `shipping_label`, the matching `rule_no` and the match `outcome`.

    The first rule whose text is a case-insensitive substring of the mode applies ("rule"). If none matches, the
    mode is used as the label ("unmatched"). Lines without a mode get a label based on their SKU ("default").
    """
    is_mode_missing = isnull("_mode")
    is_matched = isnotnull("_rule")
    default_label = when(col("sku") == WELCOME_SKU, WELCOME_SHIPPING_LABEL).otherwise(
        SUBSCRIPTION_SHIPPING_LABEL
    )
    label_columns = {
        "outcome": when(is_mode_missing, "default")
        .when(is_matched, "rule")
        .otherwise("unmatched"),
        "rule_no": col("_rule.rule_no"),
        "shipping_label": when(is_mode_missing, default_label).otherwise(
            coalesce("_rule.label", "shipping_mode")
        ),
    }
    return (
        _with_first_matching_rule(lines, rules)
        .withColumns(label_columns)
        .drop("_mode", "_rule")
    )


def find_nearest_rules(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each unmatched shipping mode with its line count and the nearest rule by edit distance."""
    mode_counts = lines.groupBy("shipping_mode").agg(count("*").alias("line_count"))
    # A filter on the mode alone would be pushed below the aggregation, evaluating the rules for every line.
    unmatched_count = col("line_count") * (
        is_not_blank("shipping_mode") & isnull("_rule")
    ).cast("int")
    unmatched = _with_first_matching_rule(mode_counts, rules).filter(
        unmatched_count > 0
    )
    return _with_best_rule(
        unmatched.withColumn("_mode", trim_and_lower("shipping_mode")),
        rules,
        _closest_match,
    ).select(
        "shipping_mode",
        "line_count",
        "_rule.rule_no",
        col("_rule.label").alias("suggested_label"),
        "_rule.distance",
    )


def classify_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a standard shipping label to each order line."""
    lines = read_table(spark, data_dir, "order_lines")
    rules = read_table(spark, data_dir, "shipping_rules")
    return with_shipping_label(lines, rules).select(
        "line_id", "outcome", "rule_no", "shipping_label"
    )


def suggest_shipping_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a label for each unmatched shipping mode, so that the rule list can be extended."""
    lines = read_table(spark, data_dir, "order_lines")
    rules = read_table(spark, data_dir, "shipping_rules")
    return find_nearest_rules(lines, rules)
