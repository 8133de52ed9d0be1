"""Detect licence notices with ordered signature rules, using built-in expressions and no shuffle.

Each text is scanned once, word by word, for the keywords that signatures start with. A keyword's regular
expressions are evaluated only on the few words starting at each hit, and only if the rule's required word follows.
The cost therefore scales with the length of the text, not the number of rules.

Overlaps are resolved in two steps. Among matches that start at the same word, one is selected by highest priority,
then longest span, then earliest rule. A selected match is then suppressed if a higher-priority match overlaps it,
or a match of equal priority contains it.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_sort,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    greatest,
    lit,
    regexp_count,
    regexp_substr,
    size,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from orderloom.llm.frames import get_passthrough_columns, with_column_evaluated_once
from orderloom.llm.license_signatures import SIGNATURES, EvidenceType, Signature

# Phrases that are reported wherever they occur, regardless of signature matches.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Maximum number of words that a signature can span.
SIGNATURE_WORDS = 32

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULES_SCHEMA = """map<string, array<struct<
    pattern: string, required: string, priority: int, precedence: int, label: string, confidence: double>>>"""
_RESULT_COLUMNS = (
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
    "labels",
    "score",
    "detections",
)


def _index_rules_by_keyword(signatures: Sequence[Signature]) -> dict[str, list[dict]]:
    rules = defaultdict(list)
    for rule_index, signature in enumerate(signatures):
        for keyword in signature.keywords:
            rules[keyword].append(
                {
                    "pattern": rf"^(?:{signature.pattern})(?= |\z)",
                    "required": signature.required_word,
                    "priority": signature.evidence.priority,
                    "precedence": -rule_index,
                    "label": signature.label,
                    "confidence": signature.evidence.confidence,
                }
            )
    return rules


def _find_keyword_hits(keywords: Sequence[str]) -> Column:
    """Find each keyword occurrence, with the words starting at that position as its `context`."""

    def build_hit(word: Column, position: Column) -> Column:
        context = array_join(F.slice("words", position + 1, SIGNATURE_WORDS), " ")
        hit = struct(
            position.cast("long").alias("place"),
            word.alias("keyword"),
            context.alias("context"),
        )
        return when(word.isin(keywords), hit)

    return array_compact(transform("words", build_hit))


def _find_base_phrase_matches(phrases: Mapping[str, str]) -> Column:
    def find_occurrences(phrase: str, label: str) -> Column:
        phrase_hits = F.filter(
            "hits",
            lambda hit: concat(hit["context"], lit(" ")).startswith(f"{phrase} "),
        )
        return transform(
            phrase_hits,
            lambda hit: struct(hit["place"].alias("place"), lit(label).alias("label")),
        )

    empty_matches = array().cast("array<struct<place: long, label: string>>")
    return concat(
        empty_matches,
        *[find_occurrences(phrase, label) for phrase, label in phrases.items()],
    )


def _select_best_match(hit: Column, rules: Column) -> Column:
    def apply_rule(rule: Column) -> Column:
        matched_text = regexp_substr(hit["context"], rule["pattern"])
        last_word = hit["place"] + regexp_count(matched_text, lit(" "))
        return struct(
            rule["priority"].alias("priority"),
            last_word.alias("last_word"),
            rule["precedence"].alias("precedence"),
            hit["place"].alias("first_word"),
            rule["label"].alias("label"),
            rule["confidence"].alias("confidence"),
        )

    candidate_rules = F.filter(
        try_element_at(rules, hit["keyword"]),
        lambda rule: hit["context"].contains(rule["required"]),
    )
    return array_max(
        F.filter(
            transform(candidate_rules, apply_rule),
            lambda match: match["last_word"].isNotNull(),
        )
    )


def _is_unsuppressed(match: Column, number: Column) -> Column:
    """Check that no other match suppresses `match`, which is at index `number` in the `matches` array.

    Matches start at distinct words, so only nearby array elements can overlap this one.
    """

    def suppresses(other: Column) -> Column:
        overlaps = (other["first_word"] <= match["last_word"]) & (
            match["first_word"] <= other["last_word"]
        )
        contains = (other["first_word"] < match["first_word"]) & (
            match["last_word"] <= other["last_word"]
        )
        priority_diff = other["priority"] - match["priority"]
        return ((priority_diff > 0) & overlaps) | ((priority_diff == 0) & contains)

    nearby_matches = F.slice(
        "matches", greatest(number - SIGNATURE_WORDS + 1, lit(1)), 2 * SIGNATURE_WORDS
    )
    return match["label"].isNotNull() & ~exists(nearby_matches, suppresses)


def _listed(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    *,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per input row with the licences mentioned in its text.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased, indexed from 0. `n_base` counts
    the occurrences of `base_phrases`, `first_word` and `last_word` are the start positions of the first and last
    occurrence, and `base_labels` lists their labels. `detections` holds the unsuppressed signature matches, each
    with its label and word span. `labels` combines both sets of labels, and `score` is the highest confidence.

    A null or empty text has no words, no labels, null positions and a score of 0. Duplicate rows get identical
    results. Long texts are not truncated, other columns pass through only if listed in `carry`, and empty input
    returns no rows.
    """
    rules = _index_rules_by_keyword(signatures)
    keywords = sorted({*rules, *(phrase.split()[0] for phrase in base_phrases)})
    rule_map = from_json(lit(json.dumps(rules)), _RULES_SCHEMA)
    lowercase_text = translate(
        coalesce("text", lit("")), _UPPER_CASE, _UPPER_CASE.lower()
    )

    df = docs.select(
        struct(*get_passthrough_columns(carry, _RESULT_COLUMNS)).alias("carried"),
        "text",
    )
    intermediate_columns = {
        "words": array_remove(split(lowercase_text, _SEPARATOR_PATTERN), ""),
        "hits": _find_keyword_hits(keywords),
        "base": _find_base_phrase_matches(base_phrases),
        "matches": array_compact(
            transform("hits", lambda hit: _select_best_match(hit, rule_map))
        ),
        "found": F.filter("matches", _is_unsuppressed),
    }
    for name, expr in intermediate_columns.items():
        df = with_column_evaluated_once(df, name, expr)

    base_confidence = when(size("base") > 0, EvidenceType.HINT.confidence).otherwise(
        0.0
    )
    detection_fields = ("label", "first_word", "last_word", "confidence")
    detections = transform(
        "found",
        lambda match: struct([match[name].alias(name) for name in detection_fields]),
    )
    return df.select(
        "carried.*",
        size("words").cast("long").alias("n_words"),
        size("base").cast("long").alias("n_base"),
        array_min("base.place").alias("first_word"),
        array_max("base.place").alias("last_word"),
        _listed(col("base.label")).alias("base_labels"),
        _listed(concat("base.label", "found.label")).alias("labels"),
        greatest(array_max("found.confidence"), base_confidence).alias("score"),
        detections.alias("detections"),
    )
