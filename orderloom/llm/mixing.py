"""Sample a corpus to target mixture weights using iterative proportional fitting (Deming and Stephan, 1940).

Documents are aggregated into cells, one per combination of source, language and topic. Cell sampling rates are
adjusted one dimension at a time (raking) until the expected token counts match the target for every source, language
and topic. Each document is then sampled at its cell's rate. Only the DataFrame API is used, and no text is shuffled
as long as the cell table is small enough to broadcast.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    lower,
    map_from_arrays,
    shiftrightunsigned,
    size,
    split,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from orderloom.llm.frames import (
    get_passthrough_columns,
    checkpoint_reliably,
    with_column_evaluated_once,
)
from orderloom.operators.joins import join_lookup, with_group_aggregates

log = logging.getLogger(__name__)

# Default topic keywords. For other subjects and languages, pass your own or use a `topic` column from a classifier.
TOPIC_KEYWORDS = {
    "commerce": (
        "price",
        "discount",
        "shipping",
        "checkout",
        "invoice",
        "payment",
        "card",
        "warranty",
    ),
    "contact": (
        "contact",
        "email",
        "phone",
        "call",
        "address",
        "newsletter",
        "subscribe",
        "mailto",
    ),
    "health": (
        "patient",
        "doctor",
        "symptoms",
        "disease",
        "treatment",
        "clinical",
        "therapy",
        "hospital",
    ),
    "law": (
        "license",
        "licensed",
        "copyright",
        "rights",
        "court",
        "liability",
        "statute",
        "plaintiff",
    ),
    "science": (
        "experiment",
        "hypothesis",
        "theorem",
        "molecule",
        "equation",
        "species",
        "laboratory",
        "physics",
    ),
    "software": (
        "api",
        "token",
        "password",
        "server",
        "compiler",
        "database",
        "function",
        "software",
    ),
    "sport": (
        "league",
        "tournament",
        "coach",
        "championship",
        "football",
        "tennis",
        "stadium",
        "olympic",
    ),
}
GENERAL_TOPIC = "general"

# Tables with up to this many cells are raked in a single task to avoid a shuffle at every step.
MAX_SINGLE_TASK_CELLS = 200_000

_SWEEPS_PER_CHECK = 2


@dataclass(frozen=True)
class TemperatureWeights:
    """Target weights proportional to each level's corpus share raised to the power of `exponent`.

    Upweights small levels and downweights large ones. Each weight is capped at `max_boost` times the level's share.
    """

    exponent: float = 0.7
    max_boost: float = 1.5


# Relative level weights for each dimension. Levels missing from a mapping get a weight of 0.
Targets = Mapping[str, Mapping[str | None, float] | TemperatureWeights]

DEFAULT_TARGETS: Targets = {
    "source": TemperatureWeights(),
    "lang": TemperatureWeights(),
    "topic": TemperatureWeights(),
}


def with_topics(
    docs: DataFrame,
    keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
    *,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return `n_tokens` (the word count, split on whitespace and punctuation) and `topic` for each input row.

    The topic is the one with the most distinct `keywords` in the text, ignoring case, with ties broken by name.
    Texts that match no keyword, including null texts, get `general`.
    """
    passthrough = struct(*get_passthrough_columns(carry, ["n_tokens", "topic"])).alias(
        "carried"
    )
    words = array_remove(
        split(lower(coalesce("text", lit(""))), r"[\x00-/:-@\[-`{-\x7F]+"), ""
    )
    df = with_column_evaluated_once(docs.select(passthrough, "text"), "words", words)
    all_keywords = sorted(
        {word for topic_words in keywords.values() for word in topic_words}
    )
    df = with_column_evaluated_once(
        df,
        "found",
        array_distinct(F.filter("words", lambda word: word.isin(all_keywords))),
    )

    def build_candidate(topic: str, hits: Column) -> Column:
        return struct((-hits).alias("rank"), lit(topic).alias("topic"))

    candidates = [
        build_candidate(topic, size(array_intersect("found", lit(list(topic_words)))))
        for topic, topic_words in keywords.items()
    ]
    topic = array_min(array(*candidates, build_candidate(GENERAL_TOPIC, lit(0.5))))[
        "topic"
    ]
    return df.select(
        "carried.*", size("words").cast("long").alias("n_tokens"), topic.alias("topic")
    )


class _RakingTable:
    """Cell table updated during raking. `level_n` is the level in dimension n, array-wrapped for null-safe joins."""

    def __init__(self, cells: DataFrame, n_dimensions: int):
        levels = {f"level_{n}": F.slice("cell", n + 1, 1) for n in range(n_dimensions)}
        self.rows = checkpoint_reliably(cells.withColumns(levels))
        n_cells, self.tokens = self.rows.agg(
            count("*"), coalesce(F.sum("tokens"), lit(1))
        ).first()
        self._in_one_task = n_cells <= MAX_SINGLE_TASK_CELLS

    def update(
        self,
        dimension: int,
        value: Column,
        derive_columns: Callable[[Column], dict[str, Column]],
    ) -> None:
        """Sum `value` by level and set the columns that `derive_columns` computes from that marginal total."""
        level_col = f"level_{dimension}"
        if self._in_one_task:
            self.rows = self.rows.coalesce(1).withColumns(
                derive_columns(F.sum(value).over(Window.partitionBy(level_col)))
            )
        else:
            margins_df = checkpoint_reliably(
                with_group_aggregates(
                    self.rows, [level_col], {"margin": (F.sum, value)}, spread_by="cell"
                )
            )
            self.rows = margins_df.withColumns(derive_columns(col("margin"))).drop(
                "margin"
            )

    def fit_to_target(self, dimension: int) -> None:
        """Scale each level's rates by its ratio of target to expected tokens, stored as `factor_<dimension>`."""

        def scale_rates(margin: Column) -> dict[str, Column]:
            factor = coalesce(try_divide(f"target_{dimension}", margin), lit(1.0))
            return {
                f"factor_{dimension}": factor,
                "rate": least(col("rate") * factor, lit(1e100)),
            }

        self.update(dimension, expr("tokens * least(rate, 1D)"), scale_rates)

    def total(self, value: Column) -> float:
        return self.rows.agg(F.sum(value)).first()[0] or 0.0


def _set_targets(
    cells: _RakingTable,
    dimension: int,
    weights: Mapping[str | None, float] | TemperatureWeights,
    budget: float,
) -> None:
    """Add `target_<dimension>` to each cell: the target token count for its entire level."""
    cells.update(
        dimension, col("tokens"), lambda margin: {"share": margin / cells.tokens}
    )
    share = col("share")
    level = col("cell")[dimension]

    def normalise(weight: Column) -> Column:
        fraction_of_level = col("tokens") / cells.tokens / share
        return weight / (cells.total(weight * fraction_of_level) or 1.0)

    if isinstance(weights, TemperatureWeights):
        weight = least(normalise(share**weights.exponent), weights.max_boost * share)
    else:
        level_weights = {
            str(name): float(value)
            for name, value in weights.items()
            if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(level_weights)), lit(list(level_weights.values()))
        ).cast("map<string, double>")
        weight = coalesce(
            try_element_at(weight_map, level),
            when(level.isNull(), weights.get(None)),
            lit(0.0),
        )
    cells.rows = cells.rows.withColumn(
        f"target_{dimension}", normalise(weight) * budget * cells.tokens
    )


def _cell(targets: Targets) -> Column:
    return array([col(name).cast("string") for name in targets]).alias("cell")


def rake(
    docs: DataFrame,
    targets: Targets,
    budget: float,
    *,
    tolerance: float = 1e-4,
    max_sweeps: int = 100,
) -> DataFrame:
    """Return `tokens` and the fitted sampling `probability` for each `cell` (an array of levels in `targets` order).

    `budget` is the fraction of total `n_tokens` to sample. Raking stops when every level is within `tolerance` of
    its target. Sampling is without replacement, so probabilities are capped at 1 and other cells in the same levels
    compensate. If the targets are infeasible, raking stops once the error plateaus and logs the remaining error.
    """
    if not 0 < budget <= 1:
        raise ValueError("The budget is a share of the corpus: above 0 and at most 1.")
    cell_totals = (
        docs.filter(col("n_tokens") > 0)
        .groupBy(_cell(targets))
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    cells = _RakingTable(
        cell_totals.withColumn("rate", lit(float(budget))), len(targets)
    )
    for dimension, weights in enumerate(targets.values()):
        _set_targets(cells, dimension, weights, budget)

    cell_error = array_max(
        array(
            [F.abs(col(f"factor_{dimension}") - 1) for dimension in range(len(targets))]
        )
    )
    max_error = float("inf")
    for sweep in range(1, max_sweeps + 1):
        for dimension in range(len(targets)):
            cells.fit_to_target(dimension)
        if sweep % _SWEEPS_PER_CHECK == 0 or sweep == max_sweeps:
            cells.rows = checkpoint_reliably(cells.rows)
            previous_error = max_error
            max_error = cells.rows.agg(F.max(cell_error)).first()[0] or 0.0
            if max_error <= tolerance or math.isclose(
                max_error, previous_error, rel_tol=0.005
            ):
                break
    if max_error > tolerance:
        log.warning(
            "The corpus cannot meet the targets: a level is still off by %.1f%%.",
            100 * max_error,
        )
    # Round away floating-point differences from summation order so that every run samples the same documents.
    return cells.rows.select(
        "cell", "tokens", F.round(least("rate", lit(1.0)), 10).alias("probability")
    )


def mix_to_targets(
    docs: DataFrame,
    targets: Targets = DEFAULT_TARGETS,
    budget: float = 0.5,
    *,
    seed: int = 0,
) -> DataFrame:
    """Add each document's calibrated `probability` and a `sampled` flag determined by hashing its `doc_id`.

    `docs` must have `doc_id`, `n_tokens` and a column for each dimension of `targets`, and is scanned twice. Existing
    `probability` and `sampled` columns are overwritten; all others are preserved. Null is treated as its own level.
    Documents without tokens get probability 0. Duplicate rows are each counted and share one sampling decision, and
    rows with a null id share one hash. Empty input produces an empty result.
    """
    rates = rake(docs, targets, budget).select("cell", "probability")
    keyed_docs = docs.drop("probability", "sampled").select(
        struct("*").alias("row"), _cell(targets)
    )
    probability = when(col("row.n_tokens") > 0, col("probability")).otherwise(0.0)
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "row.doc_id"), 11) / 2.0**53
    docs_with_rates = join_lookup(keyed_docs, rates, ["cell"], spread_by="row.doc_id")
    return docs_with_rates.select(
        "row.*",
        probability.alias("probability"),
        (uniform_hash < probability).alias("sampled"),
    )
