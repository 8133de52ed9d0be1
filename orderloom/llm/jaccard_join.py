"""Exact similarity join on word shingles using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

With tokens globally ordered rarest first, two similar sets must share a token in their prefixes. Sets are joined on
those prefix tokens, candidates are pruned by length and positional filters, and each remaining pair is verified
once, after a suffix filter. Documents with identical sets are deduplicated to one representative.

Grouping does not need links between sets that are already connected. Sets containing a token are therefore first
compared with only one or two hubs, which connects a group of near duplicates in linear time. Every candidate pair
that still spans two components is then verified, so the components are exactly those of the full similarity graph.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderloom.llm.frames import checkpoint_reliably, shuffle_cleanup
from orderloom.llm.linked_groups import find_linked_components
from orderloom.llm.shingles import build_ordered_shingle_sets
from orderloom.operators.joins import salted_join
from orderloom.workspace import materialise, scratch_scope

# Sets sharing a token are paired in tiles of about this many sets per side.
TILE_SETS = 1_000
# Further hub rounds are tried while the remaining pairs per prefix index entry exceed this.
PAIRS_PER_ENTRY = 32

_SUFFIX_PARTS = 16


class SimilarPairs(NamedTuple):
    """Similarity `links` between representatives, and `members` mapping each document to its representative."""

    links: DataFrame
    members: DataFrame

    def link_counts(self) -> DataFrame:
        """Return `members` with `n_links`, the number of other documents each is linked to, including duplicates.

        Documents with identical sets are counted without generating pairs. Duplicate rows count as one document,
        and a row without an id has no links.
        """
        key = "representative"
        member_counts = (
            self.members.dropna()
            .distinct()
            .groupBy(key)
            .agg(count("*").alias("documents"))
        )
        edges = self.links.select("left_id", "right_id")
        symmetric_edges = edges.union(edges.select("right_id", "left_id")).toDF(
            key, "partner"
        )
        neighbour_counts = salted_join(
            symmetric_edges, member_counts, [key], spread_by="partner"
        ).select("partner", "documents")
        duplicate_counts = member_counts.withColumn("documents", col("documents") - 1)
        totals = (
            duplicate_counts.union(neighbour_counts)
            .groupBy(key)
            .agg(F.sum("documents").alias("n_links"))
        )
        joined_df = salted_join(self.members, totals, [key], "left", spread_by="doc_id")
        return joined_df.select(
            "doc_id", key, coalesce("n_links", lit(0)).alias("n_links")
        )


def suffix_overlap_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return an upper bound on the overlap of two sorted arrays, from their token counts between a few pivots."""
    pivot_indices = np.arange(0, len(left), len(left) // _SUFFIX_PARTS + 1)
    right_counts = np.diff(
        np.searchsorted(right, left[pivot_indices]), append=len(right)
    )
    return int(np.minimum(np.diff(pivot_indices, append=len(left)), right_counts).sum())


def _count_common_tokens(left: np.ndarray, right: np.ndarray) -> int:
    return (
        int(
            np.count_nonzero(
                right.take(np.searchsorted(right, left), mode="clip") == left
            )
        )
        if len(right)
        else 0
    )


def overlap_at_least(left: np.ndarray, right: np.ndarray, needed: int) -> int | None:
    """Return the number of tokens common to two sorted arrays, or None if it is less than `needed`."""
    if min(len(left), len(right)) < needed:
        return None
    left_prefix_len = len(left) - needed + 1
    right_prefix_len = np.searchsorted(right, left[left_prefix_len - 1], side="right")
    overlap = _count_common_tokens(left[:left_prefix_len], right[:right_prefix_len])
    if (
        overlap + suffix_overlap_bound(left[left_prefix_len:], right[right_prefix_len:])
        < needed
    ):
        return None
    overlap += _count_common_tokens(left[left_prefix_len:], right[right_prefix_len:])
    return overlap if overlap >= needed else None


class _PrefixIndex:
    """The shingle sets of all `documents`, and the deduplicated `sets` keyed by their representative's `id`."""

    def __init__(self, docs: DataFrame, width: int, threshold: float):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word."
            )
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        texts = docs.select(col("doc_id").cast("long"), "text")
        self.documents = materialise(
            build_ordered_shingle_sets(texts, width, self._threshold)
        ).withColumn("fingerprint", when(col("doc_id").isNotNull(), col("fingerprint")))
        set_columns = ["size", "shared", "n_shared", "prefix"]
        self.sets = materialise(
            self.documents.filter(col("fingerprint").isNotNull())
            .groupBy("fingerprint")
            .agg(
                F.min("doc_id").alias("id"),
                *[first(name).alias(name) for name in set_columns],
            )
        )

    def entries(self, components: DataFrame | None = None) -> DataFrame:
        """Return one row per prefix `token` of each set, with the set's `component` (its own id by default).

        `reach` is the size of the largest set that this one can still match if the token is the first they have in
        common. `previous` is the preceding prefix token.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        sets = (
            self.sets
            if components is None
            else self.sets.join(components, "id", "left")
        )
        return sets.select("*", posexplode("prefix").alias("place", "token")).select(
            "token",
            "id",
            "size",
            expr(
                f"{numerator + denominator} * (n_shared - place) div {numerator} - size"
            ).alias("reach"),
            get("prefix", col("place") - 1).alias("previous"),
            (col("id") if components is None else coalesce("component", "id")).alias(
                "component"
            ),
        )

    def may_link(self, entry: Column, other: Column) -> Column:
        """Check whether two entries for the same token pass the length and positional filters."""
        numerator, denominator = self._threshold.as_integer_ratio()
        sizes = entry["size"], other["size"]
        passes_length_filter = denominator * least(*sizes) >= numerator * greatest(
            *sizes
        )
        return (
            passes_length_filter
            & (entry["size"] <= other["reach"])
            & (other["size"] <= entry["reach"])
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Compute the `similarity` of each (`left_id`, `right_id`) pair, or null if it is below the threshold.

        A `hub_id` can appear in very many pairs, so its set is joined last. Rows are wide by then, which lets
        adaptive query execution detect a skewed hub and split it across tasks.
        """
        numerator, denominator = self._threshold.as_integer_ratio()

        def compute_similarities(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                similarities = []
                for *sets, total_size in zip(
                    batch["spoke"],
                    batch["hub"],
                    batch["sizes"].to_pylist(),
                    strict=True,
                ):
                    tokens = (
                        np.frombuffer(side.as_buffer(), np.int64) for side in sets
                    )
                    overlap = overlap_at_least(
                        *tokens,
                        needed=-(-numerator * total_size // (numerator + denominator)),
                    )
                    similarities.append(overlap and overlap / (total_size - overlap))
                ids = batch.select(["left_id", "right_id"])
                yield ids.append_column(
                    "similarity", pa.array(similarities, pa.float64())
                )

        joined_df = pairs.withColumn(
            "spoke_id", expr("IF(hub_id = left_id, right_id, left_id)")
        )
        for side in ("spoke", "hub"):
            sets = self.sets.select("id", "size", "shared").toDF(
                f"{side}_id", f"{side}_size", side
            )
            joined_df = joined_df.join(sets.hint("merge"), f"{side}_id")
        set_pairs = joined_df.selectExpr(
            "left_id", "right_id", "spoke", "hub", "spoke_size + hub_size AS sizes"
        )
        return materialise(
            set_pairs.mapInArrow(
                compute_similarities, "left_id long, right_id long, similarity double"
            )
        )

    def with_set_columns(self, set_attributes: DataFrame) -> DataFrame:
        """Return every document with its `n_shingles`, left-joined to `set_attributes` on the `id` of its set."""
        documents = self.documents.select(
            "doc_id", col("size").alias("n_shingles"), "fingerprint"
        )
        by_fingerprint = self.sets.select("fingerprint", "id").join(
            set_attributes, "id", "left"
        )
        return salted_join(
            documents, by_fingerprint, ["fingerprint"], "left", spread_by="doc_id"
        )


def _index_entry() -> Column:
    return struct("id", "size", "reach", "previous", "component")


def _deduplicate_pairs(matches: DataFrame) -> DataFrame:
    """Return the distinct cross-component pairs of `one` and `other` entries, using the `other` set as the hub."""
    id_columns = "one.id", "other.id"
    cross_component_df = matches.filter(col("one.component") != col("other.component"))
    pairs = cross_component_df.groupBy(
        least(*id_columns).alias("left_id"), greatest(*id_columns).alias("right_id")
    )
    return pairs.agg(F.min("other.id").alias("hub_id"))


def _generate_hub_pairs(
    index: _PrefixIndex, entries: DataFrame, seed: int
) -> DataFrame:
    """Pair the sets sharing each token with two hubs chosen from its `outsider` entries.

    One hub has the smallest proportion of rarer tokens, and the other is chosen by a seeded hash.
    """
    sort_keys = [
        struct(-col("reach") / col("size"), "id"),
        struct(xxhash64("id", lit(seed)), "id"),
    ]
    hubs_expr = array(
        [min_by(_index_entry(), when(col("outsider"), key)) for key in sort_keys]
    ).alias("hubs")
    hubs = (
        entries.groupBy("token")
        .agg(hubs_expr, count("*").alias("holders"))
        .filter("holders > 1")
        .drop("holders")
    )
    token_entries = entries.select("token", _index_entry().alias("one"))
    matches = salted_join(
        token_entries, hubs, ["token"], spread_by="one.id"
    ).withColumn("other", explode("hubs"))
    return _deduplicate_pairs(matches.filter(index.may_link(col("one"), col("other"))))


def _filter_cross_component_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries that could still link two components, adding per-token `holders` and `outsiders` counts.

    `holders` counts the sets with the token in their prefix. An `outsider` is an entry outside the component in
    which its token is most frequent.
    """
    component_stats = entries.groupBy("token", "component").agg(
        count("*").alias("holders"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    token_stats = component_stats.groupBy("token").agg(
        F.sum("holders").alias("holders"),
        (F.sum("holders") - F.max("holders")).alias("outsiders"),
        F.max(struct("holders", "component"))["component"].alias("largest"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
    )
    return materialise(
        salted_join(
            entries, token_stats.filter("outsiders > 0"), ["token"], spread_by="id"
        )
        .filter("reach >= least_size AND size <= most_reach")
        .withColumn("outsider", col("component") != col("largest"))
        .drop("largest", "least_size", "most_reach")
    )


def _generate_cross_component_pairs(
    index: _PrefixIndex, candidate_entries: DataFrame
) -> DataFrame:
    """Generate every candidate pair that spans two components. Each such pair includes an `outsider` entry."""

    def assign_tiles(
        entries: DataFrame, alias: str, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return entries.select(
            "token",
            pmod(xxhash64("id"), ceil(col(hash_axis) / TILE_SETS)).alias(
                f"{hash_axis}_tile"
            ),
            explode(sequence(lit(0), ceil(col(replicate_axis) / TILE_SETS) - 1)).alias(
                f"{replicate_axis}_tile"
            ),
            _index_entry().withField("outsider", col("outsider")).alias(alias),
        )

    tiled_entries = assign_tiles(candidate_entries, "one", "holders", "outsiders")
    tiled_outsiders = assign_tiles(
        candidate_entries.filter("outsider"), "other", "outsiders", "holders"
    )
    entry, other = col("one"), col("other")
    is_canonical_order = ~entry["outsider"] | (entry["id"] < other["id"])
    shares_previous_token = coalesce(entry["previous"] == other["previous"], lit(False))
    matches = tiled_outsiders.join(
        tiled_entries.hint("merge"), ["token", "outsiders_tile", "holders_tile"]
    )
    return _deduplicate_pairs(
        matches.filter(
            is_canonical_order & ~shares_previous_token & index.may_link(entry, other)
        )
    )


def _find_components(index: _PrefixIndex) -> DataFrame:
    """Return the `component` of each set `id` that is connected to a lower id."""

    def select_links(verified_pairs: DataFrame) -> DataFrame:
        return verified_pairs.filter(col("similarity").isNotNull()).select(
            "left_id", "right_id"
        )

    tested_pairs = index.verify(
        _generate_hub_pairs(
            index, index.entries().withColumn("outsider", lit(True)), seed=0
        )
    )
    components = find_linked_components(select_links(tested_pairs))
    prev_n_pairs = float("inf")
    while True:
        entries = _filter_cross_component_entries(index.entries(components))
        n_entries, n_pairs = entries.agg(
            count("*"), F.sum(when(col("outsider"), col("holders")))
        ).first()
        if not n_pairs:
            return components
        use_hubs = PAIRS_PER_ENTRY * n_entries < n_pairs < prev_n_pairs / 2
        pairs = (
            _generate_hub_pairs(index, entries, seed=n_pairs)
            if use_hubs
            else _generate_cross_component_pairs(index, entries)
        )
        verified_pairs = index.verify(
            pairs.join(tested_pairs, ["left_id", "right_id"], "anti")
        )
        components = find_linked_components(
            components.union(select_links(verified_pairs))
        )
        if not use_hubs:
            return components
        tested_pairs = tested_pairs.union(verified_pairs)
        prev_n_pairs = n_pairs


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return each row's `n_shingles` and `component_id`, the smallest `doc_id` in its connected component.

    Two documents are linked if the Jaccard similarity of their shingle sets, with A-Z lowercased, is at least
    `threshold`. A text with fewer than `shingle_words` words forms one shingle. A null or wordless text has no
    shingles and no links. A row without a `doc_id` has no links and a null component. Duplicate rows are preserved.
    Long texts are not truncated, other columns are dropped, and empty input returns no rows.
    """
    with scratch_scope(docs.sparkSession), shuffle_cleanup(docs.sparkSession):
        index = _PrefixIndex(docs, shingle_words, threshold)
        component = coalesce("component", "id", "doc_id").alias("component_id")
        return checkpoint_reliably(
            index.with_set_columns(_find_components(index)).select(
                "doc_id", "n_shingles", component
            )
        )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> SimilarPairs:
    """Find all links between distinct shingle sets, as defined by `find_near_duplicate_groups`.

    `links` has `left_id`, `right_id` and `similarity`. `members` maps each `doc_id` to the `representative` of its
    set. A group of n near duplicates has about n^2/2 links, so prefer `find_near_duplicate_groups` if you only
    need the groups.
    """
    with scratch_scope(docs.sparkSession), shuffle_cleanup(docs.sparkSession):
        index = _PrefixIndex(docs, shingle_words, threshold)
        verified_pairs = index.verify(
            _generate_cross_component_pairs(
                index, _filter_cross_component_entries(index.entries())
            )
        )
        members = index.with_set_columns(index.sets.select("id"))
        return SimilarPairs(
            checkpoint_reliably(verified_pairs.filter(col("similarity").isNotNull())),
            checkpoint_reliably(
                members.select(
                    "doc_id", coalesce("id", "doc_id").alias("representative")
                )
            ),
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group, with all its columns. Rows without an id are all kept."""
    groups = find_near_duplicate_groups(docs, threshold, shingle_words)
    ids = groups.filter("doc_id = component_id").select("component_id")
    deduplicated_df = docs.join(
        ids, docs["doc_id"] == ids["component_id"], "semi"
    ).dropDuplicates(["doc_id"])
    return deduplicated_df.union(docs.filter(col("doc_id").isNull()))
