"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm import jaccard_join, linked_groups
from orderloom.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    overlap_at_least,
    find_similar_pairs,
)
from tests.llm import brute_force
from tests.llm.corpus import create_documents_df, apply_random_edits, generate_words
from tests.support.compare import assert_same_rows

token_sets = st.sets(st.integers(0, 80), min_size=1, max_size=70)


@given(token_sets, token_sets, st.integers(1, 40))
def test_suffix_filter_has_no_false_negatives(left, right, min_overlap):
    overlap = overlap_at_least(
        np.array(sorted(left)), np.array(sorted(right)), min_overlap
    )
    assert overlap == (len(left & right) if len(left & right) >= min_overlap else None)


def test_groups_match_brute_force_connected_components(spark, corpus):
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(spark, corpus)),
        brute_force.find_connected_components(corpus),
    )


def test_later_passes_and_tiles_find_links_missed_by_hubs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 7)
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_ENTRY", 1)
    monkeypatch.setattr(linked_groups, "LINKS_PER_TASK", 10)
    rng = Random(1)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqr", rng.randrange(3, 10))))
        for doc_id in range(250)
    ]
    expected = brute_force.find_connected_components(rows, percent=70, width=1)
    assert 50 < len({row["component_id"] for row in expected}) < 230
    assert_same_rows(
        find_near_duplicate_groups(
            create_documents_df(spark, rows), 0.7, shingle_words=1
        ),
        expected,
    )


def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch):
    original_verify = jaccard_join._PrefixIndex.verify
    compared_pairs = []

    def verify_spy(index, pairs_df):
        verified_df = original_verify(index, pairs_df)
        compared_pairs.extend(verified_df.select("left_id", "right_id").collect())
        return verified_df

    monkeypatch.setattr(jaccard_join._PrefixIndex, "verify", verify_spy)
    rng = Random(2)
    original_words = generate_words(rng, 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, original_words, 2)))
        for doc_id in range(600)
    ]
    assert (
        find_near_duplicate_groups(create_documents_df(spark, rows))
        .filter("component_id = 0")
        .count()
        == 600
    )
    assert len(set(compared_pairs)) == len(compared_pairs) < 20 * len(rows)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, corpus):
    at_threshold = [(9_001, "a b c d e f g h"), (9_002, "a b c d e f g")]
    rows = corpus + at_threshold
    sets = {doc_id: brute_force.shingles(text) for doc_id, text in rows}
    canonical_ids = {
        doc_id: (
            min(other for other in sets if sets[other] == shingles)
            if shingles
            else doc_id
        )
        for doc_id, shingles in sets.items()
    }
    expected = {
        pair: similarity
        for pair, similarity in brute_force.links(rows).items()
        if all(canonical_ids[doc_id] == doc_id for doc_id in pair)
    }

    links_df, members_df = find_similar_pairs(create_documents_df(spark, rows))
    assert sorted(links_df.collect()) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert expected[9_001, 9_002] == 0.75
    assert dict(members_df.collect()) == canonical_ids


def test_counts_links_per_document(spark, corpus):
    rows = [*corpus, corpus[0], (None, corpus[0][1])]
    pairs = {frozenset(pair) for pair in brute_force.links(corpus)}
    expected = Counter(doc_id for pair in pairs if len(pair) == 2 for doc_id in pair)
    counts_df = (
        find_similar_pairs(create_documents_df(spark, rows))
        .link_counts()
        .select("doc_id", "n_links")
    )
    assert Counter(map(tuple, counts_df.collect())) == Counter(
        (doc_id, expected[doc_id]) for doc_id, _ in rows
    )
    assert max(expected.values()) > 1


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    docs_df = create_documents_df(
        spark,
        [
            (2, "a b"),
            (1, "A  B"),
            (1, "A  B"),
            (3, ""),
            (4, ""),
            (None, "a b"),
            (5, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in deduped_df.collect()) == [
        "1",
        "3",
        "4",
        "5",
        "None",
    ]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(create_documents_df(spark, []), 0)
