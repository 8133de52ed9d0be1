"""Test substring deduplication against a brute-force count of all word windows."""

from hashlib import sha256
from random import Random

import pytest

from orderloom.llm.queries import repeated_passage_removal
from orderloom.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    choose_cover_period,
    remove_repeated_passages,
)
from tests.llm.brute_force import find_repeated_positions
from tests.llm.corpus import create_documents_df, generate_words, split_words
from tests.support.tables import read_rows


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_covers_generate_all_residues(period, cover):
    assert {(left - right) % period for left in cover for right in cover} == set(
        range(period)
    )


@pytest.mark.parametrize("window", [2, 35, 50])
def test_removes_exactly_the_words_in_repeated_windows(spark, corpus, window):
    result = remove_repeated_passages(
        create_documents_df(spark, corpus), window
    ).collect()
    rows_by_id = {row.doc_id: row for row in result}
    assert len(result) == len(corpus)
    for (doc_id, text), removed in zip(
        corpus,
        find_repeated_positions([text for _, text in corpus], window),
        strict=True,
    ):
        row, words = rows_by_id[doc_id], split_words(text)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [
            start + i for start, length in row.removed_spans for i in range(length)
        ] == sorted(removed)
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row.text == text


def test_detects_minimum_length_passage_at_every_offset_pair(spark):
    rng, rows = Random(0), []
    for length in (34, 35):
        for left_offset in range(choose_cover_period(35)):
            for right_offset in range(choose_cover_period(35)):
                passage = generate_words(rng, length)
                for offset in (left_offset, right_offset):
                    rows.append(
                        (
                            length,
                            " ".join(
                                [
                                    *(f"own{len(rows)}-{n}" for n in range(offset)),
                                    *passage,
                                ]
                            ),
                        )
                    )
    removed_counts_df = (
        remove_repeated_passages(create_documents_df(spark, rows))
        .select("doc_id", "n_removed")
        .distinct()
    )
    assert sorted(removed_counts_df.collect()) == [(34, 0), (35, 35)]


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = create_documents_df(spark, [(1, " a\n\nx y\tb  c"), (None, "d  x y \n")])
    cleaned_df = remove_repeated_passages(docs_df, 2, carry=["n_words", "size"]).select(
        "text", "size"
    )
    assert sorted(cleaned_df.collect()) == [
        (" a\n\nb  c", "surplus"),
        ("d  ", "surplus"),
    ]


def test_job_returns_sha256_of_remaining_words(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    expected = []
    for doc, removed in zip(
        docs, find_repeated_positions([doc["text"] for doc in docs], 35), strict=True
    ):
        words = split_words(doc["text"])
        remaining_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected.append(
            (
                doc["doc_id"],
                len(words),
                len(removed),
                sha256(remaining_text.encode()).hexdigest(),
            )
        )
    assert sorted(repeated_passage_removal(spark, sample_dir).collect()) == sorted(
        expected
    )
