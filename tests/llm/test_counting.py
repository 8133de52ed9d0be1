"""Test corpus-wide counts against a Counter, in both direct and relayed modes."""

from collections import Counter

import numpy as np
import pytest

from orderloom.llm import counting, ragged
from orderloom.llm.batches import ResultLayout
from orderloom.llm.counting import TextBlocks, tally, totals_by_occurrence
from orderloom.llm.words import Words
from tests.llm.corpus import create_documents_df, split_words


@pytest.fixture(autouse=True, params=["direct", "relayed"])
def route(request, monkeypatch):
    if request.param == "relayed":
        monkeypatch.setattr(counting, "DIRECT_BLOCKS", 0)


def test_maps_each_word_to_its_global_count(spark, corpus):
    docs_df = create_documents_df(spark, corpus)
    layout = ResultLayout(docs_df, "weight long")

    def sum_weighted_counts(batch, totals):
        words = Words(batch["text"])
        weighted_counts = totals_by_occurrence(
            words.hashes(), totals
        ) * ragged.concat_ranges(1, words.counts)
        return layout.batch(batch, [ragged.sums(weighted_counts, words.bounds)])

    blocks = TextBlocks(docs_df.select(layout.inputs).repartition(20, "doc_id"))
    counts = blocks.count(lambda batch: tally(Words(batch["text"]).hashes()))

    totals = Counter(word for _, text in corpus for word in split_words(text))
    expected = [
        (
            doc_id,
            sum(pos * totals[word] for pos, word in enumerate(split_words(text), 1)),
        )
        for doc_id, text in corpus
    ]
    assert sorted(
        blocks.map(sum_weighted_counts, layout.schema, [counts]).collect()
    ) == sorted(expected)
    assert counts.overall() == (totals.total(), len(totals))


def test_key_count_across_blocks_can_exceed_32_bits(spark):
    blocks = TextBlocks(
        spark.range(0, 12, numPartitions=12).selectExpr("id AS doc_id", "'a' AS text")
    )
    counts = blocks.count(
        lambda batch: (np.array([2**64 - 1], np.uint64), np.array([2**32 - 1]))
    )
    assert counts.overall() == (12 * (2**32 - 1), 1)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_counts_are_zero_for_input_without_words(spark, rows):
    blocks = TextBlocks(create_documents_df(spark, rows).select("doc_id", "text"))
    assert blocks.count(
        lambda batch: tally(Words(batch["text"]).hashes())
    ).overall() == (0, 0)
