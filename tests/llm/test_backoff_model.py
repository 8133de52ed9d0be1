"""Test the backoff automaton against the recursive reference n-gram model."""

import pytest
from pyspark.sql.functions import col, lit

from orderloom.llm.backoff_model import score_with_backoff_model
from orderloom.llm.queries import language_model_scores
from tests.llm.brute_force import InterpolatedNgramModel
from tests.llm.corpus import create_documents_df
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, corpus, order):
    model = InterpolatedNgramModel(
        [text for doc_id, text in corpus if doc_id % 3], order
    )
    expected = [
        {"doc_id": doc_id, "held_out": doc_id % 3 == 0, **model.scores(text)}
        for doc_id, text in corpus
    ]
    assert_same_rows(
        score_with_backoff_model(
            create_documents_df(spark, corpus), col("doc_id") % 3 == 0, order
        ),
        expected,
    )


@pytest.mark.parametrize(
    "history", [(None,), (None, "a"), ("a", "b"), ("c", "a"), ("never", "seen")]
)
def test_conditional_probabilities_sum_to_one(history):
    model = InterpolatedNgramModel(["a b a b c", "a a", "", "b"], order=3)
    assert sum(
        model.probability(history, word) for word in [*model.vocabulary, "unknown"]
    ) == pytest.approx(1)


def test_all_tokens_are_unknown_without_training_data(spark):
    scores_df = score_with_backoff_model(
        create_documents_df(spark, [(1, "a b"), (2, None)]), lit(True)
    )
    assert sorted(scores_df.collect()) == [
        (1, True, 3, 0, 0, 0.0, 0.0),
        (2, True, 1, 0, 0, 0.0, 0.0),
    ]


def test_empty_input_returns_no_scores(spark):
    assert (
        score_with_backoff_model(create_documents_df(spark, []), lit(None)).collect()
        == []
    )


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample_dir):
    held_out_df = language_model_scores(spark, sample_dir).filter("held_out")
    base_score, score = held_out_df.groupBy().sum("base_score", "score").first()
    assert base_score < score < 0
