"""Test that the corpus jobs return the same rows despite repeated loss of shuffle output."""

import pytest

from orderloom.llm import queries
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.failures import losing_shuffles

SHUFFLING_JOBS = [
    queries.near_duplicate_components,
    queries.language_model_scores,
    queries.warc_round_trip,
    queries.repeated_passage_removal,
    queries.nearest_embeddings,
    queries.packed_sequences,
    queries.source_mixture,
]


@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, job):
    with losing_shuffles(spark):
        recovered_rows = collect_rows(job(spark, sample_dir))
    assert_same_rows(recovered_rows, job(spark, sample_dir))
