"""Test the corpus pipeline by validating each stage's output against its input."""

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, PIPELINE_STAGES, run
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, split_words
from tests.support.tables import read_rows


def test_each_stage_processes_previous_stage_output(spark, sample_dir, out_dir):
    pieces = run(spark, sample_dir, out_dir).collect()
    raw = {doc["doc_id"]: doc for doc in read_rows(sample_dir, "documents")}
    filtered, deduped, cleaned, sampled = (
        {doc["doc_id"]: doc for doc in pq.read_table(f"{out_dir}/{name}").to_pylist()}
        for name, _ in PIPELINE_STAGES[:-1]
    )

    low_quality_ids = {
        label["doc_id"]
        for label in read_rows(sample_dir, "labels")
        if not label["quality"]
    }
    assert all(raw[doc_id] == doc for doc_id, doc in filtered.items())
    assert len(low_quality_ids & filtered.keys()) < 0.05 * len(low_quality_ids) and len(
        filtered
    ) > 0.8 * len(raw)

    components = brute_force.find_connected_components(
        [(doc_id, doc["text"]) for doc_id, doc in filtered.items()]
    )
    assert (
        deduped
        == {row["component_id"]: filtered[row["component_id"]] for row in components}
        != filtered
    )

    texts = [doc["text"] for doc in deduped.values()]
    remaining_words = [
        [word for pos, word in enumerate(split_words(text)) if pos not in removed]
        for text, removed in zip(
            texts, brute_force.find_repeated_positions(texts, 35), strict=True
        )
    ]
    assert {doc_id: split_words(doc["text"]) for doc_id, doc in cleaned.items()} == {
        doc_id: words for doc_id, words in zip(deduped, remaining_words) if words
    }
    assert (
        all(doc["n_chars"] == len(doc["text"]) for doc in cleaned.values())
        and cleaned != deduped
    )

    assert (
        all(cleaned[doc_id] == doc for doc_id, doc in sampled.items())
        and 0.4 < len(sampled) / len(cleaned) < 0.6
    )
    assert {piece.doc_id for piece in pieces} == sampled.keys()


@pytest.mark.parametrize(("name", "stage"), PIPELINE_STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, stage):
    result_df = stage(
        spark,
        create_documents_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
        ),
        sample_dir,
    )
    allowed_row_counts = {
        "quality_rules": [0],
        "ngram_jaccard_join": [9],
        "substring_dedup": [11],
        "source_mixing": range(8),
        "best_fit_packing": [13],
    }
    assert len(result_df.collect()) in allowed_row_counts[name]
    assert name == "best_fit_packing" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert stage(spark, create_documents_df(spark, []), sample_dir).collect() == []
