"""Job entry points that run each corpus operator on a data directory with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    substring_index,
    trim,
    try_element_at,
    when,
)

from orderloom.llm.backoff_model import score_with_backoff_model
from orderloom.llm.binary_code_search import BinaryCodeIndex
from orderloom.llm.frames import checkpoint_reliably
from orderloom.llm.jaccard_join import find_near_duplicate_groups
from orderloom.llm.license_scan import scan_licenses
from orderloom.llm.mixing import mix_to_targets, with_topics
from orderloom.llm.packing import pack_pieces
from orderloom.llm.quality_neighbours import NeighbourClassifier
from orderloom.llm.quality_ratio import apply_quality_rules
from orderloom.llm.substring_dedup import remove_repeated_passages
from orderloom.llm.tables import read_corpus_table
from orderloom.llm.tokenising import tokenise_and_split
from orderloom.llm.warc import write_pages_to_warc, extract_page_id, read_warc
from orderloom.workspace import resolve_output_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
GOOD_QUALITY_THRESHOLD = 0.7


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def read_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents labelled as good quality."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise `docs` into pieces, each with a CRC32 of its token IDs. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenise_and_split(docs, tokenizer_file, end_id=END_OF_DOCUMENT_ID)
    return pieces.select(
        *pieces.drop("ids").columns, crc32("ids").alias("ids_crc32"), "ids"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def neighbour_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out 25% of the labels to evaluate the classifier."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .withColumnRenamed("quality", "label")
    )
    scores = NeighbourClassifier.fit(docs, labels).score(docs)
    predicted = (col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document, using documents labelled as good as the reference set."""
    verdicts = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"),
        read_trusted_doc_ids(spark, data_dir),
    )
    return verdicts.select(*verdicts.drop("log_ratio").columns, "log_ratio")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the corpus."""
    return score_with_backoff_model(
        read_corpus_table(spark, data_dir, "documents"), held_out=_assign_fold(10) == 0
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences that each document mentions."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).drop(
        "detections"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the pages to the archives under `<out_dir>/warc`, then read back all response and revisit records."""
    warc_dir = f"{resolve_output_dir(spark, out_dir)}/warc"
    write_pages_to_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    records = read_warc(
        spark, warc_dir, col("record_type").isin("response", "revisit"), verify=True
    )
    declared_length = try_element_at("headers", lit("payload-length")).cast("long")
    return records.select(
        extract_page_id("record_id").alias("page_id"),
        when(col("record_type") == "revisit", declared_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 35 words from each document and hash the remaining words."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each vector whose ID is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return BinaryCodeIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Plan the packing of all documents into sequences of 1,024 tokens."""
    return pack_pieces(
        build_token_pieces(
            read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
        ).drop("ids")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the corpus by token count, rebalancing sources, languages and topics."""
    profiles = with_topics(
        read_corpus_table(spark, data_dir, "documents"), carry=["source", "lang"]
    )
    return mix_to_targets(checkpoint_reliably(profiles))
