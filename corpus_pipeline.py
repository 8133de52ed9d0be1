"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last return
only the columns of `documents`. Texts are never truncated, repeated rows are treated as duplicate documents,
and empty input produces empty output.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from orderloom.llm.jaccard_join import drop_near_duplicates
from orderloom.llm.mixing import mix_to_targets, with_topics
from orderloom.llm.packing import pack_pieces
from orderloom.llm.quality_ratio import apply_quality_rules
from orderloom.llm.queries import build_token_pieces, read_trusted_doc_ids
from orderloom.llm.substring_dedup import remove_repeated_passages
from orderloom.llm.tables import TABLE_COLUMNS, read_corpus_table
from orderloom.session import build_session
from orderloom.stages import stage
from orderloom.workspace import resolve_output_dir

DOCUMENT_COLUMNS = TABLE_COLUMNS["documents"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the quality rules, dropping null and empty texts. Documents labelled good form the trusted set."""
    flagged_df = apply_quality_rules(
        docs, read_trusted_doc_ids(spark, sf_dir), carry=DOCUMENT_COLUMNS
    )
    return flagged_df.filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Documents with no words or no id are all kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and recompute `n_chars`. Drop a document only if all its words were removed."""
    cleaned_df = remove_repeated_passages(docs, carry=DOCUMENT_COLUMNS)
    is_unchanged = col("n_removed") == 0
    recounted_df = cleaned_df.withColumn(
        "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
    )
    return recounted_df.filter(
        is_unchanged | (col("n_removed") < col("n_words"))
    ).select(*DOCUMENT_COLUMNS)


def sample_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing by source, language and topic. Null is its own category in each."""
    return (
        mix_to_targets(with_topics(docs, carry=DOCUMENT_COLUMNS))
        .filter("sampled")
        .select(*DOCUMENT_COLUMNS)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk with its token ids and sequence position. A null text yields only the end token."""
    return pack_pieces(build_token_pieces(docs))


PIPELINE_STAGES = [
    ("quality_rules", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", sample_to_targets),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each writes a new table, `<out_dir>/<stage>`, which the next stage reads."""
    output_root = resolve_output_dir(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in PIPELINE_STAGES:
        with stage(name):
            stage_fn(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--out", required=True, help="a new folder for the tables of the stages"
    )
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit provides one"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    run(build_session(args.master), args.data, args.out)


if __name__ == "__main__":
    main()
