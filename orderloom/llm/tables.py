"""Corpus tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.tables import table_path

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, selecting only the columns declared in `TABLE_COLUMNS`."""
    return spark.read.parquet(table_path(data_dir, name)).select(*TABLE_COLUMNS[name])
