"""Write web pages to WARC archives with payload deduplication, and read the archives back."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    format_string,
    length,
    lit,
    regexp_extract,
    sha2,
    spark_partition_id,
    unhex,
    when,
)

from orderloom.llm.warc_source import HEADER_SCHEMA, WarcDataSource
from orderloom.operators.joins import salted_join
from orderloom.workspace import materialise, scratch_scope


def register_warc_format(spark: SparkSession) -> None:
    """Register `format("warc")` with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    *,
    payloads: bool = True,
    verify: bool = False,
) -> DataFrame:
    """Read one row per WARC record at `path` that matches `where`. A corrupt file raises an error naming the file.

    Only `where` is pushed down. Spark reuses one reader per loaded Python data source, so filters pushed by one
    query would also drop rows from other queries on the DataFrame. A nondeterministic filter, which Catalyst
    cannot reorder, blocks further pushdown.
    """
    register_warc_format(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = spark.read.format("warc").options(
        verify=verify, partition_bytes=partition_bytes
    )
    records = (reader if payloads else reader.schema(HEADER_SCHEMA)).load(path)
    return records.filter(where).filter(spark_partition_id() >= 0)


def _build_record_id(page_id_col: str) -> Column:
    return concat(lit("<urn:page:"), col(page_id_col).cast("string"), lit(">"))


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page ID from a `<urn:page:...>` record ID written by `write_pages_to_warc`; null for other IDs."""
    return regexp_extract(record_id_col, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def write_pages_to_warc(
    pages: DataFrame,
    out_dir: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Append one record per row of `pages` (`page_id`, `url`, `html`) to `out_dir`, with UTF-8 HTML as the payload.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID becomes a `response`,
    and the others become `revisit` records that refer to it. Duplicates are matched by SHA-256 to avoid grouping
    by the full payload.

    Null HTML becomes an empty payload, and a null URL becomes `about:blank`. Duplicate rows produce identical
    records. A page with a null ID is always a response and uses its digest as the record ID.
    Other columns are ignored, and empty input creates the directory without writing any files.
    """
    spark = pages.sparkSession
    register_warc_format(spark)
    page_payloads = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    digest = sha2("payload", 256)
    with scratch_scope(spark):
        eligible_pages = page_payloads.filter(
            col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
        )
        digests = materialise(
            eligible_pages.select("page_id", unhex(digest).alias("digest"))
        )
        digest_groups = digests.groupBy("digest").agg(
            F.min("page_id").alias("first_id"), count("*").alias("copies")
        )
        duplicates = salted_join(
            digests, digest_groups.filter("copies > 1"), ["digest"], spread_by="page_id"
        )
        revisits = materialise(
            duplicates.filter("page_id > first_id")
            .select("page_id", "digest", "first_id")
            .distinct()
        )

        joined = page_payloads.withColumn("digest", unhex(digest)).join(
            revisits, ["page_id", "digest"], "left"
        )
        records = joined.select(
            when(col("first_id").isNull(), "response")
            .otherwise("revisit")
            .alias("record_type"),
            coalesce(
                _build_record_id("page_id"), format_string("<urn:sha256:%s>", digest)
            ).alias("record_id"),
            lit(
                f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
            ).alias("date"),
            coalesce("url", lit("about:blank")).alias("target_uri"),
            _build_record_id("first_id").alias("refers_to"),
            "payload",
        )
        records.write.format("warc").mode("append").save(out_dir)
