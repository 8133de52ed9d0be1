"""Streaming jobs for the XML and JSON feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    struct,
    trunc,
    when,
)

from orderloom.functions.numbers import null_to_zero, parse_number
from orderloom.functions.text import hash_columns
from orderloom.operators.joins import salted_join, apply_bloom_filter
from orderloom.operators.upserts import AggregateTable
from orderloom.plans.json_orders.orders import ORDER_KEYS, parse_stubs, cast_details
from orderloom.plans.xml_orders.orders import is_retail, merge_pages, parse_pages
from orderloom.sinks.partitioned import Table, month_partition
from orderloom.sources.json_feed import read_details
from orderloom.sources.tables import read_table, stream_table
from orderloom.sources.xml_feed import ORDER_FIELDS
from orderloom.streaming.runner import deduplicate_stream, run_stream
from orderloom.workspace import materialise, resolve_output_dir

# A detail record matches a stub if it was fetched within this many seconds after the stub's page.
MAX_RESPONSE_DELAY_SECONDS = 3_600

_VERSION_COLUMNS = ["shop", *ORDER_FIELDS]
_STATUS_GROUP_KEYS = ["shop", "order_status", "currency"]
_PAIRED_FIELDS = ["inner_id", "total", "customer_group"]
_STUB_COLUMNS = [*ORDER_KEYS, "page_id", "stub_pos", "listed_at"]
_DETAIL_COLUMNS = [
    *ORDER_KEYS,
    "fetch_id",
    "fetched_at",
    "readable",
    "group_link",
    *_PAIRED_FIELDS,
]


def extract_new_versions(pages: DataFrame) -> DataFrame:
    """Return the deduplicated retail order versions in a stream of pages, plus a row per `unreadable_page`.

    Rows are deduplicated by content hash, which keeps the streaming state at 32 bytes per version.
    """
    unreadable_page = when(isnull("order_pos"), col("page_id")).alias("unreadable_page")
    df = (
        parse_pages(pages)
        .filter(is_retail() | isnull("order_pos"))
        .select(*_VERSION_COLUMNS, unreadable_page)
    )
    return deduplicate_stream(
        df.withColumn("content", hash_columns(df.columns)), ["content"]
    ).drop("content")


def _append_versions(folder: str, batch: DataFrame, batch_id: int) -> None:
    df = materialise(batch)
    versions, quarantine = (
        Table(batch.sparkSession, f"{folder}/{name}")
        for name in ("versions", "quarantine")
    )
    quarantine.append(
        df.select(col("unreadable_page").alias("page_id"), "shop").dropna(), batch_id
    )
    versions.append(
        df.filter(isnull("unreadable_page")).select(_VERSION_COLUMNS), batch_id
    )


def _count_by_month(orders: DataFrame) -> DataFrame:
    df = orders.withColumns(
        {"currency": col("order_currency"), "month": trunc("order_day", "month")}
    )
    unpaid = F.sum(null_to_zero(parse_number("order_unpaid"))).alias("unpaid")
    return df.groupBy(*_STATUS_GROUP_KEYS, "month").agg(
        count("*").alias("orders"), unpaid
    )


def update_board(folder: str, pages: DataFrame, batch_id: int) -> None:
    """Merge incoming pages into the current orders, re-aggregate the affected months, and roll them up into `board`."""
    monthly = Table(
        pages.sparkSession, f"{folder}/board_by_month", month_partition("month")
    )
    merge_pages(
        folder,
        pages,
        ["order_status", "order_currency", "order_unpaid"],
        AggregateTable(monthly, _count_by_month),
    )
    totals = F.sum("orders").alias("orders"), F.sum("unpaid").cast(
        "decimal(38,6)"
    ).alias("unpaid")
    Table(pages.sparkSession, f"{folder}/board").overwrite(
        monthly.read().groupBy(_STATUS_GROUP_KEYS).agg(*totals)
    )


def _time_bucket(timestamp_col: str) -> Column:
    since_year_one = col(timestamp_col) - lit("0001-01-01").cast("timestamp_ntz")
    return floor(since_year_one.cast("bigint") / MAX_RESPONSE_DELAY_SECONDS)


def join_stubs_to_details(stubs: DataFrame, details: DataFrame) -> DataFrame:
    """Join each stub to its order's details fetched within `MAX_RESPONSE_DELAY_SECONDS` after it was listed.

    A stub is only compared with details in the same or the next time bucket. The join is salted to handle
    skew from orders that are listed many times.
    """
    bucketed_stubs = stubs.withColumn(
        "slot", explode(array(_time_bucket("listed_at"), _time_bucket("listed_at") + 1))
    )
    bucketed_details = details.select(
        *_DETAIL_COLUMNS, _time_bucket("fetched_at").alias("slot")
    )
    delay = col("fetched_at") - col("listed_at")
    return (
        salted_join(
            bucketed_stubs,
            bucketed_details,
            [*ORDER_KEYS, "slot"],
            spread_by=struct("page_id", "stub_pos"),
        )
        .filter(
            delay.between(
                make_dt_interval(),
                make_dt_interval(secs=lit(MAX_RESPONSE_DELAY_SECONDS)),
            )
        )
        .withColumn("wait_seconds", delay.cast("bigint"))
    )


def join_new_arrivals(folder: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Append the batch's stubs and details to their tables, and return the matches involving at least one new row.

    There is no watermark, so a stream-stream join would have to keep both inputs in state indefinitely.
    """
    df = materialise(batch.withColumn("batch_id", lit(batch_id)))
    is_prior_batch = col("batch_id") < batch_id
    stubs, details = (
        Table(df.sparkSession, f"{folder}/{name}") for name in ("stubs", "details")
    )
    fetched = (
        df.filter(isnotnull("fetch_id")).select(*_DETAIL_COLUMNS, "batch_id").distinct()
    )
    if details.exists():
        fetched = fetched.join(
            apply_bloom_filter(
                details.read().filter(is_prior_batch), df.select("fetch_id")
            ),
            "fetch_id",
            "anti",
        )
    new_details = details.append(fetched, batch_id)
    new_stubs = stubs.append(
        df.filter(col("stub_pos") > 0).select(*_STUB_COLUMNS, "batch_id"), batch_id
    )

    prior_stubs = apply_bloom_filter(
        stubs.read().filter(is_prior_batch), new_details.select(ORDER_KEYS)
    )
    stored_details = apply_bloom_filter(details.read(), new_stubs.select(ORDER_KEYS))
    return join_stubs_to_details(new_stubs, stored_details).unionByName(
        join_stubs_to_details(prior_stubs, new_details)
    )


def stream_xml_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    follow: bool = False,
) -> DataFrame:
    """Parse incoming XML pages, append each order version once, and quarantine malformed pages."""
    folder = f"{resolve_output_dir(spark, out_dir)}/stream_xml_ingest"
    versions = extract_new_versions(stream_table(spark, data_dir, "xml_pages"))
    return run_stream(versions, folder, _append_versions, "versions", follow=follow)


def stream_status_board(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    follow: bool = False,
) -> DataFrame:
    """Maintain XML order counts and unpaid totals per shop, status and currency."""
    folder = f"{resolve_output_dir(spark, out_dir)}/stream_status_board"
    return run_stream(
        stream_table(spark, data_dir, "xml_pages"),
        folder,
        update_board,
        "board",
        follow=follow,
    )


def stream_stub_detail_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    follow: bool = False,
) -> DataFrame:
    """Incrementally join each listed JSON order to the details fetched for it within the following hour."""

    def append_pairs(path: str, batch: DataFrame, batch_id: int) -> None:
        pairs = materialise(join_new_arrivals(path, batch, batch_id))
        enriched = cast_details(
            pairs, read_table(pairs.sparkSession, data_dir, "customer_groups")
        )
        output = enriched.select(
            "page_id",
            "stub_pos",
            "fetch_id",
            *ORDER_KEYS,
            "wait_seconds",
            *_PAIRED_FIELDS,
        )
        Table(pairs.sparkSession, f"{path}/pairs").append(output, batch_id)

    folder = f"{resolve_output_dir(spark, out_dir)}/stream_stub_detail_join"
    pages, details = (
        stream_table(spark, data_dir, name) for name in ("json_pages", "json_orders")
    )
    stubs = (
        parse_stubs(pages)
        .withColumnRenamed("fetched_at", "listed_at")
        .select(_STUB_COLUMNS)
    )
    combined = stubs.unionByName(
        read_details(details, _PAIRED_FIELDS).filter("readable"),
        allowMissingColumns=True,
    )
    return run_stream(combined, folder, append_pairs, "pairs", follow=follow)
