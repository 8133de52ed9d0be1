"""Completeness checks for paginated requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from orderloom.functions.numbers import sum_or_zero
from orderloom.operators.joins import with_group_aggregates
from orderloom.operators.parsing import explode_parsed
from orderloom.sources.json_feed import count_stubs
from orderloom.sources.tables import read_table
from orderloom.sources.xml_feed import count_orders
from orderloom.workspace import materialise

# The XML feed client stops paginating after this many full pages.
XML_PAGE_LIMIT = 2_000

_REQUEST_KEYS = ("feed", "shop", "request_id")


def count_orders_per_page(
    pages: DataFrame, feed: str, count_fn: Callable[[str | None], int | None]
) -> DataFrame:
    """Replace each page's body with its order count as `size`, which is null for an invalid page."""
    bodies = pages.drop("fetched_at")
    return explode_parsed(
        bodies, "body", lambda body: [(count_fn(body),)], "size int"
    ).withColumn("feed", lit(feed))


def audit_requests(pages: DataFrame, xml_page_limit: int = XML_PAGE_LIMIT) -> DataFrame:
    """Report how far each request can be read from page 0, given pages with their order counts.

    Page 0 is always expected, and each full page implies a next one. Pagination stops at the lowest expected page
    that is missing, invalid or not full, so a request's pages never need to be sorted in a single task.
    """
    candidate_pages = array("page_no", col("page_no").cast("bigint") + 1, lit(0))
    slots = pages.select("*", posexplode(candidate_pages).alias("kind", "slot"))
    is_landed = col("kind") == 0
    page_stats = slots.groupBy(*_REQUEST_KEYS, "slot").agg(
        count_if(is_landed).alias("landed"),
        F.max(
            when(is_landed & isnotnull("size"), struct("page_id", "size", "page_size"))
        ).alias("page"),
    )
    outcome = (
        when(isnull("page"), "incomplete")
        .when(col("page.size") < col("page.page_size"), "complete")
        .when((col("feed") == "xml") & (col("slot") == xml_page_limit - 1), "capped")
    )
    stop_page = when(
        outcome.isNotNull() & (col("slot") >= 0),
        struct("slot", outcome.alias("outcome")),
    )
    with_stop_page = with_group_aggregates(
        materialise(page_stats),
        _REQUEST_KEYS,
        {"stop": (F.min, stop_page)},
        spread_by="slot",
    )
    orders_read = when(col("slot").between(0, col("stop.slot")), col("page.size"))
    return with_stop_page.groupBy(*_REQUEST_KEYS).agg(
        F.sum("landed").alias("landed_pages"),
        count(orders_read).alias("pages_read"),
        sum_or_zero(orders_read).alias("orders_read"),
        F.max("stop.outcome").alias("outcome"),
    )


def paged_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness, page counts and order counts for every paginated request in both feeds."""
    xml_pages = count_orders_per_page(
        read_table(spark, data_dir, "xml_pages"), "xml", count_orders
    )
    json_pages = count_orders_per_page(
        read_table(spark, data_dir, "json_pages"), "json", count_stubs
    )
    return audit_requests(xml_pages.unionByName(json_pages))
