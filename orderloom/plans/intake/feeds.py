"""Fetch orders for a date range from every shop's live feed.

Each shop and day needs one paginated request, plus one request per listed JSON order. Spark distributes these
over a few connections per shop. Responses are materialised immediately so that later steps never resend requests.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from datetime import date, datetime
from pathlib import Path
from urllib.parse import quote
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get_json_object,
    isnotnull,
    json_object_keys,
    lit,
    pmod,
    sequence,
    struct,
    substring_index,
    xxhash64,
)

from orderloom.operators.joins import get_shuffle_partitions
from orderloom.operators.parsing import explode_parsed
from orderloom.plans.intake.landing import write_landing_table, with_new_ids
from orderloom.plans.json_orders.orders import parse_stubs
from orderloom.sources.json_feed import read_details
from orderloom.sources.live_feeds import FeedAccess, FeedClient, FeedError
from orderloom.sources.tables import read_table, table_path
from orderloom.workspace import materialise, resolve_output_dir, path_exists

_RESPONSES_PER_BATCH = 100


def _fetch(
    requests: DataFrame,
    key_column: str,
    access: FeedAccess,
    fetch_fn: Callable[[FeedClient, object], Iterable[str]],
) -> DataFrame:
    """Call `fetch_fn` with the client for each row's `shop` and `feed` and the value of `key_column`.

    Returns one row per response, numbered by `page_no`. A request that fails permanently yields a row with a null
    `body` and the error in `problem`, so one shop's failure cannot block the others.
    """
    clients: dict[tuple[str, str], FeedClient] = {}

    def local_now() -> datetime:
        return datetime.now(ZoneInfo(access.time_zone)).replace(tzinfo=None)

    def fetch_responses(request: dict) -> Iterator[tuple]:
        client_key = (request["shop"], request["feed"])
        page_no = 0
        try:
            if client_key not in clients:
                clients[client_key] = FeedClient(access, *client_key)
            for body in fetch_fn(clients[client_key], request[key_column]):
                yield page_no, local_now(), body, None
                page_no += 1
        except FeedError as error:
            yield page_no, local_now(), None, str(error)

    connection_bucket = pmod(xxhash64(key_column), lit(access.connections_per_shop))
    repartitioned = requests.repartition(
        get_shuffle_partitions(requests), "shop", connection_bucket
    )
    response_schema = (
        "page_no int, fetched_at timestamp_ntz, body string, problem string"
    )
    prepared_requests = repartitioned.withColumn(
        "call", struct("shop", "feed", key_column)
    )
    return materialise(
        explode_parsed(
            prepared_requests,
            "call",
            fetch_responses,
            response_schema,
            _RESPONSES_PER_BATCH,
        )
    )


def _land_pages(
    pages: DataFrame, feed: str, page_size: int, data_dir: str
) -> DataFrame:
    pages_with_ids = with_new_ids(
        pages.filter(col("feed") == feed),
        data_dir,
        f"{feed}_pages",
        ["shop", "day", "page_no"],
    )
    # A request's pages have consecutive IDs, so the first page's ID serves as the request ID.
    landed_pages = pages_with_ids.withColumns(
        {"request_id": col("page_id") - col("page_no"), "page_size": lit(page_size)}
    )
    write_landing_table(landed_pages, data_dir, f"{feed}_pages")
    return landed_pages


def _fetch_new_groups(
    details: DataFrame, access: FeedAccess, data_dir: str
) -> DataFrame:
    """Fetch each new customer group referenced by `details` once and append its name to `customer_groups`."""
    spark = details.sparkSession
    group_links = read_details(details.select("shop", "feed", "body"), []).filter(
        isnotnull("group_link")
    )
    group_id = substring_index("group_link", "/", -1).alias("group_id")
    requests = group_links.groupBy("feed", group_id).agg(F.min("shop").alias("shop"))
    if path_exists(spark, table_path(data_dir, "customer_groups")):
        requests = requests.join(
            read_table(spark, data_dir, "customer_groups"), "group_id", "anti"
        )
    groups = _fetch(
        requests,
        "group_id",
        access,
        lambda client, key: [client.resource("customerGroups", key)],
    )
    valid_groups = groups.filter(json_object_keys("body").isNotNull())
    write_landing_table(
        valid_groups.withColumn("group_name", get_json_object("body", "$.name")),
        data_dir,
        "customer_groups",
    )
    return groups


def fetch_feeds(
    shop_list: DataFrame,
    first_day: date,
    last_day: date,
    access: FeedAccess,
    data_dir: str,
) -> DataFrame:
    """Ingest orders from `first_day` through `last_day` into `data_dir` and return response and failure counts."""
    if first_day > last_day:
        raise ValueError(f"The range from {first_day} to {last_day} holds no day.")
    shops = (
        shop_list.filter(col("feed").isin(list(access.page_sizes)))
        .select("shop", "feed")
        .distinct()
    )
    page_requests = shops.withColumn(
        "day", explode(sequence(lit(first_day), lit(last_day)))
    )
    pages = _fetch(page_requests, "day", access, FeedClient.pages)
    pages_by_feed = {
        feed: _land_pages(pages, feed, page_size, data_dir)
        for feed, page_size in access.page_sizes.items()
    }

    stubs = parse_stubs(pages_by_feed["json"]).filter(col("order_ref") != "")
    detail_requests = stubs.select(
        "shop", lit("json").alias("feed"), "order_ref"
    ).distinct()
    details = _fetch(
        detail_requests,
        "order_ref",
        access,
        lambda client, key: [client.resource("orders", key)],
    )
    write_landing_table(
        with_new_ids(details, data_dir, "json_orders", ["shop", "order_ref"]),
        data_dir,
        "json_orders",
    )
    groups = _fetch_new_groups(details, access, data_dir)

    def summarise_responses(responses: DataFrame, kind: str) -> DataFrame:
        return responses.groupBy("shop", "feed", lit(kind).alias("kind")).agg(
            count("body").alias("responses"),
            count("problem").alias("failures"),
            F.min("problem").alias("example_problem"),
        )

    return (
        summarise_responses(pages, "page")
        .union(summarise_responses(details, "detail"))
        .union(summarise_responses(groups, "customer_group"))
    )


def feed_fetch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date,
    last_day: date,
    accounts_dir: str,
) -> DataFrame:
    """Fetch a date range from the live feeds of all listed shops into the landing tables in `out_dir`.

    `accounts_dir` must be mounted on every executor and contain a `<shop>.json` file with each shop's URL
    and credentials. Failed requests are stored with a null body so that the audits can detect them.
    """

    def load_account(shop: str) -> dict:
        return json.loads(
            Path(accounts_dir, f"{quote(shop, safe='')}.json").read_bytes()
        )

    shop_list = read_table(spark, data_dir, "shop_list")
    return fetch_feeds(
        shop_list,
        first_day,
        last_day,
        FeedAccess(load_account),
        resolve_output_dir(spark, out_dir),
    )
