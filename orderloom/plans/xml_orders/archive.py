"""Archive complete orders as XML."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    datediff,
    explode,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sort_array,
    when,
    xxhash64,
)

from orderloom.business import DEFAULT_RUN_DATE
from orderloom.functions.dates import (
    is_on_or_before,
    week_starts_between,
    format_date_range,
    week_bounds,
)
from orderloom.functions.text import safe_folder_name
from orderloom.operators.joins import (
    filter_by_allowlist,
    bloom_semi_join,
    with_group_aggregates,
)
from orderloom.plans.daily.shops import get_shops_for_feed
from orderloom.plans.order_blocks import get_orders_between
from orderloom.plans.xml_orders.orders import (
    XML_FEED,
    XML_FOLDER,
    build_history,
    parse_new_pages,
)
from orderloom.sinks.tables import SHOP_FOLDER, save_table
from orderloom.sources.tables import read_table
from orderloom.sources.xml_feed import read_orders
from orderloom.workspace import materialise, resolve_output_dir

BYTES_PER_DOCUMENT = 16 * 1024 * 1024

_HEAD = '<?xml version="1.0" encoding="UTF-8"?>\n<Orders>'
_TAIL = "</Orders>"


def with_markup(orders: DataFrame, pages: DataFrame) -> DataFrame:
    """Add each order's full XML element as `markup`, parsing only the pages that contain these orders."""
    matching_pages = bloom_semi_join(
        pages.select("page_id", "body"), orders.select("page_id")
    )
    return read_orders(matching_pages, [], ["markup"]).join(
        orders, ["page_id", "order_pos"]
    )


def write_order_documents(
    orders: DataFrame,
    partitions: DataFrame,
    path: str,
    document_bytes: int = BYTES_PER_DOCUMENT,
) -> None:
    """Overwrite each (shop, period) in `partitions` with its orders' `markup` under an `Orders` root element.

    Large partitions are split into several documents, and a partition without orders gets an empty one.
    The output is written as text because Spark's XML writer requires a schema and would drop anything outside it.
    """
    keys: Sequence[str] = partitions.columns
    orders_with_size = with_group_aggregates(
        materialise(
            orders.select(
                *keys, "order_key", "markup", octet_length("markup").alias("size")
            )
        ),
        keys,
        {"folder_size": (F.sum, "size")},
        spread_by="order_key",
    )
    bucket = pmod(xxhash64("order_key"), ceil(col("folder_size") / document_bytes))
    bucketed = orders_with_size.withColumn("part", bucket).unionByName(
        partitions.withColumn("part", lit(0)), True
    )
    document = concat_ws(
        "\n", lit(_HEAD), sort_array(collect_list("markup")), lit(_TAIL)
    )
    (
        bucketed.groupBy(
            safe_folder_name(col("shop")).alias(SHOP_FOLDER), *keys[1:], "part"
        )
        .agg(document)
        .drop("part")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", maxRecordsPerFile="1")
        .partitionBy(SHOP_FOLDER, *keys[1:])
        .text(path)
    )


def get_previous_weeks_range(run_date: date, months: int) -> tuple[date, date]:
    """Return the first Monday and last Sunday of the `4 * months + 2` full weeks before the week of `run_date`."""
    this_monday = run_date - timedelta(days=run_date.weekday())
    return this_monday - timedelta(weeks=4 * months + 2), this_monday - timedelta(
        days=1
    )


def _with_weeks(df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    weeks = df.withColumn("monday", explode(week_starts_between(first_day, last_day)))
    weeks_ago = ceil(datediff(lit(last_day), "monday") / 7).cast("int")
    return weeks.withColumns(
        {
            "weeks_ago": weeks_ago,
            "week_label": format_date_range(*week_bounds("monday")),
        }
    )


def _read_documents(spark: SparkSession, path: str, period_col: str) -> DataFrame:
    """Read each file as `body` with its shop and `period_col` partition values. Filters on those prune files."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    keys = (SHOP_FOLDER, period_col)
    partition_cols = [
        regexp_extract("_metadata.file_path", f".*/{key}=([^/]+)/", 1).alias(key)
        for key in keys
    ]
    return files.select(*partition_cols, col("value").alias("body"))


def count_archived(spark: SparkSession, path: str, since: date) -> DataFrame:
    """Count archived orders and items per shop and week, for weeks starting on or after `since`."""
    documents = _read_documents(spark, path, "week_label").filter(
        col("week_label") >= f"{since:%Y.%m.%d}"
    )
    return (
        read_orders(documents, [], ["items"], any_depth=False)
        .groupBy(SHOP_FOLDER, "week_label")
        .agg(
            count("items").alias("orders"),
            F.sum(array_size("items")).alias("item_count"),
        )
    )


def _locate_current_orders(
    pages: DataFrame, out_dir: str, first_day: date, last_day: date, seen_by: date
) -> DataFrame:
    """Return the page and position of current orders dated `first_day` to `last_day`, for all customer groups."""
    deliveries = parse_new_pages(pages, f"{out_dir}/{XML_FOLDER}")
    locations = deliveries.select(
        *XML_FEED.order, *XML_FEED.rank, "order_day", "seen_on"
    )
    return get_orders_between(
        build_history(locations, retail_only=False), first_day, last_day, seen_by
    )


def daily_xml_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Archive each listed shop's complete orders for today and yesterday as XML, and list the archived orders.

    Both documents overwrite those of the previous run. A document without orders yields a row with an empty key.
    """
    folder = resolve_output_dir(spark, out_dir)
    shops = get_shops_for_feed(read_table(spark, data_dir, "shop_list"), "xml")
    fetched_pages = read_table(spark, data_dir, "xml_pages").filter(
        is_on_or_before("fetched_at", run_date)
    )
    pages = filter_by_allowlist(fetched_pages, shops, spread_by="page_id")
    days = [run_date - timedelta(days=1), run_date]

    document_name = when(col("order_day") == run_date, "today").otherwise("yesterday")
    orders = filter_by_allowlist(
        _locate_current_orders(pages, folder, *days, seen_by=run_date),
        shops,
        spread_by="order_key",
    )
    to_archive = materialise(orders.withColumn("document", document_name))
    documents = shops.withColumn("order_day", explode(lit(days))).withColumn(
        "document", document_name
    )
    write_order_documents(
        with_markup(to_archive, pages),
        documents.select("shop", "document"),
        f"{folder}/daily_xml",
    )

    fields = ["order_key", "order_date_mod", "order_status"]
    count_cols = ["element_count", "attribute_count"]
    archived = read_orders(
        _read_documents(spark, f"{folder}/daily_xml", "document"),
        fields,
        count_cols,
        any_depth=False,
    )
    partitions = documents.withColumn(SHOP_FOLDER, safe_folder_name(col("shop")))
    manifest = partitions.join(
        archived.filter(col("order_pos") > 0).hint("merge"),
        [SHOP_FOLDER, "document"],
        "left",
    )
    return manifest.select(
        "shop", "document", "order_day", *fields, *count_cols
    ).fillna({"order_key": ""})


def weekly_xml_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months_back: int = 1,
) -> DataFrame:
    """Archive the orders of all customer groups by shop and week, and count them from the written files."""
    out_dir = resolve_output_dir(spark, out_dir)
    folder = f"{out_dir}/xml_archive"
    first_day, last_day = get_previous_weeks_range(run_date, months_back)
    save_table(
        _with_weeks(spark.range(1), first_day, last_day).drop("id"),
        folder,
        "week_ranges",
    )

    pages = read_table(spark, data_dir, "xml_pages")
    orders = _locate_current_orders(
        pages, out_dir, first_day, last_day, seen_by=date.max
    )
    to_archive = materialise(
        orders.withColumn("week_label", format_date_range(*week_bounds("order_day")))
    )
    weeks = _with_weeks(pages.select("shop").distinct(), first_day, last_day)
    write_order_documents(
        with_markup(to_archive, pages),
        weeks.select("shop", "week_label"),
        f"{folder}/orders",
    )

    counts = count_archived(spark, f"{folder}/orders", first_day)
    summary = weeks.withColumn(SHOP_FOLDER, safe_folder_name(col("shop"))).join(
        counts, counts.columns[:2], "left"
    )
    return summary.select(
        "shop", "weeks_ago", "week_label", "orders", "item_count"
    ).fillna(0)
