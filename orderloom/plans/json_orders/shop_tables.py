"""Build the output tables for shops on the JSON feed: today's orders, day blocks and week blocks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.business import DEFAULT_RUN_DATE, LOOKBACK_MONTHS
from orderloom.functions.dates import is_on_or_before, parse_day
from orderloom.operators.increments import parse_incrementally
from orderloom.operators.joins import filter_by_allowlist, bloom_semi_join
from orderloom.plans.daily.shops import get_shops_for_feed
from orderloom.plans.json_orders.orders import (
    JSON_FEED,
    ORDER_KEYS,
    build_order_versions,
    parse_stubs,
    cast_details,
)
from orderloom.plans.order_blocks import (
    History,
    sort_by_day_desc,
    get_orders_between,
    refresh_day_blocks,
    run_weekly,
    with_placeholders,
)
from orderloom.sinks.json_lines import read_detail_lines, write_detail_lines
from orderloom.sinks.partitioned import Table
from orderloom.sinks.tables import save_table
from orderloom.sources.json_feed import read_details
from orderloom.sources.tables import read_table
from orderloom.stages import run_concurrently
from orderloom.workspace import materialise, resolve_output_dir

# Subdirectory of the output directory where these jobs store their tables.
JSON_FOLDER = "json_shops"


def _read_table_as_of(
    spark: SparkSession, data_dir: str, table_name: str, run_date: date
) -> DataFrame:
    return read_table(spark, data_dir, table_name).filter(
        is_on_or_before("fetched_at", run_date)
    )


def _parse_details(details: DataFrame) -> DataFrame:
    return read_details(details, JSON_FEED.columns).withColumn(
        "order_day", parse_day("date_created")
    )


def _update_history(
    spark: SparkSession, data_dir: str, tables_dir: str, run_date: date
) -> History:
    """Incrementally parse new responses into `stubs` and `details` in `tables_dir` and return the order history."""
    pages, raw_details = (
        _read_table_as_of(spark, data_dir, name, run_date)
        for name in ("json_pages", "json_orders")
    )
    stubs, details = run_concurrently(
        spark,
        lambda: parse_incrementally(
            Table(spark, f"{tables_dir}/stubs"), pages, "page_id", parse_stubs
        ),
        lambda: parse_incrementally(
            Table(spark, f"{tables_dir}/details"),
            raw_details,
            "fetch_id",
            _parse_details,
        ),
    )
    groups = read_table(spark, data_dir, "customer_groups")
    return History(
        JSON_FEED,
        details,
        lambda filter_fn: materialise(
            build_order_versions(filter_fn(stubs), filter_fn(details), groups)
        ),
    )


def today_orders_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write the day's orders as JSON Lines and export their fields, with placeholders for shops without orders."""
    out_dir = resolve_output_dir(spark, out_dir)
    run_dir = f"{out_dir}/json_today/{run_date}"
    shops = get_shops_for_feed(read_table(spark, data_dir, "shop_list"), "json")
    daily_orders = get_orders_between(
        _update_history(spark, data_dir, f"{out_dir}/{JSON_FOLDER}", run_date),
        run_date,
        run_date,
    )
    fetch_ids = materialise(
        filter_by_allowlist(daily_orders, shops, spread_by="fetch_id").select(
            "fetch_id"
        )
    )
    write_detail_lines(
        bloom_semi_join(
            read_table(spark, data_dir, "json_orders"), fetch_ids
        ).distinct(),
        f"{run_dir}/lines",
    )

    details = read_details(
        read_detail_lines(spark, f"{run_dir}/lines"), JSON_FEED.columns
    )
    orders = cast_details(details, read_table(spark, data_dir, "customer_groups"))
    output_rows = with_placeholders(materialise(orders), shops).select(
        *ORDER_KEYS, lit(run_date).alias("created_at"), "orders", *JSON_FEED.columns
    )
    return save_table(output_rows.fillna({"order_ref": ""}), run_dir, "orders")


def rolling_day_replace_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Finalise yesterday's order block, start today's, and return all blocks in descending date order."""
    tables_dir = f"{resolve_output_dir(spark, out_dir)}/{JSON_FOLDER}"
    blocks = refresh_day_blocks(
        tables_dir, _update_history(spark, data_dir, tables_dir, run_date), run_date
    )
    return sort_by_day_desc(blocks, JSON_FEED)


def monthly_week_batches_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months_back: int = LOOKBACK_MONTHS,
    earlier_runs: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill missing weeks in the lookback window into each shop's monthly tables and return all week blocks."""
    tables_dir = f"{resolve_output_dir(spark, out_dir)}/{JSON_FOLDER}"
    return run_weekly(
        tables_dir,
        _update_history(spark, data_dir, tables_dir, run_date),
        run_date,
        months_back,
        earlier_runs,
    )
