"""Build and maintain the day and week order blocks for both feeds.

A feed provides order *versions*: one row for each time an order was received, with `shop`, the feed's key,
rank and order columns, the version's `order_day` and its ingestion date, `seen_on`. These determine the state
as of any date, so past runs can be reproduced exactly.

A run first finds the orders with a version in the date range being written, and ranks only their versions. The
rest of the history is never shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    date_format,
    desc,
    explode,
    isnull,
    least,
    lit,
    translate,
)

from orderloom.business import DEFAULT_RUN_DATE, WEEKLY_RUNS_BEFORE_DEFAULT
from orderloom.functions.dates import (
    months_of_week,
    format_date_range,
    week_bounds,
    get_window_start,
)
from orderloom.operators.joins import (
    join_lookup,
    filter_by_allowlist,
    apply_bloom_filter,
)
from orderloom.operators.upserts import replace_matching
from orderloom.operators.versions import latest_per_key
from orderloom.sinks.partitioned import Table
from orderloom.workspace import materialise

_BLOCK_KEYS = ["shop", "batch_label"]
_STORED_BLOCK_KEYS = ["shop", "batch_month", "batch_label"]

# An order-level filter on a DataFrame with the feed's `shop` and key. Keeps all rows of each selected order.
Selection = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Feed:
    """Configuration for how a feed identifies, ranks, labels and counts its orders."""

    key: str
    rank: tuple[str, ...]
    columns: tuple[str, ...]
    day_label_format: str
    counted_per_day: str
    counted_per_week: str
    missing_text: str | None

    @property
    def order(self) -> tuple[str, str]:
        return "shop", self.key

    @property
    def extra_key(self) -> list[str]:
        """The key column as a list, or an empty list if it is already in `columns`."""
        return [] if self.key in self.columns else [self.key]

    def day_label(self, day: Column) -> Column:
        return date_format(day, self.day_label_format)


@dataclass(frozen=True)
class History:
    """The order version history of a feed.

    `dated` has the shop, key and `order_day` of every version and is cheap to filter by date. `versions` returns
    the versions of the selected orders, applying the filter before any shuffle.
    """

    feed: Feed
    dated: DataFrame
    versions: Callable[[Selection], DataFrame]

    def of_shops(self, shops: DataFrame) -> "History":
        def filter_shops(df: DataFrame) -> DataFrame:
            return filter_by_allowlist(df, shops, spread_by=self.feed.key)

        return History(
            self.feed,
            filter_shops(self.dated),
            lambda select: self.versions(lambda df: select(filter_shops(df))),
        )

    def contenders(self, start_date: date | None, end_date: date) -> DataFrame:
        """Return all versions of orders with a version dated from `start_date` to `end_date`, possibly with others.

        A version dated before `start_date` can still supersede another but never appears in a block itself, so
        its order columns are not read.
        """
        if start_date is None:
            return self.versions(lambda df: df)
        order_keys = self.dated.filter(
            col("order_day").between(start_date, end_date)
        ).select(*self.feed.order)
        versions = self.versions(lambda df: apply_bloom_filter(df, order_keys))
        earlier_or_undated = versions.filter(
            isnull("order_day") | (col("order_day") < start_date)
        )
        ranks = earlier_or_undated.select(*self.feed.order, *self.feed.rank, "seen_on")
        return versions.filter(col("order_day") >= start_date).unionByName(
            ranks, allowMissingColumns=True
        )


def get_orders_between(
    history: History, start_date: date, end_date: date, as_of_date: date | None = None
) -> DataFrame:
    """Return orders whose latest version on `as_of_date` (default `end_date`) is in the inclusive date range."""
    versions = history.contenders(start_date, end_date).filter(
        col("seen_on") <= (as_of_date or end_date)
    )
    return latest_per_key(versions, history.feed.order, history.feed.rank).filter(
        col("order_day") <= end_date
    )


def with_placeholders(orders: DataFrame, shops: DataFrame) -> DataFrame:
    """Add a row with `orders` = 0 for each shop without orders, to distinguish no sales from a missing export."""
    inactive_shops = shops.join(orders.select("shop").distinct(), "shop", "anti")
    return orders.unionByName(
        inactive_shops.withColumn("orders", lit(0).cast("bigint")),
        allowMissingColumns=True,
    )


def _count_distinct_with_null(column: str) -> Column:
    return count_distinct(isnull(column), coalesce(column, lit("")))


def day_blocks(
    history: History, run_date: date, start_date: date | None = None
) -> DataFrame:
    """Build the day blocks from `start_date` onwards, matching the result of daily runs up to `run_date`.

    A day's block is finalised at the end of the next day. A version belongs to its day's block if it was
    received and not superseded by then, so all days are computed in one pass without replaying the runs.
    """
    feed = history.feed
    versions = history.contenders(start_date, run_date).filter(
        col("seen_on") <= run_date
    )
    daily_latest = latest_per_key(versions, (*feed.order, "seen_on"), feed.rank)
    # After deduplication, an order has at most one row per ingestion date, however often it was received.
    higher_ranked_window = (
        Window.partitionBy(*feed.order)
        .orderBy(*map(desc, feed.rank))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cutoff_date = least(date_add("order_day", 1), lit(run_date))
    orders = materialise(
        daily_latest.withColumn(
            "beaten_on", F.min("seen_on").over(higher_ranked_window)
        )
        .filter((col("order_day") <= run_date) & (col("seen_on") <= cutoff_date))
        .filter(isnull("beaten_on") | (col("beaten_on") > cutoff_date))
        .withColumn("batch_label", feed.day_label(col("order_day")))
    )
    counts = orders.groupBy(_BLOCK_KEYS).agg(
        _count_distinct_with_null(feed.counted_per_day).alias("orders_on_day")
    )
    blocks = join_lookup(orders, materialise(counts), _BLOCK_KEYS, spread_by=feed.key)
    return blocks.select(*_BLOCK_KEYS, *feed.extra_key, "orders_on_day", *feed.columns)


def refresh_day_blocks(output_dir: str, history: History, run_date: date) -> DataFrame:
    """Overwrite yesterday's and today's blocks in `<output_dir>/day_blocks` and return the table.

    Runs are tracked per shop in `daily_runs`. New shops and missed runs are backfilled. A `run_date` before
    the last run raises ValueError, as it would reopen finalised blocks. Blocks of shops that are not in
    `history` are left unchanged.
    """
    spark = history.dated.sparkSession
    blocks = Table(
        spark, f"{output_dir}/day_blocks", translate("batch_label", ".", "-")
    )
    runs = Table(spark, f"{output_dir}/daily_runs")
    shops = history.dated.select("shop").distinct()
    if runs.exists():
        shops = shops.join(
            runs.read().groupBy("shop").agg(F.max("run_date").alias("last_run")),
            "shop",
            "left",
        )
    else:
        shops = shops.withColumn("last_run", lit(None).cast("date"))
    shops = materialise(shops)

    last_runs = [
        row.last_run for row in shops.select("last_run").distinct().collect()
    ] or [None]
    if run_date < (latest_run := max(filter(None, last_runs), default=run_date)):
        raise ValueError(
            f"The day blocks in {output_dir} are already as of {latest_run}."
        )
    yesterday = run_date - timedelta(days=1)
    for last_run in last_runs:
        shop_group = shops.filter(col("last_run").eqNullSafe(last_run)).select("shop")
        start_date = last_run and min(last_run, yesterday)
        updates = day_blocks(
            history.of_shops(shop_group) if len(last_runs) > 1 else history,
            run_date,
            start_date,
        )
        open_days = [
            str(run_date - timedelta(days=i))
            for i in range((run_date - (start_date or yesterday)).days + 1)
        ]
        is_open = blocks.part >= min(open_days)
        if start_date is None:
            replace_matching(blocks, shop_group, updates.filter(~is_open))
        replace_matching(blocks, shop_group, updates.filter(is_open), parts=open_days)
    runs.append(shops.select("shop", lit(run_date).alias("run_date")))
    return blocks.read()


def sort_by_day_desc(blocks: DataFrame, feed: Feed) -> DataFrame:
    return blocks.orderBy(desc("batch_label"), *feed.order)


def add_week_blocks(
    blocks: Table, history: History, run_date: date, months_back: int
) -> None:
    """Append the weeks in the lookback window that are missing from each month of `blocks`.

    Weeks are clipped to the window, and a week spanning two months is written in full to both. Existing blocks
    are never rewritten and their orders are skipped. New blocks are aligned to the existing schema.
    """
    feed = history.feed
    window = (get_window_start(run_date, months_back), run_date)
    start, end = week_bounds("order_day", window)
    label = format_date_range(start, end).alias("batch_label")
    months = months_of_week(start, end).alias("months")

    def find_missing_blocks(weeks: DataFrame) -> DataFrame:
        weeks_by_month = weeks.withColumn("batch_month", explode("months"))
        if not blocks.exists():
            return weeks_by_month
        existing = blocks.read().filter(col("batch_month") >= f"{window[0]:%Y-%m}")
        return weeks_by_month.join(
            existing.select(_STORED_BLOCK_KEYS).distinct(), _STORED_BLOCK_KEYS, "anti"
        )

    if blocks.exists():
        in_window = history.dated.filter(col("order_day").between(*window)).select(
            "*", label
        )
        missing_blocks = find_missing_blocks(
            in_window.select(*_BLOCK_KEYS, months).distinct()
        )
        history = replace(
            history,
            dated=apply_bloom_filter(in_window, missing_blocks.select(_BLOCK_KEYS)),
        )
    orders = materialise(get_orders_between(history, *window).select("*", label))
    counts = orders.groupBy(*_BLOCK_KEYS, months).agg(
        _count_distinct_with_null(feed.counted_per_week).alias("orders_in_week")
    )
    new_blocks = join_lookup(
        orders,
        materialise(find_missing_blocks(counts)),
        _BLOCK_KEYS,
        "inner",
        spread_by=feed.key,
    ).select(
        *_STORED_BLOCK_KEYS,
        *feed.extra_key,
        lit(run_date).alias("added_on"),
        "orders_in_week",
        *feed.columns,
    )
    blocks.append(new_blocks, missing_text=feed.missing_text)


def run_weekly(
    output_dir: str,
    history: History,
    run_date: date,
    months_back: int,
    backfill_dates: Sequence[date] | None,
) -> DataFrame:
    """Make up for the `earlier_runs`, do the weekly run of `run_date`, and return `<folder>/week_blocks`.

    Unless they are named, there are no earlier runs, except for the one that precedes the default run date.
    """
    if backfill_dates is None:
        backfill_dates = (
            WEEKLY_RUNS_BEFORE_DEFAULT if run_date == DEFAULT_RUN_DATE else ()
        )
    blocks = Table(history.dated.sparkSession, f"{output_dir}/week_blocks")
    for day in [*sorted(day for day in backfill_dates if day < run_date), run_date]:
        add_week_blocks(blocks, history, day, months_back)
    return blocks.read()
