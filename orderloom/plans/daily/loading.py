"""Upsert daily exports into the current orders table, and maintain its summary and change log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnotnull,
    lag,
    lit,
    struct,
    to_date,
)

from orderloom.functions.dates import is_on_or_before
from orderloom.operators.joins import apply_bloom_filter
from orderloom.operators.upserts import AggregateTable, upsert
from orderloom.operators.versions import latest_per_key
from orderloom.plans.daily.summary import (
    EXPORT_RANK_COLUMNS,
    ORDER_KEYS,
    SHOP_DAY_KEYS,
    daily_aggregates,
    order_revenue,
)
from orderloom.sinks.partitioned import Table, month_partition
from orderloom.sources.tables import read_table
from orderloom.workspace import materialise, resolve_output_dir

_TABLES = ("orders", "summary")

# An order counts as updated if any of these columns changes.
_CONTENT_COLUMNS = (
    "order_day",
    "order_status",
    "net_total",
    "discount",
    "shipping_fee",
    "handling_fee",
)


def _summarise(orders: DataFrame) -> DataFrame:
    return (
        orders.withColumn("revenue", order_revenue())
        .groupBy(*SHOP_DAY_KEYS)
        .agg(*daily_aggregates())
    )


def merge_exports(base_dir: str, exports: DataFrame) -> None:
    """Upsert export rows into `<base_dir>/orders` and refresh the affected month partitions of `summary`."""
    orders, summary = (
        Table(exports.sparkSession, f"{base_dir}/{name}", month_partition("order_day"))
        for name in _TABLES
    )
    upsert(
        orders,
        exports,
        ORDER_KEYS,
        EXPORT_RANK_COLUMNS,
        AggregateTable(summary, _summarise),
    )


def _count_changes(daily_versions: DataFrame, baseline: DataFrame) -> DataFrame:
    """Count inserted, updated and unchanged orders per load day and shop. Expects at most one row per order per day."""
    content = struct(*_CONTENT_COLUMNS)
    previous = lag(content).over(Window.partitionBy(*ORDER_KEYS).orderBy("load_day"))
    change_flags = daily_versions.unionByName(
        baseline, allowMissingColumns=True
    ).select(
        "load_day",
        "shop",
        previous.isNull().alias("new"),
        previous.eqNullSafe(content).alias("same"),
    )
    return (
        change_flags.filter(isnotnull("load_day"))
        .groupBy("load_day", "shop")
        .agg(
            count_if("new").alias("inserted"),
            count_if(~col("new") & ~col("same")).alias("updated"),
            count_if("same").alias("unchanged"),
        )
    )


def _rewrite_change_log(
    change_log: Table,
    daily_versions: DataFrame,
    earlier_exports: DataFrame,
    first_day: date,
) -> None:
    """Rebuild the change log from `first_day` onwards, since a late-arriving export affects all later counts."""
    baseline = latest_per_key(
        apply_bloom_filter(earlier_exports, daily_versions.select(*ORDER_KEYS)),
        ORDER_KEYS,
        EXPORT_RANK_COLUMNS,
    ).drop("load_day")
    counts = _count_changes(daily_versions, baseline)
    if change_log.exists():
        counts = counts.unionByName(
            change_log.read().filter(col("load_day") < first_day).drop("stored_orders")
        )
    cumulative_window = Window.partitionBy("shop").orderBy("load_day")
    change_log.overwrite(
        counts.withColumn("stored_orders", F.sum("inserted").over(cumulative_window))
    )


def day_order_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Upsert new exports into the current orders table and return the daily change log.

    An export is new if it has gained rows since the last run, regardless of its date. Exports after `run_date`, if
    given, are deferred unless a previous run already reached their day. All days but the last are merged in one batch.
    """
    base_dir = f"{resolve_output_dir(spark, out_dir)}/day_orders"
    load_manifest = Table(spark, f"{base_dir}/loaded")
    change_log = Table(spark, f"{base_dir}/change_log")
    if run_date and change_log.exists():
        run_date = (
            change_log.read().agg(greatest(F.max("load_day"), lit(run_date))).first()[0]
        )
    eligible_exports = read_table(spark, data_dir, "day_orders").filter(
        is_on_or_before("exported_at", run_date)
    )
    exports = eligible_exports.withColumn("load_day", to_date("exported_at"))

    export_counts = exports.groupBy("export_id", "load_day").count()
    new_exports = materialise(
        load_manifest.lacking(export_counts, export_counts.columns)
    )
    first_day, last_day = new_exports.agg(F.min("load_day"), F.max("load_day")).first()
    if first_day is None and change_log.exists():
        return change_log.read()

    is_earlier = is_on_or_before(
        "exported_at", first_day and first_day - timedelta(days=1)
    )
    daily_versions = materialise(
        latest_per_key(
            exports.filter(~is_earlier), (*ORDER_KEYS, "load_day"), EXPORT_RANK_COLUMNS
        )
    )
    pending_rows = apply_bloom_filter(daily_versions, new_exports.select("export_id"))
    if first_day != last_day:
        merge_exports(
            base_dir, pending_rows.filter(col("load_day") < last_day).drop("load_day")
        )
    merge_exports(
        base_dir, pending_rows.filter(col("load_day") == last_day).drop("load_day")
    )
    _rewrite_change_log(
        change_log, daily_versions, exports.filter(is_earlier), first_day
    )
    load_manifest.append(new_exports)
    return change_log.read()
