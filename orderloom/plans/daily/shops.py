"""Select shops to process from the manually maintained shop list, which does not grow with order volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from orderloom.business import EXCLUDED_TITLES
from orderloom.functions.numbers import null_to_zero
from orderloom.functions.text import trim_and_lower, trimmed, whitespace_to_underscores
from orderloom.operators.sequences import with_row_numbers
from orderloom.operators.versions import earliest_per_key
from orderloom.sources.tables import read_table


def get_shops_for_feed(
    shop_list: DataFrame, feed: str, excluded_shops: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct shops whose orders arrive through `feed`, except for `excluded_shops`."""
    is_selected = (col("feed") == feed) & ~col("shop").isin(list(excluded_shops))
    return shop_list.filter(is_selected).select("shop").distinct()


def get_shops_to_process(
    shop_list: DataFrame, excluded_titles: Sequence[str] = EXCLUDED_TITLES
) -> DataFrame:
    """Return the first entry per case-insensitive title, in list order, skipping blank and excluded titles."""
    entries = shop_list.withColumn("spelling", trim_and_lower("shop_title"))
    eligible_entries = entries.filter(
        ~col("spelling").isin("", *[title.lower() for title in excluded_titles])
    )
    return with_row_numbers(
        earliest_per_key(eligible_entries, ["spelling"], ["entry_no"]), [], ["entry_no"]
    ).select(
        "entry_no",
        "shop",
        trimmed("shop_title").alias("title"),
        whitespace_to_underscores("shop_title").alias("canonical_title"),
        col("position").alias("visit_no"),
    )


def shops_excluding(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shops included in a download run, with their order counts."""
    shops = get_shops_to_process(read_table(spark, data_dir, "shop_list"))
    exports = read_table(spark, data_dir, "day_orders")
    order_counts = exports.groupBy("shop").agg(
        count_distinct("order_no").alias("orders")
    )
    return shops.join(order_counts, "shop", "left").select(
        *shops.columns, null_to_zero("orders").alias("orders")
    )
