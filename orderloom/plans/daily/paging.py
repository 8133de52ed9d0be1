"""Paginate each shop's orders for downstream systems that consume one page at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from orderloom.operators.sequences import with_row_numbers
from orderloom.plans.daily.summary import get_current_orders
from orderloom.sources.tables import read_table

PAGE_SIZE = 500


def paginate(orders: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each shop's orders, sorted by day and order number. `page_no` is 0-based; `page_pos` is 1-based."""
    page_no = expr(f"(position - 1) div {page_size:d}")
    return with_row_numbers(orders, ["shop"], ["order_day", "order_no"]).select(
        *orders.columns,
        page_no.alias("page_no"),
        (col("position") - page_no * page_size).cast("int").alias("page_pos"),
        ((page_no + 1) * page_size >= col("group_rows")).alias("last_page"),
    )


def paged_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split current orders into deterministic pages of 500 rows."""
    return paginate(
        get_current_orders(read_table(spark, data_dir, "day_orders"), "order_day")
    )
