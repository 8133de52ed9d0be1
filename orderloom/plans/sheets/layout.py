"""Render the day and week blocks of both feeds as staff-facing sheets."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    date_sub,
    datediff,
    explode,
    expr,
    format_string,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    to_date,
)

from orderloom.business import DEFAULT_RUN_DATE, LOOKBACK_MONTHS
from orderloom.functions.numbers import null_to_zero
from orderloom.functions.text import safe_folder_name
from orderloom.operators.sequences import with_row_numbers
from orderloom.plans.json_orders.orders import JSON_FEED
from orderloom.plans.json_orders.shop_tables import (
    monthly_week_batches_json,
    rolling_day_replace_json,
)
from orderloom.plans.order_blocks import Feed
from orderloom.plans.sheets.blocks import (
    DAY_FOOTER,
    DAY_MARKER,
    WEEK_FOOTER,
    WEEK_MARKER,
)
from orderloom.plans.xml_orders.orders import XML_FEED
from orderloom.plans.xml_orders.shop_tables import (
    monthly_week_batches,
    rolling_day_replace,
)
from orderloom.sinks.published import CSV_OPTIONS
from orderloom.sinks.tables import SHOP_FOLDER
from orderloom.sinks.workbooks import write_workbooks
from orderloom.sources.json_feed import DETAIL_KEYS
from orderloom.workspace import resolve_output_dir

DAY_SPACER_ROWS = 3
ROWS_PER_WORKBOOK = 20_000

# The header row of an XML shop's sheet: a title for each order column.
SHEET_HEADER = """
    Order_Id Order_Key Order_Date Order_DateMod Order_Status Order_StatusID Order_Currency Order_SumPriceGross
    Order_Referer Order_CustomerEmail Order_CustomerName Order_CustomerLang Order_CustomerGroup
    Order_InvoiceZIP Order_InvoiceCity Order_InvoiceCountry
    Order_ShippingZIP Order_ShippingCity Order_ShippingCountry
    Order_PaymentName Order_PaymentType Order_PaymentStatus Order_Paid Order_Unpaid
    Order_UTM_Source Order_UTM_Medium Order_UTM_Campaign Order_UTM_Content
""".split()

_MONTH_SHEET_KEYS = ["shop", "batch_month"]
_LABEL, _ORDERS, _FOOTER = 0, 1, 2


class SheetStyle(NamedTuple):
    """Sheet layout settings for one feed."""

    feed: Feed
    header: Sequence[str]
    week_spacer_rows: int


XML_SHEETS = SheetStyle(XML_FEED, SHEET_HEADER, week_spacer_rows=5)
JSON_SHEETS = SheetStyle(JSON_FEED, DETAIL_KEYS, week_spacer_rows=10)


def _build_frame_rows(
    feed: Feed, marker: str, footer: str, order_count: Column, spacer_rows: int
) -> Column:
    """Build the rows that surround a block's orders: a label, a footer with the order count and blank spacers."""

    def build_row(section: int, *cells: Column | None) -> Column:
        fields = [
            lit(cell).cast("string").alias(name)
            for cell, name in zip(cells, feed.columns, strict=False)
        ]
        return struct(lit(section).alias("section"), *fields)

    label_row = build_row(_LABEL, concat(lit(marker), "batch_label"), None)
    footer_row = build_row(_FOOTER, lit(footer), order_count)
    return inline(
        array(
            label_row,
            footer_row,
            *[build_row(_FOOTER + 1 + i, None, None) for i in range(spacer_rows)],
        )
    )


def _number_sheet_rows(
    orders: DataFrame,
    frame_rows: DataFrame,
    style: SheetStyle,
    sheet_keys: Sequence[str],
    block_keys: Sequence[str],
) -> DataFrame:
    """Union each sheet's rows and assign `row_no`: the header first, then the blocks ordered by `block_keys`."""
    feed = style.feed
    cells = [col(name).cast("string") for name in feed.columns]
    titles = {
        name: lit(title) for name, title in zip(feed.columns, style.header, strict=True)
    }
    headers = (
        frame_rows.select(*sheet_keys, lit(_LABEL).alias("section"))
        .distinct()
        .withColumns(titles)
    )
    rows = (
        orders.select(
            *sheet_keys,
            *block_keys,
            lit(_ORDERS).alias("section"),
            col(feed.key).alias("sort_key"),
            *cells,
        )
        .unionByName(frame_rows, allowMissingColumns=True)
        .unionByName(headers, allowMissingColumns=True)
    )
    # The header has null block keys, so it sorts first.
    numbered = with_row_numbers(rows, sheet_keys, [*block_keys, "section", "sort_key"])
    is_spacer = (col("section") > _FOOTER).alias("is_spacer")
    return numbered.select(
        *sheet_keys, col("position").alias("row_no"), is_spacer, *feed.columns
    )


def lay_out_months(blocks: DataFrame, style: SheetStyle) -> DataFrame:
    """Build one sheet per shop and month, with week blocks in insertion order to keep row numbers stable."""
    block_keys = ["added_on", "batch_label"]
    frame_expr = _build_frame_rows(
        style.feed,
        WEEK_MARKER,
        WEEK_FOOTER,
        col("orders_in_week"),
        style.week_spacer_rows,
    )
    frame_rows = (
        blocks.select(*_MONTH_SHEET_KEYS, *block_keys, "orders_in_week")
        .distinct()
        .select(*_MONTH_SHEET_KEYS, *block_keys, frame_expr)
    )
    return _number_sheet_rows(blocks, frame_rows, style, _MONTH_SHEET_KEYS, block_keys)


def lay_out_days(blocks: DataFrame, style: SheetStyle, run_date: date) -> DataFrame:
    """Build one sheet per shop, with a block per day from `run_date` back to its first order, including empty days."""
    today = lit(run_date)
    orders = blocks.withColumn(
        "age", datediff(today, to_date("batch_label", style.feed.day_label_format))
    )
    daily_counts = orders.select("shop", "age", "orders_on_day").distinct()
    max_ages = daily_counts.groupBy("shop").agg(F.max("age").alias("oldest"))
    day_spine = max_ages.select(
        "shop", explode(sequence(lit(0), "oldest")).alias("age")
    )
    frame_rows = (
        day_spine.join(daily_counts, ["shop", "age"], "left")
        .withColumn("batch_label", style.feed.day_label(date_sub(today, col("age"))))
        .select(
            "shop",
            "age",
            _build_frame_rows(
                style.feed,
                DAY_MARKER,
                DAY_FOOTER,
                null_to_zero("orders_on_day"),
                DAY_SPACER_ROWS,
            ),
        )
    )
    return _number_sheet_rows(orders, frame_rows, style, ["shop"], ["age"])


def write_sheets(sheets: DataFrame, style: SheetStyle, path: str) -> DataFrame:
    """Overwrite each sheet's CSV partition and return the first two columns of its non-spacer rows.

    A long sheet spans several files, ordered by file name.
    """
    sheet_keys = sheets.columns[: sheets.columns.index("row_no")]
    columns = style.feed.columns
    partition_cols = [SHOP_FOLDER, *sheet_keys[1:]]
    (
        sheets.select(
            safe_folder_name(col("shop")).alias(SHOP_FOLDER),
            *sheet_keys[1:],
            *columns,
            "row_no",
        )
        .orderBy(*partition_cols, "row_no")
        .write.mode("overwrite")
        .options(**CSV_OPTIONS, partitionOverwriteMode="dynamic")
        .partitionBy(partition_cols)
        .csv(path)
    )
    content_rows = sheets.filter(~col("is_spacer"))
    return content_rows.select(
        *sheet_keys,
        "row_no",
        col(columns[0]).alias("col_a"),
        col(columns[1]).alias("col_b"),
    )


def write_sheet_workbooks(
    sheets: DataFrame, style: SheetStyle, folder: str, rows_per_workbook: int
) -> DataFrame:
    """Split each month sheet into `<shop>_<month>_<n>.xlsx` files, numbered from 1, and return one row per file.

    Each workbook contains the header and up to `rows_per_workbook` sheet rows, from `first_row` to `last_row`.
    """
    part_number = expr(f"(row_no - 2) div {rows_per_workbook:d} + 1")
    file_name = format_string(
        "%s_%s_%d.xlsx", safe_folder_name(col("shop")), "batch_month", part_number
    )
    by_workbook = sheets.filter(col("row_no") > 1).groupBy(
        *_MONTH_SHEET_KEYS, file_name.alias("file_name")
    )
    body = sort_array(
        collect_list(struct("row_no", array(*style.feed.columns).alias("cells")))
    )["cells"]
    rows = concat(array(lit(list(style.header))), body)
    write_workbooks(
        by_workbook.agg(rows.alias("rows")).select("file_name", "batch_month", "rows"),
        folder,
    )
    return by_workbook.agg(
        F.min("row_no").alias("first_row"), F.max("row_no").alias("last_row")
    )


def day_sheet_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run the daily job for both feeds, write each shop's day sheet, and return its first two columns."""
    folder = resolve_output_dir(spark, out_dir)
    feeds = {
        "xml": (rolling_day_replace, XML_SHEETS),
        "json": (rolling_day_replace_json, JSON_SHEETS),
    }
    results = []
    for feed_name, (daily_job, style) in feeds.items():
        sheets = lay_out_days(
            daily_job(spark, data_dir, folder, run_date=run_date), style, run_date
        )
        first_columns = write_sheets(sheets, style, f"{folder}/day_sheets/{feed_name}")
        results.append(first_columns.select(lit(feed_name).alias("feed"), "*"))
    return DataFrame.unionByName(*results)


def month_sheet_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months_back: int = LOOKBACK_MONTHS,
    earlier_runs: Sequence[date] | None = None,
) -> DataFrame:
    """Run the weekly job for the XML shops, write their month sheets, and return the first two columns."""
    folder = resolve_output_dir(spark, out_dir)
    blocks = monthly_week_batches(
        spark,
        data_dir,
        folder,
        run_date=run_date,
        months_back=months_back,
        earlier_runs=earlier_runs,
    )
    return write_sheets(
        lay_out_months(blocks, XML_SHEETS), XML_SHEETS, f"{folder}/month_sheets"
    )


def month_sheet_layout_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months_back: int = LOOKBACK_MONTHS,
    earlier_runs: Sequence[date] | None = None,
) -> DataFrame:
    """Run the weekly job for the JSON shops, write their month sheets, and return the first two columns."""
    folder = resolve_output_dir(spark, out_dir)
    blocks = monthly_week_batches_json(
        spark,
        data_dir,
        folder,
        run_date=run_date,
        months_back=months_back,
        earlier_runs=earlier_runs,
    )
    return write_sheets(
        lay_out_months(blocks, JSON_SHEETS), JSON_SHEETS, f"{folder}/month_sheets_json"
    )


def month_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months_back: int = LOOKBACK_MONTHS,
    earlier_runs: Sequence[date] | None = None,
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Run the weekly job and export its month sheets as .xlsx workbooks that are small enough to open."""
    folder = resolve_output_dir(spark, out_dir)
    blocks = monthly_week_batches(
        spark,
        data_dir,
        folder,
        run_date=run_date,
        months_back=months_back,
        earlier_runs=earlier_runs,
    )
    sheets = lay_out_months(blocks, XML_SHEETS)
    return write_sheet_workbooks(
        sheets, XML_SHEETS, f"{folder}/month_workbooks", rows_per_workbook
    )
