"""Per-shop tables for the XML feed: today's orders, day blocks, week blocks and the combined view."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, isnull, lit

from orderloom.business import DEFAULT_RUN_DATE, EXCLUDED_XML_SHOPS, LOOKBACK_MONTHS
from orderloom.functions.dates import is_on_or_before
from orderloom.operators.joins import filter_by_allowlist
from orderloom.plans.daily.shops import get_shops_for_feed
from orderloom.plans.order_blocks import (
    sort_by_day_desc,
    get_orders_between,
    refresh_day_blocks,
    run_weekly,
    with_placeholders,
)
from orderloom.plans.xml_orders.archive import with_markup, write_order_documents
from orderloom.plans.xml_orders.orders import (
    XML_FEED,
    XML_FOLDER,
    build_history,
    parse_new_pages,
)
from orderloom.sinks.tables import save_per_shop
from orderloom.sources.tables import read_table
from orderloom.stages import stage
from orderloom.workspace import materialise, resolve_output_dir

# The sections of the combined table: today's orders and the day blocks.
TODAY_SECTION, DAYS_SECTION = "Ma", "Napok"


class XmlRun:
    """A pipeline run over the pages fetched on or before `run_date`.

    If `excluded_shops` is given, only listed XML shops that are not excluded are processed. Existing data for
    other shops is neither modified nor returned.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        run_date: date,
        excluded_shops: Sequence[str] | None = None,
    ):
        self.run_date = run_date
        self._all_take_part = excluded_shops is None
        self.folder = f"{resolve_output_dir(spark, out_dir)}/{XML_FOLDER}"
        self.shops = get_shops_for_feed(
            read_table(spark, data_dir, "shop_list"), "xml", excluded_shops or ()
        )
        fetched_pages = read_table(spark, data_dir, "xml_pages").filter(
            is_on_or_before("fetched_at", run_date)
        )
        self.pages = self._taking_part(fetched_pages)
        self.history = build_history(
            self._taking_part(parse_new_pages(self.pages, self.folder))
        )

    def _listed(self, df: DataFrame) -> DataFrame:
        return filter_by_allowlist(
            df,
            self.shops,
            spread_by="page_id" if "page_id" in df.columns else XML_FEED.key,
        )

    def _taking_part(self, df: DataFrame) -> DataFrame:
        return df if self._all_take_part else self._listed(df)

    def write_today(self) -> DataFrame:
        """Write each listed shop's orders for the run date as full XML and as flat rows in the `today` table."""
        orders = materialise(
            self._listed(get_orders_between(self.history, self.run_date, self.run_date))
        )
        partitions = self.shops.withColumn("order_day", lit(self.run_date))
        write_order_documents(
            with_markup(orders, self.pages), partitions, f"{self.folder}/today_xml"
        )
        today_df = with_placeholders(orders, self.shops).select(
            "shop", "orders", *XML_FEED.columns
        )
        return self._listed(save_per_shop(today_df.fillna(""), f"{self.folder}/today"))

    def write_day_blocks(self) -> DataFrame:
        return self._taking_part(
            refresh_day_blocks(self.folder, self.history, self.run_date)
        )

    def write_week_blocks(
        self, months_back: int, earlier_runs: Sequence[date] | None
    ) -> DataFrame:
        return self._taking_part(
            run_weekly(
                self.folder, self.history, self.run_date, months_back, earlier_runs
            )
        )

    def write_combined(self, today_df: DataFrame, days_df: DataFrame) -> DataFrame:
        """Union the saved `today_df` and `days_df` and write them as named sections of the `combined` table."""
        today_section = today_df.withColumns(
            {"section": lit(TODAY_SECTION), "batch_label": lit("")}
        )
        combined = today_section.unionByName(
            days_df.withColumn("section", lit(DAYS_SECTION)), allowMissingColumns=True
        ).select(
            "section",
            "shop",
            "batch_label",
            "orders",
            "orders_on_day",
            *XML_FEED.columns,
        )
        written = save_per_shop(combined, f"{self.folder}/combined")
        return filter_by_allowlist(
            written, combined.select("shop").distinct(), spread_by=XML_FEED.key
        )


def today_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Export every XML shop's orders for `run_date`, with a placeholder row for shops without orders."""
    return XmlRun(spark, data_dir, out_dir, run_date).write_today()


def rolling_day_replace(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Finalise yesterday's order block and start today's. Return all blocks, newest day first."""
    return sort_by_day_desc(
        XmlRun(spark, data_dir, out_dir, run_date).write_day_blocks(), XML_FEED
    )


def monthly_week_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months_back: int = LOOKBACK_MONTHS,
    earlier_runs: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill missing weeks in the lookback window into each shop's month tables, and return all week blocks."""
    return XmlRun(spark, data_dir, out_dir, run_date).write_week_blocks(
        months_back, earlier_runs
    )


def combine_parts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Refresh today's table and the day blocks, and write the two as one table with named sections."""
    run = XmlRun(spark, data_dir, out_dir, run_date)
    return run.write_combined(run.write_today(), run.write_day_blocks())


def all_shops_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    excluded_shops: Sequence[str] = EXCLUDED_XML_SHOPS,
    months_back: int = LOOKBACK_MONTHS,
    earlier_runs: Sequence[date] | None = None,
) -> DataFrame:
    """Build all tables for every listed XML shop that is not excluded, and return row and block counts per shop.

    All shops are processed together. A previously excluded shop is backfilled once it is included again.
    """
    with stage("read pages"):
        run = XmlRun(spark, data_dir, out_dir, run_date, excluded_shops)
    with stage("write shop tables"):
        days_df = run.write_day_blocks()
        today_df = run.write_today()
        weeks_df = run.write_week_blocks(months_back, earlier_runs)
        combined_df = run.write_combined(today_df, days_df)

    row_count = count("*")
    count_dfs = [
        today_df.groupBy("shop").agg(count_if(isnull("orders")).alias("today_orders")),
        days_df.groupBy("shop").agg(
            count_distinct("batch_label").alias("day_blocks"),
            row_count.alias("day_rows"),
        ),
        weeks_df.groupBy("shop").agg(
            count_distinct("batch_month", "batch_label").alias("week_blocks"),
            row_count.alias("week_rows"),
        ),
        combined_df.groupBy("shop").agg(row_count.alias("combined_rows")),
    ]
    summary = run.shops
    for count_df in count_dfs:
        summary = summary.join(count_df, "shop", "left")
    return summary.fillna(0)
