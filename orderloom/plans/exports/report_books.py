"""Per-shop report workbooks: the first-of-month three-month export, both costing reports and two lookup lists."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    date_format,
    dayofmonth,
    inline,
    lit,
    struct,
    when,
)

from orderloom.functions.dates import is_on_or_before
from orderloom.functions.numbers import null_to_zero
from orderloom.functions.text import empty_to_null
from orderloom.operators.versions import latest_per_key
from orderloom.plans.costing.monthly import publish_lookup_lists
from orderloom.plans.costing.report import (
    REPORT_COLUMNS,
    build_settled_and_other_reports,
)
from orderloom.plans.costing.selection import customer_group_or_marker
from orderloom.plans.exports.cleaning import clean_records
from orderloom.plans.exports.publishing import PUBLISHED_COLUMNS, publish_records
from orderloom.plans.exports.routing import (
    find_runs_with_new_files,
    find_three_month_exports,
    with_content,
)
from orderloom.sinks.partitioned import Table
from orderloom.sinks.published import (
    publish_per_shop,
    read_published,
    register_text_table,
)
from orderloom.sources.tables import read_table
from orderloom.workspace import materialise, resolve_output_dir

# Workbook sheet names. The two report sheet names are prefixed with the year of the run.
BASE_SHEET = "Sheet1"
VAT_SHEET = "ÁFA kulcsok"
SUBSCRIBER_SHEET = "Klubtagsag"
REPORT_SHEETS = {"settled": "-Korrigalt", "other": "-minden_mas"}

_COSTING_COLUMNS = [*REPORT_COLUMNS, "report", "source_shop"]


def _to_order_lines(cleaned: DataFrame) -> DataFrame:
    """Convert cleaned records to order lines for costing. Each shop has one file, so `record_no` is the line ID."""
    line_columns = {
        "line_id": col("record_no"),
        "customer_group": customer_group_or_marker(),
        "unit_net_price": col("unit_net_price").cast("string"),
    }
    return cleaned.withColumns(line_columns)


class ReportBooks:
    """Report workbooks published under `folder`. `editions` tracks the source export of each shop's workbook."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.editions = Table(spark, f"{folder}/editions")

    def publish(self, exports: DataFrame, data_dir: str, table: str) -> None:
        """Refresh the workbooks of the shops whose latest first-of-month run is among the three-month `exports`.

        External table names are prefixed with `table`. All workbooks share the VAT and subscriber lookup lists.
        """
        runs = exports.filter(dayofmonth("run_at") == 1).withColumn("is_new", lit(True))
        if self.editions.exists():
            runs = runs.unionByName(
                self.editions.read().withColumn("is_new", lit(False))
            )
        latest_runs = materialise(latest_per_key(runs, ["shop"], ["run_at", "is_new"]))
        pending_runs = latest_runs.filter("is_new")
        if self.editions.exists() and pending_runs.isEmpty():
            return

        source_tables = "export_files", "vat_rates", "shipping_rules"
        files, vat_rates, shipping_rules = (
            read_table(self.spark, data_dir, name) for name in source_tables
        )
        records = materialise(clean_records(with_content(pending_runs, files)))
        publish_records(
            records,
            pending_runs.select("shop"),
            f"{self.folder}/cleaned",
            f"{table}_cleaned",
        )
        reports = materialise(
            build_settled_and_other_reports(
                _to_order_lines(records), vat_rates, shipping_rules
            )
        )
        publish_per_shop(
            reports,
            f"{self.folder}/costing",
            "source_shop",
            pending_runs.select("shop"),
            one_file=True,
        )
        register_text_table(
            self.spark, f"{table}_costing", f"{self.folder}/costing", _COSTING_COLUMNS
        )
        publish_lookup_lists(self.spark, data_dir, self.folder)
        self.editions.overwrite(latest_runs.drop("is_new"))

    def report_totals(self) -> DataFrame:
        """Return each workbook's shop and source export, with a struct of control totals per published report."""
        dtypes = {
            "total_net": "double",
            "total_gross": "double",
            "gross": "decimal(38,1)",
        }

        def build_totals(report: str) -> Column:
            in_report = col("report") == report
            sums = [
                F.sum(when(in_report, empty_to_null(c).cast(dtype))).alias(c)
                for c, dtype in dtypes.items()
            ]
            missing_vat_count = count_if(in_report & (col("vat_pct") == "")).alias(
                "lines_without_vat"
            )
            return struct(
                count_if(in_report).alias("row_count"), missing_vat_count, *sums
            ).alias(report)

        published = read_published(
            self.spark, f"{self.folder}/costing", _COSTING_COLUMNS
        )
        shop_totals = published.groupBy(col("source_shop").alias("shop")).agg(
            *map(build_totals, REPORT_SHEETS)
        )
        return self.editions.read().join(shop_totals, "shop", "left")

    def sheets(self) -> DataFrame:
        """Return one row per workbook sheet, with control totals computed from the published text files."""
        metrics = {
            "row_count": "bigint",
            "lines_without_vat": "bigint",
            "total_net": "double",
            "total_gross": "double",
        }

        def build_sheet(name: Column | str, **values: Column | int) -> Column:
            metric_columns = [
                lit(values.get(metric)).cast(dtype).alias(metric)
                for metric, dtype in metrics.items()
            ]
            return struct(lit(name).alias("sheet_name"), "file_id", *metric_columns)

        def count_lookup_rows(name: str) -> int:
            return read_published(
                self.spark, f"{self.folder}/{name}", ["row_no"]
            ).count()

        cleaned = read_published(
            self.spark, f"{self.folder}/cleaned", PUBLISHED_COLUMNS
        )
        row_counts = cleaned.groupBy(col(PUBLISHED_COLUMNS[-1]).alias("shop")).count()
        year = date_format("run_at", "yyyy")
        report_sheets = [
            build_sheet(
                concat(year, lit(suffix)),
                **{name: null_to_zero(f"{report}.{name}") for name in metrics},
            )
            for report, suffix in REPORT_SHEETS.items()
        ]
        sheets = array(
            build_sheet(BASE_SHEET, row_count=null_to_zero("count")),
            *report_sheets,
            build_sheet(VAT_SHEET, row_count=count_lookup_rows("vat_rates")),
            build_sheet(
                SUBSCRIBER_SHEET, row_count=count_lookup_rows("club_categories")
            ),
        )
        return (
            self.report_totals()
            .join(row_counts, "shop", "left")
            .select("shop", inline(sheets))
        )


def monthly_report_book(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    table: str = "report_book",
) -> DataFrame:
    """Publish each shop's report workbook from its latest first-of-month download, and list all sheets.

    Downloads after `run_date` are deferred. Workbooks of shops without a new download are left unchanged.
    """
    books = ReportBooks(spark, f"{resolve_output_dir(spark, out_dir)}/report_books")
    load_log = Table(spark, f"{books.folder}/loaded")
    is_due = is_on_or_before("run_at", run_date) & (dayofmonth("run_at") == 1)
    if (
        files := find_runs_with_new_files(
            read_table(spark, data_dir, "export_files").filter(is_due), load_log
        )
    ) is not None:
        books.publish(find_three_month_exports(files), data_dir, table)
        load_log.append(files.select("file_id"))
    return books.sheets()
