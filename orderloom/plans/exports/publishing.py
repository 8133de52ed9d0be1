"""Publish daily summaries and cleaned exports as external tables backed by text files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    date_format,
    explode,
    from_json,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    sort_array,
    struct,
    to_json,
)

from orderloom.business import EXPORT_HEADERS, SHOP_HEADER
from orderloom.functions.names import safe_columns
from orderloom.functions.text import safe_folder_name
from orderloom.operators.versions import latest_per_key
from orderloom.plans.exports.cleaning import clean_records
from orderloom.plans.exports.routing import find_three_month_exports, with_content
from orderloom.plans.exports.summary import first_summaries, summarise_downloads
from orderloom.sinks.published import (
    publish_per_shop,
    register_json_table,
    register_text_table,
)
from orderloom.sinks.shop_files import replace_text_files
from orderloom.sinks.tables import SHOP_FOLDER, load_shop_folders
from orderloom.sources.tables import read_table
from orderloom.workspace import materialise, resolve_output_dir

SUMMARY_SUFFIX = "-napi"
PUBLISHED_COLUMNS = [
    safe_name.lower()
    for *_, safe_name in safe_columns([*EXPORT_HEADERS.values(), SHOP_HEADER])
]

_ROW_LABELS = ["shop", "metric"]


def build_summary_sheets(summary: DataFrame) -> DataFrame:
    """Pivot each shop's summary into two JSON lines, orders and revenue, with one string field per day.

    Days appear in insertion order. Sheet size is bounded by the number of calendar days.
    """
    day_struct = struct(
        "added_at",
        date_format("summary_day", "'col_'yyyy_MM_dd").alias("name"),
        col("orders").cast("decimal(38,2)").cast("string").alias("Orders"),
        col("revenue").cast("string").alias("Revenue"),
    )

    def to_json_line(metric: str) -> Column:
        cells = concat(array("shop", lit(metric)), f"days.{metric}")
        return to_json(map_from_arrays(concat(lit(_ROW_LABELS), "days.name"), cells))

    shop_days = summary.groupBy("shop").agg(
        sort_array(collect_list(day_struct)).alias("days")
    )
    return shop_days.select(
        "shop",
        concat_ws("\n", to_json_line("Orders"), to_json_line("Revenue")).alias("lines"),
    )


def publish_summaries(summary: DataFrame, path: str, table: str) -> DataFrame:
    """Overwrite the sheets of the shops in `summary`, register all sheets as `table`, and read them back.

    The table has `shop`, `metric` and one column per day (e.g. `col_2025_09_02`), null where a shop has no data.
    """
    spark = summary.sparkSession
    sheets = build_summary_sheets(summary).select(
        safe_folder_name(col("shop")).alias(SHOP_FOLDER), "lines"
    )
    writer = replace_text_files(sheets, path, "sheet.txt", "lines").write.partitionBy(
        SHOP_FOLDER
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(path)

    lines = load_shop_folders(spark, spark.read.format("text"), path)
    rows = lines.select(from_json("value", "map<string, string>").alias("row"))
    values_by_day = map_filter("row", lambda name, _: ~name.isin(_ROW_LABELS))
    published = rows.select(
        "row.shop",
        concat("row.shop", lit(SUMMARY_SUFFIX)).alias("table_name"),
        "row.metric",
        map_keys(values_by_day).alias("column_names"),
        map_values(values_by_day).alias("cells"),
    )
    day_columns = sorted(
        row[0] for row in published.select(explode("column_names")).distinct().collect()
    )
    register_json_table(spark, table, path, [*_ROW_LABELS, *day_columns])
    return published


def publish_records(
    cleaned: DataFrame, shops: DataFrame, path: str, table: str
) -> DataFrame:
    """Overwrite the published data for `shops` with their cleaned records, and return the external `table`."""
    records = cleaned.drop("file_id", "record_no").toDF(*PUBLISHED_COLUMNS)
    publish_per_shop(records, path, PUBLISHED_COLUMNS[-1], shops, one_file=True)
    return register_text_table(cleaned.sparkSession, table, path, PUBLISHED_COLUMNS)


def publish_daily_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = "published_daily_summary",
) -> DataFrame:
    """Publish each shop's daily summary as text, with one column per day and warehouse-safe column names."""
    summary = first_summaries(
        summarise_downloads(read_table(spark, data_dir, "export_files"))
    )
    return publish_summaries(
        summary, f"{resolve_output_dir(spark, out_dir)}/published/daily_summary", table
    )


def publish_cleaned(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = "published_cleaned",
) -> DataFrame:
    """Clean each shop's latest three-month export and publish it as an external table of string columns."""
    files = read_table(spark, data_dir, "export_files")
    latest = latest_per_key(find_three_month_exports(files), ["shop"], ["run_at"])
    path = f"{resolve_output_dir(spark, out_dir)}/published/cleaned"
    return publish_records(
        materialise(clean_records(with_content(latest, files))),
        latest.select("shop"),
        path,
        table,
    )
