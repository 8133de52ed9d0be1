"""Route downloaded workbooks to shops and classify them as daily or three-month exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_add,
    date_format,
    format_string,
    isnull,
    lit,
    regexp_like,
    split_part,
    substring_index,
    to_date,
    when,
)

from orderloom.business import RENAMED_SHOPS
from orderloom.functions.dates import ISO_DAY
from orderloom.operators.increments import find_new_documents
from orderloom.operators.joins import apply_bloom_filter
from orderloom.operators.sequences import with_row_numbers, with_running_aggregates
from orderloom.operators.upserts import replace_matching
from orderloom.operators.versions import latest_per_key
from orderloom.sinks.partitioned import Table, month_partition
from orderloom.sinks.shop_files import add_parquet_files
from orderloom.sinks.tables import SHOP_FOLDER, rebalance_by_shop, load_shop_folders
from orderloom.sources.tables import read_table
from orderloom.workspace import materialise, resolve_output_dir, path_exists

RUN_KEYS = ("shop", "run_at")


def is_workbook(file_name: Column | str) -> Column:
    return regexp_like(file_name, lit(r"(?i)\.xlsx\z"))


def extract_shop(file_name: Column | str) -> Column:
    """Extract the shop from `orders_<shop>-<stamp>.xlsx` and map it to its current name, defaulting to "unknown"."""
    raw_shop = substring_index(split_part(file_name, lit("_"), lit(2)), "-", 1)
    shop = when(raw_shop == "", "unknown")
    for old_name, new_name in RENAMED_SHOPS.items():
        shop = shop.when(raw_shop == old_name, new_name)
    return shop.otherwise(raw_shop)


def _extract_workbook_metadata(files: DataFrame) -> DataFrame:
    """Select each workbook's routing metadata, flagging unreadable files and previous job output as `skipped`."""
    file_name = col("file_name")
    is_job_output = (
        file_name.startswith("day-")
        | file_name.startswith("year-")
        | file_name.rlike(r"(?i)\Adaily-summary\.xlsx\z")
    )
    is_skipped = (isnull("csv_text") | is_job_output).alias("skipped")
    workbooks = files.filter(is_workbook(file_name)).withColumn(
        "shop", extract_shop(file_name)
    )
    return workbooks.select(
        "file_id", *RUN_KEYS, is_skipped, "modified_at", "size_bytes"
    )


def _select_largest_per_run(workbooks: DataFrame) -> DataFrame:
    file_sizes = workbooks.filter(~col("skipped")).select(
        *RUN_KEYS, "size_bytes", "file_id"
    )
    return latest_per_key(file_sizes, RUN_KEYS, ["size_bytes", "file_id"]).select(
        "file_id", *RUN_KEYS
    )


def find_three_month_exports(files: DataFrame) -> DataFrame:
    """Return the files that `route_files` classifies as "year", without inferring dates for the others."""
    return materialise(_select_largest_per_run(_extract_workbook_metadata(files)))


def route_files(files: DataFrame, newest_file_offset: int = 1) -> DataFrame:
    """Assign each workbook a shop, a `file_role` and, for daily exports, a `file_day`.

    Files do not state the period they cover, so it is inferred per shop and download run. The largest file is
    the three-month export ("year"). The others ("day") are dated by counting back from the newest file, which is
    normally that export and is therefore placed `newest_file_offset` days after the run. Unreadable files and
    previous job output are "skipped". `files` must contain complete runs and is scanned once.
    """
    workbooks = materialise(_extract_workbook_metadata(files))
    ranked = with_row_numbers(
        workbooks, (*RUN_KEYS, "skipped"), ("modified_at", "file_id")
    )
    flagged = ranked.join(
        _select_largest_per_run(workbooks).select(
            "file_id", lit(True).alias("is_largest")
        ),
        "file_id",
        "left",
    )
    file_role = (
        when(col("skipped"), "skipped").when(col("is_largest"), "year").otherwise("day")
    )
    days_back = (col("group_rows") - col("position")).cast("int")
    file_day = when(
        file_role == "day", date_add(to_date("run_at"), newest_file_offset - days_back)
    )
    return materialise(
        flagged.select(
            "file_id",
            *RUN_KEYS,
            file_role.alias("file_role"),
            file_day.alias("file_day"),
        )
    )


def select_day_files(routes: DataFrame) -> DataFrame:
    return routes.filter(col("file_role") == "day")


def select_year_files(routes: DataFrame) -> DataFrame:
    return routes.filter(col("file_role") == "year").select("file_id", *RUN_KEYS)


def with_content(routes: DataFrame, files: DataFrame) -> DataFrame:
    """Add each routed file's `csv_text`, filtering out other files at the scan and shuffling by `file_id`.

    The text compresses so well that, without the join hint, Spark underestimates its size and broadcasts it.
    """
    contents = apply_bloom_filter(
        files.select("file_id", "csv_text"), routes.select("file_id")
    )
    return contents.join(routes.hint("shuffle_hash"), "file_id")


def find_runs_with_new_files(files: DataFrame, loaded_table: Table) -> DataFrame | None:
    """Return all files from runs with a `file_id` missing from `loaded_table`, or None if no file is new.

    A late-arriving file can change the role and date of the others, so its entire run is rerouted.
    The result may also include files from other runs.
    """
    if not loaded_table.exists():
        return files
    files_with_shop = files.withColumn("shop", extract_shop("file_name"))
    if (
        new_files := find_new_documents(
            loaded_table, files_with_shop.drop("csv_text"), "file_id"
        )
    ) is None:
        return None
    affected_runs = materialise(new_files.select(*RUN_KEYS).distinct())
    min_run_at = lit(affected_runs.agg(F.min("run_at").cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )
    return apply_bloom_filter(
        files_with_shop.filter(col("run_at") >= min_run_at), affected_runs
    ).drop("shop")


def archive_files_by_shop(routes: DataFrame, files: DataFrame, path: str) -> None:
    """Append the content of routed files to `path`, partitioned by shop, skipping files already archived."""
    spark = routes.sparkSession
    pending_files = routes.select("file_id", *RUN_KEYS)
    if path_exists(spark, path):
        archived_files = load_shop_folders(
            spark, spark.read.format("parquet").schema("file_id bigint"), path
        )
        pending_files = materialise(
            pending_files.join(
                apply_bloom_filter(archived_files, pending_files.select("file_id")),
                "file_id",
                "anti",
            )
        )
    contents = rebalance_by_shop(with_content(pending_files, files))
    add_parquet_files(contents, path, "file_id").write.mode("append").partitionBy(
        SHOP_FOLDER
    ).parquet(path)


def build_archive_names(routes: DataFrame) -> DataFrame:
    """Build a date-based name for each daily export, adding a numeric suffix to repeat downloads of a day."""
    numbered = with_running_aggregates(
        select_day_files(routes),
        ["shop", "file_day"],
        ["run_at", "file_id"],
        {"repeat_no": (F.sum, lit(1))},
        slice_by=to_date("run_at"),
        include_row=False,
    )
    suffix = when(col("repeat_no") > 0, col("repeat_no").cast("string"))
    archive_name = format_string(
        "day-%s.xlsx", concat_ws("_", date_format("file_day", ISO_DAY), suffix)
    )
    return numbered.select(
        "file_id", "shop", "file_day", "repeat_no", archive_name.alias("stored_name")
    )


def export_file_routing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive each downloaded workbook by shop and record its role and date in the `routes` table."""
    output_dir = resolve_output_dir(spark, out_dir)
    routes_table = Table(spark, f"{output_dir}/routes", month_partition("run_at"))
    workbooks = read_table(spark, data_dir, "export_files").filter(
        is_workbook("file_name")
    )
    if (files := find_runs_with_new_files(workbooks, routes_table)) is not None:
        routes = route_files(files)
        archive_files_by_shop(routes, files, f"{output_dir}/routed_files")
        replace_matching(routes_table, routes.select(*RUN_KEYS), routes)
    return routes_table.read()


def suffix_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unique archive names to each shop's daily exports so earlier downloads are never overwritten."""
    return build_archive_names(route_files(read_table(spark, data_dir, "export_files")))
