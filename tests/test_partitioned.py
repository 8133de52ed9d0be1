"""Test that persistent tables are plain Parquet directories and scratch data is written to shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from orderloom.operators.increments import find_new_documents
from orderloom.operators.upserts import AggregateTable, upsert
from orderloom.sinks.partitioned import Table, month_partition, swap_table
from orderloom.workspace import materialise, path_exists, scratch_scope, shared_root
from tests.support.failures import stopped_after_writing
from tests.support.tables import read_visible_files, read_output_table


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_swap_table_exposes_only_current_rows_to_parquet_readers(spark, out_dir):
    for row_count in (3, 2, 0):
        swap_table(spark.range(row_count), out_dir)
        assert ids(spark.read.parquet(out_dir, recursiveFileLookup=True)) == list(
            range(row_count)
        )


def test_failed_write_preserves_existing_rows(spark, out_dir):
    swap_table(spark.range(3), out_dir)
    with pytest.raises(Exception, match="made to fail"):
        swap_table(
            spark.range(8).selectExpr(
                "IF(id < 7, id, raise_error('made to fail')) AS id"
            ),
            out_dir,
        )
    assert ids(read_output_table(spark, out_dir)) == [0, 1, 2]


def test_recovers_only_completed_staging_directories(spark, out_dir):
    for attempt, row_count in (("finished", 3), ("unfinished", 5)):
        staged_df = spark.range(row_count).withColumn("part", lit(attempt))
        staged_df.write.parquet(
            f"{out_dir}/.spark-staging-{attempt}", partitionBy="part"
        )
    Path(out_dir, ".spark-staging-unfinished", "_SUCCESS").unlink()
    assert ids(Table(spark, out_dir).read()) == [0, 1, 2]


def test_retried_append_overwrites_previous_attempt(spark, out_dir):
    for load_id, df in (
        (0, spark.range(2)),
        (1, spark.range(5, 6)),
        (1, spark.range(5, 7)),
    ):
        assert ids(Table(spark, out_dir).append(df, load_id)) == ids(df)
    assert ids(read_output_table(spark, out_dir)) == [0, 1, 5, 6]


def test_upsert_rewrites_only_affected_partitions(spark, out_dir):
    table = Table(spark, out_dir, month_partition("day"))
    year_df = spark.range(3_640).selectExpr(
        "id", "date_add(DATE '2024-01-01', int(id / 10)) AS day", "1 AS version"
    )
    upsert(table, year_df, ["id"], ["version"])
    old_files = read_visible_files(out_dir)
    upsert(
        table,
        year_df.filter("id >= 3570").withColumn("version", lit(2)),
        ["id"],
        ["version"],
    )
    assert {
        path.parent.name
        for path in old_files.keys() - read_visible_files(out_dir).keys()
    } == {"part=2024-12-01"}
    assert dict(
        read_output_table(spark, out_dir).groupBy("version").count().collect()
    ) == {1: 3_570, 2: 70}


@pytest.mark.parametrize("last_written", ["totals", "rows"])
def test_upsert_that_empties_a_partition_recovers_from_interruption(
    spark, out_dir, last_written
):
    def upsert_row(day: str) -> None:
        target, totals = (
            Table(spark, f"{out_dir}/{name}", month_partition("day"))
            for name in ("rows", "totals")
        )
        updates_df = spark.sql(f"SELECT 1 AS id, DATE '{day}' AS day")
        upsert(
            target,
            updates_df,
            ["id"],
            ["day"],
            AggregateTable(totals, lambda df: df.groupBy("day").count()),
        )

    upsert_row("2025-01-31")
    with stopped_after_writing(last_written):
        upsert_row("2025-02-01")
    upsert_row("2025-02-01")
    for name in ("rows", "totals"):
        assert [
            str(row.day)
            for row in read_output_table(spark, f"{out_dir}/{name}").collect()
        ] == ["2025-02-01"]


def test_find_new_documents_handles_out_of_order_ids(spark, out_dir):
    table = Table(spark, out_dir)
    table.append(spark.range(-3, 70))
    extremes_df = spark.createDataFrame([(-(2**63),), (2**63 - 1,)], "id long")
    assert ids(
        find_new_documents(table, spark.range(-5, 71).union(extremes_df), "id")
    ) == [-(2**63), -5, -4, 70, 2**63 - 1]
    assert find_new_documents(table, spark.range(9), "id") is None


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialise(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_data_materialised_inside_it(spark):
    outer_df = materialise(spark.range(3))
    with scratch_scope(spark):
        files = materialise(outer_df).inputFiles()
    assert not any(path_exists(spark, file) for file in files)
    assert ids(outer_df) == [0, 1, 2]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
