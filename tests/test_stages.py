"""Test concurrent execution of a job's independent steps."""

from threading import Barrier

import pytest

from orderloom.sinks.tables import save_table
from orderloom.stages import run_concurrently
from orderloom.workspace import materialise, path_exists, scratch_scope


def test_steps_run_concurrently_and_inherit_job_tags_and_scratch_scope(spark):
    start_barrier = Barrier(2, timeout=60)
    spark_context = spark.sparkContext

    def materialise_range(row_count: int):
        start_barrier.wait()
        assert "nightly" in spark_context.getJobTags()
        return materialise(spark.range(row_count))

    spark_context.addJobTag("nightly")
    try:
        with scratch_scope(spark):
            dfs = run_concurrently(
                spark, lambda: materialise_range(3), lambda: materialise_range(5)
            )
            assert [df.count() for df in dfs] == [3, 5]
    finally:
        spark_context.removeJobTag("nightly")
    assert not any(path_exists(spark, df.inputFiles()[0]) for df in dfs)


def test_step_failure_is_raised_after_other_steps_finish(spark, out_dir):
    def fail():
        raise ValueError("no feed")

    with pytest.raises(ValueError, match="no feed"):
        run_concurrently(
            spark, fail, lambda: save_table(spark.range(4), out_dir, "numbers")
        )
    assert spark.read.parquet(f"{out_dir}/numbers").count() == 4
