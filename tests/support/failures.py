"""Fault injection helpers for testing job recovery."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from threading import Event

import pytest
from pyspark.sql import DataFrame, SparkSession

from orderloom.sinks.partitioned import Table


@contextmanager
def stopped_after_writing(name: str, times: int = 1) -> Iterator[None]:
    """Fail the enclosed job immediately after `times` writes to table `name`."""
    original_write = Table._write
    write_counter = count(1)

    def write_then_fail(table: Table, df: DataFrame) -> None:
        original_write(table, df)
        if table.path.endswith(f"/{name}") and next(write_counter) == times:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_write", write_then_fail)
        yield


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output during each Spark job in the block."""
    spark_env = spark._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()

    def drop_shuffle_outputs() -> int:
        drop_count, next_job_id = 0, 0
        while not stop_event.wait(0.02):
            # Wait for the jobs active at the last drop to finish, so no stage exceeds Spark's retry limit.
            if (active_job_ids := status_tracker.getActiveJobsIds()) and min(
                active_job_ids
            ) >= next_job_id:
                spark_env.mapOutputTracker().removeOutputsOnHost(
                    spark_env.blockManager().blockManagerId().host()
                )
                drop_count = drop_count + 1
                next_job_id = max(active_job_ids) + 1
        return drop_count

    with ThreadPoolExecutor(1) as pool:
        drop_count_future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
    assert drop_count_future.result()
