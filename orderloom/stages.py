"""Helpers for logging job stages and running independent stages concurrently."""

import logging
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Log the outcome and duration of the enclosed stage. Exceptions are re-raised and fail the job."""
    start_time = time.monotonic()
    try:
        yield
    except BaseException:
        log.error("Stage '%s' failed after %.1f s", name, time.monotonic() - start_time)
        raise
    log.info("Stage '%s' succeeded in %.1f s", name, time.monotonic() - start_time)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run `steps` concurrently to use otherwise idle cores. They must write to different tables.

    Steps inherit the caller's job group and scratch scope. Exceptions propagate after all steps have finished.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
    return [future.result() for future in futures]
