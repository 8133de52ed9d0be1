"""SparkSession setup for the CLI and tests. The jobs themselves run in any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_START_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch or run exceeds the default cache size of 100 generated classes, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Documents compress so well that the megabyte-scale defaults would leave one task to parse or write them all.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A full feed page or export is about 1 MB, so the default 4,096 rows would not fit in one batch.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the `settings` that are not already set on the session, and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Settings passed to spark-submit take precedence over `DEFAULT_SETTINGS`."""
    builder = SparkSession.builder.appName("orderloom").config(
        map={**_START_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_missing_settings(spark, DEFAULT_SETTINGS)
    return spark


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the `settings` that are not already set, and unset them on exit."""
    applied_keys = _apply_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
