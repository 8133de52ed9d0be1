"""Shared helpers for the ML jobs: deterministic training input and metrics reporting."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from orderloom.sinks.tables import save_table
from orderloom.workspace import materialise

log = logging.getLogger(__name__)

# Default train/test cutoff: models train on orders before this date and are evaluated on the rest.
HOLDOUT_FROM = date(2025, 7, 1)

_ROWS_PER_PARTITION = 100_000


def repartition_deterministically(df: DataFrame) -> DataFrame:
    """Repartition and sort distinct rows by value, independent of file layout, core count or timing.

    MLlib samples and aggregates per partition, so a seed alone does not make training reproducible.
    """
    materialised = materialise(df)
    num_partitions = 1 + materialised.count() // _ROWS_PER_PARTITION
    return materialised.repartition(num_partitions, *df.columns).sortWithinPartitions(
        *df.columns
    )


def report_metrics(metrics: DataFrame, output_dir: str, table_name: str) -> None:
    """Write the single-row `metrics` DataFrame to `table_name` and log it."""
    log.info(
        "%s: %s",
        table_name,
        save_table(metrics, output_dir, table_name).first().asDict(),
    )
