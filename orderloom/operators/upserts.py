"""Upsert batches into a stored table and keep its aggregate table in sync.

Only partitions that lose or gain a row are rewritten. Both operators are safe to retry after an interruption.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from orderloom.operators.joins import bloom_semi_join, apply_bloom_filter
from orderloom.operators.versions import latest_per_key
from orderloom.sinks.partitioned import Table
from orderloom.workspace import materialise


class AggregateTable(NamedTuple):
    """An aggregate table partitioned like its source table, and the function that computes it per partition."""

    table: Table
    of: Callable[[DataFrame], DataFrame]


def replace_matching(
    table: Table,
    keys: DataFrame,
    df: DataFrame,
    *,
    parts: Sequence[str] = (),
    totals: AggregateTable | None = None
) -> None:
    """Replace the stored rows that match `keys` on all its columns with the rows of `df`.

    If `parts` is given, all rows of `df` must belong to those partitions, and the others are left unchanged.
    `keys` and `df` are read several times, so materialise them if they are expensive to compute.
    """
    if table.exists():
        if not parts:
            affected_partitions = (
                bloom_semi_join(table.read(), keys)
                .select(table.part)
                .union(df.select(table.part))
            )
            parts = [row[0] for row in affected_partitions.distinct().collect()]
        df = df.unionByName(
            table.read(parts).join(keys.distinct(), keys.columns, "anti")
        )
    if totals:
        # Write the aggregates first: once the rows have moved, a retry cannot identify their previous partitions.
        totals.table.overwrite(totals.of(df), parts)
    table.overwrite(df, parts)


def upsert(
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: AggregateTable | None = None,
) -> None:
    """Upsert `updates`, keeping the latest row per key by `order_by`, so late and replayed batches are safe.

    `updates` is read several times and should be materialised.
    """
    updated_keys = updates.select(*keys)
    if table.exists():
        merged = latest_per_key(
            updates.unionByName(apply_bloom_filter(table.read(), updated_keys)),
            keys,
            order_by,
        )
        latest = merged.join(updated_keys.distinct(), list(keys), "semi")
    else:
        latest = latest_per_key(updates, keys, order_by)
    latest = materialise(latest)
    replace_matching(table, latest.select(*keys), latest, totals=totals)
