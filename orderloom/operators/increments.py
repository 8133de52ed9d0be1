"""Incremental processing of landed documents, so that a run's cost scales with the amount of new data."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, explode, expr, lit, sequence, shiftright

from orderloom.operators.joins import bloom_semi_join
from orderloom.sinks.partitioned import Table
from orderloom.workspace import materialise


def _build_id_bitmaps(df: DataFrame, id_column: str, bitmap_column: str) -> DataFrame:
    bit = expr(f"shiftleft(1L, int({id_column} & 63))")
    return df.groupBy(shiftright(id_column, 6).alias("stretch")).agg(
        bit_or(bit).alias(bitmap_column)
    )


def find_new_documents(
    table: Table, documents: DataFrame, id_column: str
) -> DataFrame | None:
    """Return the documents whose ID is not in `table`, regardless of arrival order, or None if it has them all.

    IDs are compared as 64-bit bitmaps. They mostly increase over time, so filtering on the minimum new ID lets
    the scan skip files from earlier days.
    """
    if not table.exists():
        return documents
    landed = _build_id_bitmaps(documents, id_column, "landed")
    processed = _build_id_bitmaps(table.read(), id_column, "known")
    pending = landed.join(processed, "stretch", "left").selectExpr(
        "stretch", "landed & ~coalesce(known, 0L) AS bits"
    )
    offsets = pending.filter("bits != 0").withColumn(
        "place", explode(sequence(lit(0), lit(63)))
    )
    new_ids = materialise(
        offsets.filter("bit_get(bits, place) = 1").selectExpr(
            f"stretch * 64 + place AS {id_column}"
        )
    )
    min_new_id = new_ids.agg(F.min(id_column)).first()[0]
    return (
        None
        if min_new_id is None
        else bloom_semi_join(documents.filter(col(id_column) >= min_new_id), new_ids)
    )


def parse_incrementally(
    table: Table,
    documents: DataFrame,
    id_column: str,
    parse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Parse and append new documents, then return the full `table`. Each document must yield at least one row."""
    if (new_documents := find_new_documents(table, documents, id_column)) is not None:
        table.append(parse(new_documents))
    return table.read()
