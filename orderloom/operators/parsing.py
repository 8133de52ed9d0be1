"""Apply a lightweight Python parser to one column in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 5_000


def explode_parsed(
    df: DataFrame,
    column: str,
    parse: Callable[[Any], Iterable[tuple]],
    schema_ddl: str,
    batch_size: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Emit one row per tuple returned by `parse`, replacing `column` with the fields in `schema_ddl`.

    The other columns are repeated for every tuple and are never converted to Python objects. Spark cannot push
    filters or projections through this step, so apply them to `df` first.
    """
    parsed_schema = StructType.fromDDL(schema_ddl)
    output_schema = StructType([*df.drop(column).schema, *parsed_schema])
    arrow_type = to_arrow_type(parsed_schema)
    names = output_schema.names

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], records: list[tuple]
    ) -> pa.RecordBatch:
        passthrough = batch.drop_columns([column]).take(
            pa.array(row_indices, pa.int32())
        )
        return pa.RecordBatch.from_arrays(
            [*passthrough.columns, *pa.array(records, arrow_type).flatten()], names
        )

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, records = [], []
            for row_idx, value in enumerate(batch.column(column)):
                for record in parse(value.as_py()):
                    row_indices.append(row_idx)
                    records.append(record)
                    if len(records) == batch_size:
                        yield build_batch(batch, row_indices, records)
                        row_indices, records = [], []
            if records:
                yield build_batch(batch, row_indices, records)

    return df.mapInArrow(parse_batches, output_schema)
