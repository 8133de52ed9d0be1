"""Process full texts on executors in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from orderloom.llm.frames import get_passthrough_columns

# Arrays derived from a batch use roughly 40 times as much memory as the batch itself.
MAX_BATCH_BYTES = 4 * 1024 * 1024


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into similarly sized chunks whose `text` exceeds `max_bytes` by at most one document."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        n_chunks = -(-sizes.sum() // max_bytes)
        chunk_ids = (np.cumsum(sizes) - sizes) * n_chunks // sizes.sum()
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, batch.num_rows]
        ):
            yield batch.slice(start, end - start)


class ResultLayout:
    """An operator's input columns and output schema: passthrough columns followed by the `result_ddl` fields."""

    def __init__(self, docs: DataFrame, result_ddl: str, carry: Sequence[str] = ()):
        result_schema = StructType.fromDDL(result_ddl)
        self._carried = get_passthrough_columns(carry, result_schema.names)
        self._types = [to_arrow_type(field.dataType) for field in result_schema]
        self.inputs = list(dict.fromkeys([*self._carried, "text"]))
        self.schema = StructType([*docs.select(self._carried).schema, *result_schema])

    def batch(self, source: pa.RecordBatch, results: Sequence) -> pa.RecordBatch:
        """Build an output batch from the passthrough columns of `source` and one `results` array per field."""
        arrays = [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(results, self._types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(
            [*source.select(self._carried).columns, *arrays], self.schema.names
        )


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence],
    result_ddl: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply `batch_fn` to batches of full texts, returning one row per document with the `result_ddl` fields."""
    layout = ResultLayout(docs, result_ddl, carry)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            yield layout.batch(batch, batch_fn(batch["text"]))

    return docs.select(layout.inputs).mapInArrow(process_batches, layout.schema)
