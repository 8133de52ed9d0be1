"""Write streams to partitioned tables with exactly-once semantics."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.session import unless_set
from orderloom.sinks.partitioned import Table
from orderloom.workspace import scratch_scope

# Called with the output directory, a micro-batch and its batch ID.
BatchLoader = Callable[[str, DataFrame, int], object]

# State never expires, so use RocksDB to keep it on executor disks rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream: DataFrame,
    folder: str,
    loader: BatchLoader,
    table_name: str,
    *,
    follow: bool = False,
    output_mode: str = "append",
) -> DataFrame:
    """Call `loader` on each micro-batch, then return the table it writes at `<folder>/<table_name>`.

    Spark may replay a batch after a restart, so `loader` must be idempotent: it either appends by batch ID,
    replacing any earlier attempt, or merges by key.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            loader(folder, batch, batch_id)

    writer = stream.writeStream.foreachBatch(load_batch).outputMode(output_mode)
    writer = writer if follow else writer.trigger(availableNow=True)
    spark = stream.sparkSession
    # The number of state partitions is fixed when a query first starts, and AQE never coalesces them.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with unless_set(spark, _STATE_SETTINGS | shuffle_conf):
        query = writer.start(checkpointLocation=f"{folder}/_checkpoint")
    query.awaitTermination()

    table = Table(spark, f"{folder}/{table_name}")
    if not table.exists():
        # No data has arrived yet; load an empty batch to create the tables with their schemas.
        load_batch(spark.createDataFrame([], stream.schema), 0)
    return table.read()


def _distinct_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate the stream on `keys`, regardless of how late a duplicate arrives.

    Spark's streaming deduplication shuffles every duplicate. To reduce the shuffle, identical rows are first
    dropped within each Arrow batch, much like a map-side partial aggregation.
    """
    return stream.mapInArrow(_distinct_per_batch, stream.schema).dropDuplicates(
        list(keys)
    )
