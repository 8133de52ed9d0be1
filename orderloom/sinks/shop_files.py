"""Write one small file per shop across a large number of shop partitions.

On a mounted file system, Hadoop without its native library spawns a process for every file, checksum and directory,
and Spark then commits the partitions sequentially. Most shops have only a few rows, so this overhead dominates
the write. On such file systems, tasks write the files directly; all other storage falls back to Spark's writers.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from orderloom.sinks.tables import SHOP_FOLDER
from orderloom.workspace import arrow_uri

Batches = Iterable[pa.RecordBatch]


def _split_batches_by_shop(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for end in pc.run_end_encode(batch[SHOP_FOLDER]).run_ends.to_pylist():
            yield batch.slice(start, end - start)
            start = end


def _write_shop_files(
    df: DataFrame,
    path: str,
    get_file_name: Callable[[pa.RecordBatch], str],
    write: Callable[[pa.NativeFile, Iterator[pa.RecordBatch]], None],
    *,
    alone: bool,
) -> DataFrame:
    """Write one file per group of consecutive rows with the same `shop_folder`, and return the unwritten rows.

    Each file is moved into place once complete, and a retried task rewrites the same files. With `alone`,
    a shop is skipped if its directory already contains other files.
    """
    uri = arrow_uri(df.sparkSession, path)
    if not uri.startswith("file:"):
        return df

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        for shop, group in groupby(
            _split_batches_by_shop(batches), lambda batch: batch[SHOP_FOLDER][0].as_py()
        ):
            first_batch = next(group)
            shop_dir, file_name, shop_batches = (
                f"{root}/{SHOP_FOLDER}={shop}",
                get_file_name(first_batch),
                chain([first_batch], group),
            )
            existing_files = (
                fs.get_file_info(FileSelector(shop_dir, allow_not_found=True))
                if alone
                else []
            )
            if shop is None or any(
                file.base_name != file_name for file in existing_files
            ):
                yield from shop_batches
                continue
            fs.create_dir(shop_dir)
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=65_536
            ) as stream:
                write(stream, shop_batches)
            fs.move(temp_path, f"{shop_dir}/{file_name}")

    return df.mapInArrow(write_partition, df.schema)


def add_parquet_files(df: DataFrame, path: str, key_column: str) -> DataFrame:
    """Append `df` to the `shop_folder` partitions under `path`, naming each file by its first key and task partition ID.

    A key may repeat in `df`, but must not already exist in `path`. Returns the rows that Spark's writer still has
    to append. The write is lazy: nothing is written until the returned DataFrame is evaluated.
    """

    def get_file_name(first_batch: pa.RecordBatch) -> str:
        return f"from-{first_batch[key_column][0]}-{TaskContext.get().partitionId()}.parquet"

    def write(stream: pa.NativeFile, shop_batches: Iterator[pa.RecordBatch]) -> None:
        batches = (
            shop_batch.drop_columns([SHOP_FOLDER]) for shop_batch in shop_batches
        )
        first_batch = next(batches)
        with pq.ParquetWriter(stream, first_batch.schema, store_schema=False) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)

    sorted_df = df.sortWithinPartitions(SHOP_FOLDER, key_column)
    return _write_shop_files(sorted_df, path, get_file_name, write, alone=False)


def replace_text_files(
    df: DataFrame, path: str, file_name: str, line_column: str, header: str = ""
) -> DataFrame:
    """Overwrite each `shop_folder` partition in `df` with one file holding `header` and the `line_column` values.

    Each shop is written by one task. Returns the rows that Spark's writer still has to overwrite, such as those of
    shops whose directories contain other files. Nothing is written until the returned DataFrame is evaluated.
    """

    def write(stream: pa.NativeFile, shop_batches: Iterator[pa.RecordBatch]) -> None:
        stream.write(header.encode())
        for batch in shop_batches:
            stream.write(
                b"\n".join(batch[line_column].cast(pa.large_binary()).to_pylist())
                + b"\n"
            )

    # Fix the partition count: cost depends on the number of files, which AQE ignores when coalescing small partitions.
    repartitioned_df = df.repartition(
        2 * df.sparkSession.sparkContext.defaultParallelism, SHOP_FOLDER
    )
    return _write_shop_files(
        repartitioned_df.sortWithinPartitions(SHOP_FOLDER),
        path,
        lambda _: file_name,
        write,
        alone=True,
    )
