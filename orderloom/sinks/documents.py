"""Write one named file per row, which Spark's built-in writers do not support."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from orderloom.functions.numbers import sum_or_zero
from orderloom.workspace import arrow_uri, hadoop_path


def _encode_utf8(text: pa.Scalar) -> bytes:
    return text.as_py().encode()


def write_documents(
    documents: DataFrame,
    folder: str,
    encode: Callable[[pa.Scalar], bytes] = _encode_utf8,
) -> int:
    """Write one file per (file name, content) row from the executors, and return the number of files written.

    `encode` receives the content as an Arrow scalar so that it can convert nested values in bulk.

    Each file is written to a hidden temporary path and then renamed. Readers never see a partial file, and
    task retries are idempotent.
    """
    hadoop_fs, folder_path = hadoop_path(documents.sparkSession, folder)
    hadoop_fs.mkdirs(folder_path)
    uri = arrow_uri(documents.sparkSession, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(encode(content))
                arrow_fs.move(temp_path, f"{root}/{name.as_py()}")
            yield pa.record_batch({"files": [batch.num_rows]})

    file_counts = documents.toDF("name", "content").mapInArrow(
        write_partition, "files bigint"
    )
    return file_counts.agg(sum_or_zero("files")).first()[0]
