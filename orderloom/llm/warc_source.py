"""Python data source implementing the `warc` format for `spark.read` and `DataFrame.write`.

The reader assigns whole files to partitions of similar size. Filters on the record type and other header fields
are pushed down and evaluated as soon as a header is parsed. Payloads are decoded only for matching records, and
only if the schema includes the `payload` column. Spark retains pushed filters on the loaded DataFrame, so reload
the source for each query or use `warc.read_warc`.
"""

import heapq
import io
import operator
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from os.path import abspath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.warc_format import (
    MalformedArchiveError,
    encode_record,
    compute_payload_digest,
    extract_payload,
    scan_records,
)

# Header fields with a dedicated column. All others go in the `headers` map, keyed by lowercase name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
HEADER_SCHEMA = (
    ", ".join(f"{name} string" for name in HEADER_COLUMNS)
    + ", content_length long, headers map<string, string>, file string"
)

_BATCH_BYTES = 8 * 1024 * 1024
_HEADER_BYTES = 1024
_ARCHIVE_NAME_PATTERN = re.compile(r"(/[^/_.][^/]*)*\.warc(\.gz)?")
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: {}\r\nContent-Length: {}\r\n\r\n"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_COMPARISON_OPERATORS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow file system and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), abspath(re.sub("^file:/+", "/", path))
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path.rstrip("/")))


def _can_push_down(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _can_push_down(condition.child)
    is_supported = type(condition) in (
        *_COMPARISON_OPERATORS,
        ds.IsNull,
        ds.IsNotNull,
        ds.EqualNullSafe,
    )
    return is_supported and condition.attribute in [
        (name,) for name in (*HEADER_COLUMNS, "content_length", "file")
    ]


def _evaluate_filter(condition: ds.Filter, row: Mapping) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning None for unknown."""
    if isinstance(condition, ds.Not):
        return (
            None
            if (result := _evaluate_filter(condition.child, row)) is None
            else not result
        )
    value = row[condition.attribute[0]]
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    return (
        None
        if value is None or condition.value is None
        else _COMPARISON_OPERATORS[type(condition)](value, condition.value)
    )


class WarcReader(ds.DataSourceReader):
    """Reads WARC archives. Options: `path` (file or directory), `partition_bytes`, `verify` (check response SHA-1s)."""

    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._path, self._schema = options["path"], schema
        self._partition_bytes = int(options.get("partition_bytes", 128 * 1024 * 1024))
        self._verify = options.get("verify", "false").lower() == "true"
        self._conditions: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._conditions = [
            condition for condition in filters if _can_push_down(condition)
        ]
        return [condition for condition in filters if not _can_push_down(condition)]

    def partitions(self) -> Sequence[ds.InputPartition]:
        """Balance partitions by assigning each file, largest first, to the partition with the fewest bytes."""
        files = sorted(self._archives(), key=lambda file: (-file.size, file.path))
        n_partitions = min(
            -(-sum(file.size for file in files) // self._partition_bytes), len(files)
        )
        partitions = [
            (0, partition_id, []) for partition_id in range(max(n_partitions, 1))
        ]
        for file in files:
            size, partition_id, paths = partitions[0]
            paths.append(file.path)
            heapq.heapreplace(partitions, (size + file.size, partition_id, paths))
        return [ds.InputPartition(paths) for _, _, paths in partitions]

    def _archives(self) -> list[fs.FileInfo]:
        file_system, root = _resolve_filesystem(self._path)
        if (root_info := file_system.get_file_info(root)).is_file:
            return [root_info]
        entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
        return [
            file
            for file in entries
            if file.is_file
            and _ARCHIVE_NAME_PATTERN.fullmatch(file.path.removeprefix(root))
        ]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._read_file, partition.value)):
            rows.append(row)
            batch_bytes += _HEADER_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _read_file(self, path: str) -> Iterator[dict]:
        file_system, _ = _resolve_filesystem(self._path)
        try:
            with io.BufferedReader(
                file_system.open_input_file(path), 1024 * 1024
            ) as stream:
                for headers, read_block in scan_records(stream):
                    extra_headers = dict(headers)
                    row = {
                        column: extra_headers.pop(name.lower(), None)
                        for column, name in HEADER_COLUMNS.items()
                    }
                    row |= {
                        "content_length": int(extra_headers.pop("content-length")),
                        "headers": extra_headers,
                        "file": path,
                    }
                    if all(
                        _evaluate_filter(condition, row)
                        for condition in self._conditions
                    ):
                        if "payload" in self._schema.names:
                            row["payload"] = self._checked(
                                row, extract_payload(headers, read_block())
                            )
                        yield row
        except (MalformedArchiveError, EOFError, zlib.error) as error:
            raise MalformedArchiveError(f"{path}: {error}") from error

    def _checked(self, row: Mapping, payload: bytes) -> bytes:
        expected_digest = row["payload_digest"] or ""
        should_verify = (
            self._verify
            and row["record_type"] == "response"
            and expected_digest.startswith("sha1:")
        )
        if should_verify and expected_digest != compute_payload_digest(payload):
            raise MalformedArchiveError(
                f"the payload of {row['record_id']} does not have its digest"
            )
        return payload


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Appends WARC archives to the directory `path`. Other options: `file_bytes`, gzip `level` and `payload_type`.

    Input rows have a `payload`, any of the header columns, and optionally `headers`. A `response` wraps its payload
    in an HTTP message. A `revisit` stores only the payload's digest and length. Files are staged under hidden names
    until the job commits, so readers never see output from failed or duplicate task attempts.
    """

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._file_bytes = int(options.get("file_bytes", 128 * 1024 * 1024))
        self._level = int(options.get("level", 3))
        self._payload_type = options.get("payload_type", "text/html; charset=utf-8")

    def _encode(self, row: Mapping) -> bytes:
        block = payload = row["payload"] or b""
        headers = {
            name: row[column]
            for column, name in HEADER_COLUMNS.items()
            if row.get(column) is not None
        }
        headers |= dict(row.get("headers") or ())
        if "WARC-Payload-Digest" not in headers:
            headers |= {
                "WARC-Payload-Digest": compute_payload_digest(payload),
                "Payload-Length": len(payload),
            }
            headers |= (
                {"WARC-Profile": _REVISIT_PROFILE}
                if row["record_type"] == "revisit"
                else {}
            )
        if row["record_type"] in ("response", "revisit"):
            headers["Content-Type"] = "application/http; msgtype=response"
            http_header = _HTTP_HEADER_TEMPLATE.format(
                self._payload_type, len(payload)
            ).encode()
            block = (
                http_header + payload
                if row["record_type"] == "response"
                else http_header
            )
        return encode_record(headers, block, self._level)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        file_system, out_dir = _resolve_filesystem(self._path)
        slices = (
            batch.slice(offset, 256)
            for batch in iterator
            for offset in range(0, len(batch), 256)
        )
        records = (
            self._encode(row)
            for batch_slice in slices
            for row in batch_slice.to_pylist()
        )
        file_names = []
        for first_record in records:
            file_names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            file_system.create_dir(out_dir)
            with file_system.open_output_stream(
                f"{out_dir}/_{file_names[-1]}", None, 1024 * 1024
            ) as archive:
                for record in chain([first_record], records):
                    archive.write(record)
                    if archive.tell() >= self._file_bytes:
                        break
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        file_system, out_dir = _resolve_filesystem(self._path)
        file_system.create_dir(out_dir)
        for file_name in chain.from_iterable(message.names for message in messages):
            file_system.move(f"{out_dir}/_{file_name}", f"{out_dir}/{file_name}")


class WarcDataSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return f"{HEADER_SCHEMA}, payload binary"

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are never overwritten. Append to the folder or choose a new one."
            )
        return WarcWriter(self.options)
