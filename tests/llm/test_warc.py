"""Test writing and reading WARC archives. All pages and corrupt files are synthetic."""

import gzip
from base64 import b32encode
from hashlib import sha1
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from orderloom.llm.queries import warc_round_trip
from orderloom.llm.warc import write_pages_to_warc, read_warc
from orderloom.llm.warc_format import MalformedArchiveError, encode_record
from orderloom.llm.warc_source import WarcReader, WarcWriter

DUPLICATE_HTML = "<p>é😀</p>"
HTML_BODIES = [
    DUPLICATE_HTML,
    None,
    DUPLICATE_HTML,
    "",
    "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    "x" * 3_000_000,
    DUPLICATE_HTML,
]
PLAIN_RECORD = b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: folded\r\n line\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def read_without_spark(
    path: Path, columns: list[str], *filters: ds.Filter, **options: str
) -> list[dict]:
    schema = StructType()
    for name in columns:
        schema.add(name, "binary" if name == "payload" else "string")
    reader = WarcReader({"path": str(path), **options}, schema)
    assert not reader.pushFilters(list(filters))
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("htmls", [HTML_BODIES, []], ids=["odd", "empty"])
def test_round_trip_returns_all_pages_with_duplicates_as_revisits(
    spark, tmp_path, htmls
):
    ids = [3 - n for n in range(len(htmls))]
    urls = [
        None,
        "http://a.example/\r\nWARC-Type: warcinfo",
        *["http://b.example/é"] * 5,
    ][: len(htmls)]
    schema = pa.schema(
        {
            "page_id": pa.int64(),
            "url": pa.string(),
            "html": pa.string(),
            "payload": pa.int64(),
        }
    )
    pq.write_table(
        pa.table([ids, urls, htmls, ids], schema=schema), tmp_path / "pages.parquet"
    )

    payloads = {
        page_id: (html or "").encode() for page_id, html in zip(ids, htmls, strict=True)
    }
    expected = []
    for page_id, payload in payloads.items():
        canonical_id = min(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert sorted(warc_round_trip(spark, str(tmp_path)).collect()) == sorted(expected)


def test_payloads_round_trip_and_predicates_do_not_leak_between_queries(spark, out_dir):
    rows = [(n, f"http://a.example/{n}", html) for n, html in enumerate(HTML_BODIES)]
    pages_df = spark.createDataFrame(
        [*rows, rows[2], (None, None, HTML_BODIES[0])],
        "page_id long, url string, html string",
    )
    write_pages_to_warc(pages_df, out_dir, min_revisit_bytes=1)

    records_df = read_warc(spark, out_dir)
    responses_df = records_df.filter(
        "record_type = 'response' AND target_uri LIKE 'http%'"
    ).select("target_uri", "payload")
    assert dict(responses_df.collect()) == {
        url: (html or "").encode() for n, url, html in rows if n not in (2, 6)
    }
    assert records_df.count() == 9
    assert (
        read_warc(spark, out_dir, "record_type = 'revisit'", payloads=False).count()
        == 3
    )
    assert (
        records_df.filter("refers_to = '<urn:page:0>'")
        .union(records_df.filter("content_length > 9999"))
        .count()
        == 4
    )


def test_filtered_or_pruned_payloads_are_not_decompressed(tmp_path):
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "request"}, Random(0).randbytes(5_000), level=6)
    )
    corrupt_record[-100] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + encode_record({"WARC-Type": "resource"}, b"wanted", level=6)
    )
    type_filter = ds.Not(ds.In(("record_type",), ("request", "metadata")))
    assert read_without_spark(tmp_path, ["payload"], type_filter) == [
        {"payload": b"wanted"}
    ]
    assert len(read_without_spark(tmp_path, ["record_type"])) == 2
    with pytest.raises(MalformedArchiveError, match="a.warc.gz"):
        read_without_spark(tmp_path, ["payload"])


def test_predicates_use_sql_null_semantics_for_missing_fields(tmp_path):
    (tmp_path / "a.warc").write_bytes(PLAIN_RECORD)
    assert not read_without_spark(
        tmp_path, ["record_type"], ds.Not(ds.EqualTo(("refers_to",), "x"))
    )
    assert read_without_spark(
        tmp_path, ["record_type"], ds.Not(ds.EqualNullSafe(("refers_to",), "x"))
    )
    payload_filters = [ds.IsNotNull(("payload",))]
    assert (
        WarcReader({"path": str(tmp_path)}, StructType()).pushFilters(payload_filters)
        == payload_filters
    )


def test_reads_third_party_plain_and_gzipped_archives(tmp_path):
    (tmp_path / "plain.warc").write_bytes(PLAIN_RECORD * 2)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(PLAIN_RECORD * 2))
    (tmp_path / "members.warc.gz").write_bytes(gzip.compress(PLAIN_RECORD) * 2)
    (tmp_path / "_unfinished.warc").write_bytes(PLAIN_RECORD[:20])
    assert (
        read_without_spark(tmp_path, ["record_type", "payload"])
        == [{"record_type": "resource", "payload": b"hello"}] * 6
    )
    assert len(read_without_spark(tmp_path, ["record_type"])) == 6


@pytest.mark.parametrize(
    "content",
    [
        PLAIN_RECORD[:-6],
        PLAIN_RECORD[:20],
        b"<html>",
        gzip.compress(PLAIN_RECORD)[:-20],
    ],
    ids=range(4),
)
def test_malformed_archive_error_includes_filename(tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(MalformedArchiveError, match="bad.warc"):
        read_without_spark(tmp_path, ["record_type"])


def test_rolled_files_are_visible_after_commit_and_partitioned_evenly(tmp_path):
    writer = WarcWriter({"path": str(tmp_path), "file_bytes": "1"})
    commit_message = writer.write(
        iter(
            [pa.record_batch({"record_type": ["response"] * 6, "payload": [b"a"] * 6})]
        )
    )
    assert not read_without_spark(tmp_path, ["payload"])
    writer.commit([commit_message])
    assert (
        read_without_spark(tmp_path, ["payload"], verify="true")
        == [{"payload": b"a"}] * 6
    )

    options = {
        "path": str(tmp_path),
        "partition_bytes": 2 * (tmp_path / commit_message.names[0]).stat().st_size,
    }
    assert [
        len(partition.value)
        for partition in WarcReader(options, StructType()).partitions()
    ] == [2, 2, 2]
    assert gzip.decompress(
        (tmp_path / commit_message.names[0]).read_bytes()
    ).startswith(b"WARC/1.1\r\nWARC-Type: response")
