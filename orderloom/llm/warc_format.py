"""Read and write individual WARC records (ISO 28500).

Each record is written as a separate gzip member. The member stores its length in the `sl` extra field described
by the standard, so a reader can skip a record after decompressing only its header.
"""

import gzip
import struct
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterator, Mapping
from hashlib import sha1
from io import SEEK_CUR
from typing import BinaryIO

# A record's headers, keyed by lowercase name, and a function that lazily reads its content block. The block must
# be read before advancing to the next record.
WarcRecord = tuple[dict[str, str], Callable[[], bytes]]

HEADER_TERMINATOR = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_MEMBER_HEADER = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff"
_SKIP_LENGTHS_FIELD_HEADER = b"\x0c\0sl\x08\0"
_HEADER_CHUNK_BYTES = 512


class MalformedArchiveError(ValueError):
    """Raised when a file is truncated, corrupt or not a WARC archive."""


def compute_payload_digest(payload: bytes) -> str:
    return "sha1:" + b32encode(sha1(payload).digest()).decode()


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the content block, stripping the status line and headers if it is an HTTP message."""
    is_http = headers.get("content-type", "").startswith("application/http")
    return block.partition(HEADER_TERMINATOR)[2] if is_http else block


def encode_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member. Line breaks in header values are percent-encoded."""
    fields = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in headers.items()
    ]
    header = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    record = b"".join([header, HEADER_TERMINATOR, block, HEADER_TERMINATOR])
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    member_length = (
        len(_GZIP_MEMBER_HEADER) + len(_SKIP_LENGTHS_FIELD_HEADER) + 8 + len(compressed)
    )
    return (
        _GZIP_MEMBER_HEADER
        + _SKIP_LENGTHS_FIELD_HEADER
        + struct.pack("<II", member_length, len(record))
        + compressed
    )


def _parse_header(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.removesuffix("\r\n").split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise MalformedArchiveError(f"no record header at {header[:40]!r}")
    return headers


def _validate_block_length(block: bytes, expected_length: int) -> bytes:
    if len(block) < expected_length:
        raise MalformedArchiveError("a record is cut off")
    return block


def _read_declared_member_length(stream: BinaryIO) -> int:
    gzip_header = stream.read(24)
    stream.seek(-len(gzip_header), SEEK_CUR)
    has_length_field = (
        gzip_header[:4] == _GZIP_MEMBER_HEADER[:4]
        and gzip_header[10:16] == _SKIP_LENGTHS_FIELD_HEADER
    )
    return int.from_bytes(gzip_header[16:20], "little") if has_length_field else 0


def _parse_gzip_member(member: bytes) -> WarcRecord:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    buffer = decompressor.decompress(member, _HEADER_CHUNK_BYTES)
    while HEADER_TERMINATOR not in buffer and (
        chunk := decompressor.decompress(
            decompressor.unconsumed_tail, _HEADER_CHUNK_BYTES
        )
    ):
        buffer += chunk
    header, _, block_prefix = buffer.partition(HEADER_TERMINATOR)
    headers = _parse_header(header)
    length = int(headers["content-length"])
    return headers, lambda: _validate_block_length(
        (block_prefix + decompressor.decompress(decompressor.unconsumed_tail))[:length],
        length,
    )


def _iter_uncompressed_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    while line := stream.readline():
        header_lines = []
        while line.strip():
            header_lines.append(line)
            line = stream.readline()
        if header_lines:
            headers = _parse_header(b"".join(header_lines))
            length = int(headers["content-length"])
            block_end = stream.tell() + length
            yield headers, lambda length=length: _validate_block_length(
                stream.read(length), length
            )
            stream.seek(block_end)
            _validate_block_length(stream.read(2), 2)


def scan_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of an uncompressed or gzipped archive, skipping any blocks the caller does not read."""
    while length := _read_declared_member_length(stream):
        yield _parse_gzip_member(_validate_block_length(stream.read(length), length))
    magic = stream.read(2)
    stream.seek(-len(magic), SEEK_CUR)
    yield from _iter_uncompressed_records(
        gzip.GzipFile(fileobj=stream, mode="rb") if magic == _GZIP_MAGIC else stream
    )
