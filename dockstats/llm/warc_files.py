"""Streaming WARC 1.1 encoding and decoding within a task, without buffering whole records."""

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa

_MAX_HEAD_BYTES = 16 << 20
_END_OF_RECORD = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


class CorruptArchiveError(ValueError):
    """Raised when an archive or chunk table is malformed or does not match its metadata."""


def encode_record(
    headers: Mapping[str, str],
    http_head: bytes,
    size: int,
    chunks: Iterable[bytes],
    level: int,
) -> Iterator[bytes]:
    """Encode a record as a standalone gzip member. The payload `chunks` must total `size` bytes."""
    fields = {**headers, "Content-Length": len(http_head) + size}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    compressor = zlib.compressobj(level, wbits=zlib.MAX_WBITS | 16)
    yield compressor.compress("\r\n".join(lines).encode() + http_head)
    for chunk in chunks:
        size -= len(chunk)
        yield compressor.compress(chunk)
    if size:
        raise CorruptArchiveError(
            f"the chunks of {headers['WARC-Record-ID']} are incomplete"
        )
    yield compressor.compress(_END_OF_RECORD) + compressor.flush()


def decode_records(section: pa.NativeFile, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of every record in a gzipped or uncompressed file section.

    Every record has at least one chunk, and a chunk's `digest` covers the payload up to and
    including that chunk.
    """
    stream = io.BufferedReader(section, 1 << 20)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while header_block := _read_head(stream, _MAX_HEAD_BYTES):
        if header_block.isspace():
            continue
        headers = _parse_head(header_block)
        normalized_headers = {name.lower(): value for name, value in headers.items()}
        if not normalized_headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record does not state its length")
        size = int(normalized_headers["content-length"])
        http_head = b""
        if normalized_headers.get("content-type", "").startswith("application/http"):
            http_head = _read_head(stream, min(size, _MAX_HEAD_BYTES))
            size -= len(http_head)
        record = {
            "record_id": normalized_headers.get("warc-record-id"),
            "headers": [
                item for item in headers.items() if item[0].lower() != "content-length"
            ],
            "http_head": http_head,
            "payload_bytes": size,
        }
        digest = hashlib.sha1()
        for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
            end = min(start + chunk_bytes, size)
            if len(data := stream.read(end - start)) < end - start:
                raise CorruptArchiveError(f"{record['record_id']} is cut off")
            digest.update(data)
            chunk = {
                "chunk_no": chunk_no,
                "is_last": end == size,
                "digest": digest.hexdigest(),
            }
            yield record | chunk | {"data": data}


def _read_head(stream: BinaryIO, limit: int) -> bytes:
    """Read at most `limit` bytes, up to and including the first blank line."""
    lines = []
    while limit and (line := stream.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_head(header_block: bytes) -> dict[str, str]:
    """Parse WARC headers, unfolding continuation lines and joining repeated fields with commas."""
    version, *lines = header_block.decode(errors="replace").rstrip("\r\n").split("\n")
    if not version.startswith("WARC/"):
        raise CorruptArchiveError(f"a record starts with {version[:40]!r}")
    headers, name = {}, ""
    for line in lines:
        if name and line.startswith((" ", "\t")):
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = (part.strip(" \t\r") for part in line.partition(":"))
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
