"""Tests for WARC I/O. Pages and archives are synthetic, and some are intentionally corrupt."""

import gzip
import tracemalloc
from datetime import UTC, datetime
from hashlib import sha1
from itertools import accumulate, repeat
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from dockstats.llm import warc
from dockstats.llm.warc_files import CorruptArchiveError, decode_records, encode_record
from dockstats.session import settings_applied
from tests.builders import values
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    within_seconds,
)

NOON = datetime(2024, 5, 6, 12, tzinfo=UTC)
FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def pages(rows):
    return table("page_id long, html string, url string", rows)


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path
):
    large_html = generate_text(Random(1), 100_000)
    threshold_html = "é" * 500
    small_html = "x" * 999
    texts = [*EDGE_CASE_TEXTS, FAKE_RECORD_HEADER, small_html, small_html]
    rows = [
        (n, text, "http://a.test/a b\r\nWARC-Type: x") for n, text in enumerate(texts)
    ]
    duplicates = [(n, large_html) for n in (30, 32, 32, None)] + [
        (n, threshold_html) for n in (41, 40)
    ]
    archive_dir = str(tmp_path / "100% archive")
    with settings_applied(spark, NO_BROADCAST_CONF):
        source_df = warc.build_page_chunks(
            pages(rows + duplicates), NOON, chunk_bytes=50_001
        )
        warc.write_archives(
            source_df, archive_dir, file_bytes=3_000, section_bytes=1_000
        )
        chunks_df = warc.read_archives(spark, archive_dir, chunk_bytes=70_000)
        columns = (
            "int(page_id)",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "int(refers_to)",
        )
        actual = values(warc.build_record_index(chunks_df), *columns)

    def build_expected_row(page_id, html, *_):
        payload = (html or "").encode()
        refers_to = {30: 32, None: 32, 40: 41}.get(page_id)
        record_type = "revisit" if refers_to else "response"
        return page_id, len(payload), sha1(payload).hexdigest(), record_type, refers_to

    assert sorted(actual, key=str) == sorted(
        (build_expected_row(*row) for row in rows + duplicates), key=str
    )
    canonical_df = warc.restore_record_order(chunks_df).filter(
        f"headers['{warc.PAGE_ID}'] = '32'"
    )
    _, parts, digests = zip(*values(canonical_df, "chunk_no", "data", "digest"))
    assert b"".join(parts) == large_html.encode() and max(map(len, parts)) == 70_000
    assert list(digests) == [sha1(prefix).hexdigest() for prefix in accumulate(parts)]


def test_output_conforms_to_warc_spec_and_unlisted_files_are_ignored(spark, tmp_path):
    pages_df = pages([(7, "<p>é", "http://a.test/")])
    warc.write_archives(warc.build_page_chunks(pages_df, NOON), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    header, block = gzip.decompress(path.read_bytes()).split(b"\r\n\r\n", 1)
    version, *fields = header.decode().split("\r\n")
    assert version == "WARC/1.1" and block.endswith("\r\n\r\n<p>é\r\n\r\n".encode())
    assert {
        "WARC-Type: response",
        "WARC-Date: 2024-05-06T12:00:00Z",
        "WARC-Target-URI: http://a.test/",
        f"Content-Length: {len(block) - 4}",
    } < set(fields)
    (tmp_path / "lost-attempt.warc.gz").write_bytes(path.read_bytes()[:50])
    assert warc.read_archives(spark, str(tmp_path)).count() == 1


def test_third_party_archives_round_trip(spark, tmp_path):
    def make_record(name: str) -> bytes:
        header = f"WARC/1.0\r\nwarc-record-id: <{name}>\r\nX-Note: a\r\n b\r\ncontent-length: 3"
        return f"{header}\r\n\r\nabc\r\n\r\n".encode()

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(make_record("a") + make_record("b"))
    (tmp_path / "in" / "one piece.warc.gz").write_bytes(
        gzip.compress(make_record("c") + make_record("d"))
    )
    chunks_df = warc.read_archives(spark, str(tmp_path / "in"), chunk_bytes=2)
    with pytest.raises(PythonException, match="incomplete"):
        warc.write_archives(chunks_df.filter("chunk_no = 0"), str(tmp_path / "cut"))
    warc.write_archives(
        warc.restore_record_order(chunks_df.repartition(3)), str(tmp_path / "out")
    )
    round_trip_df = warc.read_archives(spark, str(tmp_path / "out"))
    actual = values(round_trip_df, "record_id", "headers['X-Note']", "data")
    assert actual == [(f"<{name}>", "a b", b"abc") for name in "abcd"]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.write_archives(warc.build_page_chunks(pages([]), NOON), str(tmp_path))
    assert warc.build_record_index(warc.read_archives(spark, str(tmp_path))).isEmpty()


def test_chunks_large_page_in_linear_time():
    html = "0123456é" * 2_000_000
    with within_seconds(40):
        chunks_df = warc.build_page_chunks(pages([(1, html)]), NOON, chunk_bytes=256)
        data = (
            chunks_df.select("chunk_no", "data").toArrow().sort_by("chunk_no")["data"]
        )
    assert sha1(b"".join(data.to_pylist())).digest() == sha1(html.encode()).digest()


def test_large_record_round_trips_in_bounded_memory():
    chunks = repeat(b"x" * 100_000, 1_000)
    tracemalloc.start()
    try:
        encoded = b"".join(
            encode_record({"WARC-Record-ID": "<a>"}, b"", 10**8, chunks, level=1)
        )
        decoded_size = sum(
            len(chunk["data"])
            for chunk in decode_records(pa.BufferReader(encoded), 100_000)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert decoded_size == 10**8 and peak_bytes < 5_000_000


@pytest.mark.parametrize(
    "stored",
    [
        b"<html>\r\n\r\n",
        b"WARC/1.1\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut",
    ],
)
def test_corrupt_archive_raises(stored):
    with pytest.raises(CorruptArchiveError):
        list(decode_records(pa.BufferReader(stored), 4))
