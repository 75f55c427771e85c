"""Read and write WARC archives as DataFrames of payload chunks.

A record consists of the rows that share a `record_id`, ordered by `chunk_no`. Each row repeats the
record's `headers`, `http_head` and `payload_bytes`, and holds a size-limited payload chunk in
`data`. Tasks stream these rows to and from files, so a multi-gigabyte payload needs no more memory
than a small one. On read, each row also gets the running `digest` of the payload.

Executors open the files through PyArrow, so the folder may be on any file system that it supports.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, pairwise
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    format_string,
    greatest,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    md5,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha1,
    struct,
    substring,
    to_json,
    transform_keys,
    url_decode,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dockstats.llm.groups import join_lookup_table
from dockstats.llm.texts import transform_binary, sanitize_text
from dockstats.llm.warc_files import CorruptArchiveError, decode_records, encode_record
from dockstats.sources.files import Location, resolve_arrow_filesystem
from dockstats.sources.scratch import materialize

# Spark transfers thousands of rows per batch, and each batch must fit in task memory.
CHUNK_BYTES = 1 << 16
PAGE_ID = "WARC-Page-ID"

_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload_bytes": pa.int64(),
        "data": pa.binary(),
    }
)
_READ_CHUNK_SCHEMA = pa.schema(
    [*_CHUNK_SCHEMA, ("is_last", pa.bool_()), ("digest", pa.string())]
)
_MANIFEST_SCHEMA = "file string, start long, length long"
_BATCH_BYTES = 8 << 20

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The standard WARC profile for a revisit whose payload is identical to another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 1_000,
    chunk_bytes: int = CHUNK_BYTES,
    page_id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Build a chunked WARC record for each page, with its UTF-8 encoded HTML as the payload.

    Identical payloads of at least `min_revisit_bytes` bytes are deduplicated: the page with the
    largest id is stored as a response, and the others as revisits that refer to it and have no
    payload.

    Null HTML becomes an empty payload. A null or empty URL becomes `about:blank`, and control
    characters are stripped from URLs. Null ids sort lowest. Duplicate rows are all written and
    share a record id.
    """
    df = pages.select(
        col(page_id_col).alias("page_id"),
        regexp_replace(sanitize_text(url_col), r"\p{Cntrl}", "").alias("url"),
        coalesce(html_col, lit("")).cast("binary").alias("payload"),
    )
    # SHA-1 is vulnerable to collision attacks, so the deduplication key includes a second hash.
    content_key = struct(
        octet_length("payload").cast("long").alias("size"),
        sha1("payload").alias("sha1"),
        xxhash64("payload").alias("checksum"),
    )
    df = df.withColumn("content", content_key).withColumn(
        "record_id", _record_id(captured_at)
    )
    canonical_records = (
        df.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "record_id", "url")).alias("owner"),
            count("*").alias("n"),
        )
        .where(col("n") > 1)
        .drop("n")
    )
    is_revisit = coalesce(col("owner.record_id") != col("record_id"), lit(False))
    records = join_lookup_table(
        df, materialize(canonical_records), "content", "page_id"
    ).select(
        "record_id",
        _build_headers(is_revisit, captured_at).alias("headers"),
        format_string(_HTTP_HEAD, "content.size").cast("binary").alias("http_head"),
        when(is_revisit, b"").otherwise(col("payload")).alias("payload"),
    )
    payload_size = octet_length("payload")
    chunk_starts = sequence(lit(1), greatest(payload_size, lit(1)), lit(chunk_bytes))
    chunks = transform_binary(
        chunk_starts, "payload", lambda start, data: substring(data, start, chunk_bytes)
    )
    sized_records = records.withColumn("payload_bytes", payload_size.cast("long"))
    return sized_records.select(
        "*", posexplode(chunks).alias("chunk_no", "data")
    ).select(_CHUNK_SCHEMA.names)


def _record_id(captured_at: datetime) -> Column:
    """Build a name-based UUID, so record ids are stable across task retries."""
    name_hash = md5(
        to_json(struct("page_id", "url", "content", lit(captured_at.isoformat())))
    )
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-a$4-$5>"
    )


def _build_headers(is_revisit: Column, captured_at: datetime) -> Column:
    def format_target_uri(url_col: str) -> Column:
        escaped = replace(url_col, lit(" "), lit("%20"))
        return when(col(url_col) == "", "about:blank").otherwise(escaped)

    date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": format_target_uri("url"),
        PAGE_ID: url_encode(col("page_id").cast("string")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "content.sha1"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("owner.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, format_target_uri("owner.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    headers = map_from_arrays(lit(list(fields)), array(*fields.values()))
    return map_filter(headers, lambda _, value: value.isNotNull())


def restore_record_order(chunks: DataFrame) -> DataFrame:
    """Regroup and sort each record's chunks after a shuffle, dropping duplicates."""
    deduplicated = chunks.repartition("record_id").dropDuplicates(
        ["record_id", "chunk_no"]
    )
    return deduplicated.sortWithinPartitions("record_id", "chunk_no")


def write_archives(
    chunks: DataFrame,
    folder: str,
    file_bytes: int = 1 << 30,
    section_bytes: int = 32 << 20,
    compression_level: int = 3,
) -> None:
    """Write chunks as `.warc.gz` files, along with a `manifest` table that lists them.

    A record's chunks must be contiguous and in order, as returned by `build_page_chunks`,
    `read_archives` and `restore_record_order`. The manifest splits files into independently
    readable sections. Each task attempt writes to unique file names, and only the files of the
    committed attempt are listed. A folder that already has a manifest is not written to again.
    """
    root = Location(chunks.sparkSession, folder).qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            sub_batch
            for batch in batches
            for sub_batch in pa.table(batch).to_batches(64)
        )
        rows = (row for sub_batch in sub_batches for row in sub_batch.to_pylist())
        members = (
            _encode(record, compression_level)
            for record in _group_chunks_by_record(rows)
        )
        for first_member in members:
            file_name, remaining = f"{uuid4().hex}.warc.gz", chain(
                [first_member], members
            )
            offsets = _write_file(
                f"{root}/{file_name}", remaining, file_bytes, section_bytes
            )
            sections = [
                {"file": file_name, "start": start, "length": end - start}
                for start, end in pairwise(offsets)
            ]
            yield pa.RecordBatch.from_pylist(sections)

    chunks.select(_CHUNK_SCHEMA.names).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{root}/manifest")


def _group_chunks_by_record(rows: Iterable[dict]) -> Iterator[Iterator[dict]]:
    """Group consecutive rows by record id, starting a new group whenever `chunk_no` resets to 0."""
    record_count = 0

    def get_record_key(row: dict) -> tuple[int, str]:
        nonlocal record_count
        record_count += row["chunk_no"] == 0
        return record_count, row["record_id"]

    return (record for _, record in groupby(rows, get_record_key))


def _encode(record: Iterator[dict], compression_level: int) -> Iterator[bytes]:
    first_chunk = next(record)

    def iter_payload() -> Iterator[bytes]:
        for expected_chunk_no, row in enumerate(chain([first_chunk], record)):
            if row["chunk_no"] != expected_chunk_no:
                raise CorruptArchiveError(
                    f"the chunks of {row['record_id']} are out of order"
                )
            yield row["data"]

    headers = dict(first_chunk["headers"])
    return encode_record(
        headers,
        first_chunk["http_head"],
        first_chunk["payload_bytes"],
        iter_payload(),
        compression_level,
    )


def _write_file(
    uri: str, members: Iterator[Iterator[bytes]], file_bytes: int, section_bytes: int
) -> list[int]:
    """Write gzip members until the file reaches `file_bytes`. Return section boundary offsets."""
    filesystem, path = resolve_arrow_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    offsets, bytes_written = [0], 0
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as file:
        for member in members:
            if bytes_written - offsets[-1] >= section_bytes:
                offsets.append(bytes_written)
            bytes_written += sum(map(file.write, member))
            if bytes_written >= file_bytes:
                break
    return [*offsets, bytes_written]


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's archives as chunks, each with a running `digest` and an `is_last` flag.

    With a manifest, each task reads a few sections. Without one, e.g. for archives written by
    another tool, each task reads a few whole `.warc` or `.warc.gz` files. A corrupt file raises an
    error.
    """
    root = Location(spark, folder)
    if (root / "manifest").exists():
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
        sections = manifest.withColumn(
            "file", concat(lit(f"{root.qualified()}/"), "file")
        )
    else:
        files = spark.read.load(
            folder,
            "binaryFile",
            pathGlobFilter="*.{warc,warc.gz}",
            recursiveFileLookup=True,
        )
        sections = files.selectExpr("path AS file", "0L AS start", "length")

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for section in (row for batch in batches for row in batch.to_pylist()):
            filesystem, path = resolve_arrow_filesystem(section["file"])
            with filesystem.open_input_file(path) as file:
                stream = file.get_stream(section["start"], section["length"])
                yield from decode_records(stream, chunk_bytes)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for chunk in iter_chunks(batches):
            buffer.append(chunk)
            if (
                buffer_bytes := buffer_bytes + len(chunk["data"]) + 1_000
            ) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _READ_CHUNK_SCHEMA)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, _READ_CHUNK_SCHEMA)

    repartitioned = sections.repartitionByRange(
        max(1, sections.count()), "file", "start"
    )
    return repartitioned.mapInArrow(
        read_partition, from_arrow_schema(_READ_CHUNK_SCHEMA)
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with its metadata and the size and SHA-1 of its payload.

    The size and digest are computed from the stored bytes. A revisit takes them from the response
    it references, whose page id is given in `refers_to`. They are null if that response is not in
    `chunks`.
    """
    headers = transform_keys("headers", lambda name, _: lower(name))
    records = materialize(
        chunks.where("is_last").select(
            "record_id",
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            url_decode(headers[PAGE_ID.lower()]).alias("page_id"),
            headers["warc-refers-to"].alias("response_id"),
            struct("payload_bytes", col("digest").alias("payload_digest")).alias(
                "stored"
            ),
        )
    )
    is_revisit = col("record_type") == "revisit"
    responses = (
        records.selectExpr(
            "record_id AS response_id", "struct(page_id, stored) AS response"
        )
        .join(records.where(is_revisit).select("response_id").distinct(), "response_id")
        .groupBy("response_id")
        .agg(F.max("response").alias("response"))
    )
    resolved = join_lookup_table(
        records, materialize(responses), "response_id", "record_id"
    )
    payload = when(is_revisit, col("response.stored")).otherwise(col("stored"))
    return resolved.withColumn("payload", payload).select(
        "record_id",
        "record_type",
        "url",
        "page_id",
        "payload.*",
        when(is_revisit, col("response.page_id")).alias("refers_to"),
    )
