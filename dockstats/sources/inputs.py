"""Readers that load the input tables with their declared schemas.

A data directory stores each table by name, e.g. `raw_status` or `raw_status.parquet`, as a Parquet
file or directory. A warehouse populated by ingest is also a valid data directory.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    lit,
    regexp_extract,
    replace,
    substring_index,
    try_url_decode,
    unix_seconds,
    when,
    xxhash64,
)

from dockstats import schemas
from dockstats.days import NETWORK_ZONE, Days, normalize_days
from dockstats.functions import clock
from dockstats.sources.files import Location, resolve_arrow_filesystem
from dockstats.sources.snapshots import read_snapshots

# Read each response file as one row, recursing into directories that may appear at any time.
JSON_FILE_OPTIONS = {
    "wholetext": True,
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.json",
}

# Spark's readers ignore files and directories whose names match this pattern.
_HIDDEN_NAME_PATTERN = re.compile(r"\.|_[^=]*\Z")

# A task emits a record batch whenever its buffered files reach this size.
_BATCH_BYTES = 4 << 20

_NETWORK_FOLDER_PATTERN = r"/feed_id=(-?[0-9]+)/"
_RESPONSE_NAME_PATTERN = (
    r"/([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2}(?:\.[0-9]{1,6})?)"
    r"(?:~capture=(-?[0-9]+))?(~key=([^/]*))?\.json\z"
)


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    parquet_path = f"{data_dir}/{name}.parquet"
    return (
        parquet_path if Location(spark, parquet_path).exists() else f"{data_dir}/{name}"
    )


def raw_status(
    spark: SparkSession, data_dir: str, filed_under: Days = None
) -> DataFrame:
    """Read flattened status snapshots, with one row per station entry per poll."""
    path = table_path(spark, data_dir, "raw_status")
    return read_snapshots(spark, path, schemas.RAW_STATUS, filed_under)


def raw_info(spark: SparkSession, data_dir: str, filed_under: Days = None) -> DataFrame:
    """Read flattened information snapshots, with one row per station entry per poll."""
    path = table_path(spark, data_dir, "raw_info")
    return read_snapshots(spark, path, schemas.RAW_INFO, filed_under)


def status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed status documents."""
    return read_documents(spark, table_path(spark, data_dir, "status_feed"))


def info_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed information documents."""
    return read_documents(spark, table_path(spark, data_dir, "info_feed"))


def status_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive table of flat status snapshots, with one row per file."""
    path = table_path(spark, data_dir, "status_files")
    return spark.read.schema(schemas.ARCHIVED_FILES).parquet(path)


def refresh_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nightly and manual requests to refresh a day."""
    path = table_path(spark, data_dir, "refresh_requests")
    return spark.read.schema(schemas.REFRESH_REQUESTS).parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read landed documents from Parquet, with one row per response."""
    return spark.read.schema(schemas.LANDED_DOCUMENTS).parquet(path)


def filter_by_arrival_date(documents_df: DataFrame, days: Days) -> DataFrame:
    """Return the documents that arrived on one of `days`, regardless of capture time."""
    if days is None:
        return documents_df
    days = normalize_days(days)
    # The range filter is logically redundant, but enables Parquet predicate pushdown.
    range_filter = expr(
        f"arrived_at >= TIMESTAMP_NTZ '{days[0]}' "
        f"AND arrived_at < TIMESTAMP_NTZ '{days[-1]}' + INTERVAL 1 DAY"
    )
    return documents_df.filter(range_filter & col("arrived_at").cast("date").isin(days))


def read_json_documents(
    spark: SparkSession, path: str, zone: str = NETWORK_ZONE
) -> DataFrame:
    """Read landed documents stored as one file per response. Spark skips empty files."""
    return files_as_documents(spark.read.text(path, **JSON_FILE_OPTIONS), zone)


def files_as_documents(files_df: DataFrame, zone: str = NETWORK_ZONE) -> DataFrame:
    """Convert response files to documents, parsing capture metadata from their paths.

    Paths have the form `feed_id=<id>/<yyyyMMddTHHmmss>[~capture=<id>][~key=<name>].json`. The
    timestamp is the poll time and may have fractional seconds; the file's modification time is the
    arrival time. The key is a percent-encoded manual override of the snapshot name. A file with a
    nonconforming name has no capture time and uses its name as its key for traceability.
    """
    path = _percent_decode(col("_metadata.file_path")).alias("path")
    arrival_seconds = unix_seconds("_metadata.file_modification_time").alias("landed")
    return _as_documents(files_df.select(path, arrival_seconds, "value"), zone)


def read_landing_folder(
    spark: SparkSession, path: str, zone: str = NETWORK_ZONE
) -> DataFrame:
    """Read landed documents stored as one file per response, including empty files.

    Files are listed and read on the executors. Spark's built-in reader would collect every path on
    the driver and launch a task for every few dozen files.
    """
    root = Location(spark, path).qualified()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = resolve_arrow_filesystem(root)
        buffer, buffered_bytes = [], 0
        for file in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(file["path"]) as stream:
                buffer.append(file | {"value": stream.read()})
            buffered_bytes += len(file["path"]) + len(buffer[-1]["value"])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    num_tasks = 2 * spark.sparkContext.defaultParallelism
    paths_df = _list_visible_files(spark, root, num_tasks).filter(
        col("path").endswith(".json")
    )
    files_df = paths_df.repartition(num_tasks, "path").mapInArrow(
        read_files, "path string, landed long, value binary"
    )
    return _as_documents(
        files_df.withColumn("value", col("value").cast("string")), zone
    )


def _list_visible_files(spark: SparkSession, root: str, num_tasks: int) -> DataFrame:
    """Recursively list non-hidden files as `path` and `landed` (mtime in epoch seconds).

    A single task lists the root, then its subdirectories are distributed across `num_tasks` tasks.
    """

    def expand_dirs(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        fs, root_path = resolve_arrow_filesystem(root)

        def list_dir(directory: str) -> Iterator[dict]:
            for entry in fs.get_file_info(FileSelector(directory)):
                if _HIDDEN_NAME_PATTERN.match(entry.base_name):
                    continue
                if entry.type == FileType.File:
                    yield {"path": entry.path, "landed": entry.mtime_ns // 10**9}
                elif entry.type == FileType.Directory:
                    yield from (
                        list_dir(entry.path) if recursive else [{"path": entry.path}]
                    )

        # A null `landed` marks a directory, and a null `path` marks the root.
        all_entries = (
            entry
            for batch in batches
            for row in batch.to_pylist()
            for entry in (
                list_dir(row["path"] or root_path) if row["landed"] is None else [row]
            )
        )
        arrow_schema = pa.schema({"path": pa.string(), "landed": pa.int64()})
        for entries in batched(all_entries, 10_000):
            yield pa.RecordBatch.from_pylist(list(entries), arrow_schema)

    seed_df = spark.range(0, 1, 1, 1).selectExpr(
        "string(NULL) AS path", "bigint(NULL) AS landed"
    )
    return (
        seed_df.mapInArrow(partial(expand_dirs, recursive=False), seed_df.schema)
        .repartition(num_tasks, "path")
        .mapInArrow(partial(expand_dirs, recursive=True), seed_df.schema)
    )


def _list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """List the empty files that Spark would skip as `path` and `landed` (mtime in epoch seconds).

    Executors list the per-network directories, or the whole root if there are none.
    """

    def list_empty(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for directory in (
            uri for batch in batches for uri in batch["folder"].to_pylist()
        ):
            fs, dir_path = resolve_arrow_filesystem(directory)
            empty_files = [
                {"path": file.path, "landed": file.mtime_ns // 10**9}
                for file in fs.get_file_info(FileSelector(dir_path, recursive=True))
                if file.size == 0 and not file.base_name.startswith((".", "_"))
            ]
            yield from pa.Table.from_pylist(empty_files).to_batches()

    root = Location(spark, path)
    directories = [directory.path for directory in root.glob("feed_id=*")] or [
        root.qualified()
    ]
    directories_df = spark.createDataFrame(pa.table({"folder": directories}))
    return directories_df.mapInArrow(list_empty, "path string, landed long")


def _as_documents(files_df: DataFrame, zone: str) -> DataFrame:
    def extract(group: int) -> Column:
        return regexp_extract("path", _RESPONSE_NAME_PATTERN, group)

    file_name = substring_index("path", "/", -1)
    feed_id = _extract_feed_id(col("path"))
    captured_at = format_string(
        "%s-%s-%s %s:%s:%s", *map(extract, range(1, 7))
    ).try_cast("timestamp_ntz")
    explicit_key = when(extract(8) != "", _percent_decode(extract(9)))
    key = when(captured_at.isNull() | feed_id.isNull(), file_name).otherwise(
        explicit_key
    )
    return files_df.select(
        coalesce(extract(7).try_cast("bigint"), xxhash64(feed_id, file_name)).alias(
            "capture_id"
        ),
        feed_id.alias("feed_id"),
        captured_at.alias("captured_at"),
        clock.to_local_time(col("landed"), zone).alias("arrived_at"),
        key.alias("key_override"),
        col("value").alias("payload"),
    )


def _extract_feed_id(path: Column) -> Column:
    return regexp_extract(path, _NETWORK_FOLDER_PATTERN, 1).try_cast("bigint")


def _percent_decode(encoded: Column) -> Column:
    return coalesce(try_url_decode(replace(encoded, lit("+"), lit("%2B"))), encoded)


def read_archive(
    spark: SparkSession,
    archive_dir: str,
    feed_id: int,
    days: Days = None,
    zone: str = NETWORK_ZONE,
) -> DataFrame:
    """Read archived flat snapshot files, optionally only those whose name contains one of `days`.

    Files under a `feed_id=<id>` directory belong to that network; the rest default to `feed_id`.
    """
    date_tokens = (
        [""] if days is None else [f"_{day:%Y%m%d}" for day in normalize_days(days)]
    )
    pattern = "*" if days is None else f"*{{{','.join(date_tokens)}}}*"
    binary_df = spark.read.load(
        archive_dir, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    file_name = substring_index("path", "/", -1)
    files_df = binary_df.select(
        "path", unix_seconds("modificationTime").alias("landed"), "content"
    )
    empty_files_df = _list_empty_files(spark, archive_dir).filter(
        file_name.rlike("|".join(date_tokens))
    )
    resolved_feed_id = coalesce(_extract_feed_id(col("path")), lit(feed_id))
    return files_df.union(empty_files_df.withColumn("content", lit(b""))).select(
        xxhash64(resolved_feed_id, file_name, "landed").alias("file_id"),
        resolved_feed_id.alias("feed_id"),
        file_name.alias("file_name"),
        clock.to_local_time(col("landed"), zone).alias("written_at"),
        "content",
    )
