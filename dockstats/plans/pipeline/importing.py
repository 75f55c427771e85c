"""Import an archive that has one flat Parquet file per snapshot.

Simple pollers produce these small files, with inconsistent numeric types and no capture metadata.
Some are corrupt and would fail a regular scan, so each task decodes and validates its files
individually.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, regexp_extract, when
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from dockstats import schemas
from dockstats.operators.documents import STATUS, Feed, entries, is_accepted
from dockstats.operators.ranking import get_latest_per_group
from dockstats.operators.skew import spread
from dockstats.plans.pipeline.ingest import get_snapshot_table, read_stored_snapshots
from dockstats.session import run_concurrently
from dockstats.sources import inputs, snapshots
from dockstats.sources.scratch import materialize
from dockstats.sources.tables import Table, TableSpec, Warehouse

_TIME_COLUMNS = ("date", "hour", "minute")
_RECENCY_COLUMNS = ("arrived_at", "capture_id")

_REJECTED_SCHEMA = schemas.build_schema(
    {"verdict"},
    **schemas.get_column_types(schemas.ARCHIVED_FILES),
    verdict=schemas.STRING,
    written_on=schemas.DATE,
)


def get_rejected_files_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return a feed's quarantine table.

    It has one row per rejected file, with the raw bytes and the rejection reason in `verdict`.
    """
    name = f"quarantined_{feed.kind}_files"
    return warehouse.table(
        TableSpec(name, _REJECTED_SCHEMA, "written_on", ("feed_id", "file_id"))
    )


def import_files(
    files: DataFrame, feed: Feed, warehouse: Warehouse, grain: str | None = None
) -> None:
    """Upsert the latest accepted file per network and snapshot key, and quarantine rejected files.

    Files are named like `station_status_<key>.parquet`. A file fully replaces the stored snapshot,
    even if it has no rows, unless the stored one arrived later. Imports are therefore idempotent
    and order-independent.
    """
    validated = materialize(validate_files(files, feed))
    snapshot_table = get_snapshot_table(warehouse, feed)
    accepted = validated.where(is_accepted()).selectExpr(
        "feed_id",
        "snapshot_key",
        "file_id AS capture_id",
        "written_at AS arrived_at",
        "stations",
    )
    timestamp_sql = "date || ' ' || hour || ':' || minute" if feed is STATUS else "date"
    captured_at = coalesce(expr(timestamp_sql).try_cast("timestamp_ntz"), "arrived_at")
    latest_entries = entries(
        get_latest_per_group(accepted, ["feed_id", "snapshot_key"], _RECENCY_COLUMNS)
    )
    updates = snapshots.prepare_partitioned_write(
        latest_entries.withColumn("captured_at", captured_at),
        snapshot_table,
        grain,
        stamps=entries(accepted),
    )
    rejected = get_latest_per_group(
        validated.where(~is_accepted()), ["file_id"], ["written_at"]
    ).withColumn("written_on", col("written_at").cast("date"))
    run_concurrently(
        warehouse.spark,
        lambda: snapshots.upsert_snapshots(
            snapshot_table, updates, recency=_RECENCY_COLUMNS
        ),
        lambda: get_rejected_files_table(warehouse, feed).append_new(
            rejected, ["file_id"]
        ),
    )


def validate_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Decode and validate each file, adding `snapshot_key` and `verdict` columns.

    `verdict` is the first applicable of 'unreadable_name', 'not_parquet', 'wrong_type', 'no_stamp'
    and 'ok'. For accepted files, `stations` holds the decoded rows and `content` is set to null.
    """
    data_fields = [
        field
        for field in feed.raw_schema
        if field.name not in schemas.PROVENANCE_FIELDS
    ]
    row_type = pa.struct(
        {field.name: to_arrow_type(field.dataType) for field in data_fields}
    )
    result_type = pa.struct({"verdict": pa.string(), "stations": pa.list_(row_type)})

    @arrow_udf(from_arrow_type(result_type))
    def decode(contents: pa.Array) -> pa.Array:
        verdicts, rows = zip(
            *(_decode_parquet(content, row_type) for content in contents.to_pylist())
        )
        offsets = pc.cumulative_sum(pa.array([0, *map(len, rows)], pa.int32()))
        stations = pa.ListArray.from_arrays(offsets, pa.concat_arrays(rows))
        return pa.StructArray.from_arrays(
            [pa.array(verdicts), stations], fields=list(result_type)
        )

    name_pattern = rf"^station_{'status' if feed is STATUS else 'info[a-z]*'}_([A-Za-z0-9_-]+)\.parquet\z"
    verdict = expr("IF(snapshot_key = '', 'unreadable_name', decoded.verdict)")
    return (
        spread(files)
        .withColumn("snapshot_key", regexp_extract("file_name", name_pattern, 1))
        .withColumn("decoded", decode("content"))
        .withColumns({"verdict": verdict, "stations": col("decoded.stations")})
        .withColumn("content", when(~is_accepted(), col("content")))
        .drop("decoded")
    )


def _decode_parquet(
    content: bytes | None, row_type: pa.StructType
) -> tuple[str, pa.StructArray]:
    """Return a file's validation result and its rows, conformed to `row_type` by column name."""
    empty_rows = pa.array([], row_type)
    try:
        table = pq.ParquetFile(pa.BufferReader(content or b"")).read(use_threads=False)
        table.validate(full=True)
    except (pa.ArrowException, OSError):
        return "not_parquet", empty_rows
    try:
        columns = dict(zip(row_type.names, _conform_columns(table, row_type)))
    except TypeError:
        return "wrong_type", empty_rows
    time_cols = set(_TIME_COLUMNS) & set(row_type.names)
    if not time_cols <= set(table.column_names) or any(
        columns[name].null_count for name in time_cols
    ):
        return "no_stamp", empty_rows
    return "ok", pa.StructArray.from_arrays(
        list(columns.values()), fields=list(row_type)
    )


def _conform_columns(table: pa.Table, row_type: pa.StructType) -> Iterator[pa.Array]:
    """Yield the table's columns cast to `row_type`, raising TypeError on incompatible types.

    Missing and null-typed columns become null, as do values that do not fit a 64-bit integer field.
    """
    source_columns = dict(zip(table.column_names, table.columns))
    for field in row_type:
        if field.name not in source_columns or pa.types.is_null(
            source_columns[field.name].type
        ):
            yield pa.nulls(len(table), field.type)
            continue
        values = source_columns[field.name].combine_chunks()
        if pa.types.is_dictionary(values.type):
            values = values.dictionary_decode()
        if _normalise_arrow_type(values.type) != _normalise_arrow_type(field.type):
            raise TypeError(f"{field.name} is stored as {values.type}")
        if pa.types.is_floating(values.type) and pa.types.is_integer(field.type):
            in_int64_range = pc.and_(
                pc.greater_equal(values, -(2.0**63)), pc.less(values, 2.0**63)
            )
            values = pc.if_else(in_int64_range, values, None)
        yield values.cast(field.type, safe=False)


def _normalise_arrow_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_signed_integer(data_type) or pa.types.is_floating(data_type):
        return pa.float64()
    return pa.string() if pa.types.is_large_string(data_type) else data_type


def import_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import an archive of one flat Parquet file per snapshot and return the stored raw status."""
    warehouse = Warehouse.scratch(spark)
    import_files(
        inputs.status_files(spark, data_dir), STATUS, warehouse, snapshots.BULK_GRAIN
    )
    data_cols = [
        name
        for name in schemas.RAW_STATUS.names
        if name not in schemas.PROVENANCE_FIELDS
    ]
    return read_stored_snapshots(warehouse, STATUS).select(
        *data_cols, "feed_id", "snapshot_key", "entry_no"
    )
