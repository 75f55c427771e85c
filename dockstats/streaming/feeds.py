"""Streaming ingestion of status and information feed documents.

These streams are stateless. Each batch is compared with the stored data, so writes are idempotent
and the result does not depend on arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod
from pyspark.sql.streaming import StreamingQuery

from dockstats import schemas
from dockstats.operators import documents
from dockstats.operators.documents import INFO, STATUS, Feed
from dockstats.operators.stations import typed_info
from dockstats.plans.pipeline.ingest import (
    ingest,
    load_with_quarantine,
    read_stored_snapshots,
)
from dockstats.sources import inputs
from dockstats.sources.snapshots import BULK_GRAIN, upsert_snapshots, drop_placeholders
from dockstats.sources.tables import TableSpec, Warehouse
from dockstats.streaming.runs import StreamRun, await_all

# Networks are hashed into buckets so that one network's document rewrites only one partition.
_NUM_BUCKETS = 16

NETWORK_STATIONS = TableSpec(
    "network_stations",
    schemas.build_schema(
        feed_id=schemas.LONG,
        entry_no=schemas.INT,
        **schemas.get_column_types(schemas.STAGED_INFO),
        captured_at=schemas.TIMESTAMP_NTZ,
        capture_id=schemas.LONG,
        bucket=schemas.INT,
    ),
    "bucket",
    ("feed_id", "entry_no"),
)


def start_ingest(
    source: str, run: StreamRun, feed: Feed = STATUS, grain: str | None = None
) -> list[StreamingQuery]:
    """Flatten incoming documents into raw snapshots, quarantining those that fail validation."""

    def process_batch(batch_df: DataFrame, warehouse: Warehouse, _: int) -> None:
        ingest(batch_df, feed, warehouse, grain)

    return [
        run.start_batches(
            f"ingest_{feed.kind}", run.read_documents(source), process_batch
        )
    ]


def start_log(source: str, run: StreamRun, feed: Feed = STATUS) -> list[StreamingQuery]:
    """Append the raw rows of each accepted document to the feed's log as it arrives.

    The snapshot store is rewritten whenever one capture replaces another, so streams that consume
    raw rows read this append-only log instead. It retains superseded and redelivered captures.
    """
    accepted_df = documents.validate_documents(run.read_documents(source), feed).filter(
        documents.is_accepted()
    )
    raw_df = drop_placeholders(
        documents.flatten_documents(
            documents.with_snapshot_key(accepted_df, feed), feed
        )
    )
    return [run.start_appending(f"{feed.kind}_log", raw_df, f"raw_{feed.kind}_log")]


def logged_rows(warehouse: Warehouse, feed: Feed = STATUS) -> DataFrame:
    """Read the raw rows from a feed's log."""
    path = warehouse.path(f"raw_{feed.kind}_log")
    return warehouse.spark.read.schema(feed.raw_schema).parquet(path)


def replace_network_stations(documents_df: DataFrame, warehouse: Warehouse) -> None:
    """Replace each network's stations with those in its latest accepted information document."""

    def upsert_stations(validated_df: DataFrame) -> None:
        latest_df = documents.with_snapshot_key(
            documents.get_latest_documents(validated_df, "feed_id"), INFO
        )
        updates_df = typed_info(
            documents.flatten_documents(latest_df, INFO)
        ).withColumn("bucket", pmod(F.hash("feed_id"), _NUM_BUCKETS))
        upsert_snapshots(warehouse.table(NETWORK_STATIONS), updates_df, key=["feed_id"])

    load_with_quarantine(
        documents.validate_documents(documents_df, INFO),
        INFO,
        warehouse,
        upsert_stations,
    )


def network_stations(warehouse: Warehouse) -> DataFrame:
    """Return the stations that each network currently lists."""
    stations_df = drop_placeholders(warehouse.table(NETWORK_STATIONS).read())
    return stations_df.select("feed_id", "entry_no", *schemas.STAGED_INFO.names)


def start_station_dimension(source: str, run: StreamRun) -> list[StreamingQuery]:
    """Update `network_stations` as information documents arrive."""

    def process_batch(batch_df: DataFrame, warehouse: Warehouse, _: int) -> None:
        replace_network_stations(batch_df, warehouse)

    return [
        run.start_batches(
            "station_dimension", run.read_documents(source), process_batch
        )
    ]


def stream_ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the status documents as a stream and return the raw snapshots."""
    run = StreamRun.trial(spark)
    source = inputs.table_path(spark, data_dir, "status_feed")
    await_all(start_ingest(source, run, grain=BULK_GRAIN))
    return read_stored_snapshots(run.warehouse, STATUS)


def stream_status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted status documents to the log for downstream streams and return its raw rows."""
    run = StreamRun.trial(spark)
    await_all(start_log(inputs.table_path(spark, data_dir, "status_feed"), run))
    return logged_rows(run.warehouse)


def stream_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the information documents as a stream and return the station dimension."""
    run = StreamRun.trial(spark)
    await_all(
        start_station_dimension(inputs.table_path(spark, data_dir, "info_feed"), run)
    )
    return network_stations(run.warehouse)
