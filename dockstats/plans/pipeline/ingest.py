"""Ingest landed documents into raw snapshot tables and quarantine those that fail validation."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from dockstats import schemas
from dockstats.days import Days
from dockstats.operators import documents
from dockstats.operators.documents import INFO, STATUS, Feed
from dockstats.session import cached, run_concurrently
from dockstats.sources import inputs, snapshots
from dockstats.sources.tables import Table, TableSpec, Warehouse

log = logging.getLogger(__name__)

_REJECTED_SCHEMA = schemas.build_schema(
    {"verdict"},
    **schemas.get_column_types(schemas.LANDED_DOCUMENTS),
    verdict=schemas.STRING,
    arrival_date=schemas.DATE,
)


def get_snapshot_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the feed's raw snapshot table, `raw_status` or `raw_info`."""
    return warehouse.table(
        snapshots.build_store_spec(f"raw_{feed.kind}", feed.raw_schema)
    )


def read_stored_snapshots(
    warehouse: Warehouse, feed: Feed, days: Days = None
) -> DataFrame:
    """Read the feed's raw snapshot rows, optionally filtered by date."""
    path = get_snapshot_table(warehouse, feed).location.path
    rows = snapshots.read_by_row_date(warehouse.spark, path, feed.raw_schema, days)
    return rows.select(feed.raw_schema.names)


def get_quarantine_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the feed's table of deduplicated rejected payloads, with the reason in `verdict`."""
    name = f"quarantined_{feed.kind}_documents"
    return warehouse.table(
        TableSpec(name, _REJECTED_SCHEMA, "arrival_date", ("feed_id", "capture_id"))
    )


def load_with_quarantine[Result](
    judged: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    load_fn: Callable[[DataFrame], Result],
) -> Result:
    """Run `load_fn` on all documents while quarantining rejected ones, parsing each only once."""
    quarantine_table = get_quarantine_table(warehouse, feed)
    with cached(judged):
        # The count populates the cache. Otherwise both concurrent jobs would parse every document.
        verdict_counts = dict(judged.groupBy("verdict").count().collect())
        log.info("%s documents by verdict: %s", feed.kind, verdict_counts)
        if verdict_counts.keys() <= {"ok"}:
            return load_fn(judged)
        rejected = documents.deduplicate_captures(
            judged.filter(~documents.is_accepted())
        ).withColumn("arrival_date", col("arrived_at").cast("date"))
        result, _ = run_concurrently(
            judged.sparkSession,
            lambda: load_fn(judged),
            lambda: quarantine_table.append_new(rejected, ["capture_id"]),
        )
    return result


def ingest(
    landed_documents: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    grain: str | None = None,
    recency: Sequence[str] = ("captured_at", "capture_id"),
) -> DataFrame:
    """Flatten and upsert the latest valid document for each network and snapshot key.

    A snapshot is only replaced in full, and only by a more recent capture, so out-of-order and
    duplicate documents are safe. Returns the `action` taken for each incoming snapshot.
    """
    upsert_fn = partial(
        store_winners, feed=feed, warehouse=warehouse, grain=grain, recency=recency
    )
    return load_with_quarantine(
        documents.validate_documents(landed_documents, feed), feed, warehouse, upsert_fn
    )


def store_winners(
    judged: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    grain: str | None = None,
    recency: Sequence[str] = ("captured_at", "capture_id"),
) -> DataFrame:
    """Upsert the latest valid snapshots. This is the post-validation step of `ingest`."""
    snapshot_table = get_snapshot_table(warehouse, feed)
    latest_snapshots = documents.get_latest_snapshots(judged, feed)
    keyed_documents = documents.with_snapshot_key(
        judged.filter(documents.is_accepted()), feed
    )
    updates = snapshots.prepare_partitioned_write(
        latest_snapshots, snapshot_table, grain, keyed_documents
    )
    return snapshots.upsert_snapshots(snapshot_table, updates, recency=recency)


def ingest_files(
    spark: SparkSession,
    source: str,
    destination: str,
    feed: Feed,
    grain: str | None = None,
) -> DataFrame:
    """Ingest documents from `source` into the `destination` warehouse and return the stored rows."""
    warehouse = Warehouse(spark, destination)
    ingest(inputs.read_documents(spark, source), feed, warehouse, grain)
    return read_stored_snapshots(warehouse, feed)


def bootstrap_snapshot_store(
    raw_snapshots: DataFrame, feed: Feed, warehouse: Warehouse, grain: str | None = None
) -> None:
    """Initialise the snapshot table from already flattened snapshots, without validating them."""
    snapshot_table = get_snapshot_table(warehouse, feed)
    snapshot_table.overwrite(
        snapshots.prepare_partitioned_write(raw_snapshots, snapshot_table, grain)
    )


def merge_documents(
    landed_documents: DataFrame, warehouse: Warehouse, grain: str | None = None
) -> DataFrame:
    """Merge status documents into a bootstrapped table; return each snapshot's action and totals.

    Capture ids are not comparable across loaders, so only a later capture time replaces a snapshot.
    """
    actions = ingest(
        landed_documents, STATUS, warehouse, grain, recency=["captured_at"]
    )
    key_columns = ["feed_id", "snapshot_key"]
    totals = (
        get_snapshot_table(warehouse, STATUS)
        .read()
        .groupBy(key_columns)
        .agg(
            F.max("captured_at").alias("captured_at"),
            count("entry_no").alias("row_count"),
            zeroifnull(F.sum("num_bikes_available")).alias("bikes_total"),
        )
    )
    return totals.join(actions, key_columns, "left").select(
        *key_columns,
        coalesce("action", lit("kept")).alias("action"),
        "captured_at",
        "row_count",
        "bikes_total",
    )


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest status documents as raw snapshots, one per network and ten-minute slot."""
    source = inputs.table_path(spark, data_dir, "status_feed")
    return ingest_files(
        spark, source, Warehouse.scratch(spark).root, STATUS, snapshots.BULK_GRAIN
    )


def ingest_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest information documents as raw snapshots, one per network and day."""
    source = inputs.table_path(spark, data_dir, "info_feed")
    return ingest_files(spark, source, Warehouse.scratch(spark).root, INFO)


def merge_status_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new status documents and report which raw snapshots were inserted, replaced or kept."""
    warehouse = Warehouse.scratch(spark)
    bootstrap_snapshot_store(
        inputs.raw_status(spark, data_dir), STATUS, warehouse, snapshots.BULK_GRAIN
    )
    return merge_documents(inputs.status_feed(spark, data_dir), warehouse)
