"""Ingest raw response files from a landing folder and record each file's outcome."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit, regexp_extract, when

from dockstats import schemas
from dockstats.functions import text
from dockstats.operators import documents
from dockstats.operators.documents import INFO, STATUS, Feed
from dockstats.plans.pipeline.ingest import (
    load_with_quarantine,
    get_snapshot_table,
    store_winners,
)
from dockstats.session import run_concurrently
from dockstats.sources import inputs
from dockstats.sources.files import Location
from dockstats.sources.scratch import materialize
from dockstats.sources.snapshots import with_partition_column
from dockstats.sources.tables import TableSpec, Warehouse

_SNAPSHOT_KEY_COLUMNS = ["feed_id", "snapshot_key"]
_FILE_COLUMNS = ["feed_kind", "capture_id", *_SNAPSHOT_KEY_COLUMNS, "date"]

# Partitioned by feed kind and the key's numeric prefix, so a snapshot's files share a partition.
FILE_OUTCOMES = TableSpec(
    "landed_files",
    schemas.build_schema(
        {"feed_kind", "capture_id", "outcome"},
        feed_kind=schemas.STRING,
        capture_id=schemas.LONG,
        feed_id=schemas.LONG,
        snapshot_key=schemas.STRING,
        date=schemas.DATE,
        outcome=schemas.STRING,
        stored_capture_id=schemas.LONG,
        stored_rows=schemas.LONG,
        filed_under=schemas.STRING,
    ),
    "filed_under",
    tuple(_SNAPSHOT_KEY_COLUMNS),
)


def ingest_landing_folder(
    landing_dir: str, warehouse: Warehouse, grain: str | None = None
) -> None:
    """Ingest the response files under `status_feed` and `info_feed`, and record their outcomes.

    See `inputs.files_as_documents` for the file naming convention. Each file is 'rejected' and
    quarantined, 'stored' as its snapshot, or 'superseded' by the capture `stored_capture_id`.
    Files with unparseable names are also rejected. This operation is idempotent.
    """
    spark, feeds = warehouse.spark, (STATUS, INFO)
    tasks = (
        partial(
            _ingest_feed_folder, f"{landing_dir}/{f.kind}_feed", f, warehouse, grain
        )
        for f in feeds
    )
    for feed, files in zip(feeds, run_concurrently(spark, *tasks)):
        if files is not None:
            _record_outcomes(files, feed, warehouse)


def _ingest_feed_folder(
    folder: str, feed: Feed, warehouse: Warehouse, grain: str | None
) -> DataFrame | None:
    """Ingest a feed's files; return them with an `accepted` flag, or None if there is no folder."""
    spark = warehouse.spark
    if not Location(spark, folder).exists():
        return None

    def load_documents(judged: DataFrame) -> DataFrame:
        store_winners(judged, feed, warehouse, grain)
        key_prefix = regexp_extract("snapshot_key", "^[0-9]{8}", 0)
        file_metadata = documents.with_snapshot_key(judged, feed).withColumns(
            {
                "feed_kind": lit(feed.kind),
                "date": text.to_date(col("date")),
                "filed_under": concat(lit(feed.kind), key_prefix),
                "accepted": documents.is_accepted(),
            }
        )
        return materialize(
            file_metadata.select(*_FILE_COLUMNS, "filed_under", "accepted").distinct()
        )

    files = inputs.read_landing_folder(spark, folder)
    return load_with_quarantine(
        documents.validate_documents(files, feed), feed, warehouse, load_documents
    )


def _record_outcomes(files: DataFrame, feed: Feed, warehouse: Warehouse) -> None:
    """Upsert outcomes for these files and for earlier files with the same snapshot keys."""
    outcomes_table = warehouse.table(FILE_OUTCOMES).for_update()
    snapshot_table = get_snapshot_table(warehouse, feed)
    existing = outcomes_table.read(outcomes_table.partitions_of(files))
    previous_files = (
        existing.join(files, _SNAPSHOT_KEY_COLUMNS, "left_semi")
        .join(files, "capture_id", "left_anti")
        .withColumn("accepted", col("outcome") != "rejected")
    )
    stored_captures = (
        snapshot_table.read(
            snapshot_table.partitions_of(with_partition_column(files, snapshot_table))
        )
        .groupBy(_SNAPSHOT_KEY_COLUMNS)
        .agg(
            F.max("capture_id").alias("stored_capture_id"),
            count("entry_no").alias("entries"),
        )
    )
    is_stored = expr("accepted AND capture_id = stored_capture_id")
    outcome = when(is_stored, "stored").when(col("accepted"), "superseded")
    outcomes = (
        files.union(previous_files.select(files.columns))
        .join(stored_captures, _SNAPSHOT_KEY_COLUMNS, "left")
        .withColumn("outcome", outcome.otherwise("rejected"))
        .withColumn("stored_rows", when(is_stored, col("entries")).otherwise(0))
    )
    outcomes_table.upsert(
        outcomes.select(existing.columns).subtract(existing),
        ["feed_kind", "capture_id"],
    )


def read_file_outcomes(warehouse: Warehouse) -> DataFrame:
    """Read the ingestion outcome of every landed file."""
    return warehouse.read(FILE_OUTCOMES).drop("filed_under")
