"""Steps that flatten landed documents into raw rows. Superseded documents are included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json

from dockstats import schemas
from dockstats.functions import clock
from dockstats.operators import documents
from dockstats.operators.documents import INFO, STATUS, Feed
from dockstats.sources import inputs

_CAPTURE_COLUMNS = ["capture_id", "feed_id", "captured_at"]
_ENTRY_COLUMNS = ["capture_id", "entry_no", "station_id"]


def _get_accepted_documents(landed_df: DataFrame, feed: Feed) -> DataFrame:
    return documents.deduplicate_captures(
        documents.validate_documents(landed_df, feed).filter(documents.is_accepted())
    )


def _extract_source_entries(landed_df: DataFrame, feed: Feed) -> DataFrame:
    entries_df = documents.entries(_get_accepted_documents(landed_df, feed)).filter(
        col("entry_no").isNotNull()
    )
    return entries_df.select(*_CAPTURE_COLUMNS, "entry_no", *feed.entry.names)


def _flatten_to_raw_rows(landed_df: DataFrame, feed: Feed) -> DataFrame:
    raw_df = documents.flatten_documents(
        documents.with_snapshot_key(_get_accepted_documents(landed_df, feed), feed),
        feed,
    )
    return raw_df.filter(col("entry_no").isNotNull())


def _load_timestamped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    status_df, info_df = (
        documents.with_snapshot_key(read_feed(spark, data_dir), feed).withColumn(
            "feed_kind", lit(feed.kind)
        )
        for read_feed, feed in ((inputs.status_feed, STATUS), (inputs.info_feed, INFO))
    )
    return status_df.unionByName(info_df, allowMissingColumns=True)


def scan_status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read station entries from accepted status documents, serializing the vehicle list as JSON."""
    vehicles_json = to_json("vehicle_types_available", {"ignoreNullFields": "false"})
    entries_df = _extract_source_entries(inputs.status_feed(spark, data_dir), STATUS)
    return entries_df.withColumn("vehicle_types_available", vehicles_json)


def scan_info_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read station entries from accepted information documents."""
    return _extract_source_entries(inputs.info_feed(spark, data_dir), INFO)


def flatten_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted status documents, before deduplication to the latest per slot."""
    return _flatten_to_raw_rows(inputs.status_feed(spark, data_dir), STATUS)


def flatten_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted information documents, before deduplication to the latest per day."""
    return _flatten_to_raw_rows(inputs.info_feed(spark, data_dir), INFO)


def optional_last_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status entry's `last_reported` value, or null if the key is missing."""
    return flatten_status(spark, data_dir).select(*_ENTRY_COLUMNS, "last_reported")


def pivot_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each status entry's vehicle list into one count column per known type."""
    return flatten_status(spark, data_dir).select(
        *_ENTRY_COLUMNS, *schemas.VEHICLE_COUNT_FIELDS
    )


def round_to_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each status document's capture time to the nearest ten-minute slot."""
    slot = clock.slot_start(clock.nearest_slot(col("captured_at")))
    return inputs.status_feed(spark, data_dir).select(
        *_CAPTURE_COLUMNS, slot.alias("slot")
    )


def stamp_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date assigned to each document's rows, plus the hour and minute for status."""
    documents_df = _load_timestamped_documents(spark, data_dir)
    return documents_df.select("feed_kind", *_CAPTURE_COLUMNS, "date", "hour", "minute")


def snapshot_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot key each document in either feed would be stored under."""
    documents_df = _load_timestamped_documents(spark, data_dir)
    return documents_df.select(
        "feed_kind", *_CAPTURE_COLUMNS, "key_override", "snapshot_key"
    )
