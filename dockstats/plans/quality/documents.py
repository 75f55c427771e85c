"""Validate and profile landed documents, before ingestion accepts or rejects them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    bool_or,
    coalesce,
    col,
    count_distinct,
    expr,
    flatten,
    get,
    is_variant_null,
    lit,
    map_entries,
    max_by,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
    zeroifnull,
)

from dockstats.operators import documents
from dockstats.operators.documents import INFO, STATUS, Feed
from dockstats.plans.pipeline.ingest import load_with_quarantine
from dockstats.session import run_concurrently
from dockstats.sources import inputs
from dockstats.sources.scratch import materialize
from dockstats.sources.tables import Warehouse


def validate(landed_docs: DataFrame, feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Quarantine documents that fail schema validation and return each capture's verdict."""

    def count_copies(validated: DataFrame) -> DataFrame:
        return materialize(
            validated.groupBy("capture_id", "feed_id", "verdict", "entries").count()
        )

    verdicts = documents.validate_documents(landed_docs, feed).drop("stations")
    return load_with_quarantine(verdicts, feed, warehouse, count_copies).select(
        lit(feed.kind).alias("feed_kind"),
        "capture_id",
        "feed_id",
        col("count").alias("copies"),
        "verdict",
        "entries",
    )


def find_lost_snapshots(landed_docs: DataFrame, feed: Feed) -> DataFrame:
    """Find snapshots that were never stored because all of their captures were rejected.

    Most rejections are covered by another capture, so only these are worth repairing manually.
    """
    last_verdict = max_by("verdict", struct("captured_at", "capture_id"))
    return (
        documents.with_snapshot_key(
            documents.validate_documents(landed_docs, feed), feed
        )
        .groupBy(lit(feed.kind).alias("feed_kind"), "feed_id", "snapshot_key")
        .agg(
            bool_or(documents.is_accepted()).alias("is_stored"),
            count_distinct("capture_id").alias("rejected_captures"),
            F.max("captured_at").alias("last_captured_at"),
            last_verdict.alias("last_verdict"),
        )
        .filter(~col("is_stored"))
        .drop("is_stored")
    )


def _count_keys_per_document(landed_docs: DataFrame) -> DataFrame:
    """Add each document's count of object entries (`entries`) and their key counts (`tallies`).

    `tallies` holds the number of entries for each (`key`, `is_null`) pair. Keys are sorted and
    run-length encoded, which stays cheap even if every entry has different keys.
    """

    def extract_keys(entry: Column) -> Column:
        return map_entries(
            transform_values(entry, lambda _, value: is_variant_null(value))
        )

    def mark_run_end(key: Column, i: Column) -> Column:
        return when(~key.eqNullSafe(get("sorted_keys", i + 1)), i)

    def encode_run(end: Column, i: Column) -> Column:
        key = get("sorted_keys", end)
        prev_end = coalesce(get("run_ends", i - 1), lit(-1))
        return struct(
            key["key"].alias("key"),
            key["value"].alias("is_null"),
            (end - prev_end).alias("entries"),
        )

    return (
        documents.parsed(landed_docs)
        .withColumn(
            "listed", array_compact(documents.extract_stations("map<string,variant>"))
        )
        .withColumn("entries", array_size("listed"))
        .withColumn(
            "sorted_keys", sort_array(flatten(transform("listed", extract_keys)))
        )
        .withColumn("run_ends", array_compact(transform("sorted_keys", mark_run_end)))
        .withColumn("tallies", transform("run_ends", encode_run))
    )


def count_entry_keys(landed_docs: DataFrame, feed: Feed) -> DataFrame:
    """Count the station entries in which each key is present, missing or null, per day.

    Every document with a station list is counted once, whether or not it matches the schema.
    """
    # Deduplicate after reducing documents to key counts, to avoid shuffling payloads.
    doc_key_counts = documents.deduplicate_captures(
        _count_keys_per_document(landed_docs)
    ).select(
        "captured_at",
        "feed_id",
        "entries",
        posexplode_outer("tallies").alias("pos", "tally"),
    )
    # Add each document to the daily total once: on its first key, or a null key if it has none.
    daily_key_counts = materialize(
        doc_key_counts.groupBy(
            col("captured_at").cast("date").alias("date"), "tally.key"
        ).agg(
            F.sum("tally.entries").alias("entries_with_key"),
            F.sum(expr("IF(tally.is_null, tally.entries, 0)")).alias("null_values"),
            count_distinct("feed_id").alias("feeds"),
            F.sum(when(zeroifnull("pos") == 0, col("entries"))).alias("entries_begun"),
        )
    )
    daily_totals = daily_key_counts.groupBy("date").agg(
        F.sum("entries_begun").alias("entries")
    )
    return (
        daily_key_counts.filter(col("key").isNotNull())
        .join(daily_totals, "date")
        .select(
            lit(feed.kind).alias("feed_kind"),
            "date",
            col("key").alias("entry_key"),
            "entries_with_key",
            "null_values",
            (col("entries") - col("entries_with_key")).alias("entries_without_key"),
            "feeds",
            col("key").isin(feed.entry.names).alias("is_declared"),
        )
    )


def validate_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation verdict for every landed document in both feeds."""
    warehouse = Warehouse.scratch(spark)
    status, info = run_concurrently(
        spark,
        lambda: validate(inputs.status_feed(spark, data_dir), STATUS, warehouse),
        lambda: validate(inputs.info_feed(spark, data_dir), INFO, warehouse),
    )
    return status.unionByName(info)


def quarantine_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots in both feeds for which every capture was rejected."""
    status = find_lost_snapshots(inputs.status_feed(spark, data_dir), STATUS)
    return status.unionByName(
        find_lost_snapshots(inputs.info_feed(spark, data_dir), INFO)
    )


def feed_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station entry keys per day to detect schema drift: new, dropped and null fields."""
    status, info = run_concurrently(
        spark,
        lambda: count_entry_keys(inputs.status_feed(spark, data_dir), STATUS),
        lambda: count_entry_keys(inputs.info_feed(spark, data_dir), INFO),
    )
    return status.unionByName(info)
