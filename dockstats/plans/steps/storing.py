"""The pipeline's table read and write steps, each run in a scratch warehouse."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from dockstats.days import PRICE_CHANGE
from dockstats.operators.documents import INFO, STATUS, Feed
from dockstats.operators.stations import current_stations
from dockstats.plans.pipeline import staging
from dockstats.plans.pipeline.ingest import ingest, get_snapshot_table
from dockstats.plans.pipeline.refresh import create_core_tables, refresh
from dockstats.plans.pipeline.repair import is_after_nightly_cutoff
from dockstats.sources import inputs
from dockstats.sources.snapshots import BULK_GRAIN, key_matches_date
from dockstats.sources.tables import Warehouse


def _ingest_and_list_snapshots(landed_df: DataFrame, feed: Feed) -> DataFrame:
    """Ingest documents and list the stored snapshots, including those with no entries."""
    warehouse = Warehouse.scratch(landed_df.sparkSession)
    ingest(landed_df, feed, warehouse, BULK_GRAIN)
    snapshots_df = get_snapshot_table(warehouse, feed).read()
    group_columns = ["feed_id", "snapshot_key", "capture_id", "captured_at"]
    return snapshots_df.groupBy(group_columns).agg(count("entry_no").alias("entries"))


def land_status_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the status feed and list each stored snapshot with its selected capture."""
    return _ingest_and_list_snapshots(inputs.status_feed(spark, data_dir), STATUS)


def land_info_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the information feed and list each stored snapshot with its selected capture."""
    return _ingest_and_list_snapshots(inputs.info_feed(spark, data_dir), INFO)


def ensure_tables(
    spark: SparkSession, data_dir: str, day: date = PRICE_CHANGE
) -> DataFrame:
    """Reopen the core tables after an initial refresh and return their layouts and row counts."""
    warehouse = Warehouse.scratch(spark)
    refresh(
        inputs.raw_status(spark, data_dir),
        inputs.raw_info(spark, data_dir),
        warehouse,
        day,
    )
    table_summaries = (
        table.read().agg(
            lit(table.spec.name).alias("table_name"),
            lit(len(table.spec.schema)).alias("column_count"),
            lit(table.spec.partition_by).cast("string").alias("partitioned_by"),
            lit(", ".join(table.spec.cluster_by)).alias("clustered_by"),
            count("*").alias("row_count"),
        )
        for table in create_core_tables(warehouse)
    )
    return reduce(DataFrame.union, table_summaries)


def append_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append typed status in two batches: rows that met the nightly cutoff, then late arrivals."""
    table = Warehouse.scratch(spark).table(staging.STAGED_STATUS)
    raw_status = inputs.raw_status(spark, data_dir).filter(key_matches_date())
    for batch_filter in (~is_after_nightly_cutoff(), is_after_nightly_cutoff()):
        table.append(staging.cast_status(raw_status.filter(batch_filter)))
    return table.read()


def replace_partition(
    spark: SparkSession, data_dir: str, day: date = PRICE_CHANGE
) -> DataFrame:
    """Stage status rows that met the nightly cutoff, then reload one day from all its files."""
    warehouse = Warehouse.scratch(spark)
    raw_status = inputs.raw_status(spark, data_dir)
    staging.load_status(raw_status.filter(~is_after_nightly_cutoff()), warehouse)
    staging.load_status(raw_status, warehouse, day)
    return warehouse.table(staging.STAGED_STATUS).read()


def overwrite_table(
    spark: SparkSession, data_dir: str, day: date = PRICE_CHANGE
) -> DataFrame:
    """Load one day's station dimension, then overwrite it with each station's latest record."""
    warehouse = Warehouse.scratch(spark)
    raw_info = inputs.raw_info(spark, data_dir)
    staging.load_info(raw_info, warehouse, day)
    table = warehouse.table(staging.STAGED_INFO)
    table.overwrite(current_stations(raw_info))
    return table.read()


def scan_table_partition(
    spark: SparkSession, data_dir: str, day: date = PRICE_CHANGE
) -> DataFrame:
    """Stage all status rows, then read one date partition without scanning the others."""
    warehouse = Warehouse.scratch(spark)
    staging.load_status(inputs.raw_status(spark, data_dir), warehouse)
    return warehouse.table(staging.STAGED_STATUS).read([day])


def scan_table(
    spark: SparkSession, data_dir: str, day: date = PRICE_CHANGE
) -> DataFrame:
    """Read the full station dimension used by the given day's availability build."""
    return staging.stage_info(spark, data_dir, [day])
