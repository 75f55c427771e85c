"""Expire old raw snapshots and track which days can no longer be rebuilt from them."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from dockstats import schemas
from dockstats.functions import text
from dockstats.operators.documents import INFO, STATUS, Feed
from dockstats.plans.pipeline.ingest import bootstrap_snapshot_store, get_snapshot_table
from dockstats.session import run_concurrently
from dockstats.sources import inputs
from dockstats.sources.scratch import materialize
from dockstats.sources.snapshots import BULK_GRAIN, PARTITION_COLUMN
from dockstats.sources.tables import Table, TableSpec, Warehouse

RETENTION_DAYS = 30

_SNAPSHOT_KEY_COLUMNS = ["feed_id", "snapshot_key"]
_EXPIRED_SCHEMA = schemas.build_schema(
    feed_id=schemas.LONG,
    snapshot_key=schemas.STRING,
    written_at=schemas.TIMESTAMP_NTZ,
    date=schemas.DATE,
    row_count=schemas.LONG,
    written_on=schemas.DATE,
)


def get_expired_snapshots_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the audit table of a feed's deleted snapshots, with their row counts per date."""
    name = f"expired_{feed.kind}_snapshots"
    return warehouse.table(
        TableSpec(name, _EXPIRED_SCHEMA, "written_on", tuple(_SNAPSHOT_KEY_COLUMNS))
    )


def expire(
    warehouse: Warehouse,
    feed: Feed,
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
) -> None:
    """Delete a feed's snapshots that were last written `retention_days` or more before `as_of`.

    Only partitions containing expired snapshots are rewritten. Snapshots are recorded in the audit
    table before deletion, so an interrupted run can be retried and rerunning a completed one is a
    no-op.
    """
    table = get_snapshot_table(warehouse, feed).for_update()
    cutoff = expr(f"TIMESTAMP_NTZ '{as_of - timedelta(days=retention_days)}'")
    candidate_partitions = table.partitions_of(
        table.read().filter(col("arrived_at") <= cutoff)
    )
    candidates = materialize(
        _summarise_snapshots(table.read(candidate_partitions)).filter(
            col("begun_at") <= cutoff
        )
    )
    expired = candidates.filter(col("written_at") <= cutoff)
    if not (affected_partitions := table.partitions_of(expired)):
        return
    audit_rows = expired.withColumn("written_on", col("written_at").cast("date"))
    get_expired_snapshots_table(warehouse, feed).append_new(
        audit_rows, [*_SNAPSHOT_KEY_COLUMNS, "written_at", "date"]
    )
    # An old row is retained only if its snapshot also has a row after the cutoff. This is rare, and
    # materializing the keys lets Spark see when it can broadcast them and not shuffle expired rows.
    retained_keys = materialize(
        candidates.filter(col("written_at") > cutoff).select(_SNAPSHOT_KEY_COLUMNS)
    )
    has_snapshot_key = expr("feed_id IS NOT NULL AND snapshot_key IS NOT NULL")
    is_old = has_snapshot_key & (col("arrived_at") <= cutoff).eqNullSafe(True)
    stored_rows = table.read(affected_partitions)
    retained_old_rows = stored_rows.filter(is_old).join(
        retained_keys, _SNAPSHOT_KEY_COLUMNS, "left_semi"
    )
    table.replace_partitions(
        stored_rows.filter(~is_old).unionByName(retained_old_rows), affected_partitions
    )


def _summarise_snapshots(stored_rows: DataFrame) -> DataFrame:
    """Return the `row_count` and earliest arrival time (`begun_at`) per snapshot and date.

    `written_at` is the latest arrival time across all of the snapshot's rows.
    """
    written_at = F.max(F.max("arrived_at")).over(
        Window.partitionBy(_SNAPSHOT_KEY_COLUMNS)
    )
    by_date = stored_rows.groupBy(
        PARTITION_COLUMN,
        *_SNAPSHOT_KEY_COLUMNS,
        text.to_date(col("date")).alias("date"),
    )
    return by_date.agg(
        count("entry_no").alias("row_count"),
        F.min("arrived_at").alias("begun_at"),
        written_at.alias("written_at"),
    )


def audit_retention(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return expired and kept counts per network and date, marked 'intact', 'partial' or 'gone'."""
    summaries = {
        "expired": get_expired_snapshots_table(warehouse, feed).read(),
        "kept": _summarise_snapshots(get_snapshot_table(warehouse, feed).read()),
    }
    combined = reduce(
        DataFrame.union,
        (
            df.select(
                *_SNAPSHOT_KEY_COLUMNS, "date", "row_count", lit(label).alias("side")
            )
            for label, df in summaries.items()
        ),
    )
    state = expr(
        "CASE WHEN rows_expired = 0 THEN 'intact' WHEN rows_kept = 0 THEN 'gone' ELSE 'partial' END"
    )
    return (
        combined.filter(col("row_count") > 0)
        .groupBy(lit(feed.kind).alias("feed_kind"), "feed_id", "date")
        .agg(
            *(
                expr(f"sum(IF(side = '{label}', row_count, 0)) AS rows_{label}")
                for label in summaries
            ),
            *(
                expr(f"count_if(side = '{label}') AS snapshots_{label}")
                for label in summaries
            ),
        )
        .withColumn("state", state)
    )


def expire_raw_snapshots(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2023, 5, 1, 12),
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Apply the retention policy to a copy of the raw data and audit it per network and date."""
    warehouse = Warehouse.scratch(spark)

    def simulate_retention(feed: Feed, raw_snapshots: DataFrame) -> DataFrame:
        bootstrap_snapshot_store(raw_snapshots, feed, warehouse, BULK_GRAIN)
        expire(warehouse, feed, as_of, retention_days)
        return audit_retention(warehouse, feed)

    status_audit, info_audit = run_concurrently(
        spark,
        partial(simulate_retention, STATUS, inputs.raw_status(spark, data_dir)),
        partial(simulate_retention, INFO, inputs.raw_info(spark, data_dir)),
    )
    return status_audit.union(info_audit)
