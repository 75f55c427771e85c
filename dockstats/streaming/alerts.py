"""Streaming alerts for sustained stockouts and for counts that exceed a station's capacity."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    pmod,
    spark_partition_id,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from dockstats import schemas
from dockstats.functions import clock, stock
from dockstats.functions.labels import explode_labels
from dockstats.operators.stations import typed_info
from dockstats.operators.status import filter_valid_station_ids, observations
from dockstats.sources import inputs
from dockstats.sources.files import Location
from dockstats.sources.scratch import materialize
from dockstats.sources.tables import SchemaMismatchError, Table, TableSpec, Warehouse
from dockstats.streaming.lateness import (
    get_on_time_observations,
    start_late_rows_stream,
)
from dockstats.streaming.memory import BatchStateStore, shuffles_sized_for
from dockstats.streaming.runs import OutOfOrderError, StreamRun, await_all

# A stockout is emitted once event time has advanced this far past its last slot.
_WATERMARK_DELAY_MINUTES = 120

# Between one and two slots, so consecutive slots share a session and a missing slot ends it.
_SESSION_GAP_MINUTES = 15

# Counts and capacities may arrive a day late, and a row exactly on the watermark would be dropped.
_MAX_WATERMARK_DELAY = "24 hours 1 minute"

STOCKOUT_ALERTS = TableSpec(
    "stockout_alerts",
    schemas.build_schema(
        station_id=schemas.INT,
        kind=schemas.STRING,
        first_slot=schemas.TIMESTAMP_NTZ,
        last_slot=schemas.TIMESTAMP_NTZ,
        slots=schemas.LONG,
        date=schemas.DATE,
    ),
    "date",
    ("station_id",),
)

CAPACITY_BREACHES = TableSpec(
    "capacity_breaches",
    schemas.build_schema(
        capture_id=schemas.LONG,
        entry_no=schemas.INT,
        info_capture_id=schemas.LONG,
        info_entry_no=schemas.INT,
        station_id=schemas.INT,
        captured_at=schemas.TIMESTAMP_NTZ,
        reported_total=schemas.LONG,
        capacity=schemas.LONG,
        date=schemas.DATE,
    ),
    "date",
    ("station_id",),
)


def start_stockout_alerts(
    source: str, run: StreamRun, min_slots: int = 3
) -> list[StreamingQuery]:
    """Append each closed session in which a station was empty or full for at least `min_slots`."""
    raw_status = run.read(source, schemas.RAW_STATUS)
    # Non-stockout rows must also advance the watermark, and a filter would be pushed below it.
    stockout_kind = explode_labels(empty=stock.is_empty(), full=stock.is_full())
    session_window = F.session_window("event_time", f"{_SESSION_GAP_MINUTES} minutes")
    stockouts_df = (
        filter_valid_station_ids(get_on_time_observations(raw_status))
        .withWatermark(
            "event_time", f"{_WATERMARK_DELAY_MINUTES - _SESSION_GAP_MINUTES} minutes"
        )
        .select("station_id", "slot_no", "event_time", stockout_kind.alias("kind"))
        .groupBy("station_id", "kind", session_window)
        .agg(
            clock.slot_date(F.min("slot_no")).alias("date"),
            clock.slot_start(F.min("slot_no")).alias("first_slot"),
            clock.slot_start(F.max("slot_no")).alias("last_slot"),
            (F.max("slot_no") - F.min("slot_no") + 1).alias("slots"),
        )
        .filter(col("slots") >= min_slots)
    )

    def append_batch(batch_df: DataFrame, warehouse: Warehouse, _: int) -> None:
        warehouse.table(STOCKOUT_ALERTS).append_new(
            batch_df, ["station_id", "kind", "first_slot"]
        )

    name = "stockout_alerts"
    return [
        run.start_batches(name, stockouts_df, append_batch),
        start_late_rows_stream(name, raw_status, run),
    ]


def union_counts_and_capacities(
    raw_status: DataFrame, raw_info: DataFrame
) -> DataFrame:
    """Union both feeds into one stream where each row has a `reported_total` or a `capacity`."""
    common_columns = ["station_id", "captured_at", "capture_id", "entry_no"]
    totals_df = observations(raw_status).withColumn(
        "total", expr("bikes + docks + disabled")
    )
    # Capacity is at least 1, so a total that is null or at most 1 can never exceed it.
    status_df = _filter_recent_with_watermark(
        totals_df.filter(col("total") > 1)
    ).select(*common_columns, col("total").alias("reported_total"))
    info_df = (
        _filter_recent_with_watermark(typed_info(raw_info).filter(col("capacity") > 0))
        .select(*common_columns, "event_time", "capacity")
        .dropDuplicates(["capture_id", "entry_no", "event_time"])
        .drop("event_time")
    )
    return status_df.unionByName(info_df, allowMissingColumns=True)


def match_breaches(
    counts_df: DataFrame, capacities_df: DataFrame, shards: int = 8
) -> DataFrame:
    """Return counts that exceed a capacity published for the station in the preceding 24 hours.

    Both inputs are rows of `union_counts_and_capacities`. To handle skew from an ID shared by many
    units, the join key also includes the date and a salt (`shard`). The much smaller information
    side is replicated to match.
    """
    capture_date = col("captured_at").cast("date")
    salt = pmod(F.hash("capture_id", "entry_no", spark_partition_id()), shards)
    status_df = (
        counts_df.filter("reported_total IS NOT NULL")
        .drop("capacity")
        .withColumns({"date": capture_date, "shard": salt})
    )
    info_df = (
        capacities_df.filter("capacity IS NOT NULL")
        .withColumn(
            "info_date", explode(array(capture_date, date_add(capture_date, 1)))
        )
        .select(
            col("station_id").alias("info_station_id"),
            "info_date",
            explode(lit(list(range(shards)))).alias("info_shard"),
            col("captured_at").alias("published_at"),
            col("capture_id").alias("info_capture_id"),
            col("entry_no").alias("info_entry_no"),
            "capacity",
        )
    )
    exceeds_recent_capacity = expr(
        """station_id = info_station_id AND date = info_date AND shard = info_shard
        AND reported_total > capacity
        AND captured_at >= published_at AND captured_at < published_at + INTERVAL 24 HOURS"""
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it would broadcast.
    breaches_df = status_df.join(info_df.hint("merge"), exceeds_recent_capacity)
    return breaches_df.select(CAPACITY_BREACHES.schema.names)


def track_breaches(
    batch_df: DataFrame,
    state_store: BatchStateStore,
    breaches_table: Table,
    shards: int,
) -> None:
    """Append a batch's new breaches, and retain in state the rows that later batches can match."""
    state_df = state_store.recall()
    captured_at = col("captured_at")
    combined_df = state_df.unionByName(batch_df)
    state_stats = _get_batch_stats(state_df)
    combined_stats = _get_batch_stats(combined_df)
    if (watermark := _compute_watermark(state_stats)) is not None:
        if out_of_order_count := batch_df.filter(captured_at < watermark).count():
            raise OutOfOrderError(out_of_order_count, state_store.batch_id)

    breaches_df = match_breaches(batch_df, combined_df, shards)
    if state_stats.size:
        breaches_df = breaches_df.union(match_breaches(state_df, batch_df, shards))
    if (watermark := _compute_watermark(combined_stats)) is not None:
        retention = expr("IF(capacity IS NULL, INTERVAL 0 HOURS, INTERVAL 24 HOURS)")
        combined_df = combined_df.filter(captured_at + retention >= watermark)
    with shuffles_sized_for(breaches_table.spark, combined_stats.size):
        # Deduplicating only the few breaches avoids a second shuffle of all status rows.
        key_columns = ["capture_id", "entry_no", "info_capture_id", "info_entry_no"]
        breaches_table.append_new(breaches_df.distinct(), key_columns)
        state_store.keep(combined_df)


def _get_batch_stats(df: DataFrame) -> Row:
    """Return the row count (`size`) and each feed's latest capture time in seconds (`newest`)."""
    max_capture_seconds = (
        clock.to_wall_seconds(F.max(when(col(column).isNotNull(), col("captured_at"))))
        for column in ("reported_total", "capacity")
    )
    return df.agg(
        count("*").alias("size"), array(*max_capture_seconds).alias("newest")
    ).first()


def _compute_watermark(stats: Row) -> Column | None:
    """Return the minimum watermark of the two feeds, or None until both have produced rows."""
    if None in stats.newest:
        return None
    slower_feed_time = clock.from_wall_seconds(lit(min(stats.newest)))
    return slower_feed_time - expr(f"INTERVAL {_MAX_WATERMARK_DELAY}")


def _filter_recent_with_watermark(df: DataFrame) -> DataFrame:
    """Keep valid stations' rows that arrived within 24 hours, with a watermark that drops none."""
    return (
        filter_valid_station_ids(df)
        .filter("arrived_at <= captured_at + INTERVAL 24 HOURS")
        .withColumn("event_time", clock.event_time(col("captured_at")))
        .withWatermark("event_time", _MAX_WATERMARK_DELAY)
    )


def start_capacity_breaches(
    source: str, info_source: str, run: StreamRun, shards: int = 8
) -> list[StreamingQuery]:
    """Join the status and information streams, and append each breach exactly once.

    Each station ID is salted across `shards` tasks. Increase it for a heavily skewed ID on a large
    cluster; it is fixed for the lifetime of the checkpoint.
    """
    stored_shards = Location(run.spark, f"{run.checkpoint}/breach_shards").record_once(
        str(shards)
    )
    if stored_shards != str(shards):
        raise SchemaMismatchError(
            f"{run.checkpoint} was begun with {stored_shards} shards, not {shards}"
        )
    streams = run.read(source, schemas.RAW_STATUS), run.read(
        info_source, schemas.RAW_INFO
    )

    def process_batch(batch_df: DataFrame, warehouse: Warehouse, batch_id: int) -> None:
        state_store = BatchStateStore(
            f"{run.checkpoint}/matchable_rows", batch_df, batch_id
        )
        track_breaches(
            materialize(batch_df),
            state_store,
            warehouse.table(CAPACITY_BREACHES),
            shards,
        )

    return [
        run.start_batches(
            "capacity_breaches", union_counts_and_capacities(*streams), process_batch
        )
    ]


def stream_stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every completed period of at least 30 minutes in which a station was empty or full."""
    run = StreamRun.trial(spark)
    await_all(
        start_stockout_alerts(inputs.table_path(spark, data_dir, "raw_status"), run)
    )
    return run.warehouse.table(STOCKOUT_ALERTS).read().drop("date")


def stream_capacity_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status counts that exceed the station's recently published capacity."""
    run = StreamRun.trial(spark)
    paths = (
        inputs.table_path(spark, data_dir, name) for name in ("raw_status", "raw_info")
    )
    await_all(start_capacity_breaches(*paths, run))
    return run.warehouse.table(CAPACITY_BREACHES).read().drop("date")
