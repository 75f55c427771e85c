"""Alerts for stations that stop reporting in the status stream.

State is a table of *presence intervals*: periods in which a station had no reporting gap longer
than an hour. Alerts are the gaps between intervals. A keyed state function would send every row of
an ID through one task, whereas intervals come from an aggregation that reduces skewed IDs early.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead, lit
from pyspark.sql.streaming import StreamingQuery

from dockstats import schemas
from dockstats.functions import clock
from dockstats.operators.status import filter_valid_station_ids
from dockstats.sources import inputs
from dockstats.sources.scratch import materialize
from dockstats.sources.tables import Table, TableSpec, Warehouse
from dockstats.streaming.lateness import (
    ALLOWED_DELAY_SLOTS,
    get_on_time_observations,
    start_late_rows_stream,
)
from dockstats.streaming.runs import OutOfOrderError, StreamRun, await_all

# A station is silent when consecutive observations are more than this many slots apart.
_SILENCE_THRESHOLD_SLOTS = clock.SLOTS_PER_HOUR

_INTERVAL_COLUMNS = ["station_id", "first", "last"]

SILENCE_ALERTS = TableSpec(
    "silence_alerts",
    schemas.build_schema(
        station_id=schemas.INT,
        last_seen=schemas.TIMESTAMP_NTZ,
        back_at=schemas.TIMESTAMP_NTZ,
        silent_minutes=schemas.LONG,
        date=schemas.DATE,
    ),
    "date",
    ("station_id",),
)

# Batches alternate between two partitions, so a retried batch reads the same previous state.
_PRESENCE_INTERVALS = TableSpec(
    "presences",
    schemas.build_schema(
        station_id=schemas.INT, first=schemas.INT, last=schemas.INT, turn=schemas.INT
    ),
    "turn",
)


def start_silent_stations(source: str, run: StreamRun) -> list[StreamingQuery]:
    """Open `silence_alerts` as the watermark advances and close them when stations report again."""

    def process_batch(batch_df: DataFrame, warehouse: Warehouse, batch_id: int) -> None:
        state_table = Warehouse(warehouse.spark, run.checkpoint).table(
            _PRESENCE_INTERVALS
        )
        track_silences(batch_df, batch_id, state_table, warehouse.table(SILENCE_ALERTS))

    name = "silent_stations"
    raw_status = run.read(source, schemas.RAW_STATUS)
    observations_df = filter_valid_station_ids(
        get_on_time_observations(raw_status)
    ).select("station_id", "slot_no")
    return [
        run.start_batches(name, observations_df, process_batch),
        start_late_rows_stream(name, raw_status, run),
    ]


def track_silences(
    batch_df: DataFrame, batch_id: int, state_table: Table, alerts_table: Table
) -> None:
    """Merge a batch of observations into the presence intervals and apply the alert changes."""
    state_partition = batch_id % 2
    state_df = state_table.for_update().read([1 - state_partition])
    previous_watermark = _get_watermark_slot(state_df)
    # An interval can be evicted once no on-time row can fall in the gap after it.
    retained_df = _with_next_interval_start(state_df).filter(
        coalesce(col("back") > previous_watermark, lit(True))
    )

    by_hour = batch_df.groupBy(
        "station_id", clock.floor_div(col("slot_no"), _SILENCE_THRESHOLD_SLOTS)
    )
    hourly_df = by_hour.agg(
        F.min("slot_no").alias("first"), F.max("slot_no").alias("last")
    )
    existing_df = retained_df.select(_INTERVAL_COLUMNS)
    new_df = materialize(hourly_df.select(_INTERVAL_COLUMNS))
    if previous_watermark and (
        out_of_order_count := new_df.filter(col("first") < previous_watermark).count()
    ):
        raise OutOfOrderError(out_of_order_count, batch_id)
    state_table.replace_partitions(
        _merge_intervals(existing_df.union(new_df)).withColumn(
            "turn", lit(state_partition)
        ),
        [state_partition],
    )

    merged_df = state_table.read([state_partition])
    previous_alerts_df = _build_alerts(retained_df, previous_watermark)
    current_alerts_df = _build_alerts(
        _with_next_interval_start(merged_df), _get_watermark_slot(merged_df)
    )
    alerts_table.upsert(
        current_alerts_df.subtract(previous_alerts_df),
        ["station_id", "last_seen"],
        delete=previous_alerts_df.subtract(current_alerts_df),
    )


def _station_interval_window() -> WindowSpec:
    return Window.partitionBy("station_id").orderBy("first", "last")


def _get_watermark_slot(intervals_df: DataFrame) -> int | None:
    """Return the earliest slot that can still receive on-time rows."""
    return intervals_df.agg(F.max("last") - ALLOWED_DELAY_SLOTS).first()[0]


def _with_next_interval_start(intervals_df: DataFrame) -> DataFrame:
    return intervals_df.withColumn(
        "back", lead("first").over(_station_interval_window())
    )


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge a station's intervals that overlap or are at most the silence threshold apart."""
    max_previous_end = F.max("last").over(
        _station_interval_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "after_silence", col("first") - max_previous_end > _SILENCE_THRESHOLD_SLOTS
        )
        .withColumn(
            "presence_no", count_if("after_silence").over(_station_interval_window())
        )
        .groupBy("station_id", "presence_no")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def _build_alerts(intervals_df: DataFrame, watermark_slot: int | None) -> DataFrame:
    """Build alerts for closed gaps and for open gaps certain to exceed the silence threshold."""
    interval_end = col("last")
    next_start = col("back")
    return intervals_df.filter(
        next_start.isNotNull()
        | (interval_end + _SILENCE_THRESHOLD_SLOTS < watermark_slot)
    ).select(
        "station_id",
        clock.slot_start(interval_end).alias("last_seen"),
        clock.slot_start(next_start).alias("back_at"),
        clock.slots_to_minutes(next_start - interval_end).alias("silent_minutes"),
        clock.slot_date(interval_end).alias("date"),
    )


def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every period of over an hour in which a station was missing from the status stream."""
    run = StreamRun.trial(spark)
    await_all(
        start_silent_stations(inputs.table_path(spark, data_dir, "raw_status"), run)
    )
    return run.warehouse.table(SILENCE_ALERTS).read().drop("date")
