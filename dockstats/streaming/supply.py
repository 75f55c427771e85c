"""Intraday availability: hourly windows, windows sliding every 30 minutes, and current state."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    pmod,
    struct,
    try_divide,
    unix_millis,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from dockstats import schemas
from dockstats.functions import clock, stock
from dockstats.operators.hourly import (
    DETAIL_COLUMNS,
    availability_aggregates,
    with_hour_labels,
)
from dockstats.operators.ranking import CAPTURE_ORDER, get_latest_per_group
from dockstats.operators.skew import thin_copies
from dockstats.operators.stations import typed_info
from dockstats.operators.status import filter_valid_station_ids, observations
from dockstats.plans.pipeline.availability import AVAILABILITY
from dockstats.session import cached
from dockstats.sources import inputs
from dockstats.sources.scratch import materialize
from dockstats.sources.tables import Table, TableSpec, Warehouse
from dockstats.streaming.lateness import (
    ALLOWED_DELAY_MINUTES,
    ALLOWED_DELAY_SLOTS,
    get_on_time_observations,
    start_late_rows_stream,
)
from dockstats.streaming.memory import BatchStateStore, shuffles_sized_for
from dockstats.streaming.runs import OutOfOrderError, StreamRun, await_all

_HALF_HOUR_SLOTS = clock.SLOTS_PER_HOUR // 2

# The nightly refresh is the availability table's only writer, so the stream uses a separate table.
LIVE_AVAILABILITY = replace(AVAILABILITY, name="live_availability")

_LATEST_DETAILS = TableSpec(
    "latest_details",
    schemas.build_schema(
        station_id=schemas.INT,
        **{
            name: schemas.RAW_INFO[name].dataType
            for name in (*DETAIL_COLUMNS, *CAPTURE_ORDER)
        },
        file_time=schemas.TIMESTAMP,
    ),
    cluster_by=("station_id",),
)

_PROCESSED_FILES = TableSpec(
    "read_info_files", schemas.build_schema(file=schemas.STRING)
)

SLIDING_SUPPLY = TableSpec(
    "sliding_supply",
    schemas.build_schema(
        feed_id=schemas.LONG,
        span_start=schemas.TIMESTAMP_NTZ,
        snapshots=schemas.LONG,
        mean_bikes=schemas.DOUBLE,
        mean_ebikes=schemas.DOUBLE,
        empty_snapshots=schemas.LONG,
        full_snapshots=schemas.LONG,
        date=schemas.DATE,
    ),
    "date",
    ("feed_id", "span_start"),
)

LIVE_BOARD = TableSpec(
    "live_board",
    schemas.build_schema(
        {"station_id"},
        station_id=schemas.INT,
        captured_at=schemas.TIMESTAMP_NTZ,
        capture_id=schemas.LONG,
        entry_no=schemas.INT,
        bikes=schemas.LONG,
        ebikes=schemas.LONG,
        docks=schemas.LONG,
        state=schemas.STRING,
        last_bike_at=schemas.TIMESTAMP_NTZ,
    ),
    cluster_by=("station_id",),
)


def update_details(info_path: str, state_warehouse: Warehouse) -> DataFrame:
    """Incrementally update and return each station's latest details, skipping processed files.

    Files are identified by path and modification time. Unprocessed ones are read regardless of age.
    """
    spark = state_warehouse.spark
    details_table, files_table = (
        state_warehouse.table(spec).for_update()
        for spec in (_LATEST_DETAILS, _PROCESSED_FILES)
    )
    file_time = col("_metadata.file_modification_time")
    file_key = concat_ws("@", "_metadata.file_path", unix_millis(file_time)).alias(
        "file"
    )
    info_df = spark.read.schema(schemas.RAW_INFO).parquet(info_path)
    new_df = info_df.select("*", file_key, file_time.alias("file_time"))
    existing_df, processed_files_df = details_table.read(), files_table.read()
    if not files_table.is_new():
        listing_df = spark.read.load(info_path, "binaryFile", ignoreMissingFiles=True)
        current_files_df = materialize(listing_df.select(file_key))
        new_file_keys = [
            row.file for row in current_files_df.subtract(processed_files_df).collect()
        ]
        new_df, processed_files_df = new_df.filter(
            col("file").isin(new_file_keys)
        ), processed_files_df.intersect(current_files_df)
    combined_df = existing_df.union(
        filter_valid_station_ids(typed_info(new_df)).select(existing_df.columns)
    )
    details_table.overwrite(
        get_latest_per_group(combined_df, ["station_id"], [*CAPTURE_ORDER, "file_time"])
    )
    # Mark files as processed last, so a failure between the writes only causes them to be reread.
    files_table.overwrite(processed_files_df.union(new_df.select("file")).distinct())
    return details_table.read().select("station_id", *DETAIL_COLUMNS)


def start_hourly_availability(
    source: str, info_path: str, run: StreamRun
) -> list[StreamingQuery]:
    """Append each hourly window to `live_availability` once the watermark has passed it.

    Whenever windows close, new files in `info_path` are read to keep station details current.
    """
    raw_status = run.read(source, schemas.RAW_STATUS)
    first_slot = clock.event_time_to_slot(col("window.start"))
    hourly_df = (
        get_on_time_observations(raw_status)
        .withWatermark("event_time", f"{ALLOWED_DELAY_MINUTES} minutes")
        .groupBy("station_id", window("event_time", "1 hour"))
        .agg(*availability_aggregates())
        .withColumns(
            {"date": clock.slot_date(first_slot), "hour": clock.slot_hour(first_slot)}
        )
        .drop("window")
    )

    def append_batch(batch_df: DataFrame, warehouse: Warehouse, _: int) -> None:
        with cached(batch_df):
            # Most batches close no window. count() evaluates the whole batch, which commits state.
            if batch_df.count() == 0:
                return
            details_df = update_details(
                info_path, Warehouse(warehouse.spark, run.checkpoint)
            )
            enriched_df = with_hour_labels(batch_df).join(
                details_df, "station_id", "left"
            )
            warehouse.table(LIVE_AVAILABILITY).append_new(
                enriched_df, ["station_id", "period_start"]
            )

    name = "hourly_availability"
    return [
        run.start_batches(name, hourly_df, append_batch),
        start_late_rows_stream(name, raw_status, run),
    ]


def start_sliding_supply(source: str, run: StreamRun) -> list[StreamingQuery]:
    """Aggregate deduplicated supply per network in one-hour windows sliding every 30 minutes."""
    raw_status = run.read(source, schemas.RAW_STATUS)
    observations_df = (
        get_on_time_observations(raw_status)
        .select(
            "feed_id", "capture_id", "entry_no", "slot_no", "bikes", "ebikes", "docks"
        )
        .transform(thin_copies)
    )

    def process_batch(batch_df: DataFrame, warehouse: Warehouse, batch_id: int) -> None:
        state_store = BatchStateStore(
            f"{run.checkpoint}/open_span_rows", batch_df, batch_id
        )
        track_supply(
            materialize(batch_df), state_store, warehouse.table(SLIDING_SUPPLY)
        )

    name = "sliding_supply"
    return [
        run.start_batches(name, observations_df, process_batch),
        start_late_rows_stream(name, raw_status, run),
    ]


def track_supply(
    batch_df: DataFrame, state_store: BatchStateStore, supply_table: Table
) -> None:
    """Upsert the windows that a batch may affect, and retain the rows of open windows in state."""
    state_df = state_store.recall()
    slot_no = col("slot_no")
    stats_exprs = (
        count("*").alias("size"),
        F.min(slot_no).alias("first"),
        F.max(slot_no).alias("last"),
    )
    state_stats, batch_stats = (
        df.agg(*stats_exprs).first() for df in (state_df, batch_df)
    )
    if not batch_stats.size:
        state_store.keep(state_df)
        return
    if state_stats.size and batch_stats.first < (
        first_open_slot := _get_first_open_slot(state_stats.last)
    ):
        raise OutOfOrderError(
            batch_df.filter(slot_no < first_open_slot).count(), state_store.batch_id
        )

    combined_df = state_df.unionByName(batch_df)
    with shuffles_sized_for(
        supply_table.spark, state_stats.size + batch_stats.size
    ) as num_partitions:
        windows_df = _aggregate_sliding_windows(combined_df, num_partitions).filter(
            col("first_slot") > batch_stats.first - clock.SLOTS_PER_HOUR
        )
        supply_table.upsert(windows_df, ["feed_id", "span_start"])
    latest_slot = max(stats.last for stats in (state_stats, batch_stats) if stats.size)
    state_store.keep(
        combined_df.filter(
            slot_no >= _get_first_open_slot(latest_slot) - _HALF_HOUR_SLOTS
        )
    )


def _get_first_open_slot(latest_slot: int) -> int:
    """Return the first slot of the earliest half hour that can still receive on-time rows."""
    return (latest_slot - ALLOWED_DELAY_SLOTS) // _HALF_HOUR_SLOTS * _HALF_HOUR_SLOTS


def _aggregate_sliding_windows(df: DataFrame, num_partitions: int) -> DataFrame:
    """Roll up half-hour buckets into sliding windows per network; duplicates share a bucket."""
    half_hour = col("half_hour")
    window_start = col("first_slot")
    aggregates = {
        "snapshots": count("*"),
        "empty_snapshots": count_if(stock.is_empty()),
        "full_snapshots": count_if(stock.is_full()),
        **{name: F.sum(col(name).cast("double")) for name in ("bikes", "ebikes")},
        **{f"with_{name}": count(name) for name in ("bikes", "ebikes")},
    }
    return (
        df.withColumn("half_hour", col("slot_no") - pmod("slot_no", _HALF_HOUR_SLOTS))
        .repartition(num_partitions, "feed_id", "half_hour")
        .dropDuplicates(["feed_id", "half_hour", "slot_no", "capture_id", "entry_no"])
        .groupBy("feed_id", "half_hour")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumn(
            "first_slot", explode(array(half_hour - _HALF_HOUR_SLOTS, half_hour))
        )
        .groupBy("feed_id", "first_slot")
        .agg(*(F.sum(name).alias(name) for name in aggregates))
        .withColumns(
            {
                "span_start": clock.slot_start(window_start),
                "date": clock.slot_date(window_start),
                "mean_bikes": try_divide("bikes", "with_bikes"),
                "mean_ebikes": try_divide("ebikes", "with_ebikes"),
            }
        )
    )


def update_board(raw_status: DataFrame, warehouse: Warehouse) -> None:
    """Merge status rows into the live board by station.

    Each value is a maximum over the station's incoming rows and its stored row, so older or
    duplicate rows do not change the result.
    """
    table = warehouse.table(LIVE_BOARD).for_update()
    station_state = struct(*CAPTURE_ORDER, "bikes", "ebikes", "docks").alias("newest")
    observations_df = filter_valid_station_ids(observations(raw_status)).withColumn(
        "last_bike_at", when(col("bikes") > 0, col("captured_at"))
    )
    columns = ["station_id", station_state, "last_bike_at"]
    new_df = observations_df.select(columns)
    existing_df = table.read().select(columns)
    table.overwrite(
        new_df.union(existing_df)
        .groupBy("station_id")
        .agg(
            F.max("newest").alias("newest"), F.max("last_bike_at").alias("last_bike_at")
        )
        .select("station_id", "newest.*", "last_bike_at")
        .withColumn("state", stock.stock_state())
    )


def start_live_board(source: str, run: StreamRun) -> list[StreamingQuery]:
    """Maintain each station's latest state in the live board, using all rows however late."""

    def process_batch(batch_df: DataFrame, warehouse: Warehouse, _: int) -> None:
        update_board(batch_df, warehouse)

    return [
        run.start_batches(
            "live_board", run.read(source, schemas.RAW_STATUS), process_batch
        )
    ]


def stream_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return availability for the closed hourly windows of the status stream."""
    run = StreamRun.trial(spark)
    paths = (
        inputs.table_path(spark, data_dir, name) for name in ("raw_status", "raw_info")
    )
    await_all(start_hourly_availability(*paths, run))
    return run.warehouse.table(LIVE_AVAILABILITY).read()


def stream_sliding_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's supply in one-hour windows sliding every 30 minutes."""
    run = StreamRun.trial(spark)
    await_all(
        start_sliding_supply(inputs.table_path(spark, data_dir, "raw_status"), run)
    )
    return run.warehouse.table(SLIDING_SUPPLY).read().drop("date")


def stream_live_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest state at the end of the status stream."""
    run = StreamRun.trial(spark)
    await_all(start_live_board(inputs.table_path(spark, data_dir, "raw_status"), run))
    return run.warehouse.table(LIVE_BOARD).read().drop("capture_id", "entry_no")
