"""Build the availability table: mean bikes, e-bikes and docks per station and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit, try_divide

from dockstats import schemas
from dockstats.days import Days, normalize_days, get_period_days
from dockstats.functions import clock, stock
from dockstats.operators.documents import INFO, STATUS
from dockstats.operators.hourly import MEAN_COLUMNS, availability_rows, station_hours
from dockstats.operators.stations import typed_info
from dockstats.operators.status import observations
from dockstats.plans.pipeline.ingest import ingest, read_stored_snapshots
from dockstats.session import run_concurrently
from dockstats.sources import inputs
from dockstats.sources.snapshots import BULK_GRAIN, filter_by_row_date
from dockstats.sources.tables import TableSpec, Warehouse

AVAILABILITY = TableSpec(
    "bike_availability", schemas.AVAILABILITY, "date", ("station_id", "period_start")
)

ROLLUPS = TableSpec(
    "availability_rollups",
    schemas.build_schema(
        {"time_period"},
        station_id=schemas.INT,
        time_period=schemas.STRING,
        period_start=schemas.TIMESTAMP_NTZ,
        snapshots=schemas.LONG,
        **schemas.AVERAGE_FIELDS,
    ),
    "time_period",
    ("period_start", "station_id"),
)


def compute_availability(raw_status: DataFrame, raw_info: DataFrame) -> DataFrame:
    """Compute hourly means per station, joined to every info row for that station and date.

    Including the date in the join key makes a multi-day run equivalent to separate daily runs.
    """
    join_keys = ["station_id", "date"]
    return availability_rows(station_hours(raw_status), typed_info(raw_info), join_keys)


def build_availability(
    raw_status: DataFrame, raw_info: DataFrame, warehouse: Warehouse, days: Days = None
) -> None:
    """Rebuild the availability partitions for `days` (default: all), leaving others unchanged."""
    availability = compute_availability(
        filter_by_row_date(raw_status, days), filter_by_row_date(raw_info, days)
    )
    warehouse.table(AVAILABILITY).replace_partitions(availability, normalize_days(days))


def build_from_documents(
    status_documents: DataFrame,
    info_documents: DataFrame,
    warehouse: Warehouse,
    days: Days = None,
    grain: str | None = None,
) -> None:
    """Ingest both feeds, then rebuild availability from the stored snapshots.

    Documents captured more than one slot before the earliest of `days` cannot affect those dates
    and are skipped.
    """
    capture_filter = lit(True)
    if days is not None:
        midnight = f"TIMESTAMP_NTZ '{normalize_days(days)[0]}'"
        capture_filter = expr(
            f"captured_at >= {midnight} - INTERVAL {clock.SLOT_MINUTES} MINUTES"
        )
    run_concurrently(
        warehouse.spark,
        lambda: ingest(
            status_documents.filter(capture_filter), STATUS, warehouse, grain
        ),
        lambda: ingest(info_documents.filter(capture_filter), INFO, warehouse, grain),
    )
    raw_status, raw_info = (
        read_stored_snapshots(warehouse, feed, days) for feed in (STATUS, INFO)
    )
    build_availability(raw_status, raw_info, warehouse, days)


def compute_rollups(status: DataFrame) -> DataFrame:
    """Compute daily, weekly and monthly means per station over each period's snapshots.

    Snapshots are pre-aggregated to daily sums and counts, so only those are exploded per period.
    """
    daily_totals = (
        observations(status)
        .groupBy("station_id", "date")
        .agg(
            count("*").alias("snapshots"),
            *(
                F.sum(col(name).cast("double")).alias(f"{name}_sum")
                for name in MEAN_COLUMNS.values()
            ),
            *(count(name).alias(f"{name}_count") for name in MEAN_COLUMNS.values()),
        )
    )
    means = [
        try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(mean_name)
        for mean_name, name in MEAN_COLUMNS.items()
    ]
    ratio = stock.availability_ratio(
        col("avg_bikes_available"), col("avg_docks_available")
    )
    return (
        daily_totals.select("*", clock.explode_calendar_periods(col("date")))
        .withColumn("period_start", col("period_date").cast("timestamp_ntz"))
        .groupBy("station_id", "time_period", "period_start")
        .agg(F.sum("snapshots").alias("snapshots"), *means)
        .withColumn("avg_availability_ratio", ratio)
    )


def build_rollups(status: DataFrame, warehouse: Warehouse, days: Days = None) -> None:
    """Rebuild rollups from raw or staged status for periods containing `days` (default: all)."""
    table = warehouse.table(ROLLUPS)
    if days is None:
        table.overwrite(compute_rollups(status))
        return
    periods = {
        (name, dates[0]): dates
        for day in normalize_days(days)
        for name, dates in get_period_days(day).items()
    }
    required_days = [day for dates in periods.values() for day in dates]
    # Weeks can cross month boundaries, so exclude other periods that may be only partially read.
    period_key = concat_ws(" ", "time_period", col("period_start").cast("date"))
    is_complete_period = period_key.isin([f"{name} {start}" for name, start in periods])
    table.upsert(
        compute_rollups(filter_by_row_date(status, required_days)).filter(
            is_complete_period
        ),
        ["time_period", "period_start"],
    )


def bike_availability(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Build and return the hourly availability table, with station attributes as of each date."""
    warehouse = Warehouse.scratch(spark)
    raw_status = inputs.raw_status(spark, data_dir)
    raw_info = inputs.raw_info(spark, data_dir)
    build_availability(raw_status, raw_info, warehouse, days)
    return warehouse.table(AVAILABILITY).read()


def feeds_to_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the hourly availability table end to end from both feeds' documents."""
    warehouse = Warehouse.scratch(spark)
    feed_documents = inputs.status_feed(spark, data_dir), inputs.info_feed(
        spark, data_dir
    )
    build_from_documents(*feed_documents, warehouse, grain=BULK_GRAIN)
    return warehouse.table(AVAILABILITY).read()


def availability_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return daily, weekly and monthly availability per station."""
    warehouse = Warehouse.scratch(spark)
    build_rollups(inputs.raw_status(spark, data_dir), warehouse)
    return warehouse.table(ROLLUPS).read()
