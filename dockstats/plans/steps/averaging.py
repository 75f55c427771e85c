"""Pipeline steps that transform status rows into availability rows."""

from pyspark.sql import DataFrame, SparkSession

from dockstats.operators.hourly import (
    MEAN_COLUMNS,
    DETAIL_COLUMNS,
    station_hours,
    join_station_details,
)
from dockstats.operators.stations import current_stations
from dockstats.plans.pipeline.availability import compute_availability
from dockstats.sources import inputs


def _load_hourly_averages(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    hourly_rows = station_hours(inputs.raw_status(spark, data_dir))
    return hourly_rows.select("station_id", "date", "hour", *columns)


def hourly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean bikes, e-bikes, free docks and disabled docks per station and hour."""
    return _load_hourly_averages(spark, data_dir, "week_day", *MEAN_COLUMNS)


def availability_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of working docks that held a bike, per station and hour."""
    return _load_hourly_averages(
        spark,
        data_dir,
        "avg_bikes_available",
        "avg_docks_available",
        "avg_availability_ratio",
    )


def period_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wall-clock start time of each station hour."""
    return _load_hourly_averages(spark, data_dir, "period_start")


def tag_time_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each station hour with its granularity, as distinct from daily and longer periods."""
    return _load_hourly_averages(spark, data_dir, "time_period", "snapshots")


def enrich_with_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly means to each station's latest details, leaving nulls for unmatched stations."""
    stations = current_stations(inputs.raw_info(spark, data_dir))
    enriched = join_station_details(
        hourly_averages(spark, data_dir), stations, ["station_id"]
    )
    return enriched.select("station_id", "date", "hour", *MEAN_COLUMNS, *DETAIL_COLUMNS)


def project_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rows of the availability table without writing them."""
    return compute_availability(
        inputs.raw_status(spark, data_dir), inputs.raw_info(spark, data_dir)
    )
