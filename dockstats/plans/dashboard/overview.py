"""Hourly availability across all stations, for selected stations and by station attribute."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, grouping, try_divide

from dockstats import schemas
from dockstats.days import Days, day_range
from dockstats.functions import clock, stock
from dockstats.operators.hourly import station_hours
from dockstats.operators.stations import current_stations, get_daily_stations
from dockstats.operators.status import filter_valid_station_ids
from dockstats.sources import inputs
from dockstats.sources.snapshots import filter_by_row_date

_CUBE_MEASURES = ("bikes", "ebikes", "docks")


def sum_over_stations(hourly_df: DataFrame) -> DataFrame:
    """Sum the per-station means for each hour."""
    return (
        hourly_df.groupBy("period_start")
        .agg(
            count("station_id").alias("stations"),
            F.sum("avg_bikes_available").alias("bikes"),
            F.sum("avg_ebikes_available").alias("ebikes"),
            F.sum("avg_docks_available").alias("docks"),
            F.sum("avg_docks_disabled").alias("docks_disabled"),
        )
        .withColumn("availability_ratio", stock.fill())
    )


def get_station_hourly_series(
    raw_status: DataFrame, raw_info: DataFrame, station_ids: Sequence[int], days: Days
) -> DataFrame:
    """Return the hourly series for the given stations, with each day's name and capacity."""
    station_filter = col("station_id").isin(list(station_ids))
    hourly_df = station_hours(filter_by_row_date(raw_status, days)).filter(
        station_filter
    )
    daily_stations = get_daily_stations(filter_by_row_date(raw_info, days)).filter(
        station_filter
    )
    return hourly_df.join(daily_stations, ["station_id", "date"], "left").select(
        "station_id", "period_start", "name", "capacity", *schemas.AVERAGE_FIELDS
    )


def compare_by_charging_flag(
    hourly_df: DataFrame, daily_stations: DataFrame
) -> DataFrame:
    """Average hourly metrics by each day's published charging flag, with null as its own group."""
    return (
        hourly_df.join(daily_stations, ["station_id", "date"], "left")
        .groupBy("is_charging_station")
        .agg(
            count_distinct("station_id").alias("stations"),
            count("*").alias("station_hours"),
            *(avg(name).alias(name) for name in schemas.AVERAGE_FIELDS),
        )
    )


def build_cube(hourly_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Build a cube of hourly means by charging flag, physical configuration, weekday and hour.

    A rolled-up dimension is null and adds 8, 4, 2 or 1, respectively, to the `rolled_up` bitmask.
    The two time dimensions are rolled up per station first. This leaves one row per station and
    cell, so the second aggregation can count stations without a distinct count.
    """
    time_dims = ["week_day", "hour"]
    station_dims = ["is_charging_station", "physical_configuration"]
    per_station = _partial_cube(
        filter_valid_station_ids(hourly_df), ["station_id"], time_dims
    ).agg(
        _grouping_id(time_dims).alias("time_rolled_up"),
        count("*").alias("hours"),
        *(
            F.sum(f"avg_{name}_available").alias(f"{name}_sum")
            for name in _CUBE_MEASURES
        ),
        *(
            count(f"avg_{name}_available").alias(f"{name}_count")
            for name in _CUBE_MEASURES
        ),
    )
    enriched_df = per_station.join(
        stations.select("station_id", *station_dims), "station_id", "left"
    )
    means = {
        f"mean_{name}": try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))
        for name in _CUBE_MEASURES
    }
    cube_df = _partial_cube(
        enriched_df, ["time_rolled_up", *time_dims], station_dims
    ).agg(
        (_grouping_id(station_dims) * 4 + col("time_rolled_up")).alias("rolled_up"),
        count("*").alias("stations"),
        F.sum("hours").alias("station_hours"),
        *(mean.alias(name) for name, mean in means.items()),
    )
    return cube_df.select(
        "rolled_up", *station_dims, *time_dims, "stations", "station_hours", *means
    )


def _partial_cube(df: DataFrame, fixed_cols: list[str], dim_pair: list[str]):
    subsets = [dim_pair, dim_pair[:1], dim_pair[1:], []]
    return df.groupingSets(
        [[*fixed_cols, *subset] for subset in subsets], *fixed_cols, *dim_pair
    )


def _grouping_id(dim_pair: list[str]) -> Column:
    return grouping(dim_pair[0]) * 2 + grouping(dim_pair[1])


def compute_moving_averages(hourly_df: DataFrame) -> DataFrame:
    """Compute trailing 24-hour and 7-day averages per station, using time-based range windows."""

    def trailing_window(max_lag: int, min_lag: int = 0) -> WindowSpec:
        return (
            Window.partitionBy("station_id")
            .orderBy("hour_no")
            .rangeBetween(-max_lag, -min_lag)
        )

    bikes_col = "avg_bikes_available"
    week_hours = clock.HOURS_PER_WEEK
    return filter_valid_station_ids(hourly_df).select(
        "station_id",
        "period_start",
        bikes_col,
        count(bikes_col).over(trailing_window(23)).alias("hours_24h"),
        avg(bikes_col).over(trailing_window(23)).alias("bikes_24h"),
        avg("avg_ebikes_available").over(trailing_window(23)).alias("ebikes_24h"),
        avg(bikes_col).over(trailing_window(week_hours - 1)).alias("bikes_7d"),
        F.max(bikes_col)
        .over(trailing_window(week_hours, week_hours))
        .alias("bikes_week_ago"),
    )


def network_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly totals of bikes, e-bikes and docks across all stations."""
    return sum_over_stations(station_hours(inputs.raw_status(spark, data_dir)))


def station_drilldown(
    spark: SparkSession,
    data_dir: str,
    station_ids: Sequence[int] = (1000, 1001, 1002),
    start_date: date = date(2023, 3, 27),
    end_date: date = date(2023, 4, 9),
) -> DataFrame:
    """Return the hourly series for the given stations over a date range."""
    raw_inputs = inputs.raw_status(spark, data_dir), inputs.raw_info(spark, data_dir)
    return get_station_hourly_series(
        *raw_inputs, station_ids, day_range(start_date, end_date)
    )


def charging_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare availability at charging stations with all other stations."""
    hourly_df = station_hours(inputs.raw_status(spark, data_dir))
    return compare_by_charging_flag(
        hourly_df, get_daily_stations(inputs.raw_info(spark, data_dir))
    )


def availability_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return availability for every combination of the dashboard's four filters."""
    hourly_df = station_hours(inputs.raw_status(spark, data_dir))
    return build_cube(hourly_df, current_stations(inputs.raw_info(spark, data_dir)))


def rolling_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's hourly series with 24-hour and 7-day moving averages."""
    return compute_moving_averages(station_hours(inputs.raw_status(spark, data_dir)))
