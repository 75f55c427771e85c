"""E-bike availability by station, and how it changed around a price change."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    flatten,
    inline,
    pmod,
    reverse,
    sqrt,
    stddev_samp,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from dockstats.days import PRICE_CHANGE, day_range
from dockstats.functions import clock, stock
from dockstats.operators import documents
from dockstats.operators.hourly import station_hours
from dockstats.operators.ranking import stable, top
from dockstats.operators.stations import current_stations
from dockstats.operators.status import filter_valid_station_ids
from dockstats.sources import inputs
from dockstats.sources.snapshots import filter_by_row_date


def _filter_ebike_hours(hourly: DataFrame) -> DataFrame:
    valid = filter_valid_station_ids(hourly).withColumnRenamed(
        "avg_ebikes_available", "ebikes"
    )
    return valid.filter(col("ebikes").isNotNull())


def compare_before_after(hourly: DataFrame, cutoff: date) -> DataFrame:
    """Compare each station's mean hourly e-bike count before `cutoff` and on or after it."""
    ebikes = col("avg_ebikes_available")
    is_after = col("date") >= cutoff
    before = when(~is_after, ebikes)
    after = when(is_after, ebikes)
    return (
        filter_valid_station_ids(hourly)
        .groupBy("station_id")
        .agg(
            F.count(before).alias("hours_before"),
            F.count(after).alias("hours_after"),
            avg(before).alias("mean_before"),
            avg(after).alias("mean_after"),
        )
        .withColumn("change", col("mean_after") - col("mean_before"))
        .withColumn("relative_change", try_divide("change", "mean_before"))
    )


def compare_matched_hours(
    raw_status: DataFrame, stations: DataFrame, cutoff: date
) -> DataFrame:
    """Compare each station hour in the week starting at `cutoff` with the same hour a week earlier.

    Pairing controls for weekly seasonality and station openings or closures, so `std_error`
    measures the uncertainty of the change itself. Results are grouped by charging flag and hour
    of day.
    """
    date_range = day_range(cutoff - timedelta(days=7), cutoff + timedelta(days=6))
    is_after = col("date") >= cutoff
    pairs = (
        _filter_ebike_hours(station_hours(filter_by_row_date(raw_status, date_range)))
        .groupBy("station_id", "hour", pmod("hour_no", clock.HOURS_PER_WEEK))
        .agg(
            F.max(when(~is_after, col("ebikes"))).alias("before"),
            F.max(when(is_after, col("ebikes"))).alias("after"),
        )
        .dropna(subset=["before", "after"])
    )
    diff_stddev = stddev_samp(col("after") - col("before"))
    return (
        pairs.join(
            stations.select("station_id", "is_charging_station"), "station_id", "left"
        )
        .groupBy("is_charging_station", "hour")
        .agg(
            F.count("*").alias("pairs"),
            avg("before").alias("mean_before"),
            avg("after").alias("mean_after"),
            (diff_stddev / sqrt(F.count("*"))).alias("std_error"),
        )
    )


def rank_by_ebikes(hourly: DataFrame, stations: DataFrame, count: int) -> DataFrame:
    """Return the top `count` stations by mean hourly e-bike count."""
    means = (
        _filter_ebike_hours(hourly)
        .groupBy("station_id")
        .agg(F.count("*").alias("hours"), avg("ebikes").alias("mean_ebikes"))
    )
    top_stations = top(means, [-stable(col("mean_ebikes")), col("station_id")], count)
    return top_stations.join(stations, "station_id", "left").select(
        "station_id", "rank", "name", "is_charging_station", "hours", "mean_ebikes"
    )


def count_vehicle_types(raw_feed: DataFrame) -> DataFrame:
    """Count vehicles by network, date and type across all accepted status documents."""

    def keep_last_per_type(station):
        reversed_entries = reverse(station["vehicle_types_available"])
        type_ids = reversed_entries["vehicle_type_id"]
        return F.filter(
            reversed_entries,
            lambda v, i: array_position(type_ids, v["vehicle_type_id"]) == i + 1,
        )

    accepted = documents.validate_documents(raw_feed, documents.STATUS).filter(
        documents.is_accepted()
    )
    vehicles = flatten(transform("stations", keep_last_per_type))
    total = F.sum("vehicles").over(Window.partitionBy("feed_id", "date"))
    return (
        documents.deduplicate_captures(accepted.withColumn("vehicles", vehicles))
        .select(
            "feed_id", col("captured_at").cast("date").alias("date"), inline("vehicles")
        )
        .groupBy("feed_id", "date", "vehicle_type_id")
        .agg(
            F.count("*").alias("entries"), zeroifnull(F.sum("count")).alias("vehicles")
        )
        .withColumn("share", try_divide("vehicles", total))
        .withColumn(
            "is_known", col("vehicle_type_id").isin(list(stock.VEHICLE_COLUMNS))
        )
    )


def ebikes_before_after(
    spark: SparkSession, data_dir: str, cutoff: date = PRICE_CHANGE
) -> DataFrame:
    """Report each station's e-bike availability before and after the price change."""
    return compare_before_after(
        station_hours(inputs.raw_status(spark, data_dir)), cutoff
    )


def price_change_matched_hours(
    spark: SparkSession, data_dir: str, cutoff: date = PRICE_CHANGE
) -> DataFrame:
    """Report the paired week-over-week change in e-bike availability around the price change."""
    stations = current_stations(inputs.raw_info(spark, data_dir))
    return compare_matched_hours(inputs.raw_status(spark, data_dir), stations, cutoff)


def top_ebike_stations(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Report the stations with the highest average e-bike availability."""
    hourly = station_hours(inputs.raw_status(spark, data_dir))
    return rank_by_ebikes(
        hourly, current_stations(inputs.raw_info(spark, data_dir)), count
    )


def vehicle_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each network's daily fleet mix, including vehicle types without a count column."""
    return count_vehicle_types(inputs.status_feed(spark, data_dir))
