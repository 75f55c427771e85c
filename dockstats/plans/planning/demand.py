"""Estimate the rentals and returns that stations lost while they were empty or full.

Demand is only observable when it can be served. Its rate is therefore measured over slots that
began with a bike (for rentals) or a free dock (for returns), per station, hour of day and day type,
and imputed for slots in the same group that began without one. A rental and a return in the same
slot cancel out and are not observed, so the estimates are biased low.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from dockstats.functions import clock, stock
from dockstats.operators.stations import current_stations
from dockstats.operators.status import readings, with_bike_change
from dockstats.sources import inputs

# Weight, in slots, of the station's all-day rate as a prior for each hourly rate. This provides
# a rate even for hours in which a station is always empty.
_PRIOR_SLOTS = 3

_DURATION_COLUMNS = ("observed_days", "empty_hours", "full_hours")
_DEMAND_COLUMNS = ("rentals", "returns", "lost_rentals", "lost_returns")


def estimate_lost_demand(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate served and lost rentals and returns per station.

    If all demand had been served, the daily stock range would have been wider. `extra_docks` is
    the average daily amount by which that range exceeds the station's working docks. A dock thus
    counts once even if it recovers both a rental and a return, and a station that only started the
    day with too few bikes needs none.
    """
    rider_change = when(
        col("was_renting") & (F.abs("change") < stock.TRUCK_MOVE_THRESHOLD),
        col("change"),
    )
    rentals = when(col("bikes_before") > 0, (F.abs(rider_change) - rider_change) / 2)
    returns = when(col("docks_before") > 0, (F.abs(rider_change) + rider_change) / 2)
    in_service = expr("is_renting IS NOT FALSE")
    is_empty = in_service & stock.is_empty()
    is_full = in_service & stock.is_full()
    daily_running_window = Window.partitionBy("station_id", "date").orderBy("slot_no")
    unconstrained_stock = col("bikes") + F.sum(
        expr("lost_returns - lost_rentals")
    ).over(daily_running_window)
    stock_range = F.max("unbounded") - F.min("unbounded")
    working_docks = F.max(when(stock.is_usable(), expr("bikes + docks")))
    daily_stats = (
        with_bike_change(readings)
        .withColumns(
            {"rentals": rentals.cast("bigint"), "returns": returns.cast("bigint")}
        )
        .withColumns(
            {
                "lost_rentals": when(
                    is_empty, _smoothed_demand_rate("rentals")
                ).otherwise(0.0),
                "lost_returns": when(
                    is_full, _smoothed_demand_rate("returns")
                ).otherwise(0.0),
            }
        )
        .withColumn("unbounded", when(stock.is_usable(), unconstrained_stock))
        .groupBy("station_id", "date")
        .agg(
            (count("*") / clock.SLOTS_PER_DAY).alias("observed_days"),
            (count_if(is_empty) / clock.SLOTS_PER_HOUR).alias("empty_hours"),
            (count_if(is_full) / clock.SLOTS_PER_HOUR).alias("full_hours"),
            *(zeroifnull(F.sum(name)).alias(name) for name in _DEMAND_COLUMNS),
            greatest(stock_range - working_docks, lit(0.0)).alias("docks_short"),
        )
    )
    totals = daily_stats.groupBy("station_id").agg(
        *(F.sum(name).alias(name) for name in (*_DURATION_COLUMNS, *_DEMAND_COLUMNS)),
        F.round(avg("docks_short")).cast("bigint").alias("extra_docks"),
    )
    lost_demand = col("lost_rentals") + col("lost_returns")
    return (
        stations.select("station_id", "name", "capacity")
        .join(totals, "station_id", "right")
        .withColumn(
            "lost_share",
            try_divide(lost_demand, lost_demand + col("rentals") + col("returns")),
        )
    )


def _smoothed_demand_rate(demand_column: str) -> Column:
    """Return demand per slot by station, day type and hour, smoothed towards the station mean."""
    hourly_window = Window.partitionBy(
        "station_id", clock.is_weekend(col("date")), "hour"
    )
    prior_rate = coalesce(
        avg(demand_column).over(Window.partitionBy("station_id")), lit(0.0)
    )
    observed_demand = coalesce(F.sum(demand_column).over(hourly_window), lit(0))
    return (observed_demand + _PRIOR_SLOTS * prior_rate) / (
        count(demand_column).over(hourly_window) + _PRIOR_SLOTS
    )


def lost_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rentals and returns each station lost to stock-outs, to guide dock expansion."""
    stations = current_stations(inputs.raw_info(spark, data_dir))
    return estimate_lost_demand(readings(inputs.raw_status(spark, data_dir)), stations)
