"""Availability aggregated by street and by grid cell.

Snapshots are pre-aggregated per station before joining station attributes, to keep the joins small.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    floor,
    lower,
    trim,
    try_divide,
    zeroifnull,
)

from dockstats.functions import stock
from dockstats.operators.stations import current_stations, get_geolocated_stations
from dockstats.operators.status import observations
from dockstats.sources import inputs


def aggregate_by_street(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate by network and street. A station at an intersection counts for both streets."""
    per_station = (
        observations(status)
        .groupBy("station_id")
        .agg(
            count("*").alias("snapshots"),
            F.sum("bikes").alias("bikes_sum"),
            count("bikes").alias("bikes_count"),
            F.sum("ebikes").alias("ebikes_sum"),
            count("ebikes").alias("ebikes_count"),
        )
    )
    streets = array(*(lower(trim(name)) for name in ("street_1", "street_2")))
    return (
        stations.join(per_station, "station_id", "left")
        .withColumn("street", explode(array_distinct(streets)))
        .filter(col("street") != "")
        .groupBy("feed_id", "street")
        .agg(
            count("*").alias("stations"),
            F.sum("capacity").alias("capacity"),
            zeroifnull(F.sum("snapshots")).alias("snapshots"),
            try_divide(F.sum("bikes_sum"), F.sum("bikes_count")).alias("mean_bikes"),
            try_divide(F.sum("ebikes_sum"), F.sum("ebikes_count")).alias("mean_ebikes"),
        )
    )


def aggregate_by_grid_cell(
    status: DataFrame, stations: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Aggregate supply and stock-outs of geolocated stations by grid cell and hour of day."""
    per_station = (
        observations(status)
        .filter(stock.is_usable())
        .groupBy("station_id", "hour")
        .agg(
            count("*").alias("snapshots"),
            F.sum("bikes").alias("bikes_sum"),
            count_if(stock.is_empty()).alias("empty"),
            count_if(stock.is_full()).alias("full"),
        )
    )
    station_cells = stations.select(
        "station_id",
        floor(col("lat") * cells_per_degree).cast("int").alias("cell_y"),
        floor(col("lon") * cells_per_degree).cast("int").alias("cell_x"),
    )
    total_snapshots = F.sum("snapshots")
    return (
        per_station.join(station_cells, "station_id")
        .groupBy("cell_y", "cell_x", "hour")
        .agg(
            count("*").alias("stations"),
            total_snapshots.alias("snapshots"),
            (F.sum("bikes_sum") / total_snapshots).alias("mean_bikes"),
            (F.sum("empty") / total_snapshots).alias("empty_share"),
            (F.sum("full") / total_snapshots).alias("full_share"),
        )
    )


def street_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return availability by street, using the streets parsed from station names."""
    stations = current_stations(inputs.raw_info(spark, data_dir))
    return aggregate_by_street(inputs.raw_status(spark, data_dir), stations)


def availability_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heat map data for supply and stock-outs by grid cell and hour of day."""
    stations = get_geolocated_stations(inputs.raw_info(spark, data_dir))
    return aggregate_by_grid_cell(inputs.raw_status(spark, data_dir), stations)
