"""Nearest neighbours, stock-out alternatives and correlations between stations of any network."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    bit_count,
    bit_or,
    col,
    count,
    covar_pop,
    expr,
    inline,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from dockstats.functions import clock, stock
from dockstats.operators.hourly import get_valid_station_hours
from dockstats.operators.nearest import find_nearest_stations
from dockstats.operators.proximity import (
    WALK_RADIUS_M,
    find_closest_candidates,
    find_pairs_within,
    find_patches_within,
    choose_search_radii,
    aggregate_sites,
)
from dockstats.operators.ranking import top_per_group
from dockstats.operators.stations import get_geolocated_stations
from dockstats.operators.status import readings
from dockstats.sources import inputs
from dockstats.sources.scratch import materialize

_COORDINATE_COLUMNS = ["lat", "lon"]


def find_nearest_neighbours(stations: DataFrame, k: int = 3) -> DataFrame:
    """Find the `k` nearest neighbours of each geolocated station, with no distance limit."""
    stations = materialize(stations.select("station_id", *_COORDINATE_COLUMNS))
    # Fetch one extra candidate because the results may include the station itself.
    candidates = find_nearest_stations(stations, stations, k + 1).withColumnRenamed(
        "rank", "place"
    )
    neighbours = stations.join(candidates, _COORDINATE_COLUMNS).filter(
        "neighbour_id != station_id"
    )
    return top_per_group(neighbours, ["station_id"], ["place"], k).select(
        "station_id", "rank", "neighbour_id", "distance_m"
    )


def find_nearest_charger(stations: DataFrame) -> DataFrame:
    """Find the nearest charging station for each geolocated non-charging station."""
    is_charger = col("is_charging_station").eqNullSafe(True)
    stations = materialize(
        stations.select("station_id", *_COORDINATE_COLUMNS, is_charger.alias("charges"))
    )
    chargers = stations.filter("charges")
    non_chargers = stations.filter("NOT charges")
    nearby_charger_counts = (
        find_patches_within(
            aggregate_sites(non_chargers),
            aggregate_sites(chargers),
            choose_search_radii(aggregate_sites(chargers), 1000.0),
        )
        .groupBy("here.lat", "here.lon")
        .agg(F.sum("stations").alias("chargers"))
    )
    return (
        non_chargers.join(
            find_nearest_stations(non_chargers, chargers, 1),
            _COORDINATE_COLUMNS,
            "left",
        )
        .join(nearby_charger_counts, _COORDINATE_COLUMNS, "left")
        .select(
            "station_id",
            col("neighbour_id").alias("charger_id"),
            "distance_m",
            zeroifnull("chargers").alias("chargers_within_1km"),
        )
    )


def find_stockout_alternatives(
    readings: DataFrame, stations: DataFrame, radius_m: float = WALK_RADIUS_M
) -> DataFrame:
    """Compute how often a neighbour had a rentable bike during a stock-out, and the mean distance.

    Each station's empty and stocked slots are packed into bitmaps, so neighbours are compared 48
    slots at a time. An empty station is never stocked, so it is safe to include its own site.
    """
    stations = materialize(stations.select("station_id", *_COORDINATE_COLUMNS))
    sites = aggregate_sites(stations)
    radii = choose_search_radii(sites, radius_m)
    slot_mask = clock.slot_bit(col("slot_no"))
    bitmaps = materialize(
        readings.groupBy("station_id", clock.slot_block(col("slot_no")).alias("block"))
        .agg(
            bit_or(when(stock.is_empty(), slot_mask)).alias("empty"),
            bit_or(when(expr("bikes > 0 AND is_renting"), slot_mask)).alias("stocked"),
        )
        .join(stations, "station_id")
    )
    stockout_bitmaps = bitmaps.filter(col("empty").isNotNull()).drop("stocked")
    stocked_bitmaps = (
        bitmaps.filter(col("stocked").isNotNull())
        .groupBy(*_COORDINATE_COLUMNS, "block")
        .agg(bit_or("stocked").alias("stocked"))
    )

    coverage = (
        _aggregate_nearest_distances(stockout_bitmaps, stocked_bitmaps, radii)
        .groupBy("station_id")
        .agg(
            F.sum(bit_count("covers")).alias("covered"),
            F.sum("walked_m").alias("walked_m"),
        )
    )
    neighbour_counts = (
        find_patches_within(sites, sites, radii)
        .groupBy("here.lat", "here.lon")
        .agg((F.sum("stations") - 1).alias("neighbours"))
    )
    return (
        stockout_bitmaps.groupBy("station_id", *_COORDINATE_COLUMNS)
        .agg(F.sum(bit_count("empty")).alias("empty_readings"))
        .join(neighbour_counts, _COORDINATE_COLUMNS)
        .join(coverage, "station_id", "left")
        .select(
            "station_id",
            "neighbours",
            "empty_readings",
            zeroifnull("covered").alias("covered_readings"),
            try_divide("walked_m", "covered").alias("mean_walk_m"),
        )
    )


def _aggregate_nearest_distances(
    stockout_bitmaps: DataFrame, stocked_bitmaps: DataFrame, radii: list[float]
) -> DataFrame:
    """Aggregate stock-out coverage per station and block.

    `covers` is a bitmap of the empty slots with a stocked site in range. `walked_m` sums the
    distance to the nearest stocked site over those slots.
    """
    nearer_sites_window = (
        Window.partitionBy("station_id", "block")
        .orderBy("distance_m")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    walked_m = expr("bit_count(covers & ~coalesce(covered_nearer, 0)) * distance_m")
    return (
        find_closest_candidates(
            stockout_bitmaps,
            stocked_bitmaps,
            radii,
            same=["block"],
            wants="empty",
            offers="stocked",
        )
        .withColumn("covers", expr("here.empty & there.stocked"))
        .select("here.station_id", "block", "distance_m", "covers")
        .filter("covers != 0")
        .withColumn("covered_nearer", bit_or("covers").over(nearer_sites_window))
        .groupBy("station_id", "block")
        .agg(bit_or("covers").alias("covers"), F.sum(walked_m).alias("walked_m"))
    )


def correlate_neighbours(
    hourly_df: DataFrame,
    stations: DataFrame,
    radius_m: float = WALK_RADIUS_M,
    min_hours: int = 24,
) -> DataFrame:
    """Compute the Pearson correlation of nearby stations' bike counts over shared non-null hours.

    Each day's hourly values are packed into one array for the joins and exploded only to aggregate.
    """
    hour_exprs = (expr(f"max(IF(hour = {hour}, bikes, NULL))") for hour in range(24))
    daily_series = materialize(
        hourly_df.groupBy("station_id", "date").agg(array(*hour_exprs).alias("series"))
    )
    # Filter out stations with too few hours of data, such as spares in a depot, before pairing.
    eligible_stations = (
        daily_series.groupBy("station_id")
        .agg(F.sum(array_size(array_compact("series"))).alias("hours"))
        .filter(col("hours") >= min_hours)
    )
    locations = materialize(
        stations.join(eligible_stations, "station_id").select(
            "station_id", *_COORDINATE_COLUMNS
        )
    )
    pairs = find_pairs_within(locations, locations, radius_m).select(
        col("here.station_id").alias("station_a"),
        col("there.station_id").alias("station_b"),
        "distance_m",
    )
    both_have_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        pairs.filter("station_a < station_b")
        .join(daily_series.toDF("station_a", "date", "a"), "station_a")
        .join(daily_series.toDF("station_b", "date", "b"), ["station_b", "date"])
        .select("station_a", "station_b", "distance_m", inline(arrays_zip("a", "b")))
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("station_a", "station_b", "distance_m")
        .agg(
            count("*").alias("shared_hours"),
            when(both_have_variance, pearson).alias("correlation"),
        )
        .filter(col("shared_hours") >= min_hours)
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's three nearest neighbours, as fallbacks and as a measure of isolation."""
    return find_nearest_neighbours(
        get_geolocated_stations(inputs.raw_info(spark, data_dir))
    )


def nearest_charging_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance from each non-charging station to the nearest charging station."""
    return find_nearest_charger(
        get_geolocated_stations(inputs.raw_info(spark, data_dir))
    )


def stockout_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a bike was available within walking distance of an empty station."""
    stations = get_geolocated_stations(inputs.raw_info(spark, data_dir))
    return find_stockout_alternatives(
        readings(inputs.raw_status(spark, data_dir)), stations
    )


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of hourly bike availability between nearby stations."""
    stations = get_geolocated_stations(inputs.raw_info(spark, data_dir))
    return correlate_neighbours(
        get_valid_station_hours(inputs.raw_status(spark, data_dir)), stations
    )
