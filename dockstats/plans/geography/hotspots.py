"""Spatial hotspot analysis of bike stock-outs.

A single empty station among stocked ones needs rebalancing, whereas a neighbourhood-wide shortage
needs more bikes or stations. The Getis-Ord Gi* statistic detects the latter.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, stddev_pop, try_divide, when

from dockstats.functions import stock
from dockstats.functions.labels import share
from dockstats.operators.proximity import (
    WALK_RADIUS_M,
    find_patches_within,
    choose_search_radii,
    aggregate_sites,
)
from dockstats.operators.stations import get_geolocated_stations
from dockstats.operators.status import observations
from dockstats.sources import inputs
from dockstats.sources.scratch import materialize


def score_hotspots(
    status: DataFrame, stations: DataFrame, radius_m: float = WALK_RADIUS_M
) -> DataFrame:
    """Compare the empty share in each geolocated station's neighbourhood with its network's mean.

    The neighbourhood is all same-network stations within `radius_m`, including the station itself.
    A `z_score` above 2 is unlikely to be due to chance. It is null if the neighbourhood covers the
    whole network or all stations in the network have the same empty share.
    """
    station_shares = materialize(
        observations(status)
        .filter(stock.is_usable())
        .groupBy("station_id")
        .agg(share(stock.is_empty()).alias("empty_share"))
        .join(stations.select("station_id", "feed_id", "lat", "lon"), "station_id")
    )
    has_variance = F.min("empty_share") < F.max("empty_share")
    network_stats = station_shares.groupBy("feed_id").agg(
        count("*").alias("network_stations"),
        avg("empty_share").alias("network_share"),
        when(has_variance, stddev_pop("empty_share")).alias("spread"),
    )
    sites = aggregate_sites(
        station_shares, F.sum("empty_share").alias("shares"), within=["feed_id"]
    )
    radii = choose_search_radii(sites, radius_m, same=["feed_id"])
    local_stats = (
        find_patches_within(sites, sites, radii, same=["feed_id"], amounts=["shares"])
        .groupBy("feed_id", "here.lat", "here.lon")
        .agg(
            F.sum("stations").alias("nearby_stations"),
            (F.sum("shares") / F.sum("stations")).alias("nearby_share"),
        )
    )
    # Standard error of the mean with a finite population correction (sampling without replacement).
    sample_size = col("nearby_stations")
    population_size = col("network_stations")
    std_error = col("spread") * sqrt(
        try_divide(population_size - sample_size, sample_size * (population_size - 1))
    )
    return station_shares.join(
        local_stats.join(network_stats, "feed_id"), ["feed_id", "lat", "lon"]
    ).select(
        "station_id",
        "feed_id",
        "empty_share",
        "nearby_stations",
        "nearby_share",
        "network_share",
        try_divide(col("nearby_share") - col("network_share"), std_error).alias(
            "z_score"
        ),
    )


def stockout_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stock-out rate of each station's neighbourhood relative to its network."""
    stations = get_geolocated_stations(inputs.raw_info(spark, data_dir))
    return score_hotspots(inputs.raw_status(spark, data_dir), stations)
