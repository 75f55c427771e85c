"""Select stations to electrify to maximise charging coverage within walking distance."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lit, struct

from dockstats.functions import geo
from dockstats.operators.proximity import (
    WALK_RADIUS_M,
    find_patches_within,
    choose_search_radii,
    aggregate_sites,
)
from dockstats.operators.ranking import top_per_group
from dockstats.operators.stations import get_geolocated_stations
from dockstats.sources import inputs
from dockstats.sources.scratch import materialize

_NETWORK_KEY = ["feed_id"]


def select_sites(
    stations: DataFrame, picks: int = 5, radius_m: float = WALK_RADIUS_M
) -> DataFrame:
    """Select sites by greedy maximum coverage: each pick covers the most uncovered stations.

    Networks are planned independently, with one pick per network in each pass. Among stations with
    the same coordinates only the lowest id can be selected, so the search runs over sites.
    """
    has_charger = bool_or("is_charging_station").alias("has_charger")
    sites = materialize(aggregate_sites(stations, has_charger, within=_NETWORK_KEY))
    radii = choose_search_radii(sites, radius_m, _NETWORK_KEY)
    covered = find_patches_within(
        sites, sites.filter("has_charger"), radii, _NETWORK_KEY
    )
    uncovered = materialize(
        sites.join(covered.select("here.site_id"), "site_id", "left_anti")
    )
    initial_uncovered_counts = uncovered.groupBy(_NETWORK_KEY).agg(
        F.sum("stations").alias("uncovered")
    )

    is_outside_radius = geo.distance_m(col("here"), struct("lat", "lon")) > radius_m
    selections = []
    for pick_no in range(1, picks + 1):
        best_candidates = materialize(_find_best_candidates(sites, uncovered, radii))
        selections.append(best_candidates.withColumn("pick_no", lit(pick_no)))
        uncovered = (
            uncovered.join(best_candidates, _NETWORK_KEY)
            .filter(is_outside_radius)
            .select(sites.columns)
        )

    cumulative_covered = F.sum("newly_covered").over(
        Window.partitionBy(_NETWORK_KEY).orderBy("pick_no")
    )
    return (
        reduce(DataFrame.union, selections)
        .join(initial_uncovered_counts, _NETWORK_KEY)
        .select(
            "feed_id",
            "pick_no",
            col("here.site_id").alias("station_id"),
            "newly_covered",
            (col("uncovered") - cumulative_covered).alias("still_uncovered"),
        )
    )


def _find_best_candidates(
    sites: DataFrame, uncovered: DataFrame, radii: Sequence[float]
) -> DataFrame:
    """Return the site (`here`) in each network with the most uncovered stations in range."""
    coverage_gains = (
        find_patches_within(sites, uncovered, radii, _NETWORK_KEY)
        .groupBy(*_NETWORK_KEY, "here")
        .agg(F.sum("stations").alias("newly_covered"))
    )
    return top_per_group(
        coverage_gains, _NETWORK_KEY, [desc("newly_covered"), "here.site_id"], 1
    ).drop("rank")


def charging_site_selection(
    spark: SparkSession, data_dir: str, picks: int = 5
) -> DataFrame:
    """Return up to `picks` stations per network whose electrification adds the most coverage."""
    return select_sites(
        get_geolocated_stations(inputs.raw_info(spark, data_dir)), picks
    )
