"""Queries on the proximity graph, whose edges connect stations within walking distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when, zeroifnull

from dockstats.operators.graph import compute_shortest_path_costs
from dockstats.operators.proximity import (
    WALK_RADIUS_M,
    compute_min_distance,
    find_patches_within,
    choose_search_radii,
    aggregate_sites,
)
from dockstats.operators.relays import compute_relay_costs
from dockstats.operators.stations import get_geolocated_stations
from dockstats.sources import inputs
from dockstats.sources.scratch import materialize

_COORDINATE_COLUMNS = ["lat", "lon"]


def _build_nodes(stations: DataFrame) -> DataFrame:
    """Build one graph node per site, with its total `capacity` and number of `chargers`."""
    capacity = F.sum("capacity")
    chargers = count_if("is_charging_station")
    sites = aggregate_sites(
        stations, capacity.alias("capacity"), chargers.alias("chargers")
    )
    return materialize(sites).withColumn("node", col("site_id"))


def find_connected_components(
    stations: DataFrame, radius_m: float = WALK_RADIUS_M
) -> DataFrame:
    """Label each geolocated station with the lowest id in its connected component."""
    nodes = _build_nodes(stations)
    # Sites within a patch are already connected, so one edge to the patch connects them all.
    edges = materialize(
        find_patches_within(nodes, nodes, choose_search_radii(nodes, radius_m)).select(
            "here.node", "site_id", "stations"
        )
    )
    symmetric_edges = edges.select("node", "site_id").union(
        edges.select("site_id", "node")
    )
    # With zero-cost edges, shortest paths propagate the lowest id to every node in a component.
    labels = compute_shortest_path_costs(
        nodes.withColumn("group_id", col("node")),
        symmetric_edges.toDF("source", "target").withColumn("group_id", lit(0)),
        ["group_id"],
    )
    labelled_nodes = nodes.join(
        labels.withColumn("group_id", col("group_id").cast("int")), "node"
    )
    components = labelled_nodes.groupBy("group_id").agg(
        F.sum("stations").alias("group_stations"),
        zeroifnull(F.sum("capacity")).alias("group_capacity"),
        F.sum("chargers").alias("group_chargers"),
    )
    degrees = edges.groupBy("node").agg((F.sum("stations") - 1).alias("links"))
    return (
        stations.select("station_id", *_COORDINATE_COLUMNS)
        .join(labelled_nodes.join(degrees, "node"), _COORDINATE_COLUMNS)
        .join(components, "group_id")
        .select("station_id", "links", *components.columns)
    )


def compute_shortest_paths_to_chargers(
    stations: DataFrame, radius_m: float = WALK_RADIUS_M
) -> DataFrame:
    """Compute the hops and metres from each station to a charger, minimizing each independently."""
    nodes = _build_nodes(stations)
    has_charger = col("chargers") > 0
    direct_distances = compute_min_distance(nodes, nodes.filter(has_charger), radius_m)
    initial_costs = nodes.join(
        direct_distances, _COORDINATE_COLUMNS, "left"
    ).withColumns(
        {
            "hops": when(has_charger, 0).when(col("distance_m").isNotNull(), 1),
            "path_m": col("distance_m"),
        }
    )
    # A direct path is always shortest, so only sites with no charger within the radius need edges.
    costs = compute_relay_costs(initial_costs, radius_m)
    return (
        stations.select("station_id", *_COORDINATE_COLUMNS, "is_charging_station")
        .join(nodes.join(costs, "node"), _COORDINATE_COLUMNS)
        .select(
            "station_id",
            # A non-charging station co-located with a charger still counts as one hop away.
            when(expr("hops = 0 AND is_charging_station IS NOT TRUE"), 1)
            .otherwise(col("hops").cast("int"))
            .alias("hops"),
            "path_m",
        )
    )


def walkable_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into walkable service areas, to identify isolated areas and charging gaps."""
    return find_connected_components(
        get_geolocated_stations(inputs.raw_info(spark, data_dir))
    )


def charging_relay_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance an e-bike must be moved, in short hops, to reach a charging station."""
    return compute_shortest_paths_to_chargers(
        get_geolocated_stations(inputs.raw_info(spark, data_dir))
    )
