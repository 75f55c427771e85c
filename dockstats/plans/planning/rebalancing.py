"""Rebalance bikes from nearly full to nearly empty stations: station pairs and nightly routes."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    greatest,
    least,
    sequence,
    struct,
    when,
)

from dockstats.functions import clock, geo
from dockstats.functions.labels import id_band
from dockstats.operators.matching import match_closest_first
from dockstats.operators.ranking import (
    CAPTURE_ORDER,
    get_latest_per_group,
    with_running_total,
)
from dockstats.operators.stations import get_geolocated_stations, typed_info
from dockstats.operators.status import filter_valid_station_ids, observations, readings
from dockstats.plans.planning.tours import plan_tour
from dockstats.sources import inputs
from dockstats.sources.scratch import materialize

# Hour of day at which the trucks depart.
_DEPARTURE_HOUR = 2

_STATION_KEY = ["feed_id", "station_id"]
_NIGHT_KEY = ["feed_id", "date"]
_ROUTE_KEY = [*_NIGHT_KEY, "route_no"]
_STOPS_SCHEMA = (
    "feed_id bigint, date date, route_no bigint, stop_no bigint, station_id int, "
    "bikes_loaded bigint, bikes_on_board bigint, leg_m double"
)


def find_imbalances(
    station_readings: DataFrame,
    stations: DataFrame,
    join_keys: Sequence[str] = ("station_id",),
) -> DataFrame:
    """Return the imbalanced readings of geolocated stations, labelled by role.

    A 'donor' is at least 3/4 full and a 'receiver' is at most 1/4 full. `to_half` is the number of
    bikes that would bring the station back to half full.
    """
    role = when(expr("bikes >= 3 * docks"), "donor").when(
        expr("docks >= 3 * bikes"), "receiver"
    )
    bikes_to_half_full = expr("abs(bikes - docks) DIV 2")
    return (
        station_readings.filter("bikes >= 0 AND docks >= 0 AND bikes + docks >= 2")
        .select(
            *_NIGHT_KEY,
            "station_id",
            role.alias("role"),
            bikes_to_half_full.alias("to_half")
        )
        .filter(col("role").isNotNull())
        .join(stations.select(*join_keys, "lat", "lon"), list(join_keys))
    )


def find_nightly_imbalances(raw_status: DataFrame, raw_info: DataFrame) -> DataFrame:
    """Find imbalances using each station's latest reading since the previous night's departure.

    Station ids are not unique across networks, so coordinates are joined on feed and station id.
    """
    slot_offset = clock.SLOTS_PER_DAY - _DEPARTURE_HOUR * clock.SLOTS_PER_HOUR
    by_night = filter_valid_station_ids(observations(raw_status)).withColumn(
        "date", clock.slot_date(col("slot_no") + slot_offset)
    )
    latest_status = get_latest_per_group(
        by_night, [*_STATION_KEY, "date"], ["slot_no", *CAPTURE_ORDER]
    )
    latest_info = get_latest_per_group(
        filter_valid_station_ids(typed_info(raw_info)), _STATION_KEY
    )
    geolocated_stations = latest_info.filter(
        geo.is_valid_position(col("lat"), col("lon"))
    )
    return find_imbalances(latest_status, geolocated_stations, _STATION_KEY)


def pair_imbalances(imbalances: DataFrame, max_distance_m: float = 2000.0) -> DataFrame:
    """Greedily match each date's donors and receivers within `max_distance_m`, closest first."""
    imbalances = materialize(imbalances)
    pairs = match_closest_first(imbalances, "date", max_distance_m)
    amounts = imbalances.select("date", "station_id", "to_half")
    return (
        pairs.join(amounts.toDF("date", "donor_id", "spare"), ["date", "donor_id"])
        .join(amounts.toDF("date", "receiver_id", "wanted"), ["date", "receiver_id"])
        .select(*pairs.columns, least("spare", "wanted").alias("bikes_to_move"))
    )


def plan_routes(
    imbalances: DataFrame,
    truck_capacity: int = 24,
    bikes_per_route: int = 200,
    num_starts: int = 4,
) -> DataFrame:
    """Plan truck routes per network and night that move as many bikes as supply and demand allow.

    Returns one row per stop. `bikes_loaded` is negative for a drop-off and `leg_m` is the distance
    from the previous stop. A truck starts and ends empty, and no station is taken past half full.
    """

    def plan_route(stations: pa.Table) -> pa.Table:
        stations = stations.sort_by("station_id")
        points = np.column_stack([stations[axis].to_numpy() for axis in "xyz"])
        chords = np.linalg.norm(points[:, None] - points, axis=2)
        diameter = 2 * geo.EARTH_RADIUS_M
        distances_m = diameter * np.arcsin(np.minimum(chords / diameter, 1))
        surplus = stations["surplus"].to_numpy()
        stops, load_deltas = plan_tour(distances_m, surplus, truck_capacity, num_starts)
        visited = stations.take(stops)
        return pa.table(
            {
                **{name: visited[name] for name in _ROUTE_KEY},
                "stop_no": np.arange(len(stops)) + 1,
                "station_id": visited["station_id"],
                "bikes_loaded": load_deltas,
                "bikes_on_board": load_deltas.cumsum(),
                "leg_m": distances_m[np.concatenate([stops[:1], stops[:-1]]), stops],
            }
        )

    # Routes are small but CPU-intensive, so set the partition count by cores rather than data size.
    num_partitions = imbalances.sparkSession.sparkContext.defaultParallelism
    return (
        _split_into_routes(materialize(imbalances), bikes_per_route)
        .withColumns(geo.to_cartesian(col("lat"), col("lon")))
        .select(*_ROUTE_KEY, "station_id", "surplus", "x", "y", "z")
        .repartition(num_partitions, *_ROUTE_KEY)
        .groupBy(_ROUTE_KEY)
        .applyInArrow(plan_route, _STOPS_SCHEMA)
    )


def _split_into_routes(imbalances: DataFrame, bikes_per_route: int) -> DataFrame:
    """Split each night's imbalances into routes of bounded size.

    Supply and demand are each sorted along a Z-order curve and split at the same cumulative
    fractions. Every route therefore gets a proportional share of both from roughly the same area,
    and no bike is left unmoved just because its receiver was assigned to another route. `surplus`
    is the signed portion of a station's imbalance assigned to a route.
    """
    bucket = struct(geo.z_order_cell(col("code"), 14), id_band(col("station_id")))
    running_totals = with_running_total(
        imbalances.withColumn("code", geo.z_order_code(col("lat"), col("lon"))),
        group=[*_NIGHT_KEY, "role"],
        band=bucket,
        order=["code", "station_id"],
        amount=col("to_half"),
    )
    nightly_totals = (
        imbalances.groupBy(_NIGHT_KEY)
        .pivot("role", ["donor", "receiver"])
        .sum("to_half")
        .dropna()
        .select(*_NIGHT_KEY, greatest("donor", "receiver").alias("longer_line"))
    )

    # Scale both supply and demand to the larger of the two totals.
    max_total = col("longer_line")
    scaled_route_size = col("total") * bikes_per_route

    def get_route_index(offset: Column) -> Column:
        return call_function("div", offset * max_total, scaled_route_size)

    def get_offset(route: Column) -> Column:
        return call_function("div", route * scaled_route_size, max_total)

    start = col("so_far") - col("to_half")
    end = col("so_far")
    route = col("route")
    return (
        running_totals.join(nightly_totals, _NIGHT_KEY)
        .withColumn(
            "route", explode(sequence(get_route_index(start), get_route_index(end)))
        )
        .withColumn(
            "part",
            least(end, get_offset(route + 1)) - greatest(start, get_offset(route)),
        )
        .filter(col("part") > 0)
        .withColumns(
            {"route_no": route + 1, "surplus": expr("IF(role = 'donor', part, -part)")}
        )
    )


def rebalancing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair donor stations with nearby receivers, based on each day's 06:00 readings."""
    morning_status = inputs.raw_status(spark, data_dir).filter(
        "hour = '06' AND minute = '00'"
    )
    stations = get_geolocated_stations(inputs.raw_info(spark, data_dir))
    return pair_imbalances(find_imbalances(readings(morning_status), stations))


def rebalancing_routes(
    spark: SparkSession,
    data_dir: str,
    truck_capacity: int = 24,
    bikes_per_route: int = 200,
    num_starts: int = 4,
) -> DataFrame:
    """Plan each network's nightly truck routes from the latest readings before 02:00.

    Each route moves at most `bikes_per_route` bikes and uses the shortest of `num_starts` candidate
    tours. These limits affect the routes, but not the total number of bikes moved.
    """
    raw = inputs.raw_status(spark, data_dir), inputs.raw_info(spark, data_dir)
    return plan_routes(
        find_nightly_imbalances(*raw), truck_capacity, bikes_per_route, num_starts
    )
