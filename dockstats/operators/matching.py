"""Greedy closest-first matching of donor and receiver stations.

Repeatedly taking the closest unmatched pair is sequential, and a nearest-neighbour chain can span a
whole network. Each pass therefore assigns each grid cell to a task, which follows these chains to
their end and returns the pairs that no station outside the cell can invalidate. The grid then
shifts to resolve stations near cell borders. The list of candidate pairs is never materialized.

An oversized cell is limited to one block per role: the stations with the shortest distance to their
nearest partner. Pairs among them are also final if they are closer than any excluded station is to
its nearest partner.
"""

from functools import reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, lit, struct, when

from dockstats.functions import geo
from dockstats.operators.pairing import Block, millimetres
from dockstats.operators.proximity import (
    find_closest_candidates,
    choose_search_radii,
    aggregate_sites,
)
from dockstats.operators.ranking import top_per_group
from dockstats.session import settings_applied
from dockstats.sources.scratch import IterationCheckpointer, materialize

# Cell widths as multiples of the maximum distance. The widest with no oversized cells is used.
_CELL_WIDTHS = (1024, 256, 64, 16)
# For any point, one of these grid shifts puts it at least an eighth of a cell from every border.
_SHIFTS = (0.0, 0.5, 0.25, 0.75)

_STATION_KEY = ["scope", "station_id"]
_CELL_KEY = ["scope", "cell"]


def match_closest_first(
    stations: DataFrame, within: str, max_distance_m: float, block_stations: int = 5_000
) -> DataFrame:
    """Match donors to receivers at most `max_distance_m` away, separately per `within` value.

    `stations` has `station_id`, `lat`, `lon` and a `role` of 'donor' or 'receiver'. Distance ties
    are broken by the lower donor id, then the lower receiver id. Returns `within`, `donor_id`,
    `receiver_id` and `distance_m`. A task holds at most `block_stations` stations per role; this
    affects the number of passes but never the result.
    """
    remaining = stations.selectExpr(
        f"{within} AS scope", "station_id", "role = 'donor' AS is_donor", "lat", "lon"
    )
    width = _choose_cell_width(remaining, max_distance_m, block_stations)
    checkpointer = IterationCheckpointer()
    pass_results = []
    for shift in cycle(_SHIFTS):
        pass_results.append(
            _run_matching_pass(
                remaining.withColumns(_grid_columns(width, shift)),
                max_distance_m,
                block_stations,
            )
        )
        remaining = checkpointer.store(
            remaining.join(pass_results[-1], _STATION_KEY, "left_anti")
        )
        if remaining.isEmpty():
            break
    pairs = (
        reduce(DataFrame.union, pass_results)
        .filter("is_donor AND partner_id IS NOT NULL")
        .distinct()
    )
    return pairs.selectExpr(
        f"scope AS {within}",
        "station_id AS donor_id",
        "partner_id AS receiver_id",
        "distance_m",
    )


def _grid_columns(width: float | Column, shift: float) -> dict[str, Column]:
    """Return a row's grid `cell` and `border_m`, a lower bound on its distance to other cells."""
    grid_coords = [
        axis / width + shift
        for axis in geo.to_cartesian(col("lat"), col("lon")).values()
    ]
    centre_offset = greatest(
        *(F.abs(coord - floor(coord) - 0.5) for coord in grid_coords)
    )
    return {
        "cell": struct(
            *(floor(coord).alias(axis) for coord, axis in zip(grid_coords, geo.AXES))
        ),
        "border_m": (0.5 - centre_offset) * width - geo.DISTANCE_TOLERANCE_M,
    }


def _choose_cell_width(
    stations: DataFrame, max_distance_m: float, block_stations: int
) -> float:
    widths = [multiple * max(max_distance_m, 1.0) for multiple in _CELL_WIDTHS]
    with_widths = stations.withColumn("width", explode(lit(widths)))
    cells = with_widths.withColumns(_grid_columns(col("width"), 0.0)).groupBy(
        "width", *_CELL_KEY, "is_donor"
    )
    min_oversized_width = (
        cells.count()
        .filter(col("count") > block_stations)
        .agg(F.min("width"))
        .first()[0]
    )
    return next(
        (width for width in widths if width < (min_oversized_width or np.inf)),
        widths[-1],
    )


def _run_matching_pass(
    remaining: DataFrame, max_distance_m: float, block_stations: int
) -> DataFrame:
    """Run one pass and return the stations whose `partner_id` is final (null if unmatched)."""
    output_schema = remaining.selectExpr(
        *_STATION_KEY, "is_donor", "station_id AS partner_id", "border_m AS distance_m"
    ).schema.toNullable()

    def match_cell(stations: pa.Table) -> pa.Table:
        return _match_block(stations, max_distance_m)

    def match_within_cells(candidates: DataFrame) -> DataFrame:
        return materialize(
            candidates.groupBy(_CELL_KEY).applyInArrow(match_cell, output_schema)
        )

    candidates = remaining.withColumn("left_out_mm", lit(None).cast("bigint"))
    oversized_cells = (
        remaining.groupBy(*_CELL_KEY, "is_donor")
        .count()
        .filter(col("count") > block_stations)
    )
    if oversized_cells.isEmpty():
        return match_within_cells(candidates)

    oversized_cell_stations = _with_closest_partner(
        remaining.join(oversized_cells, _CELL_KEY, "left_semi"),
        remaining,
        max_distance_m,
    )
    matchable = oversized_cell_stations.filter(col("partner_id").isNotNull())
    top_ranked = top_per_group(
        matchable, [*_CELL_KEY, "is_donor"], ["mm", "station_id"], block_stations + 1
    )
    first_excluded_mm = when(col("rank") > block_stations, col("mm"))
    blocks = top_ranked.withColumn("left_out_mm", first_excluded_mm).select(
        candidates.columns
    )
    # Up to this rank threshold, Spark keeps only each partition's top rows before the shuffle.
    window_limit_settings = {
        "spark.sql.optimizer.windowGroupLimitThreshold": str(block_stations + 1)
    }
    with settings_applied(remaining.sparkSession, window_limit_settings):
        cell_results = match_within_cells(
            candidates.join(oversized_cells, _CELL_KEY, "left_anti").unionByName(blocks)
        )
    # Mutual nearest neighbours are final regardless of block cutoffs, so every pass makes progress.
    reversed_pairs = matchable.selectExpr(
        "scope", "partner_id AS station_id", "station_id AS partner_id"
    )
    mutual_pairs = matchable.join(
        reversed_pairs, [*_STATION_KEY, "partner_id"], "left_semi"
    )
    directly_resolved = oversized_cell_stations.filter(
        col("partner_id").isNull()
    ).unionByName(mutual_pairs)
    return cell_results.union(
        materialize(directly_resolved.select(output_schema.names))
    )


def _with_closest_partner(
    stations: DataFrame, remaining: DataFrame, max_distance_m: float
) -> DataFrame:
    """Add each station's nearest `partner_id` and the distance to it, as `distance_m` and `mm`."""
    group_cols = ["scope", "is_donor"]
    location_cols = ["scope", "is_donor", "lat", "lon"]
    partners = materialize(
        aggregate_sites(
            remaining.withColumn("is_donor", ~col("is_donor")), within=group_cols
        )
    )
    radii = choose_search_radii(partners, max_distance_m, group_cols)
    candidate = struct(
        geo.round_to_millimetres(col("distance_m")).alias("mm"),
        col("there.site_id").alias("partner_id"),
        "distance_m",
    )
    closest = (
        find_closest_candidates(
            stations.select(location_cols).distinct(), partners, radii, group_cols
        )
        .groupBy("here")
        .agg(F.min(candidate).alias("link"))
    )
    return materialize(
        stations.join(closest.select("here.*", "link.*"), location_cols, "left")
    )


def _match_block(stations: pa.Table, max_distance_m: float) -> pa.Table:
    excluded = stations.filter(stations["left_out_mm"].is_valid()).to_pylist()
    stations = stations.filter(stations["left_out_mm"].is_null()).sort_by("station_id")
    ids, is_donor, lat, lon, border_m = (
        stations[name].to_numpy()
        for name in ("station_id", "is_donor", "lat", "lon", "border_m")
    )
    safe_radius_mm = millimetres(border_m)
    # The first excluded station of a role ranks ahead of all other excluded ones, by distance and
    # then id. A station of that role whose pair ranks ahead of it cannot be displaced by any of them.
    for first_excluded in excluded:
        same_role = is_donor == first_excluded["is_donor"]
        cutoff_mm = first_excluded["left_out_mm"] + (
            ids[same_role] < first_excluded["station_id"]
        )
        safe_radius_mm[same_role] = np.minimum(safe_radius_mm[same_role], cutoff_mm)

    pairs, unmatched = Block(is_donor, lat, lon, max_distance_m).settle(safe_radius_mm)
    rows = [
        *pairs,
        *((receiver, donor, distance) for donor, receiver, distance in pairs),
    ]
    if not excluded:
        rows += [(station, None, None) for station in unmatched]
    station_indices, partner_indices, distances = (
        pa.array([row[col_index] for row in rows], dtype)
        for col_index, dtype in enumerate((pa.int64(), pa.int64(), pa.float64()))
    )
    return (
        stations.select([*_STATION_KEY, "is_donor"])
        .take(station_indices)
        .append_column("partner_id", stations["station_id"].take(partner_indices))
        .append_column("distance_m", distances)
    )
