"""K-nearest-neighbour search for stations, with no distance limit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from dockstats.functions import geo
from dockstats.operators.ranking import top_per_group
from dockstats.sources.scratch import materialize

# Each search level subdivides a grid cell into 4 by 4 child cells.
_LEVEL_BITS = 2

# Maximum number of root cells, and maximum number of stations per leaf cell.
_SMALL_COUNT_THRESHOLD = 64


def find_nearest_stations(
    positions: DataFrame, stations: DataFrame, k: int
) -> DataFrame:
    """Find the `k` nearest stations to each distinct position, with no distance limit.

    Returns `lat`, `lon`, `rank`, `neighbour_id` and `distance_m`. Distances are compared at
    millimetre precision, with ties broken by id. The search descends from coarse to fine grid
    cells, pruning those that cannot contain one of a position's nearest stations, so it visits
    few cells in both dense and sparse areas.
    """
    targets = materialize(
        top_per_group(stations, ["lat", "lon"], ["station_id"], k).select(
            "station_id",
            "lat",
            "lon",
            geo.z_order_code(col("lat"), col("lon")).alias("code"),
        )
    )
    levels, roots = _choose_search_levels(targets)
    frontier = (
        positions.select("lat", "lon")
        .distinct()
        .withColumns(
            {**geo.to_cartesian(col("lat"), col("lon")), "sure_m": lit(float("inf"))}
        )
        .withColumn("parent", explode(lit(roots).cast("array<bigint>")))
    )
    for bits in levels[1:]:
        frontier = _prune_cells(
            frontier.join(_compute_cell_bounds(targets, bits), "parent"), k
        )

    leaves = targets.select(
        geo.z_order_cell(col("code"), levels[-1]).alias("parent"),
        col("station_id").alias("neighbour_id"),
        struct("lat", "lon").alias("there"),
    )
    distance = geo.distance_m(struct("lat", "lon"), col("there"))
    candidates = frontier.join(leaves, "parent").select(
        "lat", "lon", "neighbour_id", distance.alias("distance_m")
    )
    sort_keys = [geo.round_to_millimetres(col("distance_m")), "neighbour_id"]
    return top_per_group(candidates, ["lat", "lon"], sort_keys, k)


def _choose_search_levels(targets: DataFrame) -> tuple[list[int], list[int]]:
    """Return the grid resolutions to search, in bits, and the root cells of the first level.

    The last level is the coarsest with at most `_SMALL_COUNT_THRESHOLD` stations in every cell.
    """
    all_levels = range(0, geo.Z_ORDER_BITS + 1, _LEVEL_BITS)
    cells = array(*(geo.z_order_cell(col("code"), bits) for bits in all_levels))
    stats = (
        targets.select(posexplode(cells).alias("level", "cell"))
        .groupBy("level", "cell")
        .count()
        .groupBy((col("level") * _LEVEL_BITS).alias("bits"))
        .agg(count("*").alias("cells"), F.max("count").alias("fullest"))
        .collect()
    )
    last = min(
        (row.bits for row in stats if row.fullest <= _SMALL_COUNT_THRESHOLD),
        default=geo.Z_ORDER_BITS,
    )
    coarse_levels = [row.bits for row in stats if row.cells <= _SMALL_COUNT_THRESHOLD]
    if not coarse_levels:
        return [0], []
    first = min(last, max(0, max(coarse_levels) - _LEVEL_BITS))
    roots = targets.select(geo.z_order_cell(col("code"), first)).distinct().collect()
    return list(range(first, last + 1, _LEVEL_BITS)), [row[0] for row in roots]


def _compute_cell_bounds(targets: DataFrame, bits: int) -> DataFrame:
    """Return the parent, station count and bounding box of each non-empty cell at a level."""
    return targets.groupBy(
        geo.z_order_cell(col("code"), bits - _LEVEL_BITS).alias("parent"),
        geo.z_order_cell(col("code"), bits).alias("cell"),
    ).agg(
        count("*").alias("stations"),
        geo.bounding_box(col("lat"), col("lon")).alias("box"),
    )


def _prune_cells(cells: DataFrame, k: int) -> DataFrame:
    """Drop cells entirely beyond `sure_m`, an upper bound on the `k`-th nearest distance."""
    min_dist, max_dist = geo.box_distances(
        {axis: col(axis) for axis in geo.AXES}, col("box")
    )
    is_candidate = col("near_m") <= col("sure_m") + geo.DISTANCE_TOLERANCE_M
    position_window = Window.partitionBy("lat", "lon")
    cumulative_stations = F.sum("stations").over(position_window.orderBy("far_m"))
    upper_bound_m = F.min(when(col("enclosed") >= k, col("far_m"))).over(
        position_window
    )
    return (
        cells.withColumns({"near_m": min_dist, "far_m": max_dist})
        .filter(is_candidate)
        .withColumn("enclosed", cumulative_stations)
        .withColumn("sure_m", least("sure_m", upper_bound_m))
        .filter(is_candidate)
        .select("lat", "lon", *geo.AXES, "sure_m", col("cell").alias("parent"))
    )
