"""Radius searches that use a spatial grid to avoid a cross join.

Inputs have `lat` and `lon` columns. Space is partitioned into cubes twice as wide as the radius, so
each position only needs to search eight of them. Two kinds of skew need extra handling:

* Any number of stations can share one position, such as a depot. Searches therefore run over
  *sites*: distinct positions that each represent all stations located there.
* Any number of sites can share one cube. `find_patches_within` therefore aggregates them into
  patches, and best-match searches expand only the patches that may contain the match.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    struct,
)

from dockstats.functions import geo
from dockstats.operators.skew import salted_join
from dockstats.sources.scratch import materialize

# How far a rider can be expected to walk between stations.
WALK_RADIUS_M = 500.0

# A cube with more sites than this is considered dense.
CROWD = 64


def aggregate_sites(
    stations: DataFrame, *aggs: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Group stations by position, with the lowest id as `site_id` and a `stations` count."""
    return stations.groupBy(*within, "lat", "lon").agg(
        F.min("station_id").alias("site_id"), count("*").alias("stations"), *aggs
    )


def cube(radius_m: float, shift: float = 0.0) -> Column:
    """Return the grid cube containing each row, for a search within `radius_m`.

    The cubes for a quarter of a radius nest exactly inside those for the full radius.
    """
    width = 2.001 * max(radius_m, geo.DISTANCE_TOLERANCE_M)
    point = geo.to_cartesian(col("lat"), col("lon"))
    return struct(
        *(floor(point[axis] / width + shift).alias(axis) for axis in geo.AXES)
    )


def choose_search_radii(
    sites: DataFrame, radius_m: float, same: Sequence[str] = ()
) -> list[float]:
    """Return radii that grow fourfold up to `radius_m`, starting from one with no dense cubes."""

    def has_dense_cube(radius: float) -> bool:
        counts = sites.groupBy(*same, cube(radius)).count()
        return not counts.filter(col("count") > CROWD).isEmpty()

    radii = [radius_m]
    while radii[0] / 4 > geo.DISTANCE_TOLERANCE_M and has_dense_cube(radii[0]):
        radii.insert(0, radii[0] / 4)
    return radii


def find_pairs_within(
    left: DataFrame, right: DataFrame, radius_m: float, same: Sequence[str] = ()
) -> DataFrame:
    """Join rows within `radius_m` of each other that match on the `same` columns.

    Returns the left and right rows as structs `here` and `there`, and their `distance_m`.
    """
    right_struct = struct(*right.columns).alias("there")
    indexed_right = right.select(*same, cube(radius_m).alias("cube"), right_struct)
    distance = geo.distance_m(col("here"), col("there"))
    return (
        salted_join(
            _explode_neighbour_cubes(left, radius_m, same),
            indexed_right,
            [*same, "cube"],
        )
        .select(*same, "here", "there", distance.alias("distance_m"))
        .filter(col("distance_m") <= radius_m)
    )


def find_patches_within(
    positions: DataFrame,
    sites: DataFrame,
    radii: Sequence[float],
    same: Sequence[str] = (),
    amounts: Sequence[str] = (),
) -> DataFrame:
    """Find the sites within the largest radius of each position, aggregated into *patches*.

    `radii` comes from `choose_search_radii` for the sites. A patch is a single site, or a sub-cube
    whose sites are all in range of both the position and each other. Only cubes that cross the
    search boundary are subdivided. Returns the position as `here`, the searched `cube`, the
    patch's lowest `site_id`, and the patch's sums of `stations` and `amounts`.
    """
    radius_m = radii[-1]
    sum_cols = ["stations", *amounts]
    query_cols = [*same, "here", "cube"]
    frontier = _explode_neighbour_cubes(positions, radius_m, same).withColumn(
        "parent", col("cube")
    )
    results = []
    for coarse, fine in pairwise(reversed(radii)):
        patches = sites.groupBy(
            *same, cube(coarse).alias("parent"), cube(fine).alias("patch")
        ).agg(
            F.min("site_id").alias("site_id"),
            *(F.sum(name).alias(name) for name in sum_cols),
            geo.bounding_box(col("lat"), col("lon")).alias("box"),
        )
        point = geo.to_cartesian(col("here.lat"), col("here.lon"))
        min_dist, max_dist = geo.box_distances(point, col("box"))
        is_contained = max_dist < geo.chord_m(radius_m) - geo.DISTANCE_TOLERANCE_M
        overlaps = materialize(
            frontier.join(patches, [*same, "parent"])
            .filter(min_dist <= radius_m + geo.DISTANCE_TOLERANCE_M)
            .select(
                *query_cols,
                "patch",
                "site_id",
                *sum_cols,
                is_contained.alias("is_whole"),
            )
        )
        results.append(overlaps.filter("is_whole"))
        frontier = overlaps.filter("NOT is_whole").select(
            *query_cols, col("patch").alias("parent")
        )
        if frontier.isEmpty():
            break

    location = struct("lat", "lon").alias("at")
    leaves = sites.select(
        *same, cube(radii[0]).alias("parent"), location, "site_id", *sum_cols
    )
    in_range = geo.distance_m(col("here"), col("at")) <= radius_m
    results.append(frontier.join(leaves, [*same, "parent"]).filter(in_range))
    return reduce(
        DataFrame.union,
        (df.select(*query_cols, "site_id", *sum_cols) for df in results),
    )


def find_candidate_pairs(
    queries: DataFrame,
    sites: DataFrame,
    radii: Sequence[float],
    prune: Callable[[DataFrame], DataFrame],
    patch_aggs: Sequence[Column],
    same: Sequence[str] = (),
) -> DataFrame:
    """Return a pruned subset of the `find_pairs_within` result for the largest radius.

    `radii` comes from `choose_search_radii` for the sites. Dense cubes are subdivided one level at
    a time. `prune` receives each query row, as `here`, paired with every patch in range, and keeps
    the patches to expand. It can filter on `near_m` and `far_m`, the minimum and maximum
    straight-line distances to the patch, and on `patch_aggs`, which aggregate the patch's sites.
    """
    radius_m = radii[-1]
    frontier = _explode_neighbour_cubes(queries, radius_m, same).withColumnRenamed(
        "cube", "parent"
    )
    for coarse, fine in pairwise(reversed(radii)):
        patches = sites.groupBy(
            *same, cube(coarse).alias("parent"), cube(fine).alias("patch")
        ).agg(geo.bounding_box(col("lat"), col("lon")).alias("box"), *patch_aggs)
        point = geo.to_cartesian(col("here.lat"), col("here.lon"))
        min_dist, max_dist = geo.box_distances(point, col("box"))
        overlaps = (
            frontier.join(patches, [*same, "parent"])
            .withColumns({"near_m": min_dist, "far_m": max_dist})
            .filter(col("near_m") <= radius_m + geo.DISTANCE_TOLERANCE_M)
        )
        frontier = prune(overlaps).select(*same, "here", col("patch").alias("parent"))
    site_struct = struct(*sites.columns).alias("there")
    leaves = sites.select(*same, cube(radii[0]).alias("parent"), site_struct)
    distance = geo.distance_m(col("here"), col("there"))
    return (
        frontier.join(leaves, [*same, "parent"])
        .select(*same, "here", "there", distance.alias("distance_m"))
        .filter(col("distance_m") <= radius_m)
    )


def find_closest_candidates(
    queries: DataFrame,
    sites: DataFrame,
    radii: Sequence[float],
    same: Sequence[str] = (),
    wants: str | None = None,
    offers: str | None = None,
) -> DataFrame:
    """Return candidate pairs that contain each query row's closest sites, including all ties.

    `wants` and `offers` optionally name bitmask columns of the queries and the sites. The guarantee
    then holds separately for each requested bit, among the sites that have that bit set.
    """
    query_mask = col("here")[wants] if wants else lit(1)
    patch_mask = bit_or(offers or lit(1)).alias("offered")
    # Sweep by distance: a patch's bits are possible from `near_m` and guaranteed from `far_m`.
    sweep_events = expr(f"""inline(array(
            struct(near_m AS edge_m, NULL AS sure),
            struct(far_m + {geo.DISTANCE_TOLERANCE_M} AS edge_m, useful AS sure)))""")
    guaranteed_mask = bit_or("sure").over(Window.partitionBy("here").orderBy("edge_m"))

    def prune_patches(patches: DataFrame) -> DataFrame:
        return (
            patches.withColumn("useful", query_mask.bitwiseAND(col("offered")))
            .filter("useful != 0")
            .select("*", sweep_events)
            .withColumn("sure_by_now", guaranteed_mask)
            .filter("sure IS NULL AND (useful & ~coalesce(sure_by_now, 0)) != 0")
        )

    return find_candidate_pairs(
        queries, sites, radii, prune_patches, [patch_mask], same
    )


def compute_min_distance(
    positions: DataFrame, sites: DataFrame, radius_m: float
) -> DataFrame:
    """Return `lat`, `lon` and minimum `distance_m` for positions with a site within `radius_m`."""
    pairs = find_closest_candidates(
        positions, sites, choose_search_radii(sites, radius_m)
    )
    nearest = pairs.groupBy("here.lat", "here.lon").agg(
        F.min("distance_m").alias("distance_m")
    )
    return materialize(nearest)


def _explode_neighbour_cubes(
    df: DataFrame, radius_m: float, same: Sequence[str]
) -> DataFrame:
    """Pair each row, as `here`, with each of the eight cubes that cover its search radius."""
    cubes = (
        expr(f"struct(corner.x + {x} AS x, corner.y + {y} AS y, corner.z + {z} AS z)")
        for x, y, z in product((0, 1), repeat=3)
    )
    return df.select(
        *same,
        struct(*df.columns).alias("here"),
        cube(radius_m, shift=-0.5).alias("corner"),
    ).select(*same, "here", explode(array(*cubes)).alias("cube"))
