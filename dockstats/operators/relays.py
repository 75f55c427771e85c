"""Shortest paths by hop count and by distance, with a maximum hop length.

Sites in sparse areas have few outgoing edges, so these are all built up front. To avoid fully
connecting dense areas, their outgoing edges are added lazily: only when an edge is the best one
into a site and lowers that site's cost. Once no such edge remains, the costs equal those of the
full graph.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from dockstats.functions import geo
from dockstats.operators import proximity
from dockstats.operators.graph import compute_shortest_path_costs
from dockstats.sources.scratch import materialize

_COST_COLUMNS = ["hops", "path_m"]

# Path lengths that differ by less than this are treated as equal.
_FLOAT_TOLERANCE_M = 1e-9


def compute_relay_costs(nodes: DataFrame, radius_m: float) -> DataFrame:
    """Compute the minimum `hops` and, independently, the minimum `path_m` for each `node`.

    `nodes` has `node`, `lat`, `lon` and both cost columns, which are final if known and else null.
    """
    positions = nodes.select("node", "lat", "lon")
    unresolved = nodes.filter(col("hops").isNull()).select(positions.columns)
    radii = proximity.choose_search_radii(positions, radius_m)
    cube = proximity.cube(radius_m).alias("cube")
    dense_cubes = positions.groupBy(cube).count().filter(col("count") > proximity.CROWD)
    dense, sparse = (
        positions.select("*", cube).join(dense_cubes, "cube", how).drop("cube")
        for how in ("semi", "anti")
    )
    edges = _pairs_to_edges(
        proximity.find_pairs_within(
            unresolved, sparse if radii[1:] else positions, radius_m
        )
    )
    costs = changed = compute_shortest_path_costs(nodes, edges, _COST_COLUMNS)
    while radii[1:]:
        sources = _with_predecessor(
            dense.join(changed.dropna(), "node"), positions, costs, edges
        )
        new_edges = _pairs_to_edges(
            find_improving_pairs(unresolved.join(costs, "node"), sources, radii)
        )
        if new_edges.isEmpty():
            break
        edges, prev_costs = edges.union(new_edges), costs
        costs = compute_shortest_path_costs(
            positions.join(prev_costs, "node"), edges, _COST_COLUMNS
        )
        changed = costs.subtract(prev_costs)
    return costs


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    endpoints = ("there.node AS source", "here.node AS target")
    return materialize(
        pairs.selectExpr(*endpoints, "1 AS hops", "distance_m AS path_m")
    )


def _with_predecessor(
    sources: DataFrame, positions: DataFrame, costs: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add `via`, the position of each source's shortest-path predecessor in `edges`, if any."""
    predecessors = positions.join(costs, "node").selectExpr(
        "node AS source", "struct(lat, lon) AS via", "path_m AS so_far"
    )
    best_incoming = (
        edges.filter(col("path_m") > geo.DISTANCE_TOLERANCE_M)
        .join(predecessors.dropna(), "source")
        .groupBy(col("target").alias("node"))
        .agg(F.min(expr("struct(so_far + path_m AS total, via)")).alias("best"))
    )
    via = when(col("best.total") <= col("path_m") + _FLOAT_TOLERANCE_M, col("best.via"))
    return materialize(
        sources.join(best_incoming, "node", "left").withColumn("via", via).drop("best")
    )


def find_improving_pairs(
    targets: DataFrame, sources: DataFrame, radii: list[float]
) -> DataFrame:
    """Pair each target with its best source for each cost metric, if that lowers the cost."""
    return (
        find_improving_candidates(targets, sources, radii)
        .withColumn("total", expr("there.cost + distance_m"))
        .filter("total < here.to_beat")
        .groupBy("here")
        .agg(F.min(struct("total", "there", "distance_m")).alias("best"))
        .select("here", "best.there", "best.distance_m")
    )


def find_improving_candidates(
    targets: DataFrame, sources: DataFrame, radii: list[float]
) -> DataFrame:
    """Return a superset of the pairs selected by `find_improving_pairs`.

    Both metrics are evaluated as a source's `cost` plus its distance. Each hop is weighted to
    exceed any distance in range, so distance only breaks ties between equal hop counts.
    """
    radius_m = radii[-1]
    hop_weight = 2 * radii[-1] + 1
    inner_radius_m = geo.chord_m(radius_m) - geo.DISTANCE_TOLERANCE_M
    queries = targets.selectExpr(
        "node",
        "lat",
        "lon",
        f"""stack(2,
            'hops', coalesce((hops - 1) * {hop_weight}, double('inf')),
            'path', coalesce(path_m - {_FLOAT_TOLERANCE_M}, double('inf'))) AS (measure, to_beat)""",
    )
    source_costs = sources.selectExpr(
        "node",
        "lat",
        "lon",
        f"stack(2, 'hops', hops * {hop_weight}, NULL, 'path', path_m, via) AS (measure, cost, via)",
    )
    via_box = geo.bounding_box(col("via.lat"), col("via.lon"))
    patch_aggs = [
        F.min("cost").alias("cost"),
        when(count("via") == count("*"), via_box).alias("via_box"),
    ]
    point = geo.to_cartesian(col("here.lat"), col("here.lon"))
    # A patch cannot shorten the path if all its predecessors can reach the target directly.
    is_detour = col("via_box").isNotNull() & (
        geo.box_distances(point, col("via_box"))[1] < inner_radius_m
    )
    upper_bound = when(
        col("far_m") < inner_radius_m,
        col("cost") + col("far_m") + geo.DISTANCE_TOLERANCE_M,
    )

    def prune_patches(patches: DataFrame) -> DataFrame:
        return (
            patches.filter(expr("cost + near_m < here.to_beat") & ~is_detour)
            .withColumn("at_most", F.min(upper_bound).over(Window.partitionBy("here")))
            .filter("at_most IS NULL OR cost + near_m <= at_most")
        )

    return proximity.find_candidate_pairs(
        queries, source_costs, radii, prune_patches, patch_aggs, ["measure"]
    )
