"""Near-duplicate detection for embeddings using an epsilon grid order join (Böhm et al., 2001).

Unit vectors whose cosine similarity meets a threshold are at most some epsilon apart. They are
sorted by cell in an epsilon-wide grid over the leading principal components. Two intervals of this
order are joined by splitting them recursively and pruning pairs whose bounding boxes are more than
epsilon apart. Spark recurses down to blocks, and the task handling a block pair continues down to
matrix products. No edge is lost, since a projection never increases a distance.

Pruning depends on the data. If vectors are spread evenly over many dimensions, no boxes are far
enough apart, and the cost is quadratic in the number of distinct vectors.
"""

import math
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    expr,
    floor,
    forall,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from dockstats.llm.components import (
    EDGE_SCHEMA,
    with_component_min,
    reduce_to_spanning_stars,
)
from dockstats.llm.groups import join_lookup_table, with_exclusive_prefix_sum
from dockstats.sources.scratch import materialize

# Sub-intervals per split at the Spark level. Within a task, intervals are split in two.
_FAN_OUT = 16
_LEAF_ROWS = 512
# Limits a block to 32 MB of doubles.
_BLOCK_VALUES = 1 << 22
_MIN_BLOCK_ROWS = 8_192
_PAIRS_PER_CORE = 4
# Prune bounding boxes only when they are further apart than rounding error could explain.
_FLOAT_TOLERANCE = 1e-9


def find_similarity_components(
    embeddings: DataFrame,
    threshold: float = 0.9,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    grid_dimensions: int = 8,
    block_rows: int | None = None,
) -> DataFrame:
    """Cluster similar vectors, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows share an edge if their double-precision cosine similarity is at least `threshold`.
    `component_id` is the smallest id in the connected component, and rows with that id are marked
    `kept`. Identical vectors are compared once, but all count towards `n_links`. `grid_dimensions`
    and `block_rows` only affect performance.

    A vector that is null, empty or zero, or contains a null or non-finite value, has no edges.
    Vectors of different lengths never match. Duplicate rows are preserved and match each other.
    Rows with a null id also match, but `component_id` is null only if there is no other id.
    """
    values = col(vector)
    is_valid = forall(values, lambda x: F.abs(x) < math.inf) & exists(
        values, lambda x: x != 0
    )
    digest = struct(
        *(xxhash64(lit(half), values).alias(half) for half in ("high", "low"))
    )
    keyed = embeddings.select(
        col(vec_id).alias("vec_id"),
        when(is_valid, digest).alias("key"),
        values.alias("vector"),
    )
    by_vector = keyed.filter(col("key").isNotNull()).groupBy("key", "vector")
    distinct_vectors = materialize(by_vector.agg(F.count("*").alias("rows")))
    spark = embeddings.sparkSession
    node_dfs = [
        distinct_vectors.limit(0).selectExpr("key", "rows AS node", "rows AS n_links")
    ]
    edge_dfs = [spark.range(0).selectExpr("id AS node", "id AS other")]
    node_offset = 0
    for length, count in sorted(
        distinct_vectors.groupBy(size("vector")).count().collect()
    ):
        same_length = distinct_vectors.filter(size("vector") == length)
        axes = _compute_principal_axes(same_length, length, grid_dimensions)
        block_size = block_rows or _choose_block_size(
            count, length, spark.sparkContext.defaultParallelism
        )
        sorted_vectors = _sort_by_grid(
            same_length, axes, threshold, node_offset, block_size
        )
        matches = _join_blocks(
            sorted_vectors, math.ceil(count / block_size), axes, threshold
        )
        degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        node_dfs.append(
            sorted_vectors.join(degrees, "node", "left").selectExpr(
                "key", "node", "coalesce(n_links, 0) + rows - 1 AS n_links"
            )
        )
        edge_dfs.append(matches.select("node", "other").dropna())
        node_offset += count

    with_nodes = join_lookup_table(
        keyed.drop("vector"), materialize(reduce(_union, node_dfs)), "key", "vec_id"
    )
    return with_component_min(
        materialize(with_nodes), reduce(_union, edge_dfs), "vec_id"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        col("least").alias("component_id"),
        col("vec_id").eqNullSafe(col("least")).alias("kept"),
    )


def _union(some: DataFrame, more: DataFrame) -> DataFrame:
    return some.unionByName(more)


def _choose_block_size(count: int, length: int, cores: int) -> int:
    """Pick the largest size that keeps all cores busy, since a block is shuffled once per pair."""
    num_blocks = math.sqrt(2 * _PAIRS_PER_CORE * cores)
    return max(
        1,
        min(
            max(_MIN_BLOCK_ROWS, math.ceil(count / num_blocks)), _BLOCK_VALUES // length
        ),
    )


def _epsilon(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold + _FLOAT_TOLERANCE)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors. Pre-scaling by a power of two is exact and prevents overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _compute_principal_axes(vectors: DataFrame, length: int, count: int) -> np.ndarray:
    """Return the top `count` principal axes of the normalized vectors as matrix columns."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((length + 1, length + 1))
        for batch in batches:
            augmented = np.insert(_normalize_vectors(batch["vector"]), 0, 1.0, axis=1)
            moments += augmented.T @ augmented
        if moments[0, 0]:
            yield pa.record_batch(
                {"cell": np.arange(moments.size), "value": moments.ravel()}
            )

    partial_sums = vectors.select("vector").mapInArrow(
        sum_moments, "cell long, value double"
    )
    sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    moments = sums["value"].to_numpy().reshape(length + 1, -1)
    mean = moments[0, 1:] / moments[0, 0]
    _, axes = np.linalg.eigh(moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean))
    return axes[:, ::-1][:, :count].copy()


def _sort_by_grid(
    vectors: DataFrame,
    axes: np.ndarray,
    threshold: float,
    node_offset: int,
    block_rows: int,
) -> DataFrame:
    """Add each vector's PCA projection `point`, its grid-order `node` id and its `block`."""

    @arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        points = _normalize_vectors(batch) @ axes
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * axes.shape[1], points.ravel()
        )

    cells = transform("point", lambda value: floor(value / _epsilon(threshold)))
    with_cells = vectors.withColumn("point", project("vector")).withColumn(
        "cells", cells
    )
    ranked = with_exclusive_prefix_sum(
        with_cells, "rank", lit(1), ["cells", "point", "key"]
    )
    id_exprs = (f"rank + {node_offset} AS node", f"rank DIV {block_rows} AS block")
    return materialize(ranked.selectExpr("key", "vector", "rows", "point", *id_exprs))


def find_candidate_block_pairs(
    sorted_vectors: DataFrame, num_blocks: int, dimensions: int, epsilon: float
) -> DataFrame:
    """Return the block pairs (`left` <= `right`) whose bounding boxes are within `epsilon`."""

    def aggregate_per_axis(agg_func, name: str) -> Column:
        return array(*(agg_func(col(name)[axis]) for axis in range(dimensions))).alias(
            name
        )

    box_aggs = (aggregate_per_axis(F.min, "low"), aggregate_per_axis(F.max, "high"))
    points = sorted_vectors.selectExpr("block", "point AS low", "point AS high")
    block_boxes = materialize(points.groupBy("block").agg(*box_aggs))
    distance_sq = " + ".join(
        f"pow(greatest(a.low[{axis}] - b.high[{axis}], b.low[{axis}] - a.high[{axis}], 0), 2)"
        for axis in range(dimensions)
    )

    def find_interval_pairs(width: int) -> DataFrame:
        if width >= num_blocks:
            return sorted_vectors.sparkSession.range(1).selectExpr(
                "id AS left", "id AS right"
            )
        intervals = block_boxes.groupBy(expr(f"block DIV {width}").alias("part")).agg(
            *box_aggs
        )
        a, b = (
            intervals.selectExpr(
                f"part DIV {_FAN_OUT} AS {side}", f"struct(*) AS {name}"
            )
            for side, name in (("left", "a"), ("right", "b"))
        )
        pairs = find_interval_pairs(width * _FAN_OUT).join(a, "left").join(b, "right")
        candidates = pairs.filter(
            expr("a.part <= b.part") & (expr(distance_sq) <= epsilon**2)
        )
        return candidates.selectExpr("a.part AS left", "b.part AS right")

    return find_interval_pairs(1)


def _join_blocks(
    sorted_vectors: DataFrame, num_blocks: int, axes: np.ndarray, threshold: float
) -> DataFrame:
    """Compare block pairs, returning partial degrees (`node`, `n_links`) and edge rows."""

    def join_block_pair(pair: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        members = members.sort_by("node").combine_chunks()
        nodes = members["node"].to_numpy()
        row_counts = members["rows"].to_numpy()
        unit_vectors = _normalize_vectors(members["vector"].chunk(0))
        left, right = (
            range(
                *np.searchsorted(members["block"], [block.as_py(), block.as_py() + 1])
            )
            for block in pair
        )
        degrees = np.zeros(len(nodes), np.int64)

        def count_and_yield_edges() -> Iterator[np.ndarray]:
            for a, b, adjacency in find_similar_rows(
                unit_vectors, unit_vectors @ axes, left, right, threshold
            ):
                degrees[a] += adjacency @ row_counts[b]
                degrees[b] += row_counts[a] @ adjacency
                a_idx, b_idx = np.nonzero(_sparsify_edges(adjacency))
                yield np.array([nodes[a[a_idx]], nodes[b[b_idx]]])

        star_edges = np.hstack(
            [
                np.empty((2, 0), np.int64),
                *reduce_to_spanning_stars(count_and_yield_edges()),
            ]
        )
        matched_idx = np.flatnonzero(degrees)
        tables = [
            pa.table({"node": star_edges[0], "other": star_edges[1]}),
            pa.table({"node": nodes[matched_idx], "n_links": degrees[matched_idx]}),
        ]
        return pa.concat_tables(tables, promote_options="default")

    pairs = materialize(
        find_candidate_block_pairs(
            sorted_vectors, num_blocks, axes.shape[1], _epsilon(threshold)
        )
    )
    pair_blocks = pairs.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    members = sorted_vectors.select("block", "node", "rows", "vector").join(
        pair_blocks, "block"
    )
    matches = members.groupBy("left", "right").applyInArrow(
        join_block_pair, f"{EDGE_SCHEMA}, n_links long"
    )
    return materialize(matches)


def find_similar_rows(
    unit_vectors: np.ndarray,
    points: np.ndarray,
    left: range,
    right: range,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the similar pairs between two identical or disjoint row ranges, each pair once.

    Each item holds left row indices, right row indices and their adjacency matrix. A float32
    prefilter drops pairs that miss the threshold beyond rounding error; float64 verifies the rest.
    """
    epsilon_sq = _epsilon(threshold) ** 2
    vectors_f32 = unit_vectors.astype(np.float32)
    threshold_f32 = threshold - (unit_vectors.shape[1] + 2) * float(
        np.finfo(np.float32).eps
    )

    @cache
    def get_bounds(rows: range) -> tuple[np.ndarray, np.ndarray]:
        subset = points[rows.start : rows.stop]
        return subset.min(axis=0), subset.max(axis=0)

    def split_range(rows: range) -> tuple[range, ...]:
        middle = len(rows) // 2
        return (rows[:middle], rows[middle:]) if len(rows) > _LEAF_ROWS else (rows,)

    stack = [(left, right)]
    while stack:
        a, b = stack.pop()
        gaps = np.maximum(
            np.maximum(
                get_bounds(a)[0] - get_bounds(b)[1], get_bounds(b)[0] - get_bounds(a)[1]
            ),
            0,
        )
        if gaps @ gaps > epsilon_sq:
            continue
        if max(len(a), len(b)) > _LEAF_ROWS:
            stack += [
                (x, y)
                for x in split_range(a)
                for y in split_range(b)
                if x.start <= y.start
            ]
            continue
        candidates = (
            vectors_f32[a.start : a.stop] @ vectors_f32[b.start : b.stop].T
            >= threshold_f32
        )
        if a == b:
            candidates = np.triu(candidates, 1)
        if not len(a_idx := np.flatnonzero(candidates.any(axis=1))):
            continue
        b_idx = np.flatnonzero(candidates[a_idx].any(axis=0))
        similarities = unit_vectors[a.start + a_idx] @ unit_vectors[b.start + b_idx].T
        if (
            adjacency := candidates[a_idx][:, b_idx] & (similarities >= threshold)
        ).any():
            yield a.start + a_idx, b.start + b_idx, adjacency


def _sparsify_edges(adjacency: np.ndarray) -> np.ndarray:
    """Drop edges while preserving connectivity, to avoid listing every pair in a dense cluster.

    Rows adjacent to the highest-degree column are connected through it, so together they need only
    one edge to each other column.
    """
    hub = adjacency.sum(axis=0).argmax()
    hub_row_edges = adjacency & adjacency[:, [hub]]
    reachable_cols = np.flatnonzero(hub_row_edges.any(axis=0))
    sparsified = adjacency & ~hub_row_edges
    sparsified[hub_row_edges.argmax(axis=0)[reachable_cols], reachable_cols] = True
    sparsified[:, hub] = adjacency[:, hub]
    return sparsified
