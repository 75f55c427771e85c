"""Connected components for graphs of any size.

Each iteration first contracts bounded blocks of edges within tasks. If the graph is not yet a star
forest, a large-star and a small-star step follow (Kiveris et al., 2014), so the number of
iterations is logarithmic in the component size.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from dockstats.llm.groups import join_lookup_table, salt
from dockstats.sources.scratch import materialize

EDGE_SCHEMA = "node long, other long"
EDGES_PER_BLOCK = 500_000


def with_component_min(df: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Add `least`, the minimum of `value_col` over the connected component of each row's `node`.

    Multiple rows may share a node. A row with a null node forms its own component.
    """
    roots = find_component_roots(edges)
    with_roots = join_lookup_table(df, roots, "node", value_col).withColumn(
        "root", coalesce("root", "node")
    )
    component_mins = (
        with_roots.filter(col("root").isNotNull())
        .groupBy("root")
        .agg(F.min(value_col).alias("least"), count("*").alias("members"))
        .filter(col("members") > 1)
        .drop("members")
    )
    labelled = join_lookup_table(
        with_roots, materialize(component_mins), "root", value_col
    )
    return labelled.select(*df.columns, coalesce("least", value_col).alias("least"))


def find_component_roots(
    edges: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(block_links)
        )
        pairs = (np.array([chunk["node"], chunk["other"]]) for chunk in chunks)
        return map(as_links, reduce_to_spanning_stars(pairs, block_links))

    edges = materialize(edges)
    while True:
        num_blocks = max(1, math.ceil(edges.count() / block_links))
        # Contract without a shuffle, so a high-degree node's edges are not gathered in one task.
        edges = materialize(
            edges.coalesce(num_blocks).mapInArrow(contract_edges, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "root")
        edges = materialize(_small_star(materialize(_large_star(edges))))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    neighbour_bounds = by_node.agg(
        F.min("other").alias("least"), F.max("other").alias("greatest")
    )
    return neighbour_bounds.filter("least < node AND least < greatest").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = _with_min_neighbour(_symmetrize_edges(edges)).filter("other > node")
    return with_min.selectExpr(
        "other AS node", "least(node, least) AS other"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = _with_min_neighbour(edges)
    return with_min.selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.selectExpr("other AS node", "node AS other"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    salted = edges.withColumn("salt", salt("other"))
    min_neighbours = salted.groupBy("node", "salt").agg(
        F.min(F.min("other")).over(Window.partitionBy("node")).alias("least")
    )
    return salted.join(min_neighbours, ["node", "salt"])


def as_links(pairs: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(pairs.astype(np.int64)), ["node", "other"])


def reduce_to_spanning_stars(
    pairs: Iterable[np.ndarray], block_size: int = EDGES_PER_BLOCK
) -> Iterator[np.ndarray]:
    """Reduce a stream of 2 x n edge arrays to fewer edges with the same connectivity.

    Every output edge points from a larger node to a smaller one. Memory scales with `block_size`.
    """
    buffer, num_buffered = [], 0
    for chunk in pairs:
        buffer.append(chunk)
        num_buffered += chunk.shape[1]
        if num_buffered >= block_size:
            star_edges = _build_star_edges(np.hstack(buffer))
            buffer = [star_edges]
            num_buffered = star_edges.shape[1]
            if num_buffered > block_size // 2:
                yield star_edges
                buffer, num_buffered = [], 0
    if num_buffered:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(pairs: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    leaves = np.flatnonzero(parent != np.arange(len(nodes)))
    return np.array([nodes[leaves], nodes[parent[leaves]]])
