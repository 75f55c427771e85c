"""Shortest-path costs in a geographic graph, with no limit on path length.

Propagating costs one edge per Spark job would take as many jobs as the longest path has edges.
Instead, each iteration relaxes size-limited blocks of neighbouring edges to convergence, so costs
cross a whole grid cell at once and the iteration count scales with the number of blocks on a path.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
)

from dockstats.functions import geo
from dockstats.sources.scratch import IterationCheckpointer

# Edges are partitioned by grid cell (`district`) at this resolution, about 20 km.
_CELL_BITS = 11


def compute_shortest_path_costs(
    nodes: DataFrame,
    edges: DataFrame,
    cost_cols: Sequence[str],
    block_size: int = 100_000,
) -> DataFrame:
    """Compute each node's minimum path cost: an initial cost plus the edge costs along the path.

    `nodes` has `node`, `lat`, `lon` and an initial cost, or null, for each column in `cost_cols`.
    `edges` has `source`, `target` and a non-negative weight for the same columns. Each cost is
    minimised independently. Returns `node` and the costs, which are null for unreachable nodes.
    """
    cost_cols, checkpointer = list(cost_cols), IterationCheckpointer()
    double_costs = [col(name).cast("double") for name in cost_cols]
    z_order = geo.z_order_code(col("lat"), col("lon"))
    node_costs = checkpointer.store(
        nodes.select(
            "node",
            *double_costs,
            z_order.alias("code"),
            coalesce(*cost_cols).isNotNull().alias("fresh"),
        )
    )
    edges = edges.select("source", "target", array(*double_costs).alias("step"))
    while not node_costs.filter("fresh").isEmpty():
        candidate_costs = _propagate_costs(node_costs, edges, cost_cols, block_size)
        min_costs = {name: least(name, f"offered.{name}") for name in cost_cols}
        # A node stays active (`fresh`) until its best cost has propagated along all outgoing edges.
        needs_propagation = [
            min_costs[name] < coalesce(f"sent.{name}", name, lit(np.inf))
            for name in cost_cols
        ]
        node_costs = checkpointer.store(
            node_costs.join(candidate_costs, "node", "left").select(
                "node",
                *(min_costs[name].alias(name) for name in cost_cols),
                "code",
                greatest(*needs_propagation, lit(False)).alias("fresh"),
            )
        )
    return node_costs.select("node", *cost_cols)


def _propagate_costs(
    node_costs: DataFrame, edges: DataFrame, cost_cols: list[str], block_size: int
) -> DataFrame:
    """Relax the edges of every grid cell that contains an active node.

    Returns, per node, the lowest candidate costs (`offered`) and the highest costs it propagated
    along its outgoing edges (`sent`).
    """
    nodes_with_cell = node_costs.withColumn(
        "district", geo.z_order_cell(col("code"), _CELL_BITS)
    )
    active_cells = nodes_with_cell.filter("fresh").select("district").distinct()
    sources = nodes_with_cell.join(active_cells, "district", "left_semi").select(
        col("node").alias("source"),
        "district",
        "code",
        array(*(coalesce(name, lit(np.inf)) for name in cost_cols)).alias("start"),
    )

    def relax_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _run_bellman_ford(block, cost_cols)
            for block in _iter_blocks(batches, block_size)
        )

    max_sent_costs = (
        F.max(when(col("sends"), coalesce(name, lit(np.inf)))) for name in cost_cols
    )
    # Sort on the full key so block boundaries are deterministic across task retries.
    return (
        edges.join(sources, "source")
        .hint("rebalance", "district")
        .sortWithinPartitions("code", "source", "target")
        .mapInArrow(
            relax_partition,
            node_costs.selectExpr("node", *cost_cols, "true AS sends").schema,
        )
        .groupBy("node")
        .agg(
            struct(*(F.min(name).alias(name) for name in cost_cols)).alias("offered"),
            struct(
                *(cost.alias(name) for name, cost in zip(cost_cols, max_sent_costs))
            ).alias("sent"),
        )
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.Table]:
    """Regroup a partition into tables of at most `block_size` rows."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while table.num_rows >= block_size:
            yield table.slice(0, block_size)
            table = table.slice(block_size)
        pending = table.to_batches() if table.num_rows else []
    if pending:
        yield pa.Table.from_batches(pending)


def _run_bellman_ford(edges: pa.Table, cost_cols: list[str]) -> pa.RecordBatch:
    """Run Bellman-Ford on one block of edges."""
    endpoints = np.concatenate([edges["source"].to_numpy(), edges["target"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    source, target = np.split(node_indices, 2)
    initial_costs, weights = (
        edges[name].combine_chunks().flatten().to_numpy().reshape(-1, len(cost_cols))
        for name in ("start", "step")
    )
    min_costs = {}
    for col_index, name in enumerate(cost_cols):
        best = np.full(len(nodes), np.inf)
        best[source] = initial_costs[:, col_index]
        improved = np.isfinite(best)
        while (active := improved[source]).any():
            previous = best.copy()
            np.minimum.at(
                best, target[active], best[source[active]] + weights[active, col_index]
            )
            improved = best < previous
        min_costs[name] = pa.array(best, mask=np.isinf(best))
    is_source = np.bincount(source, minlength=len(nodes)) > 0
    return pa.RecordBatch.from_pydict({"node": nodes, **min_costs, "sends": is_source})
