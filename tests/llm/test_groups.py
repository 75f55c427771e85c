from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from dockstats.llm.components import find_component_roots, reduce_to_spanning_stars
from dockstats.llm.groups import join_lookup_table, with_exclusive_prefix_sum
from dockstats.session import settings_applied
from tests.builders import values
from tests.llm.corpus import NO_BROADCAST_CONF, reference_connected_components, table
from tests.plans import get_physical_plan

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("threshold", ["1m", "1"])
def test_lookup_join_broadcasts_only_small_tables_and_avoids_skew(spark, threshold):
    skewed_df = spark.range(0, 4_000, 1, 4).selectExpr(
        "id", "IF(id < 3990, 7, nullif(id, 3999)) AS key"
    )
    lookup_df = spark.range(7, 8).selectExpr("id AS key", "'seven' AS name")
    with settings_applied(
        spark, NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ):
        joined_df = join_lookup_table(skewed_df, lookup_df, "key", "id").withColumn(
            "task", spark_partition_id()
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == (threshold == "1m")
        result = values(joined_df, "id", "name", "task")
    assert [name for _, name, _ in result] == ["seven"] * 3990 + [None] * 10
    assert np.bincount([partition_id for *_, partition_id in result]).max() < 1_300


def test_prefix_sum_spans_range_partitions_and_resets_per_group(spark):
    df = spark.range(600).selectExpr("id", "nullif(id % 2, 0) AS side")
    with settings_applied(spark, NO_COALESCE_CONF):
        result_df = with_exclusive_prefix_sum(df, "before", col("id"), ["id"], ["side"])
        prefix_sums = dict(values(result_df, "id", "before"))
    for parity in (0, 1):
        ids = range(parity, 600, 2)
        assert [prefix_sums[n] for n in ids] == list(accumulate(ids[:-1], initial=0))


def test_components_are_independent_of_edge_partitioning(spark):
    rng = Random(1)
    nodes = rng.sample(range(-(10**12), 10**12), 700)
    path_edges = list(pairwise(nodes[:300]))
    star_edges = [(nodes[300], node) for node in nodes[301:500]]
    edges = (
        path_edges
        + star_edges
        + [tuple(rng.choices(nodes[500:], k=2)) for _ in range(120)]
    )
    with settings_applied(spark, NO_BROADCAST_CONF):
        edges_df = table("node long, other long", edges).select("node", "other")
        roots = values(find_component_roots(edges_df, block_links=160), "node", "root")
    expected = reference_connected_components(nodes, edges)
    assert roots == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_dense_component_reduces_to_one_edge_per_non_root_node():
    nodes = np.arange(300)
    edge_batches = (np.array([np.full(300, node), nodes]) for node in nodes)
    (edges,) = reduce_to_spanning_stars(edge_batches, 1_000)
    assert edges.T.tolist() == [[node, 0] for node in nodes[1:]]
