"""Compare distributed operators with reference results, using low limits to force partitioning."""

import re
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from dockstats import schemas
from dockstats.operators.graph import compute_shortest_path_costs
from dockstats.operators.ranking import with_running_total
from dockstats.operators.skew import salted_join, repartition_small_scan
from dockstats.operators.status import readings
from dockstats.session import settings_applied
from tests.builders import (
    at,
    make_dataframe,
    latitude_north_by,
    raw_status,
    status_row,
    values,
)
from tests.compare import assert_same_rows
from tests.plans import get_physical_plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = spark.range(12).selectExpr("nullif(id % 6, 5) AS key", "id AS a")
    # Key 0 is skewed by distinct rows and key 1 by duplicates; keys 3 and 4 have no match.
    right_df = spark.range(0, 64, 1, 3).selectExpr(
        "CASE WHEN id < 30 THEN 0 WHEN id < 55 THEN 1 WHEN id = 55 THEN 2 END AS key",
        "IF(id < 30, id, 0) AS b",
    )
    salted_df = salted_join(left_df, right_df, ["key"], how, rows_per_shard=2)
    assert_same_rows(salted_df, left_df.join(right_df, "key", how))
    assert re.search(r"Join \[key#\d+L?, shard", get_physical_plan(salted_df))


def test_only_small_scans_with_few_files_are_repartitioned(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "one_file")
    spark.range(0, 10_000, 1, 1).write.parquet(path)
    stored_df = spark.read.parquet(path)
    repartitioned_df = repartition_small_scan(stored_df)
    assert_same_rows(repartitioned_df, stored_df)
    assert (
        repartitioned_df.select(spark_partition_id()).distinct().count() == parallelism
    )
    with settings_applied(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    ):
        assert "Exchange" not in get_physical_plan(repartition_small_scan(stored_df))


def test_running_totals_accumulate_across_buckets(spark):
    df = spark.range(100).selectExpr("id % 2 AS side", "id", "id % 7 AS amount")
    totals_df = with_running_total(
        df, ["side"], expr("id DIV 9"), ["id"], col("amount")
    )
    for side in (0, 1):
        expected = list(accumulate(n % 7 for n in range(side, 100, 2)))
        actual = values(totals_df.filter(f"side = {side}"), "id", "so_far", "total")
        assert [row[1:] for row in actual] == [
            (running_total, expected[-1]) for running_total in expected
        ]


def test_readings_keep_latest_by_capture_time_then_capture_id_then_entry_no():
    slot = "2023-04-02 08:00"
    early = at("2023-04-02 07:56")
    late = at("2023-04-02 08:04")
    sort_keys = [(early, 9, 9), (late, 1, 9), (late, 2, 0), (late, 2, 1)]
    station_ids = [-(2**31), -1, 2**31 - 1]
    rows = [
        status_row(
            station,
            slot,
            bikes,
            captured_at=time,
            capture_id=capture_id,
            entry_no=entry_no,
        )
        for station in station_ids
        for bikes, (time, capture_id, entry_no) in enumerate(sort_keys)
    ]
    actual = values(
        readings(raw_status(*rows)), "station_id", "string(date)", "hour", "bikes"
    )
    assert actual == [(station, "2023-04-02", 8, 3) for station in station_ids]


@pytest.mark.parametrize("block_links", [150, 100_000])
def test_shortest_path_costs_propagate_across_blocks(block_links):
    chain_length = 200
    node_ids = Random(5).sample(range(chain_length), chain_length)
    double_fields = dict.fromkeys(["lat", "lon", "cost"], schemas.DOUBLE)
    node_schema = schemas.build_schema(node=schemas.INT, **double_fields)
    nodes = [
        {
            "node": node_id,
            "lat": latitude_north_by(100 * n),
            "lon": -75.0,
            "cost": None if n else 0.0,
        }
        for n, node_id in enumerate([*node_ids, chain_length])
    ]
    edge_schema = schemas.build_schema(
        source=schemas.INT, target=schemas.INT, cost=schemas.DOUBLE
    )
    edges = [
        {"source": source, "target": target, "cost": 2.0}
        for pair in zip(node_ids, node_ids[1:])
        for source, target in (pair, pair[::-1])
    ]
    costs_df = compute_shortest_path_costs(
        make_dataframe(nodes, node_schema),
        make_dataframe(edges, edge_schema),
        ["cost"],
        block_links,
    )
    expected = {node_id: 2.0 * n for n, node_id in enumerate(node_ids)} | {
        chain_length: None
    }
    assert dict(values(costs_df, "node", "cost")) == expected
