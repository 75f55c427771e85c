"""Spatial operators must not scale quadratically on long chains or dense clusters of stations."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.types import StructType

from dockstats.functions import geo
from dockstats.operators import proximity, relays
from dockstats.operators.matching import match_closest_first
from dockstats.operators.pairing import Block, millimetres
from tests.builders import METRES_PER_DEGREE, make_dataframe, latitude_north_by, values
from tests.plans import run_and_count_jobs

ROLES = ("donor", "receiver")
STATION_SCHEMA = "day int, station_id int, role string, lat double, lon double"
SITES_PER_CLUSTER = 10_000


def make_site_cluster(metres_north: float, first_id: int = 0) -> DataFrame:
    """Build a grid of `SITES_PER_CLUSTER` sites spaced about a metre apart."""
    return (
        SparkSession.active()
        .range(first_id, first_id + SITES_PER_CLUSTER)
        .selectExpr(
            "id AS node",
            f"{latitude_north_by(metres_north)}D + id % 100 / {METRES_PER_DEGREE}D AS lat",
            f"-75 + (id % {SITES_PER_CLUSTER} DIV 100) * 1.3e-5 AS lon",
        )
    )


def collect_pairs(rows: list[tuple], **options) -> list[tuple]:
    schema = StructType.fromDDL(STATION_SCHEMA)
    stations_df = make_dataframe(
        [dict(zip(schema.names, (1, *row))) for row in rows], schema
    )
    pairs_df = match_closest_first(stations_df, "day", 2000.0, **options)
    return values(pairs_df, "donor_id", "receiver_id")


def reference_pairs(rows: list[tuple]) -> list[tuple]:
    ids, roles, lat, lon = map(np.array, zip(*rows))
    block = Block(roles == "donor", lat, lon, 2000.0)
    receivers = np.flatnonzero(roles != "donor")
    edges = sorted(
        (millimetres(distance_m), ids[donor], ids[receiver])
        for donor in np.flatnonzero(block.is_donor)
        for receiver, distance_m in zip(receivers, block.distances(donor, receivers))
        if distance_m <= 2000
    )
    matched_ids, pairs = set(), []
    for _, *endpoints in edges:
        if matched_ids.isdisjoint(endpoints):
            matched_ids.update(endpoints)
            pairs.append(tuple(endpoints))
    return sorted(pairs)


def test_long_preference_chain_converges_in_few_iterations():
    # The spacing increases, so each station's nearest neighbour is the previous one.
    rows = [
        (n, ROLES[n % 2], latitude_north_by(n * n / 4), -75.0) for n in range(1_000)
    ]
    pairs, job_count = run_and_count_jobs(lambda: collect_pairs(rows))
    assert pairs == [(n, n + 1) for n in range(0, 1_000, 2)] and job_count < 30


def test_pairs_are_exact_when_clusters_exceed_block_size():
    rng = Random(1)
    ids = iter(rng.sample(range(10_000), 400))

    def make_cluster_rows(
        role: str, count: int, metres: float, spread: float
    ) -> list[tuple]:
        offsets = (
            (rng.uniform(0, spread), rng.uniform(0, spread)) for _ in range(count)
        )
        return [
            (next(ids), role, latitude_north_by(metres + north), -75.0 + east * 1e-5)
            for north, east in offsets
        ]

    adjacent_clusters = make_cluster_rows("donor", 45, 0, 100) + make_cluster_rows(
        "receiver", 50, 600, 100
    )
    colocated = make_cluster_rows("donor", 50, 9_000, 0) + make_cluster_rows(
        "receiver", 20, 9_000, 0
    )
    equidistant = make_cluster_rows("receiver", 10, 8_000, 0) + make_cluster_rows(
        "receiver", 10, 10_000, 0
    )
    chain = [
        (next(ids), ROLES[n % 2], latitude_north_by(n * (900 + n)), -70.0)
        for n in range(60)
    ]
    rows = adjacent_clusters + colocated + equidistant + chain
    assert collect_pairs(rows, block_stations=40) == reference_pairs(rows)


@pytest.mark.parametrize("seed", range(20))
def test_finalized_block_results_agree_with_global_matching(seed):
    rng = Random(seed)
    offsets = [rng.randrange(40) * 250.0 + rng.choice([0, 0, 30]) for _ in range(60)]
    rows = [
        (n, rng.choice(ROLES), latitude_north_by(m), -75.0)
        for n, m in enumerate(offsets)
    ]
    block_indices = np.flatnonzero(np.array(offsets) < 7_100)
    _, roles, lat, lon = (np.array(column)[block_indices] for column in zip(*rows))
    boundary_distance_mm = millimetres(7_100 - np.array(offsets)[block_indices])
    pairs, unmatched = Block(roles == "donor", lat, lon, 2000.0).settle(
        boundary_distance_mm
    )
    expected_pairs = reference_pairs(rows)
    finalized_pairs = {
        (block_indices[donor], block_indices[receiver]) for donor, receiver, _ in pairs
    }
    assert finalized_pairs and finalized_pairs <= set(expected_pairs)
    assert not set(block_indices[unmatched]) & {
        station for pair in expected_pairs for station in pair
    }


def test_candidate_search_is_pruned_to_near_edge_of_stocked_cluster():
    stocked_sites_df = make_site_cluster(200, SITES_PER_CLUSTER).withColumn(
        "offers", expr("IF(node % 100 = 99, 3, 1)")
    )
    empty_sites_df = (
        make_site_cluster(0).filter("node % 10 = 0").withColumn("wants", lit(3))
    )
    radii = proximity.choose_search_radii(stocked_sites_df, proximity.WALK_RADIUS_M)
    candidates_df = proximity.find_closest_candidates(
        empty_sites_df, stocked_sites_df, radii, wants="wants", offers="offers"
    )
    served_count_expr = "count(DISTINCT IF(there.offers = 3, here.node, NULL))"
    candidate_count, served_count = candidates_df.selectExpr(
        "count(*)", served_count_expr
    ).first()
    assert (
        served_count == SITES_PER_CLUSTER / 10
        and candidate_count < served_count * SITES_PER_CLUSTER / 20
    )


def test_cluster_reached_via_one_relay_has_no_internal_candidate_edges():
    relay = struct(lit(latitude_north_by(-300)).alias("lat"), lit(-75.0).alias("lon"))
    relay_distance_m = geo.distance_m(relay, struct("lat", "lon"))
    cluster_df = make_site_cluster(0).withColumns(
        {"hops": lit(2.0), "path_m": 400 + relay_distance_m, "via": relay}
    )
    radii = proximity.choose_search_radii(cluster_df, proximity.WALK_RADIUS_M)
    assert relays.find_improving_candidates(cluster_df, cluster_df, radii).count() == 0
