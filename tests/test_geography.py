"""Compare spatial queries with their brute-force SQL specs on adversarial station layouts."""

from random import Random

import pytest

from dockstats.operators import proximity
from dockstats.plans.geography import connectivity, hotspots, neighbours
from dockstats.plans.planning import charging, rebalancing
from dockstats.plans.quality import duplicates
from tests.builders import info_row, latitude_north_by, status_row, write_data_dir
from tests.compare import assert_matches_spec

SPATIAL_QUERIES = [
    neighbours.nearest_stations,
    neighbours.nearest_charging_station,
    neighbours.stockout_alternatives,
    connectivity.walkable_station_groups,
    connectivity.charging_relay_distance,
    charging.charging_site_selection,
    rebalancing.rebalancing_pairs,
    duplicates.duplicate_station_candidates,
    hotspots.stockout_hotspots,
]


def write_stations(folder, positions, rng: Random, chargers: float) -> str:
    ids = rng.sample(range(-200_000, 200_000), len(positions))
    info_rows = [
        info_row(
            station_id,
            lat=lat,
            lon=lon,
            name="".join(rng.choices("aAb é", k=rng.randrange(1, 14))),
            is_charging_station=rng.random() < chargers,
            feed_id=rng.randrange(2),
        )
        for station_id, (lat, lon) in zip(ids, positions)
    ]
    bike_counts = rng.choices([0, 1, 2, 5, 8, 10], k=len(ids))
    status_rows = [
        status_row(n, "2023-04-02 06:00", bikes, 10 - bikes)
        for n, bikes in zip(ids, bike_counts)
    ]
    return write_data_dir(folder, raw_info=info_rows, raw_status=status_rows)


@pytest.fixture(scope="module")
def world(tmp_path_factory) -> str:
    rng = Random(11)
    uniform = rng.uniform
    colocated = [
        (latitude_north_by(metres), -75.0)
        for metres in (0, 0, 0, 90, -90)
        for _ in range(15)
    ]
    dense_cluster = [(uniform(46, 46.0001), uniform(-75, -74.9999)) for _ in range(90)]
    sparse_cluster = [
        (uniform(44.98, 45.02), uniform(-75.03, -74.97)) for _ in range(90)
    ]
    chain = [(latitude_north_by(5_000 + 450 * n), -75.0) for n in range(70)]
    antimeridian = [
        (uniform(0, 0.01), sign * uniform(179.995, 180)) for sign in (1, -1) * 6
    ]
    pole = [(uniform(89.996, 90), uniform(-180, 180)) for _ in range(12)]
    isolated = [(uniform(-90, 90), uniform(-180, 180)) for _ in range(70)]
    positions = (
        colocated
        + dense_cluster
        + sparse_cluster
        + chain
        + antimeridian
        + pole
        + isolated
    )
    return write_stations(
        tmp_path_factory.mktemp("world"), positions, rng, chargers=0.03
    )


@pytest.mark.parametrize("query", SPATIAL_QUERIES, ids=lambda query: query.__name__)
def test_matches_spec_for_clusters_chains_poles_and_isolated_stations(
    spark, world, query
):
    assert_matches_spec(query, spark, world)


@pytest.fixture(scope="module")
def downtown(tmp_path_factory) -> str:
    rng = Random(12)
    positions = [(rng.gauss(45, 0.005), rng.gauss(-75, 0.007)) for _ in range(250)]
    positions += positions[:2] * 12
    return write_stations(
        tmp_path_factory.mktemp("downtown"), positions, rng, chargers=0.1
    )


@pytest.mark.parametrize("query", SPATIAL_QUERIES[1:], ids=lambda query: query.__name__)
def test_results_are_exact_when_search_radius_partly_covers_dense_cluster(
    spark, downtown, monkeypatch, query
):
    monkeypatch.setattr(proximity, "CROWD", 6)
    assert_matches_spec(query, spark, downtown)


def test_pairs_are_exact_for_colocated_stations_at_equidistant_sites(spark, tmp_path):
    rng = Random(13)
    # Forty clusters of a few collinear sites, so many stations share a site and many distances tie.
    sites = [
        (latitude_north_by(700 * n), -75.0 + cluster)
        for cluster in range(40)
        for n in (0, 1, 2, 2.3, 3)
    ]
    data_dir = write_stations(tmp_path, rng.choices(sites, k=900), rng, chargers=0)
    assert_matches_spec(rebalancing.rebalancing_pairs, spark, data_dir)


def test_duplicate_detection_finds_all_names_within_max_edit_distance(spark, tmp_path):
    rng, info_rows = Random(14), []
    for cluster in range(150):
        name = rng.choices("abc", k=rng.randrange(1, 25))
        for _ in range(8):
            info_rows.append(
                info_row(len(info_rows), lon=-75.0 + cluster, name="".join(name))
            )
            edit_index = rng.randrange(len(name) + 1)
            num_removed, num_added = rng.choice([(1, 0), (0, 1), (1, 1)])
            name[edit_index : edit_index + num_removed] = rng.choices(
                "abcd", k=num_added
            )
    data_dir = write_data_dir(tmp_path, raw_info=info_rows)
    assert_matches_spec(duplicates.duplicate_station_candidates, spark, data_dir)


def test_dense_cluster_of_distinct_positions_avoids_pairwise_search(spark):
    station_count = 20_000
    sites_df = proximity.aggregate_sites(
        spark.range(station_count).selectExpr(
            "id AS station_id",
            "45 + id % 150 * 1e-5 AS lat",
            "-75 + (id DIV 150) * 1e-5 AS lon",
        )
    )
    patches_df = proximity.find_patches_within(
        sites_df,
        sites_df,
        proximity.choose_search_radii(sites_df, proximity.WALK_RADIUS_M),
    )
    row_count, pair_count = patches_df.selectExpr("count(*)", "sum(stations)").first()
    assert pair_count == station_count**2 and row_count <= 8 * station_count


@pytest.mark.parametrize(
    "query",
    SPATIAL_QUERIES[:2] + SPATIAL_QUERIES[4:6],
    ids=lambda query: query.__name__,
)
def test_matches_spec_for_antipodal_stations_without_chargers(spark, tmp_path, query):
    data_dir = write_stations(
        tmp_path, [(45.0, -75.0), (-45.0, 105.0)], Random(1), chargers=0
    )
    assert_matches_spec(query, spark, data_dir)
