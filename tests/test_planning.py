"""Check truck routes for feasibility and near-optimality, and lost demand against ground truth."""

from itertools import permutations

import numpy as np
import pytest

from dockstats.operators.stations import current_stations, get_geolocated_stations
from dockstats.operators.status import readings
from dockstats.plans.planning.demand import estimate_lost_demand, lost_demand_estimate
from dockstats.plans.planning.rebalancing import (
    find_imbalances,
    plan_routes,
    rebalancing_routes,
)
from dockstats.plans.planning.tours import plan_tour
from tests.builders import (
    info_row,
    latitude_north_by,
    raw_info,
    raw_status,
    series,
    status_row,
    values,
    write_data_dir,
)
from tests.compare import run_sql


def assert_feasible_route(stops_pdf, stations_pdf, capacity: int) -> None:
    """Assert that routes satisfy load constraints and move as many bikes as possible.

    `stations_pdf` holds each station's `surplus`, which is negative for a deficit.
    """
    for _, route in stops_pdf.sort_values("stop_no").groupby(
        ["feed_id", "date", "route_no"]
    ):
        assert list(route.stop_no) == list(range(1, len(route) + 1))
        assert list(route.bikes_on_board) == list(route.bikes_loaded.cumsum())
        assert (
            route.bikes_on_board.between(0, capacity).all() and route.bikes_loaded.all()
        )
        assert route.bikes_on_board.iloc[-1] == route.leg_m.iloc[0] == 0

    net_loads_pdf = (
        stops_pdf.groupby(["feed_id", "date", "station_id"])
        .bikes_loaded.sum()
        .reset_index()
    )
    stations_pdf = stations_pdf.merge(net_loads_pdf, how="outer").fillna(
        {"bikes_loaded": 0}
    )
    assert (stations_pdf.bikes_loaded / stations_pdf.surplus).between(0, 1).all()
    for _, night in stations_pdf.groupby(["feed_id", "date"]):
        movable_bikes = min(
            night.surplus.clip(lower=0).sum(), -night.surplus.clip(upper=0).sum()
        )
        assert night.bikes_loaded.clip(lower=0).sum() == movable_bikes


def test_nightly_routes_are_feasible_and_maximize_bikes_moved(spark, any_dir):
    surplus_sql = """SELECT feed_id, night AS date, station_id, trunc((bikes - docks) / 2) AS surplus
        FROM (
            SELECT DISTINCT ON (feed_id, station_id, night) *, date + (hour >= 2)::INT AS night
            FROM observations ORDER BY slot DESC, captured_at DESC, capture_id DESC, entry_no DESC
        ) JOIN (
            SELECT DISTINCT ON (feed_id, station_id) feed_id, station_id, lat, lon
            FROM typed_info ORDER BY captured_at DESC, capture_id DESC, entry_no DESC
        ) USING (feed_id, station_id)
        WHERE usable AND bikes + docks >= 2 AND (bikes >= 3 * docks OR docks >= 3 * bikes)
            AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)"""
    stops_pdf = rebalancing_routes(spark, any_dir).toArrow().to_pandas()
    assert len(stops_pdf) > 0
    assert_feasible_route(
        stops_pdf, run_sql(any_dir, surplus_sql).to_pandas(), capacity=24
    )


def test_routes_stay_within_network_and_use_latest_reading_before_2am(spark, tmp_path):
    # Station ID 1000 exists in both networks. The second is 50 km away and is listed last.
    locations = [(1, 1000, 0), (1, 11, 300), (2, 1000, 50_000), (2, 22, 50_400)]
    info_rows = [
        info_row(station, feed_id=network, lat=latitude_north_by(offset_m))
        for network, station, offset_m in locations
    ]
    rows_before_cutoff = [
        status_row(1000, "2023-04-02 01:50", 10, 0),
        status_row(11, "2023-04-01 12:00", 10, 0),
        status_row(11, "2023-04-01 23:50", 0, 10),
        status_row(1000, "2023-04-02 01:50", 0, 6, feed_id=2),
        status_row(22, "2023-04-02 00:00", 10, 0, feed_id=2),
    ]
    row_at_cutoff = status_row(11, "2023-04-02 02:00", 5, 5)
    data_dir = write_data_dir(
        tmp_path, raw_info=info_rows, raw_status=[*rows_before_cutoff, row_at_cutoff]
    )
    stops_df = rebalancing_routes(spark, data_dir)
    assert values(
        stops_df, "feed_id", "stop_no", "station_id", "bikes_loaded", "round(leg_m)"
    ) == [
        (1, 1, 1000, 5, 0),
        (1, 2, 11, -5, 300),
        (2, 1, 22, 3, 0),
        (2, 2, 1000, -3, 400),
    ]


@pytest.mark.parametrize("donor_share", [0.5, 0.9, 0.05])
def test_large_network_splits_into_short_routes_without_reducing_bikes_moved(
    donor_share,
):
    rng = np.random.default_rng(2)
    bike_counts = np.where(rng.random(300) < donor_share, 38, 0) + rng.integers(
        0, 3, 300
    )
    status_rows = [
        status_row(n, "2023-04-02 01:00", int(b), 40 - int(b))
        for n, b in enumerate(bike_counts)
    ]
    lats = rng.uniform(45, 45.1, 300)
    lons = rng.uniform(-75.1, -75, 300)
    info_rows = [
        info_row(n, lat=lat, lon=lon) for n, (lat, lon) in enumerate(zip(lats, lons))
    ]
    imbalances_df = find_imbalances(
        readings(raw_status(*status_rows)),
        get_geolocated_stations(raw_info(*info_rows)),
    )

    stops_pdf = (
        plan_routes(imbalances_df, truck_capacity=30, bikes_per_route=150)
        .toArrow()
        .to_pandas()
    )
    surplus_expr = "IF(role = 'donor', to_half, -to_half) AS surplus"
    stations_df = imbalances_df.selectExpr(
        "feed_id", "date", "station_id", surplus_expr
    )
    assert_feasible_route(stops_pdf, stations_df.toArrow().to_pandas(), capacity=30)
    assert (
        stops_pdf.bikes_loaded.clip(lower=0).groupby(stops_pdf.route_no).sum().max()
        <= 150
    )
    # As a baseline, two random stations in this network are about 5 km apart.
    assert stops_pdf.leg_m.mean() < 2_500


def test_small_tours_are_near_optimal():
    rng = np.random.default_rng(4)
    surplus = np.array([5, 5, 5, -5, -5, -5])
    feasible_tours = [
        np.array(order)
        for order in permutations(range(6))
        if set(surplus[list(order)].cumsum()) <= {0, 5, 10}
    ]
    ratios = []
    for _ in range(30):
        points = rng.uniform(0, 3000, (6, 2))
        distances_m = np.linalg.norm(points[:, None] - points, axis=2)
        stops, _ = plan_tour(distances_m, surplus, capacity=10)
        optimal_length = min(
            distances_m[order[:-1], order[1:]].sum() for order in feasible_tours
        )
        ratios.append(distances_m[stops[:-1], stops[1:]].sum() / optimal_length)
    assert min(ratios) >= 1 - 1e-9 and np.mean(ratios) < 1.05


def test_lost_demand_estimate_approximates_simulated_unmet_demand():
    # Simulate rental demand in the first half of each day and return demand in the second.
    rng = np.random.default_rng(7)
    rows = []
    unmet_demand = {-1: 0, 1: 0}
    for station in range(8):
        bike_counts = [5]
        for slot in range(144 * 5):
            requested_delta = (-1 if slot % 144 < 72 else 1) * int(rng.random() < 0.18)
            is_served = 0 <= bike_counts[-1] + requested_delta <= 10
            bike_counts.append(bike_counts[-1] + requested_delta * is_served)
            if not is_served:
                unmet_demand[requested_delta] += 1
        rows += series(station, "2023-04-03 00:00", bike_counts)
    estimates_df = estimate_lost_demand(
        readings(raw_status(*rows)), current_stations(raw_info())
    )
    (actual,) = values(estimates_df, "sum(lost_rentals)", "sum(lost_returns)")
    assert actual == pytest.approx((unmet_demand[-1], unmet_demand[1]), rel=0.25)


def test_extra_docks_are_not_double_counted_for_lost_returns_and_rentals():
    # Station 1 is full for ten slots and empty for ten, so its lost returns would have supplied
    # its lost rentals. Each demand type was observed in 2 of the 10 slots where it could be served.
    expected_lost = 4 * (2 + 3 * 0.2) / (2 + 3) + 5 * 0.2 + (3 * 0.2) / (4 + 3)
    filling_rows = series(
        1, "2023-04-03 08:00", [0, 1, 2, 2, 2, 2, None, *[2] * 5], capacity=2
    )
    emptying_rows = series(
        1, "2023-04-03 12:00", [2, 1, 0, 0, 0, 0, None, *[0] * 5], capacity=2
    )
    # Station 2 already has enough free docks to cover its bike shortfall.
    spare_capacity_rows = series(2, "2023-04-03 12:00", [2, 1, 0, 0, 0, 0], capacity=10)
    readings_df = readings(
        raw_status(*filling_rows, *emptying_rows, *spare_capacity_rows)
    )
    estimates_df = estimate_lost_demand(readings_df, current_stations(raw_info()))
    assert values(
        estimates_df, "station_id", "lost_rentals", "lost_returns", "extra_docks"
    ) == [
        pytest.approx((1, expected_lost, expected_lost, round(expected_lost))),
        (2, 4.0, 0.0, 0),
    ]


def test_demand_is_lost_only_during_stockouts(spark, any_dir):
    pdf = lost_demand_estimate(spark, any_dir).toArrow().to_pandas()
    assert (
        len(pdf)
        == run_sql(any_dir, "SELECT DISTINCT station_id FROM readings").num_rows
    )
    assert (pdf[["lost_rentals", "lost_returns", "extra_docks"]] >= 0).all(axis=None)
    assert not pdf.lost_rentals[pdf.empty_hours == 0].any()
    assert not pdf.lost_returns[pdf.full_hours == 0].any()
    assert pdf.lost_share.dropna().between(0, 1).all() and pdf.lost_share.any()
