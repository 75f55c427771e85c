"""Small boundary-case tests for each report, with hand-computed expected results."""

from math import sqrt

import pytest

from dockstats.plans.dashboard import ebikes, overview, scorecard
from dockstats.plans.geography import areas, hotspots
from dockstats.plans.models import changepoints, forecasting
from dockstats.plans.pipeline import requests
from dockstats.plans.planning import docks
from dockstats.plans.quality import completeness, distortion, documents, rules
from dockstats.plans.stations import history, works
from dockstats.plans.usage import flows, patterns, recovery, service
from tests.builders import (
    at,
    document_row,
    info_row,
    latitude_north_by,
    series,
    status_entry,
    status_row,
    values,
    write_data_dir,
)

MONDAY = "2023-04-03"
EIGHT = f"{MONDAY} 08:00"


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on input tables and checks the selected output columns."""

    def assert_query_result(
        query, columns: str, expected: list[tuple], **tables
    ) -> None:
        actual = values(
            query(spark, write_data_dir(tmp_path, **tables)), *columns.split()
        )
        assert actual == [pytest.approx(row) for row in expected]

    return assert_query_result


def test_works_impact_compares_seven_day_windows_before_and_from_work_date(check):
    info = [
        info_row(1, "2023-04-01"),
        info_row(1, "2023-04-10", capacity=12, is_charging_station=True),
        info_row(2, "2023-04-01", capacity=None, is_charging_station=None),
        info_row(2, "2023-04-10", is_charging_station=True),
    ]
    counts_by_day = {
        2: (0, 9),
        3: (0, 9),
        9: (4, 5),
        10: (4, 5),
        11: (0, 0),
        16: (9, 0),
        17: (9, 0),
    }
    status = [
        status_row(1, f"2023-04-{day:02} 08:00", *counts, efit_count=day)
        for day, counts in counts_by_day.items()
    ]
    columns = (
        "work stockout_share_before ebikes_before stockout_share_after ebikes_after"
    )
    expected = [(work, 0.5, 6.0, 0.5, 13.0) for work in ("electrified", "enlarged")]
    check(
        works.station_works_impact, columns, expected, raw_info=info, raw_status=status
    )


def test_distortion_counts_duplicate_biased_and_outage_only_hours(check):
    # The duplicate raises the published mean (of 0, 6 and 6) to 4; the true mean is 3.
    low_row, high_row = series(1, EIGHT, [0, 6])
    outage_row = status_row(1, f"{MONDAY} 09:00", 0, 0)
    valid_row = status_row(1, f"{MONDAY} 10:00")
    status = [low_row, high_row, high_row, outage_row, valid_row]
    columns = "hours unfounded_hours distorted_hours mean_bias worst_error"
    check(
        distortion.hourly_mean_distortion,
        columns,
        [(3, 1, 1, 0.5, 1.0)],
        raw_status=status,
    )


def test_snapshot_is_lost_only_if_all_captures_are_rejected(check):
    # The payloads are intentionally malformed.
    first = document_row(f"{MONDAY} 08:05", payload="{")
    second = document_row(f"{MONDAY} 08:14", payload="{}")
    partially_rejected = [
        document_row(f"{MONDAY} 08:01"),
        document_row(f"{MONDAY} 08:04", payload="{"),
    ]
    columns = "snapshot_key rejected_captures last_verdict"
    expected = [("20230403_08-10", 2, "no_stations")]
    feed = [first, second, second, *partially_rejected]
    check(documents.quarantine_losses, columns, expected, status_feed=feed)


def test_stockout_is_right_censored_at_missed_poll(check):
    episodes = [[0, 5], [0, 0, None, 5], [0, 0, 5], [0, 0, 0, 5]]
    status = [
        row
        for station, counts in enumerate(episodes)
        for row in series(station, EIGHT, counts)
    ]
    expected = [(10, 4, 3 / 4), (20, 2, 3 / 8), (30, 1, 0.0)]
    query = recovery.stockout_recovery_curves
    check(query, "minutes at_risk still_out", expected, raw_status=status)


def test_two_empty_neighbours_form_hotspot(check):
    # The stockout shares are 1, 1, 0 and 0, so the mean and standard deviation are both 1/2.
    info = [
        info_row(n, lat=latitude_north_by(metres))
        for n, metres in enumerate([0, 499, 1001, 5000])
    ]
    status = [status_row(n, EIGHT, bikes) for n, bikes in enumerate([0, 0, 3, 3])]
    expected = [(0, 2, sqrt(3)), (1, 2, sqrt(3)), (2, 1, -1.0), (3, 1, -1.0)]
    columns = "station_id nearby_stations z_score"
    check(
        hotspots.stockout_hotspots, columns, expected, raw_info=info, raw_status=status
    )


def test_reallocates_docks_by_need_until_surplus_is_exhausted(check):
    bike_counts = {
        1: [2, 1],
        2: [10, 5],
        3: [10, 5, 5, 5, 5],
        4: [10] + [9] * 19,
        5: [10] + [9] * 20,
    }
    status = [
        row
        for station, bikes in bike_counts.items()
        for row in series(station, EIGHT, bikes)
    ]
    columns = "station_id docks docks_moved new_capacity"
    info = [info_row(n) for n in bike_counts]
    expected = [(1, 6, 6, 4), (2, 5, 5, 15), (3, 2, 1, 11), (4, 1, 0, 10)]
    check(docks.dock_reallocation, columns, expected, raw_info=info, raw_status=status)


def test_changepoint_requires_three_days_on_each_side(check):
    daily_counts = {
        1: [1, 1, 1, 1, 5, 5, 5],
        2: [0, 0, 3, 3, 3, 3],
        3: [2] * 7,
        4: [0, 0, 0, 9, 9],
    }
    status = [
        status_row(station, f"2023-04-0{day} 08:00", efit_count=count)
        for station, counts in daily_counts.items()
        for day, count in enumerate(counts, 1)
    ]
    columns = "station_id day(shift_date) mean_before mean_after explained"
    expected = [(1, 5, 1.0, 5.0, 1.0), (2, 4, 1.0, 3.0, 0.5)]
    check(changepoints.ebike_supply_shifts, columns, expected, raw_status=status)


def test_computes_flows_rebalancing_events_and_stock_needs(check):
    tables = {"raw_status": series(1, f"{MONDAY} 08:30", [3, 1, 6, 2, None, 1, 0])}
    columns = "hour(period_start) steps pickups returns"
    check(flows.station_flows, columns, [(8, 2, 2, 5), (9, 2, 5, 0)], **tables)
    columns = "direction bikes_before bikes_after minutes_held"
    check(flows.rebalancing_events, columns, [("drop_off", 1, 6, 40)], **tables)
    columns = "steps bikes_needed docks_needed net_change idle_bikes"
    check(flows.daily_stock_needs, columns, [(3, 7, 0, -7, 0)], **tables)


def test_missing_station_does_not_inflate_bikes_in_use(check):
    status = series(1, EIGHT, [6, 4, 4]) + series(2, EIGHT, [4, 4, None])
    expected = [(0, 10, 0), (10, 10, 2), (20, 4, 0)]
    check(
        flows.fleet_in_use,
        "minute(slot) fleet_size bikes_in_use",
        expected,
        raw_status=status,
    )


def test_stockout_episode_ends_on_missing_slot_or_kind_change(check):
    status = series(1, EIGHT, [0, 0, None, 0, 10, 10])
    expected = [
        (0, "empty", 20, False),
        (30, "empty", 10, True),
        (40, "full", 20, False),
    ]
    columns = "minute(started_at) kind minutes recovered"
    check(service.stockout_episodes, columns, expected, raw_status=status)


def test_null_renting_flag_does_not_end_outage(check):
    flags = [True, False, None, False, True, False]
    status = [
        row | {"is_renting": flag}
        for row, flag in zip(series(1, EIGHT, [3] * 6), flags)
    ]
    columns = "uptime outages mean_outage_minutes longest_outage_minutes"
    check(service.station_uptime, columns, [(0.4, 2, 20.0, 30)], raw_status=status)


def test_rush_hour_service_excludes_off_peak_slots_and_weekends(check):
    rush_end_rows = [
        row
        for station in (4, 3, 2)
        for row in series(station, f"{MONDAY} 09:50", [0, 0])
    ]
    status = (
        rush_end_rows
        + series(5, f"{MONDAY} 06:50", [0, 10, 5, 0])
        + series(1, "2023-04-02 08:00", [0])
    )
    columns = "rank station_id failed_share"
    expected = [(1, 5, 2 / 3), (2, 2, 1.0), (3, 3, 1.0)]
    check(service.rush_hour_service, columns, expected, raw_status=status)


def test_weekday_hour_profile_excludes_outages(check):
    status = [*series(1, EIGHT, [0, 2, 10]), status_row(1, f"{MONDAY} 08:30", 0, 0)]
    columns = "week_day readings p10_bikes median_bikes p90_bikes bike_chance"
    expected = [("Mon", 3, 0.4, 2.0, 8.4, 2 / 3)]
    check(patterns.weekday_hour_profile, columns, expected, raw_status=status)


def test_anomaly_requires_five_samples_and_robust_z_score_above_three(check):
    daily_counts = {1: [2, 2, 2, 2, 7], 2: [2, 2, 2, 2, 6], 3: [2, 2, 2, 9]}
    status = [
        status_row(station, f"2023-04-0{day} 08:00", bikes)
        for station, counts in daily_counts.items()
        for day, bikes in enumerate(counts, 3)
    ]
    columns = "station_id usual_bikes score"
    expected = [(1, 2.0, 5 / 1.4826)]
    check(patterns.availability_anomalies, columns, expected, raw_status=status)
    # The baseline from prior days always forecasts 2, so only the last day has an error.
    expected = [(1, 4, 5 / 4, 2.5), (2, 4, 1.0, 2.0), (3, 3, 7 / 3, 7 / sqrt(3))]
    columns = "station_id scored_hours mae rmse"
    check(forecasting.seasonal_baseline_backtest, columns, expected, raw_status=status)


def test_gap_is_flagged_all_feeds_down_only_if_no_feed_was_polled(check):
    feed1_counts = [1, None, 1, None, None, 1]
    feed2_counts = [1, None, 1, 1]
    status = series(1, f"{MONDAY} 07:40", feed1_counts) + series(
        2, f"{MONDAY} 07:40", feed2_counts, feed_id=2
    )
    columns = "feed_id minute(gap_start) missed_slots all_feeds_down"
    expected = [(1, 10, 2, False), (1, 50, 1, True), (2, 50, 1, True)]
    check(completeness.missed_polls, columns, expected, raw_status=status)


def test_coverage_includes_days_without_readings(check):
    status = [*series(1, EIGHT, [3] * 7), *[status_row(1, "2023-04-05 23:50")] * 2]
    columns = "day(date) slots_seen hours_seen complete_hours longest_gap"
    expected = [(3, 7, 2, 1, 89), (4, 0, 0, 0, 144), (5, 1, 1, 0, 143)]
    check(completeness.station_coverage, columns, expected, raw_status=status)


def test_one_hour_frozen_and_gap_fill_thresholds_are_inclusive(check):
    times = {1: ["08:00", "09:00"], 2: ["08:00", "08:50"], 3: ["08:00", "09:10"]}
    tables = {
        "raw_status": [status_row(n, f"{MONDAY} {t}") for n in times for t in times[n]]
    }
    check(
        completeness.frozen_stations, "station_id minutes", [(1, 60), (3, 70)], **tables
    )
    ages = {1: [0, 0, 10, 20, 30, 40, 50], 2: [0, 0, 10, 20, 30, 40], 3: [0, 0]}
    expected = [(station, age) for station in ages for age in ages[station]]
    check(completeness.fill_status_gaps, "station_id age_minutes", expected, **tables)


def test_row_with_multiple_violations_counts_as_one_failure(check):
    status = [
        status_row(1, EIGHT),
        status_row(" 01", EIGHT, -1, None),
        *[status_row("x", EIGHT, snapshot_key="20230403_08-00_retry")] * 2,
        status_row(2, EIGHT, boost_count=1),
        status_row(3, EIGHT, boost_count=None),
    ]
    columns = "bad_id null_count negative_count type_mismatch key_mismatch failed_rows surplus_rows"
    check(
        rules.status_quality_checks, columns, [(2, 1, 1, 1, 2, 4, 1)], raw_status=status
    )


def test_redelivered_info_row_is_not_flagged_as_duplicate_id(check):
    info = [
        *[info_row(1, capacity=0, is_virtual_station=True)] * 2,
        info_row(2, name=" "),
        info_row("02", lat=0.0, lon=0.0),
        info_row(3, capacity=None, lat=90.0, lon=0.0),
    ]
    violations = [
        (2, "bad_position"),
        (2, "no_name"),
        *[(2, "repeated_id")] * 2,
        (3, "bad_capacity"),
    ]
    check(rules.info_quality_checks, "station_id rule", violations, raw_info=info)


def test_count_equal_to_capacity_is_not_over_capacity(check):
    info = [info_row(1, MONDAY, is_charging_station=True), info_row(3, MONDAY)]
    status = [
        status_row(1, EIGHT),
        status_row(1, f"{MONDAY} 08:10", 3, 8),
        status_row(2, EIGHT),
    ]
    issues = [(1, "charging_differs", 2), (1, "over_capacity", 1)]
    issues += [(2, "no_info", 1), (3, "no_status", 0)]
    columns = "station_id issue readings"
    check(
        rules.reconcile_status_info, columns, issues, raw_info=info, raw_status=status
    )


def test_street_and_cell_aggregates_are_weighted_by_snapshot_count(check):
    info = [
        info_row(1, name="Elm / OAK", lon=-75.001),
        info_row(2, name="oak  / Oak", lon=-74.999),
    ]
    tables = {
        "raw_info": info,
        "raw_status": series(1, EIGHT, [0, 2]) + series(2, EIGHT, [10]),
    }
    expected = [("elm", 1, 10, 1.0), ("oak", 2, 20, 4.0)]
    check(
        areas.street_availability,
        "street stations capacity mean_bikes",
        expected,
        **tables,
    )
    expected = [(-7501, 0.5, 0.0), (-7500, 0.0, 1.0)]
    check(
        areas.availability_map_cells,
        "cell_x empty_share full_share",
        expected,
        **tables,
    )


def test_cube_weights_hours_equally_and_counts_distinct_stations(check):
    status = series(1, f"{MONDAY} 08:40", [0, 2, 7])
    hourly_rows = [
        (grouping_id, 1, 1, bikes)
        for grouping_id in range(0, 16, 2)
        for bikes in (1.0, 7.0)
    ]
    expected = sorted(
        hourly_rows + [(grouping_id, 1, 2, 4.0) for grouping_id in range(1, 16, 2)]
    )
    columns = "rolled_up stations station_hours mean_bikes"
    check(overview.availability_cube, columns, expected, raw_status=status)


def test_rolling_windows_use_time_ranges(check):
    bikes_by_hour = {"03-27 08": 1, "04-02 08": 2, "04-02 09": 4, "04-03 08": 9}
    status = [
        status_row(1, f"2023-{hour}:00", n, efit_count=n)
        for hour, n in bikes_by_hour.items()
    ]
    columns = "avg_bikes_available bikes_24h bikes_7d bikes_week_ago"
    expected = [(1, 1, 1, None), (2, 2, 1.5, None), (4, 3, 7 / 3, None), (9, 6.5, 5, 1)]
    check(overview.rolling_availability, columns, expected, raw_status=status)
    columns = "hour pairs mean_before mean_after std_error"
    check(
        ebikes.price_change_matched_hours,
        columns,
        [(8, 1, 1.0, 9.0, None)],
        raw_status=status,
    )


def test_as_of_join_and_change_detection_span_missing_days(check):
    info = [
        *(info_row(station, "2023-04-02") for station in (1, 2)),
        *[info_row(1, "2023-04-04", capacity=12, name=None)] * 2,
        info_row(3, "2023-04-04"),
    ]
    status = [status_row(1, f"2023-04-0{day} 00:00") for day in (1, 3, 4)]
    expected = [(1, None, None), (3, 2, 0.3), (4, 4, 0.25)]
    columns = "day(period_start) day(info_date) fill_rate"
    check(
        history.availability_as_of, columns, expected, raw_info=info, raw_status=status
    )
    changes = [(1, "renamed", 2), (1, "resized", 2), (2, "removed", 2), (3, "added", 2)]
    check(
        history.station_changes,
        "station_id change day(previous_date)",
        changes,
        raw_info=info,
    )


def test_row_arriving_exactly_at_run_time_is_not_late(check):
    run_time = at("2023-04-05 01:01")
    refresh_requests = [
        {"request_id": day, "requested_at": run_time, "target_date": f"2023-04-0{day}"}
        for day in (1, 2, 4)
    ]
    arrivals = {1: run_time, 2: at("2023-04-05 01:01:01"), 3: run_time}
    status = [
        status_row(1, f"2023-04-0{day} 08:00", arrived_at=t)
        for day, t in arrivals.items()
    ]
    expected = list(enumerate(["current", "stale", "never_run", "no_data"], 1))
    tables = {"refresh_requests": refresh_requests, "raw_status": status}
    check(requests.pending_reruns, "day(date) state", expected, **tables)


def test_vehicle_mix_uses_last_count_per_type_and_deduplicates_documents(check):
    entry = status_entry(vehicles=[("EFIT", 9), ("efit", 1), ("EFIT", 3)])
    expected = [("EFIT", 3, 0.75, True), ("efit", 1, 0.25, False)]
    columns = "vehicle_type_id vehicles share is_known"
    check(
        ebikes.vehicle_type_mix,
        columns,
        expected,
        status_feed=[document_row(EIGHT, entry)] * 2,
    )


def test_scorecard_splits_at_midnight_and_includes_stations_from_either_feed(check):
    rows = series(1, "2023-04-02 23:40", [0, 4, 10])
    status = [row | {"boost_count": count} for row, count in zip(rows, [0, 2, 5])]
    columns = "station_id readings ebikes_before ebikes_after empty_share turnover"
    expected = [(1, 3, 1.0, 5.0, 1 / 3, 0.5), (2, 0, None, None, None, None)]
    info = [info_row(1), info_row(2)]
    check(
        scorecard.station_scorecard, columns, expected, raw_info=info, raw_status=status
    )
