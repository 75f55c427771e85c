"""Hand-computed checks on eight synthetic observations, from source documents to the dashboard."""

from datetime import date

import pytest

from dockstats import schemas
from dockstats.plans.dashboard import ebikes, overview, scorecard
from dockstats.plans.pipeline.availability import AVAILABILITY, build_from_documents
from dockstats.plans.pipeline.refresh import refresh
from dockstats.sources import inputs
from dockstats.sources.tables import Warehouse
from tests.builders import at, document_row, info_entry, landed, status_entry, values
from tests.compare import assert_same_rows

SUNDAY_AT_8 = at("2023-04-02 08:00")
MONDAY_AT_0 = at("2023-04-03 00:00")


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    idle_entry = status_entry(7003, 5, 5, [("ICONIC", 5)])
    status_df = landed(
        document_row(
            "2023-04-02 08:01:10",
            status_entry(7000, 6, 4, [("ICONIC", 3), ("BOOST", 1), ("EFIT", 2)]),
            status_entry(7001, 0, 0, num_docks_disabled=12, is_renting=False),
            status_entry(7002, 8, 0, [("EFIT", 1), ("EFIT", 4), ("SCOOTER", 4)]),
            idle_entry,
            status_entry("hub-1", 1, 3, [("ICONIC", 1)]),
        ),
        document_row(
            "2023-04-02 08:05",
            status_entry(7000, 0, 5, num_docks_disabled=5),
            idle_entry,
        ),
        document_row("2023-04-02 23:55", status_entry(7000, 2, 8, [("BOOST", 2)])),
    )
    stations = [
        info_entry(7000, is_charging_station=True),
        *map(info_entry, (7001, 7003, 7004)),
    ]
    info_df = landed(
        *(document_row(f"2023-04-0{day} 00:01", *stations) for day in (2, 3))
    )
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("example")))
    build_from_documents(status_df, info_df, warehouse)
    build_from_documents(status_df, info_df, warehouse)
    return warehouse


def test_availability_is_ratio_of_means_with_published_charging_flag(built):
    columns = (
        "station_id",
        "period_start",
        "week_day",
        "is_charging_station",
        *schemas.AVERAGE_FIELDS,
    )
    assert values(built.table(AVAILABILITY).read(), *columns) == [
        (7000, SUNDAY_AT_8, "Sun", True, 3.0, 1.5, 4.5, 2.5, 0.4),
        (7000, MONDAY_AT_0, "Mon", True, 2.0, 2.0, 8.0, 0.0, 0.2),
        (7001, SUNDAY_AT_8, "Sun", False, 0.0, 0.0, 0.0, 12.0, None),
        (7002, SUNDAY_AT_8, "Sun", None, 8.0, 4.0, 0.0, 0.0, 1.0),
        (7003, SUNDAY_AT_8, "Sun", False, 5.0, 0.0, 5.0, 0.0, 0.5),
        (None, SUNDAY_AT_8, "Sun", None, 1.0, 0.0, 3.0, 0.0, 0.25),
    ]


def test_daily_refresh_matches_full_build(spark, built, warehouse):
    raw_dfs = inputs.raw_status(spark, built.root), inputs.raw_info(spark, built.root)
    for day in (2, 3):
        refresh(*raw_dfs, warehouse, date(2023, 4, day))
    assert_same_rows(
        warehouse.table(AVAILABILITY).read(), built.table(AVAILABILITY).read()
    )


def test_ebikes_before_and_after(spark, built):
    changes_df = ebikes.ebikes_before_after(spark, built.root).filter(
        "change IS NOT NULL"
    )
    assert values(changes_df, "station_id", "mean_before", "mean_after") == [
        (7000, 1.5, 2.0)
    ]


def test_top_ebike_stations_breaks_ties_by_lowest_id(spark, built):
    top_stations_df = ebikes.top_ebike_stations(spark, built.root, count=3)
    assert values(top_stations_df, "rank", "station_id") == [
        (1, 7002),
        (2, 7000),
        (3, 7001),
    ]


def test_outages_are_excluded_from_full_and_empty_counts(spark, built):
    stations_df = scorecard.full_empty_stations(spark, built.root, min_share=0)
    actual = values(
        stations_df, "station_id", "snapshots", "empty_snapshots", "full_snapshots"
    )
    assert actual == [(7000, 3, 1, 0), (7002, 1, 0, 1), (7003, 2, 0, 0)]


def test_underused_stations_are_ranked_by_turnover(spark, built):
    stations_df = scorecard.underused_stations(spark, built.root)
    assert values(stations_df, "rank", "station_id", "turnover") == [
        (1, 7003, 0.0),
        (2, 7000, 0.6),
    ]


def test_overview_totals_include_station_with_null_id(spark, built):
    hourly_df = overview.network_overview(spark, built.root)
    actual = values(
        hourly_df,
        "period_start",
        "stations",
        "bikes",
        "ebikes",
        "docks",
        "docks_disabled",
    )
    assert actual[0] == (SUNDAY_AT_8, 4, 17.0, 5.5, 12.5, 14.5)


def test_null_charging_flag_is_grouped_separately(spark, built):
    comparison_df = overview.charging_comparison(spark, built.root)
    actual = values(comparison_df, "is_charging_station", "avg_ebikes_available")
    assert actual == [(False, 0.0), (True, 1.75), (None, 2.0)]
