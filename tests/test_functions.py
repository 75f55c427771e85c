from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, lit, struct

from dockstats import schemas
from dockstats.days import normalize_days, day_range, yesterday
from dockstats.functions import clock, geo, stock, text
from dockstats.session import settings_applied
from tests.builders import (
    at,
    evaluate_column_function,
    make_dataframe,
    latitude_north_by,
)


def assert_cases(function, input_type, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_column_function(function, input_type, cases))) == cases
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_slots_round_half_up_in_any_session_time_zone(spark, zone):
    cases = {
        at("2023-04-02 08:04:59.999999"): at("2023-04-02 08:00"),
        at("2023-04-02 08:05"): at("2023-04-02 08:10"),
        at("2023-04-02 08:55"): at("2023-04-02 09:00"),
        at("2023-12-31 23:55"): at("2024-01-01 00:00"),
        at("2023-03-12 02:14"): at("2023-03-12 02:10"),
    }
    with settings_applied(spark, {"spark.sql.session.timeZone": zone}):
        assert_cases(
            lambda ts: clock.slot_start(clock.nearest_slot(ts)),
            schemas.TIMESTAMP_NTZ,
            cases,
        )


def test_snapshot_keys_are_zero_padded():
    def to_snapshot_key(ts):
        return clock.slot_key(**clock.format_slot_columns(clock.nearest_slot(ts)))

    cases = {
        at("2023-04-02 08:01"): "20230402_08-00",
        at("2023-04-30 23:56"): "20230501_00-00",
    }
    assert_cases(to_snapshot_key, schemas.TIMESTAMP_NTZ, cases)


def test_key_day_is_null_without_valid_date_prefix():
    cases = {
        "20230402_08-00": date(2023, 4, 2),
        "20230231": None,
        "2023042": None,
        "manual": None,
    }
    assert_cases(clock.key_day, schemas.STRING, cases)


def test_dst_transitions_use_the_earlier_offset():
    cases = {at("2023-03-12 02:30"): 1678606200, at("2023-11-05 01:30"): 1699162200}
    assert_cases(
        lambda ts: clock.to_epoch_seconds(ts, "America/New_York"),
        schemas.TIMESTAMP_NTZ,
        cases,
    )


def test_only_valid_epoch_seconds_convert_to_local_time():
    def convert_epoch(seconds):
        return clock.to_local_time(
            clock.valid_epoch_or_null(seconds), "America/New_York"
        )

    assert_cases(
        convert_epoch,
        schemas.LONG,
        {1680436800: at("2023-04-02 08:00"), 1680436800000: None, -1: None},
    )


def test_ids_are_32_bit_integers_or_null():
    valid_cases = {" 7001 ": 7001, "09": 9, "+5": 5, "-2147483648": -(2**31)}
    invalid_cases = dict.fromkeys(
        ["", "7000.5", "1e3", "2147483648", "hub-7", "1 2", "١٢", None]
    )
    assert_cases(text.to_integer, schemas.STRING, valid_cases | invalid_cases)


def test_date_strings_are_parsed_strictly():
    invalid_cases = dict.fromkeys(
        ["2023-4-2", "2023-04-31", "2023-04-02T", "2023-04-02\n", "0000-01-01"]
    )
    assert_cases(
        text.to_exact_date,
        schemas.STRING,
        invalid_cases | {"2024-02-29": date(2024, 2, 29)},
    )


def test_split_street_names_returns_first_two_parts_untrimmed():
    cases = {
        "A / B / C": ["A", "B"],
        "A/B": ["A/B", None],
        " A  / ": [" A ", ""],
        "": ["", None],
        None: [None, None],
    }
    assert_cases(
        lambda name: array(*text.split_street_names(name).values()),
        schemas.STRING,
        cases,
    )


def test_stock_states():
    cases = [(1, 1, "ok"), (0, 1, "empty"), (1, 0, "full"), (0, 0, "outage")]
    cases += [(-1, 0, "unknown"), (0, None, "unknown")]
    schema = schemas.build_schema(bikes=schemas.LONG, docks=schemas.LONG)
    df = make_dataframe(
        [{"bikes": bikes, "docks": docks} for bikes, docks, _ in cases], schema
    )
    assert [
        tuple(row) for row in df.select("*", stock.stock_state()).collect()
    ] == cases


@pytest.mark.parametrize(
    ("here", "there", "metres"),
    [
        ((45.0, -75.0), (latitude_north_by(500), -75.0), 500.0),
        ((0.0, 179.5), (0.0, -179.5), 111_194.93),
        ((45.0, -75.0), (-45.0, 105.0), 20_015_086.8),
    ],
)
def test_great_circle_distances(spark, here, there, metres):
    endpoints = (
        struct(lit(lat).alias("lat"), lit(lon).alias("lon"))
        for lat, lon in (here, there)
    )
    assert spark.range(1).select(geo.distance_m(*endpoints)).first()[
        0
    ] == pytest.approx(metres)


def test_date_selection_helpers():
    start_date = date(2023, 3, 31)
    end_date = date(2023, 4, 1)
    assert (
        day_range(start_date, end_date)
        == normalize_days([end_date, start_date, end_date])
        == [start_date, end_date]
    )
    assert normalize_days(start_date) == [start_date]
    assert normalize_days(None) is None
    assert yesterday(datetime(2023, 4, 1, 1, 1)) == start_date
    with pytest.raises(ValueError, match="before it starts"):
        day_range(end_date, start_date)
