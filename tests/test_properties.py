"""Property-based tests comparing column functions with Python reference implementations."""

import re
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as some

from dockstats import schemas
from dockstats.days import NETWORK_ZONE
from dockstats.functions import clock, text
from tests.builders import evaluate_column_function

# Each example runs a Spark job, so use few examples and batch many values into each.
batch_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def many(element_strategy: some.SearchStrategy) -> some.SearchStrategy:
    return some.lists(element_strategy, min_size=40, max_size=60)


@batch_settings
@given(many(some.datetimes(datetime(1971, 1, 1), datetime(2200, 1, 1))))
def test_slot_rounds_to_nearest_ten_minutes(times):
    slots = evaluate_column_function(
        lambda t: clock.slot_start(clock.nearest_slot(t)), schemas.TIMESTAMP_NTZ, times
    )
    for time, slot in zip(times, slots):
        assert (slot.minute % 10, slot.second, slot.microsecond) == (0, 0, 0)
        assert -timedelta(minutes=5) <= time - slot < timedelta(minutes=5)


@batch_settings
@given(many(some.dates()))
def test_weekday_names_match_python_datetime(days):
    assert evaluate_column_function(clock.week_day, schemas.DATE, days) == [
        day.ctime()[:3] for day in days
    ]


@batch_settings
@given(many(some.integers(0, 2**31)))
def test_local_time_conversion_matches_zoneinfo(epochs):
    zone = ZoneInfo(NETWORK_ZONE)
    instants = (datetime.fromtimestamp(epoch, UTC) for epoch in epochs)
    expected = [instant.astimezone(zone).replace(tzinfo=None) for instant in instants]
    assert (
        evaluate_column_function(
            lambda s: clock.to_local_time(s, NETWORK_ZONE), schemas.LONG, epochs
        )
        == expected
    )


@batch_settings
@given(
    many(
        some.text(" +-.e:٣0123456789", max_size=6)
        | some.integers(-(2**32), 2**32).map(str)
    )
)
def test_to_integer_accepts_only_signed_32_bit_integers(strings):
    def parse_int32(value: str) -> int | None:
        is_integer = re.fullmatch(r" *[+-]?[0-9]+ *", value)
        return int(value) if is_integer and -(2**31) <= int(value) < 2**31 else None

    assert evaluate_column_function(text.to_integer, schemas.STRING, strings) == [
        parse_int32(value) for value in strings
    ]
