"""Wall-clock time expressions for ten-minute slots, hours, days and snapshot keys.

Feed timestamps have no time zone. Spark's formatting and truncation functions convert them through
the session time zone, which shifts values in a DST gap, so this module uses plain arithmetic.
A *slot number* or *hour number* counts slots or hours since 1970-01-01 00:00 wall-clock time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    get,
    getbit,
    inline,
    lit,
    lpad,
    pmod,
    replace,
    sequence,
    shiftleft,
    shiftright,
    split,
    struct,
    substring,
    timestamp_seconds,
    to_utc_timestamp,
    transform,
    trunc,
    unix_date,
    unix_seconds,
    weekday,
    when,
    zip_with,
)

SLOT_MINUTES = 10
SLOT_SECONDS = 60 * SLOT_MINUTES
SLOTS_PER_HOUR = 60 // SLOT_MINUTES
SLOTS_PER_DAY = 24 * SLOTS_PER_HOUR
HOURS_PER_WEEK = 7 * 24

# Eight hours, so that a block's slot bitmask fits in one long.
SLOTS_PER_BLOCK = 48

# 9999-12-31 23:59:59 UTC, the last second a timestamp column can portably hold.
LAST_EPOCH_SECOND = 253402300799

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round down to an integer."""
    return floor(value / divisor).cast("int")


def to_wall_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole wall-clock seconds since 1970."""
    return (timestamp - expr(_EPOCH)).cast("bigint")


def from_wall_seconds(seconds: Column) -> Column:
    """Convert wall-clock seconds to a timestamp. Inverse of `to_wall_seconds`."""
    return expr(_EPOCH) + expr("INTERVAL '1' SECOND") * seconds


def nearest_slot(timestamp: Column) -> Column:
    """Return the nearest slot number, rounding half up: 23:55 rounds to the next day."""
    return floor_div(to_wall_seconds(timestamp) + SLOT_SECONDS // 2, SLOT_SECONDS)


def hour_number(date: Column, hour: Column) -> Column:
    """Return the hour number for a date and hour of day."""
    return unix_date(date) * 24 + hour


def slot_number(date: Column, hour: Column, minute: Column) -> Column:
    """Return the slot number for a date and time of day."""
    return hour_number(date, hour) * SLOTS_PER_HOUR + floor_div(minute, SLOT_MINUTES)


def hour_start(hour_no: Column) -> Column:
    """Return the wall-clock start time of an hour."""
    return from_wall_seconds(hour_no.cast("bigint") * 3600)


def slot_start(slot_no: Column) -> Column:
    """Return the wall-clock start time of a slot."""
    return from_wall_seconds(slot_no.cast("bigint") * SLOT_SECONDS)


def slot_date(slot_no: Column) -> Column:
    """Return a slot's date."""
    return date_from_unix_date(floor_div(slot_no, SLOTS_PER_DAY))


def slot_hour(slot_no: Column) -> Column:
    """Return a slot's hour of day, 0 to 23."""
    return floor_div(pmod(slot_no, SLOTS_PER_DAY), SLOTS_PER_HOUR)


def slot_block(slot_no: Column) -> Column:
    """Return the number of the eight-hour block that contains a slot."""
    return floor_div(slot_no, SLOTS_PER_BLOCK)


def slot_bit(slot_no: Column) -> Column:
    """Return a slot's bit in its block. OR-ing these aggregates slots into a fixed-size bitmask."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(slot_no, SLOTS_PER_BLOCK)
    )


def explode_slot_runs(block: Column, mask: Column) -> Column:
    """Explode a block's bitmask into the `first` and `last` slot number of each contiguous run."""

    def find_boundaries(neighbour_mask: Column) -> Column:
        boundary_mask = mask.bitwiseAND(bitwise_not(neighbour_mask))
        bit_positions = sequence(lit(0), lit(SLOTS_PER_BLOCK - 1))
        set_bits = F.filter(bit_positions, lambda bit: getbit(boundary_mask, bit) == 1)
        return transform(set_bits, lambda bit: block * SLOTS_PER_BLOCK + bit)

    def to_run_struct(first: Column, last: Column) -> Column:
        return struct(first.alias("first"), last.alias("last"))

    starts = find_boundaries(shiftleft(mask, 1))
    ends = find_boundaries(shiftright(mask, 1))
    return inline(zip_with(starts, ends, to_run_struct))


def slots_to_minutes(slot_count: Column) -> Column:
    """Convert a slot count to minutes."""
    return slot_count.cast("bigint") * SLOT_MINUTES


def format_slot_columns(slot_no: Column) -> dict[str, Column]:
    """Format a slot as the zero-padded `date`, `hour` and `minute` strings of raw status rows."""
    minute = pmod(slot_no, SLOTS_PER_HOUR) * SLOT_MINUTES
    return {
        "date": slot_date(slot_no).cast("string"),
        "hour": lpad(slot_hour(slot_no).cast("string"), 2, "0"),
        "minute": lpad(minute.cast("string"), 2, "0"),
    }


def day_key(date: Column) -> Column:
    """Format a date as yyyyMMdd, the key of its information snapshot."""
    return replace(date.cast("string"), lit("-"))


def slot_key(date: Column, hour: Column, minute: Column) -> Column:
    """Format a slot as yyyyMMdd_HH-mm, the key of its status snapshot."""
    return concat(day_key(date), lit("_"), hour, lit("-"), minute)


def key_day(snapshot_key: Column) -> Column:
    """Parse the date prefix of a snapshot key; null if it is missing or invalid."""
    parts = [
        substring(snapshot_key, start, size) for start, size in ((1, 4), (5, 2), (7, 2))
    ]
    return when(
        snapshot_key.rlike("^[0-9]{8}"), concat_ws("-", *parts).try_cast("date")
    )


def week_day(date: Column) -> Column:
    """Return the English day name, Mon to Sun, by lookup: `dayname` builds a formatter per row."""
    return get(split(lit("Mon Tue Wed Thu Fri Sat Sun"), " "), weekday(date))


def is_weekend(date: Column) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return weekday(date) >= 5


def explode_calendar_periods(date: Column) -> Column:
    """Explode a date into (`time_period`, `period_date`) rows for its day, week and month."""
    starts = {
        "daily": date,
        "weekly": trunc(date, "week"),
        "monthly": trunc(date, "month"),
    }
    periods = [
        struct(lit(name).alias("time_period"), start.alias("period_date"))
        for name, start in starts.items()
    ]
    return inline(array(*periods))


def valid_epoch_or_null(seconds: Column) -> Column:
    """Null out epoch seconds outside the timestamp range, such as millisecond values."""
    return when(seconds.between(0, LAST_EPOCH_SECOND), seconds)


def to_local_time(epoch_seconds: Column, zone: str) -> Column:
    """Convert epoch seconds to wall-clock time in `zone`."""
    # Unlike `convert_timezone`, this resolves the time zone once instead of per row.
    shifted = from_utc_timestamp(timestamp_seconds(epoch_seconds), zone)
    return from_wall_seconds(unix_seconds(shifted))


def to_epoch_seconds(timestamp: Column, zone: str) -> Column:
    """Convert local time in `zone` to epoch seconds, using the earlier offset at a DST change."""
    return unix_seconds(to_utc_timestamp(event_time(timestamp), zone))


def event_time(timestamp: Column) -> Column:
    """Interpret wall-clock time as UTC, to the second, because watermarks accept only instants."""
    return timestamp_seconds(to_wall_seconds(timestamp))


def slot_to_event_time(slot_no: Column) -> Column:
    """Convert a slot number to its event time."""
    return timestamp_seconds(slot_no.cast("bigint") * SLOT_SECONDS)


def event_time_to_slot(instant: Column) -> Column:
    """Return the number of the slot that contains an event time."""
    return floor_div(unix_seconds(instant), SLOT_SECONDS)
