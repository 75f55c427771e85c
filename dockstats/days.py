"""Date helpers for selecting the days a job processes."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

NETWORK_ZONE = "America/New_York"

# Effective date of the new e-bike prices. Several reports compare supply before and after it.
PRICE_CHANGE = date(2023, 4, 3)

# One day, several days, or None for every day in the input.
Days = date | Sequence[date] | None


def day_range(start: date, end: date) -> list[date]:
    """Return every date from `start` to `end`, inclusive."""
    if end < start:
        raise ValueError(f"the date range ends ({end}) before it starts ({start})")
    return [start + timedelta(days=n) for n in range((end - start).days + 1)]


def normalize_days(days: Days) -> list[date] | None:
    """Return the days as a sorted, deduplicated list, or None if `days` is None."""
    if days is None:
        return None
    return [days] if isinstance(days, date) else sorted(set(days))


def get_period_days(day: date) -> dict[str, list[date]]:
    """Return the dates in a day's 'daily', 'weekly' (starting Monday) and 'monthly' periods."""
    monday = day - timedelta(days=day.weekday())
    _, month_length = monthrange(day.year, day.month)
    return {
        "daily": [day],
        "weekly": day_range(monday, monday + timedelta(days=6)),
        "monthly": day_range(day.replace(day=1), day.replace(day=month_length)),
    }


def get_local_now(zone: str = NETWORK_ZONE) -> datetime:
    """Return the current local time in `zone` as a naive datetime."""
    return datetime.now(ZoneInfo(zone)).replace(tzinfo=None)


def yesterday(now: datetime | None = None, zone: str = NETWORK_ZONE) -> date:
    """Return the date before `now`, which defaults to the current time in `zone`."""
    return (now or get_local_now(zone)).date() - timedelta(days=1)
