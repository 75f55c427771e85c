"""Expressions for parsing ids, dates and street names from feed strings."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, lower, replace, split, when

STREET_SEPARATOR = " / "


def to_integer(text: Column) -> Column:
    """Parse trimmed, optionally signed ASCII digits as a 32-bit integer; null if invalid."""
    # Each failed cast throws an exception internally, so skip strings that sort after the digits.
    return when(text < ":", text.try_cast("int"))


def to_date(text: Column) -> Column:
    """Parse a machine-generated ISO date; null if invalid."""
    return text.try_cast("date")


def to_exact_date(text: Column) -> Column:
    """Strictly parse a manually entered date; null unless it is exactly a valid yyyy-MM-dd."""
    return when(text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), to_date(text))


def split_street_names(name: Column) -> dict[str, Column]:
    """Return the first two parts of a station name, untrimmed, as `street_1` and `street_2`."""
    parts = split(name, STREET_SEPARATOR)
    return {"street_1": get(parts, 0), "street_2": get(parts, 1)}


def normalize_name(name: Column) -> Column:
    """Lowercase a name and remove its spaces."""
    return replace(lower(name), lit(" "))
