"""Expressions for grouping rows by named conditions and by id ranges."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, avg, explode, shiftright, when


def explode_labels(**conditions: Column) -> Column:
    """Emit one row per true condition, holding its name. Rows that match none are dropped."""
    labels = [when(condition, name) for name, condition in conditions.items()]
    return explode(array_compact(array(*labels)))


def share(condition: Column) -> Column:
    """Aggregate to the fraction of rows where a condition is true, ignoring nulls."""
    return avg(condition.cast("int"))


def id_band(station_id: Column) -> Column:
    """Bucket 32-bit ids into ordered ranges of at most 256 ids."""
    return shiftright(station_id, 8)
