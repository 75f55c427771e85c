"""Stock metrics and states derived from a station's bike and dock counts.

The functions without arguments read the `bikes` and `docks` columns of observations and readings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    struct,
    try_add,
    try_divide,
    try_element_at,
    when,
)

# Maps the status feed's known vehicle type ids to their count columns.
VEHICLE_COLUMNS = {
    "ICONIC": "iconic_count",
    "BOOST": "boost_count",
    "EFIT": "efit_count",
}

# A change of this many bikes in one slot indicates truck rebalancing; riders rarely cause one.
TRUCK_MOVE_THRESHOLD = 5


def vehicle_count(vehicles: Column, vehicle_type: str) -> Column:
    """Return the count from a type's last entry; 0 if there is none, null if its count is null."""
    matches = F.filter(
        vehicles, lambda vehicle: vehicle["vehicle_type_id"] == vehicle_type
    )
    default = struct(lit(vehicle_type).alias("vehicle_type_id"), lit(0).alias("count"))
    return coalesce(try_element_at(matches, lit(-1)), default)["count"]


def vehicle_counts(vehicles: Column) -> dict[str, Column]:
    """Pivot a station's vehicle array into one count column per known type."""
    return {
        column: vehicle_count(vehicles, type_id)
        for type_id, column in VEHICLE_COLUMNS.items()
    }


def electric_count(boost: Column, efit: Column) -> Column:
    """Return the number of e-bikes; null if either count is null."""
    return try_add(boost, efit)


def availability_ratio(bikes: Column, docks: Column) -> Column:
    """Return the fraction of working docks that hold a bike; null if no docks are working."""
    return try_divide(bikes, bikes + docks)


def per_dock(amount: Column, capacity: Column) -> Column:
    """Normalize an amount by station capacity; null unless the capacity is positive."""
    return amount / when(capacity > 0, capacity)


def fill() -> Column:
    """Return the station's fill ratio, from 0 to 1 on usable rows."""
    return availability_ratio(col("bikes"), col("docks"))


def is_usable() -> Column:
    """Check that both counts are non-negative and there is no outage (no bikes and no docks)."""
    return expr("bikes >= 0 AND docks >= 0 AND (bikes > 0 OR docks > 0)")


def is_empty() -> Column:
    """Check whether the station is in service but has no available bikes."""
    return expr("bikes = 0 AND docks > 0")


def is_full() -> Column:
    """Check whether the station is in service but has no available docks."""
    return expr("docks = 0 AND bikes > 0")


def stockout_kind() -> Column:
    """Classify a stockout as 'empty' or 'full'; null if there is no stockout."""
    return when(is_empty(), "empty").when(is_full(), "full")


def stock_state() -> Column:
    """Classify the station as 'unknown', 'outage', 'empty', 'full' or 'ok'."""
    return (
        stockout_kind()
        .when(is_usable(), "ok")
        .when(expr("bikes = 0 AND docks = 0"), "outage")
        .otherwise("unknown")
    )
