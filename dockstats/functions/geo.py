"""Geospatial expressions using a spherical Earth model."""

from collections.abc import Iterable, Mapping
from functools import reduce
from math import sin
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    conv,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    shiftright,
    sqrt,
    struct,
)

EARTH_RADIUS_M = 6_371_000.0

# Added to search radii so that rounding errors cannot drop a match.
DISTANCE_TOLERANCE_M = 0.01

AXES = ("x", "y", "z")

# Bits per axis of `z_order_code`; its finest cells are about four centimetres wide.
Z_ORDER_BITS = 30


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check that coordinates are in range and are not the (0, 0) placeholder. Never null."""
    in_range = lat.between(-90, 90) & lon.between(-180, 180)
    return coalesce(in_range & ((lat != 0) | (lon != 0)), lit(False))


def distance_m(origin: Column, destination: Column) -> Column:
    """Return the haversine distance in metres between structs with `lat` and `lon` in degrees."""
    sin_half_dlat = F.sin(radians(destination["lat"] - origin["lat"]) / 2)
    sin_half_dlon = F.sin(radians(destination["lon"] - origin["lon"]) / 2)
    cos_lat_product = cos(radians(origin["lat"])) * cos(radians(destination["lat"]))
    half_chord = sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2)
    return 2 * EARTH_RADIUS_M * asin(least(half_chord, lit(1.0)))


def round_to_millimetres(metres: Column) -> Column:
    """Convert to whole millimetres, so that floating-point noise cannot break ranking ties."""
    return floor(metres * 1000 + 0.5)


def to_cartesian(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert a position to Earth-centred `x`, `y` and `z` coordinates in metres.

    Euclidean distance increases with great-circle distance and never exceeds it, so searches in
    this space need no special case at the poles or the antimeridian.
    """
    axis_distance = EARTH_RADIUS_M * cos(radians(lat))
    return {
        "x": axis_distance * cos(radians(lon)),
        "y": axis_distance * F.sin(radians(lon)),
        "z": EARTH_RADIUS_M * F.sin(radians(lat)),
    }


def chord_m(metres: float) -> float:
    """Convert a great-circle distance to its chord length in metres."""
    return 2 * EARTH_RADIUS_M * sin(metres / (2 * EARTH_RADIUS_M))


def bounding_box(lat: Column, lon: Column) -> Column:
    """Aggregate positions into their axis-aligned bounding box in `to_cartesian` coordinates."""
    point = to_cartesian(lat, lon)
    return struct(
        *(F.min(point[axis]).alias(f"min_{axis}") for axis in AXES),
        *(F.max(point[axis]).alias(f"max_{axis}") for axis in AXES),
    )


def box_distances(point: Mapping[str, Column], box: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum Euclidean distance from a `to_cartesian` point to a box."""
    offsets = [
        (box[f"min_{axis}"] - point[axis], point[axis] - box[f"max_{axis}"])
        for axis in AXES
    ]
    min_distance = _euclidean_norm(greatest(*pair, lit(0.0)) for pair in offsets)
    return min_distance, _euclidean_norm(least(*pair) for pair in offsets)


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return sqrt(reduce(add, (component**2 for component in components)))


def z_order_code(lat: Column, lon: Column) -> Column:
    """Return a position's Z-order (Morton) code, which preserves spatial locality."""

    def spread_bits(degrees: Column) -> Column:
        quantized = least(
            floor((degrees + 180) / 360 * 2**Z_ORDER_BITS), lit(2**Z_ORDER_BITS - 1)
        )
        # Parsing the binary digits as base 4 interleaves them with zero bits.
        return conv(F.bin(quantized), 4, 10).cast("bigint")

    return spread_bits(lat) * 2 + spread_bits(lon)


def z_order_cell(code: Column, bits: int) -> Column:
    """Return the grid cell, 360 / 2**bits degrees square, that contains a Z-order code."""
    return shiftright(code, 2 * (Z_ORDER_BITS - bits))
