"""Geometry on a spherical Earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, conv, cos, floor, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0
_CURVE_STEPS = 2**30


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are in range. NaN yields false and null yields null."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute great-circle distance with the haversine formula, which is stable for close points."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    clamped = when(haversine > 1, 1.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a point to Earth-centred ``x``, ``y`` and ``z`` coordinates in kilometres.

    Euclidean distances preserve the ordering of great-circle distances and never exceed them.
    The poles and the antimeridian need no special handling.
    """
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = EARTH_RADIUS_KM * cos(lat_rad)
    return {
        "x": xy_radius * cos(lon_rad),
        "y": xy_radius * sin(lon_rad),
        "z": EARTH_RADIUS_KM * sin(lat_rad),
    }


def z_order(latitude: Column, longitude: Column) -> Column:
    """Return a point's Z-order value. Points with similar values tend to be geographically close."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing binary digits as base 4 interleaves them with zero bits.
        cell = floor((degrees + 180) / 360 * _CURVE_STEPS)
        return conv(F.bin(cell), 4, 10).cast("bigint")

    return spread_bits(latitude) * 2 + spread_bits(longitude)
