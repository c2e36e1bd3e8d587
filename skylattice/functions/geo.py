"""Column expressions for coordinate validation and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_MILES = 3958.8


def is_usable_position(latitude: Column, longitude: Column) -> Column:
    """Check that the coordinates are non-null and not (0, 0), the sentinel for a failed lookup."""
    return (
        latitude.isNotNull()
        & longitude.isNotNull()
        & ((latitude != 0) | (longitude != 0))
    )


def is_on_globe(latitude: Column, longitude: Column) -> Column:
    """Check that a position is usable and both coordinates are within their valid ranges."""
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return is_usable_position(latitude, longitude) & in_range


def great_circle_miles(
    from_latitude: Column,
    from_longitude: Column,
    to_latitude: Column,
    to_longitude: Column,
) -> Column:
    """Return the haversine distance between positions in degrees, or null if any input is null."""
    sin_half_dlat = sin(radians(to_latitude - from_latitude) / 2)
    sin_half_dlon = sin(radians(to_longitude - from_longitude) / 2)
    cos_lat_product = cos(radians(from_latitude)) * cos(radians(to_latitude))
    half_chord = sqrt(
        F.abs(
            sin_half_dlat * sin_half_dlat
            + cos_lat_product * sin_half_dlon * sin_half_dlon
        )
    )
    # Rounding error can push the half chord just above 1 for antipodal points.
    return (
        2 * EARTH_RADIUS_MILES * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
    )
