"""Coordinates and great-circle distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnLike, as_column
from holdfast.functions.text import is_decimal

EARTH_RADIUS_KM = 6371.0
MAX_LATITUDE = 90
MAX_LONGITUDE = 180

# Coordinates have five decimal places of precision, so one fixed-point unit is about a metre.
FIXED_POINT_SCALE = 100_000
RADIANS_PER_FIXED_POINT_UNIT = math.pi / 180 / FIXED_POINT_SCALE


def parse_degrees(text: ColumnLike, limit: int) -> Column:
    """Parse a plain decimal in ``[-limit, limit]``, rounding its exact value half to even. Invalid input gives null."""
    text = as_column(text)
    # Past the sixth decimal place, rounding only depends on whether any digit is non-zero, so keep one sticky digit.
    truncated = F.regexp_replace(text, r"(?<=\.[0-9]{6})0*+[1-9][0-9]*+", "1")
    degrees = F.when(F.length(text) > 12, truncated).otherwise(text).try_cast("double")
    # At most ten decimal places remain, which a double represents exactly once scaled to an integer.
    fixed_point = F.rint(F.rint(degrees * 1e10) / (1e10 / FIXED_POINT_SCALE)).cast(
        "long"
    )
    return F.when(
        is_decimal(text) & (F.abs(degrees) <= limit), fixed_point / FIXED_POINT_SCALE
    )


def to_fixed_point(degrees: ColumnLike) -> Column:
    """Convert degrees to a fixed-point integer so that differences and grid cells are exact."""
    return F.rint(as_column(degrees) * FIXED_POINT_SCALE).cast("long")


def grid_cell(degrees: ColumnLike, cells_per_degree: int) -> Column:
    """Return the index of the grid cell containing a coordinate, rounding toward negative infinity."""
    return F.floor(to_fixed_point(degrees) * cells_per_degree / FIXED_POINT_SCALE).cast(
        "int"
    )


def haversine_km(lat_1: Column, lon_1: Column, lat_2: Column, lon_2: Column) -> Column:
    """Return the great-circle distance between `to_fixed_point` coordinates. Symmetric points tie exactly."""
    delta_lon = F.abs(lon_1 - lon_2)
    delta_lon = F.least(delta_lon, 2 * MAX_LONGITUDE * FIXED_POINT_SCALE - delta_lon)

    def haversine(delta: Column) -> Column:
        return F.sin(delta * (RADIANS_PER_FIXED_POINT_UNIT / 2)) ** 2

    cos_lat_product = F.cos(lat_1 * RADIANS_PER_FIXED_POINT_UNIT) * F.cos(
        lat_2 * RADIANS_PER_FIXED_POINT_UNIT
    )
    half_chord = F.sqrt(
        haversine(F.abs(lat_1 - lat_2)) + cos_lat_product * haversine(delta_lon)
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
