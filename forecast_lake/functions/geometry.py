"""Geometry helpers for points stored as ``lon`` and ``lat`` doubles in WGS 84 degrees (SRID 4326).

Places are matched on exact equality of both coordinates, never by snapping them to the grid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACE = ("lon", "lat")

_DOUBLE_INTEGRAL_THRESHOLD = 2.0**52


def point_geometry(lon: Column, lat: Column) -> Column:
    """Build a GeoJSON Point struct."""
    return F.struct(
        F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates")
    )


def geojson_feature(geometry: Column, *properties: Column) -> Column:
    """Build a GeoJSON Feature struct, using the column names as property names."""
    return F.struct(
        F.lit("Feature").alias("type"),
        geometry.alias("geometry"),
        F.struct(*properties).alias("properties"),
    )


def point_wkt(lon: Column, lat: Column) -> Column:
    """Well-known text such as ``POINT (141 43.0625)``, to ten decimals and without exponents."""
    return F.format_string(
        "POINT (%s %s)", _format_plain_number(lon), _format_plain_number(lat)
    )


def round_down(number: Column, step: float) -> Column:
    """Round ``number`` down to the nearest multiple of ``step``."""
    quotient = number / step
    # ``floor`` returns a 64-bit integer; doubles too large for it are already integral.
    return F.when(
        F.abs(quotient) < _DOUBLE_INTEGRAL_THRESHOLD, F.floor(quotient) * float(step)
    ).otherwise(number)


def _format_plain_number(number: Column) -> Column:
    trimmed = F.regexp_replace(F.format_string("%.10f", number), r"\.?0+\z", "")
    return F.regexp_replace(trimmed, r"\A-0\z", "0")
