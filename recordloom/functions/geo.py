"""Expressions for parsing geographic coordinates from source documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_coordinates(latitude: Column, longitude: Column) -> Column:
    """Parse coordinates into ``struct<latitude, longitude>``, in degrees.

    Return null if either value is out of range or not a decimal number, or if both are zero.
    """
    lat = _parse_degrees(latitude)
    lon = _parse_degrees(longitude)
    is_valid = (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0))
    return F.when(is_valid, F.struct(lat.alias("latitude"), lon.alias("longitude")))


def _parse_degrees(text: Column) -> Column:
    return F.when(text.rlike(r"\A-?\d+(\.\d+)?\z"), text.try_cast("double"))
