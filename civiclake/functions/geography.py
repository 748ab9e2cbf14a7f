"""Geospatial helpers for coordinates in degrees and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_METRES = 6_371_000.0


def has_valid_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that coordinates are in range and not (0, 0), the feeds' placeholder. Never null."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    is_in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.coalesce(is_in_range & ((latitude != 0) | (longitude != 0)), F.lit(False))


def haversine_metres(start: Column, end: Column) -> Column:
    """Return the great-circle distance between two structs with ``latitude`` and ``longitude``."""
    lat_term = F.sin(F.radians(end["latitude"] - start["latitude"]) / 2)
    lon_term = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    half_chord = F.sqrt(lat_term * lat_term + cos_lat_product * lon_term * lon_term)
    return (
        2
        * EARTH_RADIUS_METRES
        * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def cartesian_metres(
    latitude: ColumnOrName, longitude: ColumnOrName
) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z, which are continuous at the poles and antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_METRES * F.cos(lat_rad) * F.cos(lon_rad),
        "y": EARTH_RADIUS_METRES * F.cos(lat_rad) * F.sin(lon_rad),
        "z": EARTH_RADIUS_METRES * F.sin(lat_rad),
    }


def grid_cell(cells_per_degree: Column | int) -> list[Column]:
    """Return ``cell_row`` and ``cell_column`` for a row's coordinates on an equal-angle grid."""
    return [
        F.floor(F.col("latitude") * cells_per_degree).alias("cell_row"),
        F.floor(F.col("longitude") * cells_per_degree).alias("cell_column"),
    ]
