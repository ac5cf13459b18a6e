"""Geospatial expressions for coordinates and distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_position(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180]. Null and NaN never pass."""
    return F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)


def squared_degrees(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the squared Euclidean distance between coordinates, without wrapping at the antimeridian."""
    dlat, dlon = lat_a - lat_b, lon_a - lon_b
    return dlat * dlat + dlon * dlon


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in km."""
    sin_lat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_lon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_lat * sin_lat
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_lon * sin_lon
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.when(haversine > 1, 1.0).otherwise(F.sqrt(haversine)))
    )


def cartesian_km(latitude: Column, longitude: Column) -> list[Column]:
    """Convert to Earth-centred x, y and z, which avoids grid discontinuities at the antimeridian and poles."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat_rad)
    return [
        xy_radius * F.cos(lon_rad),
        xy_radius * F.sin(lon_rad),
        EARTH_RADIUS_KM * F.sin(lat_rad),
    ]


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
