"""Geospatial column expressions for location mentions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def named_points() -> Column:
    """Select the coordinates and name of each location mention, so other nested fields are pruned from the scan."""
    return F.arrays_zip(
        "locations_v2.latitude", "locations_v2.longitude", "locations_v2.full_name"
    )


def has_valid_coordinates(location: Column) -> Column:
    """Check whether a location's coordinates are in range and not (0, 0), the sentinel for unknown."""
    latitude = location["latitude"]
    longitude = location["longitude"]
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def in_latitude_band(location: Column, latitude: float, radius_km: float) -> Column:
    """Build a cheap latitude-only prefilter for a radius search, with no false negatives."""
    return (
        F.abs(location["latitude"].cast("double") - latitude)
        <= math.degrees(radius_km / EARTH_RADIUS_KM) + 1e-6
    )


def distance_km(location: Column, latitude: float, longitude: float) -> Column:
    """Compute the great-circle distance from a location to a fixed point using the haversine formula."""
    location_latitude = location["latitude"].cast("double")
    sin_half_dlat = F.sin(F.radians(location_latitude - latitude) / 2)
    sin_half_dlon = F.sin(
        F.radians(location["longitude"].cast("double") - longitude) / 2
    )
    haversine = (
        sin_half_dlat**2
        + math.cos(math.radians(latitude))
        * F.cos(F.radians(location_latitude))
        * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
