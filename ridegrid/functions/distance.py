"""Distances between points given in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distances assume a spherical Earth with this radius.
EARTH_RADIUS_KM = 6373.0
MILES_PER_KM = 0.62137
EARTH_RADIUS_MILES = EARTH_RADIUS_KM * MILES_PER_KM


def great_circle_miles(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Return the haversine distance in miles, or null if any coordinate is null."""
    haversine = (
        f"abs(pow(sin(radians({lat_b} - ({lat_a})) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b}))"
        f" * pow(sin(radians({lon_b} - ({lon_a})) / 2), 2))"
    )
    central_angle = f"2 * atan2(sqrt({haversine}), sqrt(greatest(1 - {haversine}, 0)))"
    return F.expr(f"{central_angle} * {EARTH_RADIUS_KM}D * {MILES_PER_KM}D")


def squared_degrees(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Return the squared Euclidean distance on unscaled degrees, used to define zones."""
    return F.expr(f"pow({lon_a} - ({lon_b}), 2) + pow({lat_a} - ({lat_b}), 2)")
