"""Projection from longitude and latitude (EPSG:4326) to Lambert-93 metres (EPSG:2154).

Uses the ellipsoidal Lambert conformal conic formula from Snyder, "Map Projections: A Working Manual" (1987),
chapter 15. No datum shift is applied.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The published constants of Lambert-93 on the GRS80 ellipsoid.
ECCENTRICITY = 0.08181919104281579
CONE_CONSTANT = 0.7256077650532701
EQUATOR_RADIUS_M = 11754255.426096
POLE_X_M = 700000.0
POLE_Y_M = 12655612.049876
CENTRAL_MERIDIAN = 3.0

# The projection's area of use. Coordinates outside it are data entry errors.
LONGITUDE_BOUNDS = (-10.0, 10.0)
LATITUDE_BOUNDS = (41.0, 52.0)


def in_region(lon: Column, lat: Column) -> Column:
    """Check whether a point is in the projection's area of use. Null, swapped and (0, 0) coordinates do not pass."""
    return lon.between(*LONGITUDE_BOUNDS) & lat.between(*LATITUDE_BOUNDS)


def lambert93(lon: Column, lat: Column) -> Column:
    """Project a point to `struct<x, y>` in metres. Both fields are null unless -90 < `lat` < 90."""
    return _cartesian(_radius(lat), _angle(lon))


def project_ring(ring: Column) -> Column:
    """Project an array of `[lon, lat]` points to an array of `struct<x, y>`.

    Uses two passes so that the expensive radius calculation runs once per point rather than once per axis.
    """
    polar = F.transform(
        ring, lambda point: F.array(_radius(F.get(point, 1)), _angle(F.get(point, 0)))
    )
    return F.transform(
        polar, lambda point: _cartesian(F.get(point, 0), F.get(point, 1))
    )


def _radius(lat: Column) -> Column:
    phi = F.radians(lat)
    e_sin_phi = F.sin(phi) * ECCENTRICITY
    t = F.tan(math.pi / 4 - phi / 2) / F.pow(
        (1 - e_sin_phi) / (1 + e_sin_phi), ECCENTRICITY / 2
    )
    return F.when(F.abs(lat) < 90, F.pow(t, CONE_CONSTANT) * EQUATOR_RADIUS_M)


def _angle(lon: Column) -> Column:
    return (F.radians(lon) - math.radians(CENTRAL_MERIDIAN)) * CONE_CONSTANT


def _cartesian(radius: Column, angle: Column) -> Column:
    return F.struct(
        (POLE_X_M + radius * F.sin(angle)).alias("x"),
        (POLE_Y_M - radius * F.cos(angle)).alias("y"),
    )
