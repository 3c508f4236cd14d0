"""Spherical Mercator projection for the tower coverage map.

Frame: latitude 5 to 10 and longitude 79 to 82.5 degrees, true scale at 20
degrees, sphere radius 6,370,997 m (Snyder, Map Projections: A Working Manual,
1987).  x grows east from longitude 79 and y north from latitude 5.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6370997.0
TRUE_SCALE_LATITUDE = 20.0
MAP_LAT_MIN, MAP_LAT_MAX = 5.0, 10.0
MAP_LON_MIN, MAP_LON_MAX = 79.0, 82.5

_K = EARTH_RADIUS_M * math.cos(math.radians(TRUE_SCALE_LATITUDE))


def _isometric_latitude(lat_rad: Column) -> Column:
    return F.log(F.tan(F.lit(math.pi / 4) + lat_rad / 2))


def mercator_x(lon: Column) -> Column:
    """Metres east of longitude 79 on the map."""
    return F.lit(_K) * F.radians(lon - F.lit(MAP_LON_MIN))


def mercator_y(lat: Column) -> Column:
    """Metres north of latitude 5 on the map."""
    origin = math.log(math.tan(math.pi / 4 + math.radians(MAP_LAT_MIN) / 2))
    return F.lit(_K) * (_isometric_latitude(F.radians(lat)) - F.lit(origin))


def in_map_frame(lat: Column, lon: Column) -> Column:
    """True for points inside the map frame (bounds included)."""
    return lat.between(MAP_LAT_MIN, MAP_LAT_MAX) & lon.between(MAP_LON_MIN, MAP_LON_MAX)
