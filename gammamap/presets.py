"""Named regions, periods and constants of the campus detector network.

All region and period bounds are exclusive: a point on an edge or a time on a
bound is outside.  Operators never hard-code these values; they take a
``Box`` or ``Period`` argument and the presets below are the defaults used by
the standard analyses.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Box:
    """Latitude/longitude rectangle with exclusive bounds, in degrees."""

    lat_lo: float
    lat_hi: float
    lon_lo: float
    lon_hi: float


@dataclass(frozen=True)
class Period:
    """Epoch-second window with exclusive bounds."""

    start_s: int
    end_s: int


@dataclass(frozen=True)
class Extent:
    """Image extent: x is longitude, y is latitude; bounds are inclusive."""

    min_x: float
    min_y: float
    max_x: float
    max_y: float


# Region boxes (latitude low/high, longitude low/high), exclusive bounds.
CAMPUS_WIDE = Box(40.109028, 40.116430, -88.230338, -88.222401)
CAMPUS = Box(40.109028, 40.116430, -88.230338, -88.223750)
KRIGING_AREA = Box(40.10902, 40.116430, -88.23033, -88.223750)
SOUTHWEST_TILE = Box(40.10902, 40.111495, -88.23033, -88.228137)
NORTH_QUAD = Box(40.111471, 40.112206, -88.227652, -88.226517)
CAMP_AREA = Box(40.109630, 40.112900, -88.229000, -88.223800)

# Periods in epoch seconds, exclusive bounds.
MARCH_11 = Period(1457676000, 1457762400)  # 2016-03-11, a whole America/Chicago day
MARCH_20 = Period(1458432000, 1458518399)  # 2016-03-20 00:00:00 to 23:59:59 UTC
JAN_TO_MAY = Period(1451606400, 1462060800)  # 2016-01-01 to 2016-05-01 UTC

# Plausible measurement times: [2000-01-01, 2100-01-01) UTC, half-open.
GOOD_TIME_LO = 946684800
GOOD_TIME_HI = 4102444800

# Image extents, inclusive bounds.
US_MAINLAND = Extent(-126.790180, 24.863836, -64.630926, 50.0)
CAMPUS_EXTENT = Extent(-88.230338, 40.109028, -88.222401, 40.116430)

# Grid origins (lat, lon) and cell size in degrees of the heat maps.
CAMPUS_ORIGIN = (40.109028, -88.230338)
NORTH_QUAD_ORIGIN = (40.111471, -88.227652)
CELL_DEG = 0.0005

# Local metric frame of the geostatistics: origin (lat, lon) and scale.
KRIGING_ORIGIN = (40.109028, -88.23033)
METRES_PER_DEGREE = 111320.0
COS_LAT_REFERENCE = 40.109028  # latitude whose cosine scales longitude

# Upper count cap applied before averaging and geostatistics (IQR fence).
COUNT_CAP = 91

# 3 x 3 tile cut points of the kriging area.
TILE_LAT_CUTS = (40.109028, 40.111495, 40.113962, 40.116430)
TILE_LON_CUTS = (-88.230330, -88.228137, -88.225944, -88.223751)

# Kriging lattice: inclusive stepped ranges over the kriging area.
LATTICE_LAT = (40.109028, 40.116430)
LATTICE_LON = (-88.23033, -88.223750)
LATTICE_STEP = 0.0001

# Time zone of the campus.
CAMPUS_TZ = "America/Chicago"

# Weather stations and the canonical spelling of weather conditions.
STATION_NORTH = "WX-NORTH"
STATION_AIRFIELD = "WX-AIRFIELD"
CONDITIONS = ("Clear", "Overcast", "Snow", "Rain", "Overcast/Fog", "Partly Cloudy", "Fog")

# Seed of the reproducible samples.
SAMPLE_SEED = 1234
