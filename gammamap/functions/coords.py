"""Coordinate expressions: rounding, grid keys and the local metric frame."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gammamap.presets import COS_LAT_REFERENCE, METRES_PER_DEGREE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_coordinate(c, places: int = 5) -> Column:
    """Round degrees on their decimal value, halves away from zero.

    Spark rounds a double through its shortest decimal form with HALF_UP, so
    40.1234550 becomes 40.12346 even though its binary value is below the half.
    """
    return F.round(_col(c), places)


def grid_offset(c, origin: float, cell: float) -> Column:
    """Fractional cell offset ``(coord - origin) / cell`` in double precision."""
    return (_col(c) - F.lit(origin)) / F.lit(cell)


def grid_key(c, origin: float, cell: float, mode: str = "trunc") -> Column:
    """Integer cell index: truncated toward zero (``trunc``) or ``floor``."""
    offset = grid_offset(c, origin, cell)
    if mode == "trunc":
        return offset.cast("int")
    if mode == "floor":
        return F.floor(offset).cast("int")
    raise ValueError(f"unknown grid key mode {mode!r}")


def local_x(lon, lon0: float, lat_ref: float = COS_LAT_REFERENCE) -> Column:
    """Easting in metres from ``lon0``, scaled by the cosine of ``lat_ref``."""
    return (_col(lon) - F.lit(lon0)) * F.lit(METRES_PER_DEGREE) * F.lit(math.cos(math.radians(lat_ref)))


def local_y(lat, lat0: float) -> Column:
    """Northing in metres from ``lat0``."""
    return (_col(lat) - F.lit(lat0)) * F.lit(METRES_PER_DEGREE)


def to_local_metres(df: DataFrame, lat0: float, lon0: float, lat: str = "lat",
                    lon: str = "lon", lat_ref: float = COS_LAT_REFERENCE) -> DataFrame:
    """Append ``x`` (east) and ``y`` (north) in metres from ``(lat0, lon0)``."""
    return df.withColumns({"x": local_x(lon, lon0, lat_ref), "y": local_y(lat, lat0)})


def shift_origin(df: DataFrame, lat0: float, lon0: float, lat: str = "lat",
                 lon: str = "lon") -> DataFrame:
    """Append degree offsets ``dlat``, ``dlon`` from a local origin."""
    return df.withColumns({"dlat": _col(lat) - F.lit(lat0), "dlon": _col(lon) - F.lit(lon0)})


def distance_m(lat_a, lon_a, lat_b, lon_b, lat_ref: float = COS_LAT_REFERENCE) -> Column:
    """Planar distance in metres between two positions given in degrees."""
    cos_ref = F.lit(math.cos(math.radians(lat_ref)))
    m = F.lit(METRES_PER_DEGREE)
    dx = (_col(lon_a) * m * cos_ref) - (_col(lon_b) * m * cos_ref)
    dy = (_col(lat_a) * F.lit(METRES_PER_DEGREE)) - (_col(lat_b) * F.lit(METRES_PER_DEGREE))
    return F.sqrt(dx * dx + dy * dy)
