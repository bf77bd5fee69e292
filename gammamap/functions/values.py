"""Value conversions: numbers, points, features, drift terms, weather labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gammamap.presets import CONDITIONS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c, strict: bool = True) -> Column:
    """String to double; ``strict=False`` gives null instead of an error on bad text."""
    col = _col(c)
    return col.cast("double") if strict else col.try_cast("double")


def to_point(x, y) -> Column:
    """Two coordinates as a ``struct<x, y>`` point."""
    return F.struct(_col(x).cast("double").alias("x"), _col(y).cast("double").alias("y"))


def to_feature(point, value) -> Column:
    """A point and its measured value as a ``struct<point, value>`` feature."""
    return F.struct(_col(point).alias("point"), _col(value).cast("double").alias("value"))


def quadratic_drift(x, y) -> Column:
    """Quadratic drift terms ``[x, y, x^2, xy, y^2]`` of universal kriging."""
    cx, cy = _col(x), _col(y)
    return F.array(cx, cy, cx * cx, cx * cy, cy * cy)


def normalize_condition(c, default=None) -> Column:
    """Strip white space and match a weather condition case-insensitively to its canonical spelling.

    Anything unmatched, and null, becomes ``default``.
    """
    key = F.lower(F.regexp_replace(_col(c), r"^\s+|\s+\z", ""))
    expr = None
    for name in CONDITIONS:
        expr = (F.when(key == F.lit(name.lower()), F.lit(name)) if expr is None
                else expr.when(key == F.lit(name.lower()), F.lit(name)))
    fallback = F.lit(default).cast("string")
    return expr.otherwise(fallback)
