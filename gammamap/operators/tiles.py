"""Tiles and prediction targets: 3 x 3 tile assignment, stepped lattices and transects."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def tile_index(c, cuts: Sequence[float]) -> Column:
    """Index ``i`` with ``cuts[i] <= c < cuts[i+1]``; null outside all intervals."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for i in range(len(cuts) - 1):
        cond = (col >= F.lit(cuts[i])) & (col < F.lit(cuts[i + 1]))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def assign_tiles(df: DataFrame, lat_cuts: Sequence[float], lon_cuts: Sequence[float],
                 lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Append ``tile_row``/``tile_col`` on half-open intervals; drop rows in no tile."""
    tiled = df.withColumns({"tile_row": tile_index(lat, lat_cuts), "tile_col": tile_index(lon, lon_cuts)})
    return tiled.filter(F.col("tile_row").isNotNull() & F.col("tile_col").isNotNull())


def _steps(lo: float, hi: float, step: float) -> int:
    return int(math.floor((hi - lo) / step + 1e-9)) + 1


def lattice(spark: SparkSession, lat_range: tuple[float, float], lon_range: tuple[float, float],
            step: float, places: int = 7) -> DataFrame:
    """Every combination of two inclusive stepped ranges.

    ``target_id = lat_index * n_lon + lon_index``; coordinates are
    ``start + index*step`` rounded to ``places`` decimals.
    """
    n_lat = _steps(*lat_range, step)
    n_lon = _steps(*lon_range, step)
    ids = spark.range(n_lat * n_lon).withColumnRenamed("id", "target_id")
    i = F.floor(F.col("target_id") / F.lit(n_lon))
    j = F.col("target_id") % F.lit(n_lon)
    return ids.select(
        "target_id",
        F.round(F.lit(lat_range[0]) + i * F.lit(step), places).alias("lat"),
        F.round(F.lit(lon_range[0]) + j * F.lit(step), places).alias("lon"))


def transect(spark: SparkSession, lat_range: tuple[float, float], lon_range: tuple[float, float],
             step: float, places: int = 7) -> DataFrame:
    """Two stepped ranges zipped pairwise into a diagonal of targets."""
    n = min(_steps(*lat_range, step), _steps(*lon_range, step))
    i = F.col("target_id")
    return spark.range(n).withColumnRenamed("id", "target_id").select(
        "target_id",
        F.round(F.lit(lat_range[0]) + i * F.lit(step), places).alias("lat"),
        F.round(F.lit(lon_range[0]) + i * F.lit(step), places).alias("lon"))
