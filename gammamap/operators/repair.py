"""Repair of stored readings: detector ids and times mended, unusable rows told apart."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gammamap.functions.timefmt import good_time


def repair_readings(readings: DataFrame) -> DataFrame:
    """Mend ``detector_id`` and ``time_s``; the struct ``stored`` keeps the row as it was.

    Ids lose surrounding white space, and a-z become capitals.  Times in milliseconds or
    nanoseconds become seconds where that gives a valid time.
    """
    detector = F.translate(F.regexp_replace("detector_id", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""), string.ascii_lowercase, string.ascii_uppercase)
    time = F.col("time_s")
    scaled = [F.expr(f"time_s div {unit}") for unit in (1000, 1_000_000_000)]
    mended = F.coalesce(*[F.when(good_time(t), t) for t in (time, *scaled)], time)
    return readings.select("*", F.struct(*readings.columns).alias("stored")).withColumns({"detector_id": detector, "time_s": mended})


def unusable() -> Column:
    """Why a repaired reading can't be used: the first of detector, time, count and position that is wrong, else null."""
    lat, lon = F.col("lat"), F.col("lon")
    placed = lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0) & ~((lat == 0) & (lon == 0))
    fails = lambda good: ~F.coalesce(good, F.lit(False))
    return (F.when(fails(F.col("detector_id") != ""), "detector").when(fails(good_time("time_s")), "time")
            .when(fails(F.col("gamma_cps") > 0), "count").when(fails(placed), "position"))
