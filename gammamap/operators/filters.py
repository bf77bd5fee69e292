"""Row selection: positive counts, regions, periods, detectors, count caps.

Every comparison is strict and a null never passes.  The filters compare raw
columns with literals so that Parquet statistics and pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gammamap.functions.timefmt import good_time
from gammamap.presets import COUNT_CAP, Box, Period


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def inside_box(region: Box, lat="lat", lon="lon") -> Column:
    """Predicate: strictly inside ``region``."""
    la, lo = _col(lat), _col(lon)
    return ((la > F.lit(region.lat_lo)) & (la < F.lit(region.lat_hi))
            & (lo > F.lit(region.lon_lo)) & (lo < F.lit(region.lon_hi)))


def positive_counts(df: DataFrame, value: str = "gamma_cps") -> DataFrame:
    """Keep rows with ``value > 0``; zero, negative and null counts go."""
    return df.filter(F.col(value) > 0)


def within_region(df: DataFrame, region: Box, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Keep points strictly inside ``region``."""
    return df.filter(inside_box(region, lat, lon))


def within_period(df: DataFrame, period: Period, time_col: str = "time_s") -> DataFrame:
    """Keep times strictly inside ``period``."""
    t = F.col(time_col)
    return df.filter((t > F.lit(period.start_s)) & (t < F.lit(period.end_s)))


def for_detector(df: DataFrame, detector_id: str, col: str = "detector_id") -> DataFrame:
    """Keep one detector, compared exactly (case and spaces matter)."""
    return df.filter(F.col(col) == F.lit(detector_id))


def below_cap(df: DataFrame, value: str = "gamma_cps", cap: int = COUNT_CAP) -> DataFrame:
    """Drop high outliers: keep ``value < cap``."""
    return df.filter(F.col(value) < F.lit(cap))


def clean_readings(df: DataFrame, region: Box, period: Period | None = None,
                   cap: int | None = None, detector_id: str | None = None,
                   good_times: bool = False, value: str = "gamma_cps") -> DataFrame:
    """The entry selection of most analyses, as one conjunctive filter."""
    cond = (F.col(value) > 0) & inside_box(region)
    if period is not None:
        t = F.col("time_s")
        cond = cond & (t > F.lit(period.start_s)) & (t < F.lit(period.end_s))
    if good_times:
        cond = cond & good_time("time_s")
    if cap is not None:
        cond = cond & (F.col(value) < F.lit(cap))
    if detector_id is not None:
        cond = cond & (F.col("detector_id") == F.lit(detector_id))
    return df.filter(cond)
