"""Row-level presentation: labels, rounding, defaults, ordering and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gammamap.functions.coords import round_coordinate
from gammamap.functions.timefmt import day_label, time_label


def format_readings(df: DataFrame, tz: str = "UTC", time_col: str = "time_s", lat: str = "lat",
                    lon: str = "lon", places: int = 5) -> DataFrame:
    """Append ``day`` ('dd-MM-yyyy '), ``local_time`` ('HH:mm:ss') in ``tz`` and rounded coordinates."""
    return df.withColumns({
        "day": day_label(time_col, tz), "local_time": time_label(time_col, tz),
        "rounded_lat": round_coordinate(lat, places), "rounded_lon": round_coordinate(lon, places)})


def fill_missing(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls in the mapped columns by their defaults; other columns are untouched."""
    return df.na.fill(values)


def order_by_time(df: DataFrame, key: Sequence[str] = (), time_col: str = "time_s") -> DataFrame:
    """Order rows by time, ties by ``key`` (a range-partitioned global sort)."""
    return df.orderBy(time_col, *key)


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a top-k, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
