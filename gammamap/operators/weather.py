"""Daily weather: clean condition labels and their attachment to daily results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gammamap.functions.values import normalize_condition
from gammamap.presets import STATION_AIRFIELD, STATION_NORTH


def weather_labels(weather: DataFrame) -> DataFrame:
    """One row per (day, station) with the condition in its canonical spelling.

    Rows equal in day and station are copies, so one of them is kept.
    """
    return (weather.dropDuplicates(["day", "station"])
            .select("day", "station", normalize_condition("condition").alias("condition"),
                    "high_c", "low_c", "precip_mm"))


def station_conditions(weather: DataFrame) -> DataFrame:
    """One row per day with the conditions of both stations side by side."""
    labels = weather_labels(weather)
    st = F.col("station")
    return labels.groupBy("day").agg(
        F.max(F.when(st == STATION_NORTH, F.col("condition"))).alias("north"),
        F.max(F.when(st == STATION_AIRFIELD, F.col("condition"))).alias("airfield"))


def with_weather(daily: DataFrame, weather: DataFrame, station: str = STATION_NORTH,
                 name: str = "weather") -> DataFrame:
    """Attach one station's condition to rows keyed by ``day``; missing days give null."""
    labels = (weather_labels(weather).filter(F.col("station") == station)
              .select("day", F.col("condition").alias(name)))
    return daily.join(labels, "day", "left")
