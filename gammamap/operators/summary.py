"""Aggregations: counts, rankings, profiles, percentile fences, grid means.

Built-in aggregates combine partially on the map side before any shuffle, so
a detector or day holding a large share of the rows does not pile up in one
task.  Exact percentiles are computed from a value histogram, which holds one
row per distinct count value rather than one per reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gammamap.functions.coords import grid_key, grid_offset
from gammamap.functions.timefmt import local_date, utc_date


def count_by(df: DataFrame, keys: Sequence[str], name: str = "readings") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_detector(df: DataFrame) -> DataFrame:
    """Readings per detector id, exactly as stored."""
    return count_by(df, ["detector_id"])


def count_by_day(df: DataFrame, tz: str = "UTC", time_col: str = "time_s") -> DataFrame:
    """Readings per calendar day of ``time_col`` in zone ``tz``."""
    return count_by(df.select(local_date(time_col, tz).alias("day")), ["day"])


def top_k(counts: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only
    ``k`` rows per partition cross the network.
    """
    top = counts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))


def top_detectors(df: DataFrame, k: int = 10) -> DataFrame:
    """Detectors with most rows; ties to the smaller id in byte order."""
    counts = count_by_detector(df)
    order = [F.col("readings").desc(), F.col("detector_id").asc()]
    return top_k(counts, k, order).select("rank", "detector_id", "readings")


def busiest_detector(df: DataFrame) -> DataFrame:
    """One-row frame with the id of the detector holding most rows."""
    return top_detectors(df, 1).select("detector_id")


def busiest_days(daily: DataFrame, k: int = 10) -> DataFrame:
    """Days with most readings, ties to the earlier day."""
    return top_k(daily, k, [F.col("readings").desc(), F.col("day").asc()])


def quietest_days(daily: DataFrame, k: int = 10) -> DataFrame:
    """Days with fewest readings (days without rows do not exist), ties to the earlier day."""
    return top_k(daily, k, [F.col("readings").asc(), F.col("day").asc()])


def profile(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``describe()`` per group in long form: one row per (group, measure).

    Computes count, mean, sample standard deviation (null for one row), min
    and max of every column in a single aggregation, then unpivots.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__sd"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    wide = df.groupBy(*by).agg(*aggs)
    rows = [F.struct(F.lit(c).alias("measure"), F.col(f"{c}__n").alias("n"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
                     F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
            for c in columns]
    return wide.select(*by, F.inline(F.array(*rows)))


def value_histogram(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Rows per (group, value): the input of exact percentiles."""
    return df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("freq"))


def iqr_fence(df: DataFrame, value: str = "gamma_cps", k: float = 1.5,
              by: Sequence[str] = ()) -> DataFrame:
    """Exact interquartile fences per group, with counts outside them.

    Quartiles interpolate linearly between order statistics at ``p*(n-1)``.
    """
    hist = value_histogram(df, value, by)
    q = hist.groupBy(*by).agg(
        F.sum("freq").alias("readings"),
        F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.75)), F.col("freq")).alias("_q"))
    fences = q.select(*by, "readings", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    fences = fences.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "upper_fence": F.col("q3") + F.lit(k) * F.col("iqr"),
        "lower_fence": F.col("q1") - F.lit(k) * F.col("iqr"),
    })
    outside = (hist.join(fences.select(*by, "upper_fence", "lower_fence"), list(by))
               .groupBy(*by)
               .agg(F.sum(F.when(F.col(value) > F.col("upper_fence"), F.col("freq")).otherwise(0))
                    .cast("bigint").alias("above"),
                    F.sum(F.when(F.col(value) < F.col("lower_fence"), F.col("freq")).otherwise(0))
                    .cast("bigint").alias("below")))
    return fences.join(outside, list(by)).select(
        *by, F.col("readings").cast("bigint").alias("readings"), "q1", "q3", "iqr",
        "upper_fence", "lower_fence", "above", "below")


def approx_iqr_fence(df: DataFrame, value: str = "gamma_cps", k: float = 1.5,
                     by: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Quartile fences from mergeable quantile sketches, for very large groups."""
    q = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(value, [0.25, 0.75], accuracy).alias("_q"))
    return q.select(*by, "readings", F.col("_q")[0].cast("double").alias("q1"),
                    F.col("_q")[1].cast("double").alias("q3")).withColumn(
        "upper_fence", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))


def grid_mean(df: DataFrame, origin: tuple[float, float], cell: float, value: str = "gamma_cps",
              lat: str = "lat", lon: str = "lon", mode: str = "trunc",
              by: Sequence[str] = ()) -> DataFrame:
    """Heat map: rows and mean value per integer grid cell."""
    keyed = df.withColumns({"lat_key": grid_key(lat, origin[0], cell, mode),
                            "lon_key": grid_key(lon, origin[1], cell, mode)})
    return keyed.groupBy(*by, "lat_key", "lon_key").agg(
        F.count(F.lit(1)).alias("readings"), F.avg(value).alias("avg_gamma"))


def position_mean(df: DataFrame, origin: tuple[float, float], cell: float,
                  value: str = "gamma_cps") -> DataFrame:
    """Mean value per exact position, with its fractional grid offsets."""
    return df.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("readings"), F.avg(value).alias("avg_gamma")).select(
        "lat", "lon", grid_offset("lat", origin[0], cell).alias("lat_offset"),
        grid_offset("lon", origin[1], cell).alias("lon_offset"), "readings", "avg_gamma")
