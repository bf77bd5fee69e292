"""Profiles of the readings: per-detector counts, rankings, fences, coverage, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gammamap.functions.coords import grid_key, round_coordinate
from gammamap.functions.timefmt import (
    day_label,
    epoch_to_local,
    good_time,
    local_date,
    time_label,
    utc_date,
)
from gammamap.operators import summary
from gammamap.operators.filters import clean_readings
from gammamap.presets import (
    CAMPUS,
    CAMPUS_ORIGIN,
    CAMPUS_TZ,
    CAMPUS_WIDE,
    CAMP_AREA,
    CELL_DEG,
    COUNT_CAP,
    JAN_TO_MAY,
    KRIGING_AREA,
    MARCH_20,
    Box,
    Period,
)
from gammamap.session import spread
from gammamap.sources.sinks import save_lines
from gammamap.sources.tables import readings


def _campus_clean(spark: SparkSession, root: str, good_times: bool = False) -> DataFrame:
    return clean_readings(readings(spark, root), CAMPUS_WIDE, good_times=good_times)


def count_by_detector(spark: SparkSession, root: str) -> DataFrame:
    """Clean wide-campus readings per detector id as stored."""
    return summary.count_by_detector(_campus_clean(spark, root).select("detector_id"))


def top_detectors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` detectors with most clean wide-campus readings."""
    return summary.top_detectors(_campus_clean(spark, root).select("detector_id"), k)


def count_by_local_day(spark: SparkSession, root: str, tz: str = CAMPUS_TZ) -> DataFrame:
    """Clean campus readings per calendar day in the campus time zone."""
    clean = clean_readings(readings(spark, root), CAMPUS, good_times=True)
    days = clean.select(local_date("time_s", tz).alias("day"),
                        day_label("time_s", tz).alias("day_label"))
    return days.groupBy("day", "day_label").agg(F.count(F.lit(1)).alias("readings"))


def detector_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of position, count and time per detector."""
    clean = _campus_clean(spark, root).select("detector_id", "lat", "lon", "gamma_cps", "time_s")
    return summary.profile(clean, ["lat", "lon", "gamma_cps", "time_s"], by=["detector_id"])


def iqr_fence(spark: SparkSession, root: str) -> DataFrame:
    """Exact interquartile fences of counts per detector (the rule behind the cap of 91)."""
    clean = _campus_clean(spark, root).select("detector_id", "gamma_cps")
    return summary.iqr_fence(clean, by=["detector_id"])


def approx_iqr_fence(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based interquartile fences of counts per detector."""
    clean = _campus_clean(spark, root).select("detector_id", "gamma_cps")
    return summary.approx_iqr_fence(clean, by=["detector_id"])


def approx_count_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of clean counts per detector and UTC day."""
    clean = _campus_clean(spark, root, good_times=True).select(
        "detector_id", utc_date("time_s").alias("day"), "gamma_cps")
    q = clean.groupBy("detector_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("gamma_cps", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("detector_id", "day", "readings", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_sites(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day in the kriging area: exact readings and an HLL estimate of distinct positions."""
    rows = clean_readings(readings(spark, root), KRIGING_AREA, cap=COUNT_CAP, good_times=True)
    keyed = rows.select(utc_date("time_s").alias("day"), F.xxhash64("lat", "lon").alias("pos"))
    return keyed.groupBy("day").agg(F.count(F.lit(1)).alias("readings"),
                                    F.approx_count_distinct("pos", rsd).alias("sites"))


def hourly_activity(spark: SparkSession, root: str, tz: str = CAMPUS_TZ) -> DataFrame:
    """Clean wide-campus readings per hour of day in campus time."""
    clean = _campus_clean(spark, root, good_times=True)
    hours = clean.select(F.hour(epoch_to_local("time_s", tz)).alias("hour"), "detector_id", "gamma_cps")
    return hours.groupBy("hour").agg(F.count(F.lit(1)).alias("readings"),
                                     F.count_distinct("detector_id").alias("detectors"),
                                     F.avg("gamma_cps").alias("mean_gamma"))


def detector_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cells, positions and days each detector covered with clean readings.

    Positions are added up to cells and cells to detectors, so each is counted in
    one grouping.  Days are few and are counted apart.
    """
    clean = _campus_clean(spark, root, good_times=True)
    lat0, lon0 = CAMPUS_ORIGIN
    placed = spread(clean.select("detector_id", "lat", "lon", F.xxhash64("lat", "lon").alias("place")),
                    ["detector_id", "place"], readings(spark, root).count())
    positions = placed.groupBy("detector_id", "place", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    cells = positions.groupBy("detector_id", grid_key("lat", lat0, CELL_DEG, "floor").alias("lat_key"),
                              grid_key("lon", lon0, CELL_DEG, "floor").alias("lon_key")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("positions"))
    covered = cells.groupBy("detector_id").agg(
        F.sum("n").alias("readings"), F.count(F.lit(1)).alias("cells"), F.sum("positions").alias("positions"))
    days = clean.select(F.col("detector_id").alias("_id"), utc_date("time_s").alias("day")).distinct().groupBy("_id").agg(
        F.count("day").alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return covered.join(days, F.col("detector_id").eqNullSafe(F.col("_id"))).drop("_id")


def preview_readings(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of readings, without the spectrum."""
    cols = ["detector_id", "lat", "lon", "gamma_cps", "neutron_cps", "time_s", "upload_ts", "batch_id"]
    return readings(spark, root).select(*cols).limit(n)


def format_readings(spark: SparkSession, root: str, tz: str = CAMPUS_TZ) -> DataFrame:
    """Every reading with UTC and campus-time labels and coordinates rounded to about 1 m."""
    return readings(spark, root).select(
        "detector_id", "lat", "lon", "gamma_cps", "time_s",
        day_label("time_s").alias("day_utc"), time_label("time_s").alias("time_utc"),
        day_label("time_s", tz).alias("day_local"), time_label("time_s", tz).alias("time_local"),
        round_coordinate("lat").alias("rounded_lat"), round_coordinate("lon").alias("rounded_lon"))


DEFAULT_FILL = {"neutron_cps": 0, "gamma_cps": 0}


def fill_missing_readings(spark: SparkSession, root: str, values: dict | None = None) -> DataFrame:
    """Readings with nulls in the mapped columns replaced by their defaults."""
    cols = ["detector_id", "lat", "lon", "gamma_cps", "neutron_cps", "time_s"]
    return readings(spark, root).select(*cols).na.fill(values or DEFAULT_FILL)


def select_readings(spark: SparkSession, root: str, region: Box = CAMPUS,
                    period: Period = MARCH_20, detector_id: str | None = None,
                    cap: int | None = COUNT_CAP) -> DataFrame:
    """The entry selection: clean readings in a box and period, optionally one detector and capped."""
    rows = clean_readings(readings(spark, root), region, period=period, cap=cap,
                          detector_id=detector_id)
    return rows.select("detector_id", "lat", "lon", "gamma_cps", "neutron_cps", "time_s")


def space_time_extract(spark: SparkSession, root: str, region: Box = CAMP_AREA,
                       period: Period = JAN_TO_MAY) -> DataFrame:
    """Clean readings of the camp area from January to May 2016."""
    rows = clean_readings(readings(spark, root), region, period=period)
    return rows.select("detector_id", "lat", "lon", "gamma_cps", "time_s")


def write_space_time_extract(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Save the extract as ``[detector_id,lat,lon,gamma_cps,time_s]`` lines and return it."""
    return save_lines(space_time_extract(spark, root), "space-time-extract", out_path)


def reading_quality_report(spark: SparkSession, root: str, late_after_s: int = 86400) -> DataFrame:
    """Per detector: null, non-positive, unlocated, off-campus, badly timed, repeated and late rows.

    Repeats are counted by grouping identical rows first (nulls compare equal
    in a grouping), so the report is two aggregations and no join.
    """
    r = readings(spark, root)
    cols = r.columns
    # A spectrum is told by a hash of its text, which shows nulls, so that its channels are never shuffled.
    told = [F.xxhash64(F.col("spectrum").cast("string")).alias("spectrum_hash") if c == "spectrum" else F.col(c) for c in cols]
    rows = spread(r.select(*told), ["detector_id", "time_s", "gamma_cps", "batch_id"], r.count())
    copies = rows.groupBy(*[c.replace("spectrum", "spectrum_hash") for c in cols]).agg(
        F.count(F.lit(1)).alias("copies"))
    g, lat, lon = F.col("gamma_cps"), F.col("lat"), F.col("lon")
    no_pos = lat.isNull() | lon.isNull() | ((lat == 0) & (lon == 0))
    inside = ((lat > CAMPUS_WIDE.lat_lo) & (lat < CAMPUS_WIDE.lat_hi)
              & (lon > CAMPUS_WIDE.lon_lo) & (lon < CAMPUS_WIDE.lon_hi))
    good = good_time("time_s")
    lag_us = F.unix_micros("upload_ts") - F.col("time_s") * 1_000_000
    n = F.col("copies")

    def rows_where(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("bigint")

    return copies.groupBy("detector_id").agg(
        F.sum(n).cast("bigint").alias("rows"),
        rows_where(g.isNull()).alias("null_gamma"),
        rows_where(g <= 0).alias("nonpositive_gamma"),
        rows_where(no_pos).alias("no_position"),
        rows_where(~no_pos & ~F.coalesce(inside, F.lit(False))).alias("off_campus"),
        rows_where(~good).alias("bad_time"),
        F.sum(n - 1).cast("bigint").alias("repeats"),
        rows_where(good & (lag_us > late_after_s * 1_000_000)).alias("late"))


# Reference SQL (DuckDB dialect) for the exact profiles; the tests compare.
_CLEAN_WIDE = """(SELECT * FROM readings WHERE gamma_cps > 0 AND lat > 40.109028 AND lat < 40.116430
                AND lon > -88.230338 AND lon < -88.222401)"""
_GOOD = "time_s >= 946684800 AND time_s < 4102444800"
_UTC_DAY = "CAST(to_timestamp(time_s) AT TIME ZONE 'UTC' AS DATE)"
_LOCAL_TS = "(to_timestamp(time_s) AT TIME ZONE 'America/Chicago')"

COUNT_BY_DETECTOR_SQL = f"SELECT detector_id, count(*) AS readings FROM {_CLEAN_WIDE} c GROUP BY detector_id"

TOP_DETECTORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, detector_id) AS INTEGER) AS rank,
       detector_id, count(*) AS readings
FROM {_CLEAN_WIDE} c GROUP BY detector_id ORDER BY rank LIMIT 10
"""

COUNT_BY_LOCAL_DAY_SQL = f"""
SELECT CAST({_LOCAL_TS} AS DATE) AS day, strftime({_LOCAL_TS}, '%d-%m-%Y ') AS day_label,
       count(*) AS readings
FROM readings
WHERE gamma_cps > 0 AND lat > 40.109028 AND lat < 40.116430 AND lon > -88.230338 AND lon < -88.223750
  AND {_GOOD}
GROUP BY 1, 2
"""

DETECTOR_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT detector_id, '{m}' AS measure, count({m}) AS n, avg({m}::DOUBLE) AS mean,
               stddev_samp({m}::DOUBLE) AS stddev, min({m})::DOUBLE AS min, max({m})::DOUBLE AS max
        FROM {_CLEAN_WIDE} c GROUP BY detector_id"""
    for m in ("lat", "lon", "gamma_cps", "time_s"))

IQR_FENCE_SQL = f"""
WITH q AS (
  SELECT detector_id, count(*) AS readings,
         quantile_cont(gamma_cps, 0.25) AS q1, quantile_cont(gamma_cps, 0.75) AS q3
  FROM {_CLEAN_WIDE} c GROUP BY detector_id)
SELECT q.detector_id, readings, q1, q3, q3 - q1 AS iqr, q3 + 1.5 * (q3 - q1) AS upper_fence,
       q1 - 1.5 * (q3 - q1) AS lower_fence,
       (SELECT count(*) FROM {_CLEAN_WIDE} c WHERE c.detector_id = q.detector_id
          AND c.gamma_cps > q3 + 1.5 * (q3 - q1)) AS above,
       (SELECT count(*) FROM {_CLEAN_WIDE} c WHERE c.detector_id = q.detector_id
          AND c.gamma_cps < q1 - 1.5 * (q3 - q1)) AS below
FROM q
"""

HOURLY_ACTIVITY_SQL = f"""
SELECT CAST(hour({_LOCAL_TS}) AS INTEGER) AS hour, count(*) AS readings,
       count(DISTINCT detector_id) AS detectors, avg(gamma_cps) AS mean_gamma
FROM {_CLEAN_WIDE} c WHERE {_GOOD} GROUP BY 1
"""

DETECTOR_COVERAGE_SQL = f"""
SELECT detector_id, count(*) AS readings,
       count(DISTINCT struct_pack(a := floor((lat - 40.109028::DOUBLE) / 5e-4),
                                  b := floor((lon + 88.230338::DOUBLE) / 5e-4))) AS cells,
       count(DISTINCT struct_pack(a := lat, b := lon)) AS positions,
       count(DISTINCT {_UTC_DAY}) AS days, min({_UTC_DAY}) AS first_day, max({_UTC_DAY}) AS last_day
FROM {_CLEAN_WIDE} c WHERE {_GOOD} GROUP BY detector_id
"""

FORMAT_READINGS_SQL = f"""
SELECT detector_id, lat, lon, gamma_cps, time_s,
       CASE WHEN {_GOOD} THEN strftime(to_timestamp(time_s) AT TIME ZONE 'UTC', '%d-%m-%Y ') END AS day_utc,
       CASE WHEN {_GOOD} THEN strftime(to_timestamp(time_s) AT TIME ZONE 'UTC', '%H:%M:%S') END AS time_utc,
       CASE WHEN {_GOOD} THEN strftime({_LOCAL_TS}, '%d-%m-%Y ') END AS day_local,
       CASE WHEN {_GOOD} THEN strftime({_LOCAL_TS}, '%H:%M:%S') END AS time_local,
       round(CAST(lat AS DECIMAL(12, 6)), 5)::DOUBLE AS rounded_lat,
       round(CAST(lon AS DECIMAL(12, 6)), 5)::DOUBLE AS rounded_lon
FROM readings
"""

FILL_MISSING_READINGS_SQL = """
SELECT detector_id, lat, lon, coalesce(gamma_cps, 0) AS gamma_cps, coalesce(neutron_cps, 0) AS neutron_cps,
       time_s
FROM readings
"""

SELECT_READINGS_SQL = """
SELECT detector_id, lat, lon, gamma_cps, neutron_cps, time_s FROM readings
WHERE gamma_cps > 0 AND gamma_cps < 91 AND lat > 40.109028 AND lat < 40.116430
  AND lon > -88.230338 AND lon < -88.223750 AND time_s > 1458432000 AND time_s < 1458518399
"""

SPACE_TIME_EXTRACT_SQL = """
SELECT detector_id, lat, lon, gamma_cps, time_s FROM readings
WHERE gamma_cps > 0 AND lat > 40.109630 AND lat < 40.112900 AND lon > -88.229000 AND lon < -88.223800
  AND time_s > 1451606400 AND time_s < 1462060800
"""

READING_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT detector_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM readings) x
           GROUP BY detector_id)
SELECT r.detector_id, count(*) AS rows,
       count(*) FILTER (WHERE gamma_cps IS NULL) AS null_gamma,
       count(*) FILTER (WHERE gamma_cps <= 0) AS nonpositive_gamma,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0)) AS no_position,
       count(*) FILTER (WHERE NOT (lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0))
                        AND NOT (lat > 40.109028 AND lat < 40.116430
                                 AND lon > -88.230338 AND lon < -88.222401)) AS off_campus,
       count(*) FILTER (WHERE NOT ({_GOOD})) AS bad_time,
       count(*) - any_value(d.distinct_rows) AS repeats,
       count(*) FILTER (WHERE {_GOOD} AND epoch(upload_ts) - time_s > 86400) AS late
FROM readings r JOIN d USING (detector_id) GROUP BY r.detector_id
"""
