"""Grid heat maps, the busiest detector's maps and track, and tile summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gammamap.functions.coords import distance_m, round_coordinate
from gammamap.functions.timefmt import utc_date
from gammamap.operators import summary
from gammamap.operators.filters import clean_readings, inside_box
from gammamap.operators.sensitivity import relative_sensitivity
from gammamap.operators.tiles import assign_tiles
from gammamap.operators.track import sequence_rows
from gammamap.plans.ingest import clean_readings as cleaned
from gammamap.presets import (
    CAMPUS_ORIGIN,
    CAMPUS_WIDE,
    CELL_DEG,
    COUNT_CAP,
    GOOD_TIME_HI,
    MARCH_11,
    NORTH_QUAD,
    NORTH_QUAD_ORIGIN,
    TILE_LAT_CUTS,
    TILE_LON_CUTS,
)
from gammamap.sources.sinks import save_lines
from gammamap.sources.tables import readings


def _rounded_campus(spark: SparkSession, root: str, cap: int | None = COUNT_CAP) -> DataFrame:
    """Readings rounded to 5 decimals, then kept when 0 < count < ``cap`` inside the wide box."""
    return _rounded(readings(spark, root), cap)


def _rounded(r: DataFrame, cap: int | None = COUNT_CAP) -> DataFrame:
    r = r.filter(F.col("gamma_cps") > 0)
    if cap is not None:
        r = r.filter(F.col("gamma_cps") < cap)
    r = r.select("detector_id", "gamma_cps", "time_s",
                 round_coordinate("lat").alias("lat"), round_coordinate("lon").alias("lon"))
    return r.filter(inside_box(CAMPUS_WIDE))


def _in_cells(rows: DataFrame) -> DataFrame:
    return rows.withColumns({
        "lat_key": ((F.col("lat") - F.lit(CAMPUS_ORIGIN[0])) / F.lit(CELL_DEG)).cast("int"),
        "lon_key": ((F.col("lon") - F.lit(CAMPUS_ORIGIN[1])) / F.lit(CELL_DEG)).cast("int")})


def campus_heat_map(spark: SparkSession, root: str) -> DataFrame:
    """Mean clean count per 0.0005-degree cell over the wide campus box, all detectors."""
    return _in_cells(_rounded_campus(spark, root)).groupBy("lat_key", "lon_key").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("gamma_cps").alias("avg_gamma"),
        F.count_distinct("detector_id").alias("detectors"))


def detector_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Each detector's sensitivity relative to those that it shares heat map cells with, from repaired readings."""
    return relative_sensitivity(_in_cells(_rounded(cleaned(spark, root))), ["lat_key", "lon_key"])


def heat_map_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily campus heat maps: mean clean count per cell and UTC day."""
    rows = _rounded_campus(spark, root).withColumn("day", utc_date("time_s")).filter(
        F.col("day").isNotNull())
    return summary.grid_mean(rows, CAMPUS_ORIGIN, CELL_DEG, by=["day"]).select(
        "day", "lat_key", "lon_key", "readings", "avg_gamma")


def cell_background_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each cell's counts of a day against the mean of all its earlier days, uncapped so that strong sources stay in."""
    rows = _rounded_campus(spark, root, cap=None).withColumn("day", utc_date("time_s")).filter(F.col("day").isNotNull())
    cells = summary.grid_mean(rows, CAMPUS_ORIGIN, CELL_DEG, by=["day"]).select(
        "day", "lat_key", "lon_key", "readings", F.round(F.col("avg_gamma") * F.col("readings")).cast("long").alias("counts"))
    earlier = Window.partitionBy("lat_key", "lon_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    expected = F.col("readings") * (F.sum("counts").over(earlier) / F.sum("readings").over(earlier))
    return cells.withColumn("expected", expected).withColumn(
        "raised", F.col("counts") > F.col("expected") + 3 * F.sqrt("expected"))


def _campus_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_readings(readings(spark, root), CAMPUS_WIDE)


def _busiest_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean wide-campus rows of the detector with most of them (ties to the smaller id)."""
    clean = _campus_clean(spark, root)
    busiest = summary.busiest_detector(clean.select("detector_id")).scalar()
    return clean.filter(F.col("detector_id") == busiest)


def detector_heat_map(spark: SparkSession, root: str) -> DataFrame:
    """Binned heat map of the busiest detector on the north quad, after rounding and capping."""
    rows = _busiest_rows(spark, root).select(
        "detector_id", "gamma_cps",
        round_coordinate("lat").alias("lat"), round_coordinate("lon").alias("lon"))
    rows = rows.filter(inside_box(NORTH_QUAD) & (F.col("gamma_cps") < COUNT_CAP))
    cells = summary.grid_mean(rows, NORTH_QUAD_ORIGIN, CELL_DEG, by=["detector_id"])
    return cells.select("lat_key", "lon_key", "detector_id", "readings", "avg_gamma")


def write_detector_heat_map(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Save ``[lat_key,lon_key,avg_gamma]`` lines, one per cell, and return the map."""
    return save_lines(detector_heat_map(spark, root), "detector-heat-map", out_path, ["lat_key", "lon_key", "avg_gamma"])


def detector_position_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean count of the busiest detector per exact north-quad position (raw coordinates)."""
    rows = _busiest_rows(spark, root).filter(inside_box(NORTH_QUAD) & (F.col("gamma_cps") < COUNT_CAP))
    return summary.position_mean(rows, NORTH_QUAD_ORIGIN, CELL_DEG)


def write_detector_position_means(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Save one ``[lat,lon,lat_offset,lon_offset,readings,avg_gamma]`` line per position and return the means."""
    return save_lines(detector_position_means(spark, root), "position-means", out_path)


TRACK_ORDER = ["time_s", "lat", "lon", "gamma_cps", "neutron_cps", "upload_ts", "batch_id"]


def _track_bucket(t):
    """Hour of a time in seconds; later times are taken for milli- or microseconds, so that they open no more buckets.

    Never falls as the time grows.
    """
    seconds, millis = GOOD_TIME_HI, 1000 * GOOD_TIME_HI
    return F.when(t < seconds, F.floor(t / 3600)).when(
        t < millis, seconds // 3600 + F.floor((t - seconds) / 3_600_000)).otherwise(
        (seconds + millis // 1000) // 3600 + F.floor((t - millis) / 3_600_000_000))


def detector_track(spark: SparkSession, root: str) -> DataFrame:
    """Time-ordered track of the busiest detector with step distance and elapsed time."""
    rows = _busiest_rows(spark, root).distinct()
    seq = sequence_rows(rows, TRACK_ORDER, _track_bucket(F.col("time_s")), ["time_s", "lat", "lon"])
    return seq.select(
        "seq", "time_s", "lat", "lon", "gamma_cps",
        (F.col("time_s") - F.col("prev_time_s")).alias("dt_s"),
        distance_m("lat", "lon", "prev_lat", "prev_lon").alias("step_m"))


def tile_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings of the kriging day summarized per 3 x 3 tile."""
    rows = readings(spark, root).filter(
        (F.col("gamma_cps") > 0) & (F.col("gamma_cps") < COUNT_CAP)
        & (F.col("time_s") > MARCH_11.start_s) & (F.col("time_s") < MARCH_11.end_s))
    tiled = assign_tiles(rows.select("lat", "lon", "gamma_cps"), TILE_LAT_CUTS, TILE_LON_CUTS)
    return tiled.groupBy("tile_row", "tile_col").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("lat", "lon").alias("sites"),
        F.avg("gamma_cps").alias("avg_gamma"))


# Reference SQL (DuckDB dialect); the tests compare.
_ROUNDED = """(SELECT detector_id, gamma_cps, time_s,
         round(CAST(lat AS DECIMAL(12, 6)), 5)::DOUBLE AS lat, round(CAST(lon AS DECIMAL(12, 6)), 5)::DOUBLE AS lon
  FROM readings WHERE gamma_cps > 0 AND gamma_cps < 91)"""
_IN_WIDE = "lat > 40.109028 AND lat < 40.116430 AND lon > -88.230338 AND lon < -88.222401"
_CLEAN_WIDE = f"(SELECT * FROM readings WHERE gamma_cps > 0 AND {_IN_WIDE})"
_BUSIEST = f"""(SELECT detector_id FROM {_CLEAN_WIDE} c GROUP BY detector_id
               ORDER BY count(*) DESC, detector_id LIMIT 1)"""

CAMPUS_HEAT_MAP_SQL = f"""
SELECT CAST(trunc((lat - 40.109028::DOUBLE) / 5e-4) AS INTEGER) AS lat_key,
       CAST(trunc((lon + 88.230338::DOUBLE) / 5e-4) AS INTEGER) AS lon_key,
       count(*) AS readings, avg(gamma_cps) AS avg_gamma, count(DISTINCT detector_id) AS detectors
FROM {_ROUNDED} r WHERE {_IN_WIDE} GROUP BY 1, 2
"""

HEAT_MAP_BY_DAY_SQL = f"""
SELECT CAST(to_timestamp(time_s) AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(trunc((lat - 40.109028::DOUBLE) / 5e-4) AS INTEGER) AS lat_key,
       CAST(trunc((lon + 88.230338::DOUBLE) / 5e-4) AS INTEGER) AS lon_key,
       count(*) AS readings, avg(gamma_cps) AS avg_gamma
FROM {_ROUNDED} r WHERE {_IN_WIDE} AND time_s >= 946684800 AND time_s < 4102444800 GROUP BY 1, 2, 3
"""

DETECTOR_HEAT_MAP_SQL = f"""
WITH b AS (SELECT detector_id, gamma_cps, round(CAST(lat AS DECIMAL(12, 6)), 5)::DOUBLE AS lat,
                  round(CAST(lon AS DECIMAL(12, 6)), 5)::DOUBLE AS lon
           FROM {_CLEAN_WIDE} c WHERE detector_id = {_BUSIEST})
SELECT CAST(trunc((lat - 40.111471::DOUBLE) / 5e-4) AS INTEGER) AS lat_key,
       CAST(trunc((lon + 88.227652::DOUBLE) / 5e-4) AS INTEGER) AS lon_key,
       any_value(detector_id) AS detector_id, count(*) AS readings, avg(gamma_cps) AS avg_gamma
FROM b WHERE lat > 40.111471 AND lat < 40.112206 AND lon > -88.227652 AND lon < -88.226517 AND gamma_cps < 91
GROUP BY 1, 2
"""

DETECTOR_POSITION_MEANS_SQL = f"""
SELECT lat, lon, (lat - 40.111471::DOUBLE) / 5e-4 AS lat_offset, (lon + 88.227652::DOUBLE) / 5e-4 AS lon_offset,
       count(*) AS readings, avg(gamma_cps) AS avg_gamma
FROM {_CLEAN_WIDE} c
WHERE detector_id = {_BUSIEST} AND lat > 40.111471 AND lat < 40.112206
  AND lon > -88.227652 AND lon < -88.226517 AND gamma_cps < 91
GROUP BY lat, lon
"""

DETECTOR_TRACK_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM {_CLEAN_WIDE} c WHERE detector_id = {_BUSIEST}),
o AS (SELECT row_number() OVER w AS seq, time_s, lat, lon, gamma_cps,
             time_s - lag(time_s) OVER w AS dt_s,
             sqrt(pow(lon * 111320 * cos(radians(40.109028)) - lag(lon) OVER w * 111320 * cos(radians(40.109028)), 2)
                  + pow(lat * 111320 - lag(lat) OVER w * 111320, 2)) AS step_m
      FROM t WINDOW w AS (ORDER BY time_s, lat, lon, gamma_cps, neutron_cps, upload_ts, batch_id))
SELECT * FROM o
"""

TILE_ASSIGNMENT_SQL = """
WITH r AS (
  SELECT lat, lon, gamma_cps,
    CASE WHEN lat >= 40.109028 AND lat < 40.111495 THEN 0 WHEN lat >= 40.111495 AND lat < 40.113962 THEN 1
         WHEN lat >= 40.113962 AND lat < 40.116430 THEN 2 END AS tile_row,
    CASE WHEN lon >= -88.230330 AND lon < -88.228137 THEN 0 WHEN lon >= -88.228137 AND lon < -88.225944 THEN 1
         WHEN lon >= -88.225944 AND lon < -88.223751 THEN 2 END AS tile_col
  FROM readings WHERE gamma_cps > 0 AND gamma_cps < 91 AND time_s > 1457676000 AND time_s < 1457762400)
SELECT tile_row, tile_col, count(*) AS readings, count(DISTINCT struct_pack(a := lat, b := lon)) AS sites,
       avg(gamma_cps) AS avg_gamma
FROM r WHERE tile_row IS NOT NULL AND tile_col IS NOT NULL GROUP BY 1, 2
"""
