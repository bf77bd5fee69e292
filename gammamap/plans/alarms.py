"""Alarm analyses: campus alarm lists, trigger comparisons, daily backgrounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gammamap.functions.coords import grid_key, local_x, local_y, round_coordinate
from gammamap.functions.timefmt import good_time, utc_date
from gammamap.operators.anomaly import poisson_alarms, poisson_trigger, stddev_alarms
from gammamap.operators.cells import connected_cells
from gammamap.operators.filters import clean_readings, inside_box
from gammamap.operators.neighbors import nearest_within
from gammamap.presets import CAMPUS_ORIGIN, CAMPUS_WIDE, CELL_DEG
from gammamap.session import materialize
from gammamap.sources.sinks import save_lines
from gammamap.sources.tables import load_table, readings
from gammamap.sources.uploads import CHANNELS


def campus_clean(spark: SparkSession, root: str, good_times: bool = False) -> DataFrame:
    """Readings with a positive count strictly inside the wide campus box."""
    return clean_readings(readings(spark, root), CAMPUS_WIDE, good_times=good_times)


def alarm_report(spark: SparkSession, root: str) -> DataFrame:
    """Campus alarm list: clean campus readings above the Poisson trigger.

    The trigger ``m + 3*sqrt(m)`` uses the mean of the same clean rows; it is a
    scalar subquery, so the plan is two scans and no join.
    """
    clean = campus_clean(spark, root).select("lat", "lon", "gamma_cps")
    alarms = poisson_alarms(clean)
    return alarms.select(
        "lat", "lon", "gamma_cps",
        round_coordinate("lat").alias("rounded_lat"),
        round_coordinate("lon").alias("rounded_lon"),
    )


def write_alarm_report(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Save the alarm list as ``[lat,lon,gamma_cps,rounded_lat,rounded_lon]`` lines and return it."""
    return save_lines(alarm_report(spark, root), "alarm-report", out_path)


def stddev_alarm_report(spark: SparkSession, root: str) -> DataFrame:
    """Alarm list with the empirical trigger ``mean + 3*stddev_pop``."""
    clean = campus_clean(spark, root).select("detector_id", "lat", "lon", "gamma_cps", "time_s")
    return stddev_alarms(clean)


def _histogram_stats(hist: DataFrame, by: list[str], k: float = 3.0) -> DataFrame:
    """Rows, mean, population stddev and both triggers from a (group, count value) histogram.

    The spread is the exact two-pass form: the mean first, then the weighted
    sum of squared deviations.
    """
    f, g = F.col("freq"), F.col("gamma_cps")
    means = hist.groupBy(*by).agg(F.sum(f).alias("readings"), (F.sum(f * g) / F.sum(f)).alias("mean_gamma"))
    dev = (hist.join(means, by) if by else hist.select("*", means.select(
        F.struct("readings", "mean_gamma").alias("_m")).scalar().alias("_m")).select(
        "*", F.col("_m.readings").alias("readings"), F.col("_m.mean_gamma").alias("mean_gamma")).drop("_m"))
    d = g - F.col("mean_gamma")
    spread = dev.groupBy(*by, "readings", "mean_gamma").agg(
        F.sqrt(F.sum(f * d * d) / F.col("readings")).alias("stddev_pop"))
    return spread.withColumns({
        "poisson_trigger": F.col("mean_gamma") + F.lit(k) * F.sqrt("mean_gamma"),
        "stddev_trigger": F.col("mean_gamma") + F.lit(k) * F.col("stddev_pop")})


def alarm_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per detector: readings, Poisson and empirical alarms, and both campus triggers.

    One scan builds a (detector, count value) histogram; the campus triggers
    and every per-detector count come from that histogram.
    """
    hist = campus_clean(spark, root).groupBy("detector_id", "gamma_cps").agg(F.count(F.lit(1)).alias("freq"))
    trig = _histogram_stats(hist.groupBy("gamma_cps").agg(F.sum("freq").alias("freq")), [])
    packed = trig.select(F.struct("poisson_trigger", "stddev_trigger").alias("_t")).scalar()
    pt, st = packed["poisson_trigger"], packed["stddev_trigger"]
    g, f = F.col("gamma_cps"), F.col("freq")
    per = hist.groupBy("detector_id").agg(
        F.sum(f).alias("readings"),
        F.sum(F.when(g > pt, f).otherwise(0)).cast("bigint").alias("poisson_alarms"),
        F.sum(F.when(g > st, f).otherwise(0)).cast("bigint").alias("stddev_alarms"))
    return per.select("detector_id", "readings", "poisson_alarms", "stddev_alarms",
                      pt.alias("poisson_trigger"), st.alias("stddev_trigger"))


def background_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily background on the wide campus box: mean, spread, triggers, alarm count.

    Readings are reduced to a (day, count value) histogram in one scan; the
    statistics and the alarm count per day are computed from it.
    """
    clean = campus_clean(spark, root, good_times=True).select(
        utc_date("time_s").alias("day"), "gamma_cps")
    hist = clean.groupBy("day", "gamma_cps").agg(F.count(F.lit(1)).alias("freq"))
    stats = _histogram_stats(hist, ["day"])
    alarms = (hist.join(stats.select("day", "poisson_trigger"), "day")
              .groupBy("day")
              .agg(F.sum(F.when(F.col("gamma_cps") > F.col("poisson_trigger"), F.col("freq")).otherwise(0))
                   .cast("bigint").alias("poisson_alarms")))
    return stats.join(alarms, "day").select(
        "day", F.col("readings").cast("bigint").alias("readings"), "mean_gamma", "stddev_pop",
        "poisson_trigger", "stddev_trigger", "poisson_alarms")


def alarms_by_detector_day(spark: SparkSession, root: str) -> DataFrame:
    """Poisson alarms judged against each detector's own daily background."""
    clean = campus_clean(spark, root, good_times=True).select(
        "detector_id", utc_date("time_s").alias("day"), "lat", "lon", "gamma_cps", "time_s")
    alarms = poisson_alarms(clean, by=["detector_id", "day"])
    return alarms.select("detector_id", "day", "lat", "lon", "gamma_cps", "time_s",
                         F.col("mean_gamma").alias("group_mean"),
                         F.col("poisson_trigger").alias("trigger"))


def alarm_density_grid(spark: SparkSession, root: str) -> DataFrame:
    """Poisson alarms per 0.0005-degree cell next to all clean readings there.

    One scan builds a (cell, count value) histogram; the campus trigger and the
    per-cell counts both come from it.
    """
    lat0, lon0 = CAMPUS_ORIGIN
    keyed = campus_clean(spark, root).select(
        grid_key("lat", lat0, CELL_DEG, "floor").alias("lat_key"),
        grid_key("lon", lon0, CELL_DEG, "floor").alias("lon_key"), "gamma_cps")
    hist = keyed.groupBy("lat_key", "lon_key", "gamma_cps").agg(F.count(F.lit(1)).alias("freq"))
    trig = _histogram_stats(hist.groupBy("gamma_cps").agg(F.sum("freq").alias("freq")), []).select(
        "poisson_trigger").scalar()
    g, f = F.col("gamma_cps"), F.col("freq")
    return (hist.groupBy("lat_key", "lon_key")
            .agg(F.sum(f).alias("readings"),
                 F.sum(F.when(g > trig, f).otherwise(0)).cast("bigint").alias("alarms"),
                 F.max(g).alias("max_gamma"))
            .select("lat_key", "lon_key", "readings", "alarms",
                    (F.col("alarms") / F.col("readings")).alias("alarm_share"), "max_gamma"))


SITE_RADIUS_M = 50.0


def _campus_alarms(spark: SparkSession, root: str) -> DataFrame:
    clean = campus_clean(spark, root).select("detector_id", "lat", "lon", "gamma_cps", "time_s")
    return poisson_alarms(clean)


def _absolute_metres(df: DataFrame) -> DataFrame:
    return df.withColumns({"x": local_x("lon", 0.0), "y": local_y("lat", 0.0)})


def _nearest_site(spark: SparkSession, root: str, alarms: DataFrame) -> DataFrame:
    """Nearest known site within 50 m of each distinct alarm position."""
    positions = _absolute_metres(alarms.select("lat", "lon").distinct())
    sites = _absolute_metres(load_table(spark, root, "source_sites").select("site_id", "lat", "lon"))
    return nearest_within(positions, sites, SITE_RADIUS_M, ["lat", "lon"], "site_id")


def alarm_site_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each campus alarm with the nearest known elevated-background site within 50 m, if any."""
    alarms = _campus_alarms(spark, root)
    near = _nearest_site(spark, root, alarms)
    return alarms.join(near, ["lat", "lon"], "left").select(
        "detector_id", "lat", "lon", "gamma_cps", "time_s", "site_id",
        F.col("distance").alias("distance_m"))


def unexplained_hot_cells(spark: SparkSession, root: str, min_alarms: int = 5) -> DataFrame:
    """Cells with at least ``min_alarms`` alarms that no known site within 50 m explains."""
    alarms = _campus_alarms(spark, root)
    near = _nearest_site(spark, root, alarms)
    lone = alarms.join(near.select("lat", "lon"), ["lat", "lon"], "left_anti")
    lat0, lon0 = CAMPUS_ORIGIN
    keyed = lone.withColumns({"lat_key": grid_key("lat", lat0, CELL_DEG, "floor"),
                              "lon_key": grid_key("lon", lon0, CELL_DEG, "floor")})
    cells = keyed.groupBy("lat_key", "lon_key").agg(
        F.count(F.lit(1)).alias("unexplained"), F.count_distinct("detector_id").alias("detectors"),
        F.max("gamma_cps").alias("max_gamma"), F.avg("lat").alias("center_lat"),
        F.avg("lon").alias("center_lon"))
    return cells.filter(F.col("unexplained") >= min_alarms)


def alarm_episodes(spark: SparkSession, root: str, gap: int = 60) -> DataFrame:
    """Campus alarms merged into encounters: one detector's alarms at most ``gap`` seconds apart.

    Alarms of one second are merged first, so a session only ever spans distinct seconds.
    Sessions that touch are merged too, so they last half a second beyond the gap.
    """
    alarms = _campus_alarms(spark, root).filter(good_time("time_s"))
    strongest = F.min(F.struct((-F.col("gamma_cps")).alias("g"), "time_s", "lat", "lon")).alias("top")
    seconds = alarms.groupBy("detector_id", "time_s").agg(F.count(F.lit(1)).alias("n"), strongest)
    session = F.session_window(F.timestamp_seconds("time_s"), f"{1000 * gap + 500} milliseconds").alias("s")
    merged = seconds.groupBy("detector_id", session).agg(
        F.min("time_s").alias("start_s"), F.max("time_s").alias("end_s"), F.sum("n").alias("alarms"), F.min("top").alias("top"))
    return merged.select("detector_id", "start_s", "end_s", "alarms", (-F.col("top.g")).alias("max_gamma"), "top.lat", "top.lon")


SOURCE_CELL_DEG = 0.0001


def candidate_sources(spark: SparkSession, root: str) -> DataFrame:
    """Candidate sources: touching cells whose median count is above the alarm trigger, with the nearest known site.

    Readings are added up by cell, detector and count first; medians, totals and
    positions all follow from that table.
    """
    lat0, lon0 = CAMPUS_ORIGIN
    clean, cell = campus_clean(spark, root), ["lat_key", "lon_key"]
    counts = materialize(clean.groupBy(
        grid_key("lat", lat0, SOURCE_CELL_DEG, "floor").alias("lat_key"), grid_key("lon", lon0, SOURCE_CELL_DEG, "floor").alias("lon_key"),
        "detector_id", "gamma_cps").agg(F.count("*").alias("n"), F.sum("lat").alias("lats"), F.sum("lon").alias("lons")), "cell-counts")
    medians = counts.groupBy(*cell).agg(F.percentile("gamma_cps", F.lit(0.5), F.col("n")).alias("median_gamma"))
    hot = materialize(connected_cells(medians.filter(F.col("median_gamma") > poisson_trigger(clean)), *cell), "hot-cells")
    top = hot.groupBy("part").agg(F.min(F.struct((-F.col("median_gamma")).alias("m"), *cell)).alias("top"), F.count("*").alias("cells"))
    weight = F.sum(F.col("gamma_cps") * F.col("n"))
    found = counts.join(hot, cell).groupBy("part").agg(
        F.sum("n").alias("readings"), F.count_distinct("detector_id").alias("detectors"),
        (F.sum(F.col("gamma_cps") * F.col("lats")) / weight).alias("lat"), (F.sum(F.col("gamma_cps") * F.col("lons")) / weight).alias("lon"))
    placed = materialize(found.join(top, "part").select(
        "top.lat_key", "top.lon_key", (-F.col("top.m")).alias("median_gamma"), "cells", "readings", "detectors", "lat", "lon"), "candidates")
    return placed.join(_nearest_site(spark, root, placed), ["lat", "lon"], "left").select(
        *cell, "median_gamma", "cells", "readings", "detectors", "lat", "lon", "site_id", F.col("distance").alias("distance_m"))


def source_spectra(spark: SparkSession, root: str) -> DataFrame:
    """Summed spectrum within 50 m of each known site, and of the rest of the campus (``site_id`` null)."""
    rows = readings(spark, root).filter(F.col("spectrum").isNotNull() & inside_box(CAMPUS_WIDE)).select("lat", "lon", "spectrum")
    near = _nearest_site(spark, root, rows.select("lat", "lon"))
    placed = rows.join(near, ["lat", "lon"], "left").select("site_id", F.slice("spectrum", 1, CHANNELS).alias("spectrum"))
    # Channel -1 counts the rows; every slot exists, so sites without spectra appear too.
    sums = placed.select("site_id", F.posexplode(F.concat(F.array(F.lit(1)), "spectrum")).alias("channel", "n")).groupBy(
        F.col("site_id").alias("of"), (F.col("channel") - 1).alias("at")).agg(F.sum("n").alias("n"))
    sites = load_table(spark, root, "source_sites").select("site_id").union(spark.createDataFrame([(None,)], "site_id long"))
    slots = sites.withColumn("channel", F.explode(F.sequence(F.lit(-1), F.lit(CHANNELS - 1))))
    full = slots.join(sums, F.col("site_id").eqNullSafe(F.col("of")) & (F.col("channel") == F.col("at")), "left")
    listed = full.groupBy("site_id").agg(F.sort_array(F.collect_list(
        F.struct("channel", F.coalesce("n", F.lit(0)).alias("n")))).alias("all"))
    return listed.select("site_id", F.col("all")[0]["n"].alias("spectra"),
                         F.slice("all.n", 2, CHANNELS).alias("spectrum"))


# Reference SQL (DuckDB dialect) stating each result independently of the
# Spark plan; the tests run it over the same tables and compare.
CAMPUS_CLEAN_SQL = """
  SELECT * FROM readings
  WHERE gamma_cps > 0 AND lat > 40.109028 AND lat < 40.116430
    AND lon > -88.230338 AND lon < -88.222401
"""

ALARM_REPORT_SQL = f"""
WITH clean AS ({CAMPUS_CLEAN_SQL}),
     t AS (SELECT avg(gamma_cps) + 3 * sqrt(avg(gamma_cps)) AS trig FROM clean)
SELECT lat, lon, gamma_cps,
       round(CAST(lat AS DECIMAL(12, 6)), 5)::DOUBLE AS rounded_lat,
       round(CAST(lon AS DECIMAL(12, 6)), 5)::DOUBLE AS rounded_lon
FROM clean, t WHERE gamma_cps > trig
"""

STDDEV_ALARM_REPORT_SQL = f"""
WITH clean AS ({CAMPUS_CLEAN_SQL}),
     t AS (SELECT avg(gamma_cps) + 3 * stddev_pop(gamma_cps) AS trig FROM clean)
SELECT detector_id, lat, lon, gamma_cps, time_s FROM clean, t WHERE gamma_cps > trig
"""

ALARM_COMPARISON_SQL = f"""
WITH clean AS ({CAMPUS_CLEAN_SQL}),
     t AS (SELECT avg(gamma_cps) + 3 * sqrt(avg(gamma_cps)) AS pt,
                  avg(gamma_cps) + 3 * stddev_pop(gamma_cps) AS st FROM clean)
SELECT detector_id, count(*) AS readings,
       count(*) FILTER (WHERE gamma_cps > pt) AS poisson_alarms,
       count(*) FILTER (WHERE gamma_cps > st) AS stddev_alarms,
       any_value(pt) AS poisson_trigger, any_value(st) AS stddev_trigger
FROM clean, t GROUP BY detector_id
"""

BACKGROUND_BY_DAY_SQL = f"""
WITH clean AS (
  SELECT CAST(to_timestamp(time_s) AT TIME ZONE 'UTC' AS DATE) AS day, gamma_cps
  FROM ({CAMPUS_CLEAN_SQL}) c WHERE time_s >= 946684800 AND time_s < 4102444800),
s AS (SELECT day, count(*) AS readings, avg(gamma_cps) AS m, stddev_pop(gamma_cps) AS sd
      FROM clean GROUP BY day)
SELECT s.day, readings, m AS mean_gamma, sd AS stddev_pop,
       m + 3 * sqrt(m) AS poisson_trigger, m + 3 * sd AS stddev_trigger,
       (SELECT count(*) FROM clean c WHERE c.day = s.day AND c.gamma_cps > m + 3 * sqrt(m)) AS poisson_alarms
FROM s
"""

ALARMS_BY_DETECTOR_DAY_SQL = f"""
WITH clean AS (
  SELECT detector_id, CAST(to_timestamp(time_s) AT TIME ZONE 'UTC' AS DATE) AS day,
         lat, lon, gamma_cps, time_s
  FROM ({CAMPUS_CLEAN_SQL}) c WHERE time_s >= 946684800 AND time_s < 4102444800),
g AS (SELECT detector_id, day, avg(gamma_cps) AS m FROM clean GROUP BY detector_id, day)
SELECT c.detector_id, c.day, lat, lon, gamma_cps, time_s, m AS group_mean, m + 3 * sqrt(m) AS trigger
FROM clean c JOIN g USING (detector_id, day) WHERE gamma_cps > m + 3 * sqrt(m)
"""

ALARM_DENSITY_GRID_SQL = f"""
WITH clean AS ({CAMPUS_CLEAN_SQL}),
     t AS (SELECT avg(gamma_cps) + 3 * sqrt(avg(gamma_cps)) AS trig FROM clean)
SELECT CAST(floor((lat - 40.109028::DOUBLE) / 5e-4) AS INTEGER) AS lat_key,
       CAST(floor((lon + 88.230338::DOUBLE) / 5e-4) AS INTEGER) AS lon_key,
       count(*) AS readings, count(*) FILTER (WHERE gamma_cps > trig) AS alarms,
       (count(*) FILTER (WHERE gamma_cps > trig))::DOUBLE / count(*) AS alarm_share,
       max(gamma_cps) AS max_gamma
FROM clean, t GROUP BY 1, 2
"""

_ALARMS_WITH_SITES_SQL = f"""
WITH clean AS ({CAMPUS_CLEAN_SQL}),
     t AS (SELECT avg(gamma_cps) + 3 * sqrt(avg(gamma_cps)) AS trig FROM clean),
     alarms AS (SELECT detector_id, lat, lon, gamma_cps, time_s FROM clean, t WHERE gamma_cps > trig),
     pos AS (SELECT DISTINCT lat, lon FROM alarms),
     d AS (
       SELECT p.lat, p.lon, s.site_id,
              sqrt(pow(p.lon * 111320 * cos(radians(40.109028)) - s.lon * 111320 * cos(radians(40.109028)), 2)
                   + pow(p.lat * 111320 - s.lat * 111320, 2)) AS dist
       FROM pos p, source_sites s),
     near AS (SELECT lat, lon, arg_min(site_id, (dist, site_id)) AS site_id, min(dist) AS distance_m
              FROM d WHERE dist < 50 GROUP BY lat, lon)
"""

ALARM_SITE_ATTRIBUTION_SQL = _ALARMS_WITH_SITES_SQL + """
SELECT a.detector_id, a.lat, a.lon, a.gamma_cps, a.time_s, n.site_id, n.distance_m
FROM alarms a LEFT JOIN near n USING (lat, lon)
"""

UNEXPLAINED_HOT_CELLS_SQL = _ALARMS_WITH_SITES_SQL + """
, lone AS (SELECT a.* FROM alarms a ANTI JOIN near n USING (lat, lon))
SELECT CAST(floor((lat - 40.109028::DOUBLE) / 5e-4) AS INTEGER) AS lat_key,
       CAST(floor((lon + 88.230338::DOUBLE) / 5e-4) AS INTEGER) AS lon_key,
       count(*) AS unexplained, count(DISTINCT detector_id) AS detectors, max(gamma_cps) AS max_gamma,
       avg(lat) AS center_lat, avg(lon) AS center_lon
FROM lone GROUP BY 1, 2 HAVING count(*) >= 5
"""
