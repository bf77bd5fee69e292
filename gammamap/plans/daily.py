"""Day-level analyses: busiest and quietest days, weather, background by condition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gammamap.functions.timefmt import day_label, utc_date
from gammamap.operators import summary
from gammamap.operators.filters import clean_readings
from gammamap.operators.weather import station_conditions, weather_labels, with_weather
from gammamap.presets import CAMPUS, STATION_NORTH
from gammamap.sources.tables import load_table, readings


def _campus_days(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_readings(readings(spark, root), CAMPUS, good_times=True)
    return clean.select(utc_date("time_s").alias("day"), "gamma_cps")


def daily_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ten busiest and ten quietest UTC days of clean campus readings, with the north weather."""
    daily = summary.count_by(_campus_days(spark, root), ["day"])
    busiest = summary.busiest_days(daily, k).withColumn("list", F.lit("busiest"))
    quietest = summary.quietest_days(daily, k).withColumn("list", F.lit("quietest"))
    both = busiest.unionByName(quietest)
    both = with_weather(both, load_table(spark, root, "weather_days"))
    return both.select("list", F.col("rank").cast("int").alias("rank"), "day",
                       F.date_format("day", "dd-MM-yyyy ").alias("day_label"),
                       "readings", "weather")


def daily_counts_with_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every UTC day's clean campus reading count with both stations' conditions."""
    daily = summary.count_by(_campus_days(spark, root), ["day"])
    cond = station_conditions(load_table(spark, root, "weather_days"))
    return daily.join(cond, "day", "left").select("day", "readings", "north", "airfield")


def weather_background(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of clean campus counts over the days of each weather condition."""
    days = _campus_days(spark, root)
    labels = (weather_labels(load_table(spark, root, "weather_days"))
              .filter(F.col("station") == STATION_NORTH).select("day", "condition"))
    joined = days.join(labels, "day", "left").withColumn(
        "condition", F.coalesce("condition", F.lit("unknown")))
    return joined.groupBy("condition").agg(
        F.count_distinct("day").alias("days"), F.count(F.lit(1)).alias("readings"),
        F.avg("gamma_cps").alias("mean_gamma"), F.stddev_pop("gamma_cps").alias("stddev_pop"))


def weather_daily_labels(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather per station with normalized condition labels."""
    return weather_labels(load_table(spark, root, "weather_days"))


# Reference SQL (DuckDB dialect); the tests compare.
_CAMPUS_DAYS = """(SELECT CAST(to_timestamp(time_s) AT TIME ZONE 'UTC' AS DATE) AS day, gamma_cps FROM readings
  WHERE gamma_cps > 0 AND lat > 40.109028 AND lat < 40.116430 AND lon > -88.230338 AND lon < -88.223750
    AND time_s >= 946684800 AND time_s < 4102444800)"""
_NORMALIZED = """(SELECT DISTINCT ON (day, station) day, station,
     CASE lower(trim(condition)) WHEN 'clear' THEN 'Clear' WHEN 'overcast' THEN 'Overcast'
       WHEN 'snow' THEN 'Snow' WHEN 'rain' THEN 'Rain' WHEN 'overcast/fog' THEN 'Overcast/Fog'
       WHEN 'partly cloudy' THEN 'Partly Cloudy' WHEN 'fog' THEN 'Fog' END AS condition,
     high_c, low_c, precip_mm
   FROM weather_days)"""

WEATHER_DAILY_LABELS_SQL = f"SELECT * FROM {_NORMALIZED} w"

DAILY_COUNTS_WITH_WEATHER_SQL = f"""
WITH d AS (SELECT day, count(*) AS readings FROM {_CAMPUS_DAYS} c GROUP BY day), w AS {_NORMALIZED}
SELECT d.day, readings,
       (SELECT condition FROM w WHERE w.day = d.day AND station = 'WX-NORTH') AS north,
       (SELECT condition FROM w WHERE w.day = d.day AND station = 'WX-AIRFIELD') AS airfield
FROM d
"""

DAILY_REPORT_SQL = f"""
WITH d AS (SELECT day, count(*) AS readings FROM {_CAMPUS_DAYS} c GROUP BY day), w AS {_NORMALIZED},
b AS (SELECT 'busiest' AS list, CAST(row_number() OVER (ORDER BY readings DESC, day) AS INTEGER) AS rank, day, readings FROM d),
q AS (SELECT 'quietest' AS list, CAST(row_number() OVER (ORDER BY readings, day) AS INTEGER) AS rank, day, readings FROM d),
l AS (SELECT * FROM b WHERE rank <= 10 UNION ALL SELECT * FROM q WHERE rank <= 10)
SELECT list, rank, l.day, strftime(l.day, '%d-%m-%Y ') AS day_label, readings,
       (SELECT condition FROM w WHERE w.day = l.day AND station = 'WX-NORTH') AS weather
FROM l
"""

WEATHER_BACKGROUND_SQL = f"""
WITH w AS {_NORMALIZED}
SELECT coalesce(w.condition, 'unknown') AS condition, count(DISTINCT c.day) AS days, count(*) AS readings,
       avg(gamma_cps) AS mean_gamma, stddev_pop(gamma_cps) AS stddev_pop
FROM {_CAMPUS_DAYS} c LEFT JOIN (SELECT * FROM w WHERE station = 'WX-NORTH') w USING (day)
GROUP BY 1
"""
