"""Schemas of the stored tables and their loader.

Tables are Parquet files or folders named ``<table>.parquet`` under a root
path.  The schemas are given explicitly so that a job never pays for schema
inference and fails fast when a column changes type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("detector_id", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("gamma_cps", T.IntegerType()),
    T.StructField("neutron_cps", T.IntegerType()),
    T.StructField("time_s", T.LongType()),
    T.StructField("upload_ts", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("spectrum", T.ArrayType(T.IntegerType())),
])

UPLOAD_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

DETECTOR_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("detector_id", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("firmware", T.StringType()),
    T.StructField("phone_model", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("gain", T.DoubleType()),
])

WEATHER_DAYS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("station", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("high_c", T.DoubleType()),
    T.StructField("low_c", T.DoubleType()),
    T.StructField("precip_mm", T.DoubleType()),
])

SOURCE_SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("note", T.StringType()),
])

FOOTPRINTS = T.StructType([
    T.StructField("footprint_id", T.LongType()),
    T.StructField("min_x", T.DoubleType()),
    T.StructField("min_y", T.DoubleType()),
    T.StructField("max_x", T.DoubleType()),
    T.StructField("max_y", T.DoubleType()),
    T.StructField("kind", T.StringType()),
])

SURVEY_POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("requested_by", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS = {
    "readings": READINGS,
    "upload_lines": UPLOAD_LINES,
    "detector_events": DETECTOR_EVENTS,
    "weather_days": WEATHER_DAYS,
    "source_sites": SOURCE_SITES,
    "footprints": FOOTPRINTS,
    "survey_points": SURVEY_POINTS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings table: one row per uploaded detector measurement."""
    return load_table(spark, root, "readings")
