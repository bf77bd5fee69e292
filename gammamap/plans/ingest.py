"""Ingestion: upload parsing and quarantine, the day-partitioned store, deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gammamap.operators.dedupe import first_uploads
from gammamap.operators.repair import repair_readings, unusable
from gammamap.session import run_folder
from gammamap.sources import store
from gammamap.sources.csv import read_reading_lines, write_reading_lines
from gammamap.sources.tables import load_table, readings
from gammamap.sources.uploads import parse_lines, quarantine, valid_readings

READINGS_ORDER = ["detector_id", "lat", "lon", "gamma_cps", "neutron_cps", "time_s", "upload_ts",
                  "batch_id", "spectrum"]


def parse_upload_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings of the valid raw upload lines, channels packed into one array."""
    return valid_readings(parse_lines(load_table(spark, root, "upload_lines")))


def upload_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every invalid raw upload line with the first rule it breaks."""
    return quarantine(parse_lines(load_table(spark, root, "upload_lines")))


def readings_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One row per measurement, from its earliest upload."""
    return first_uploads(readings(spark, root)).select(*READINGS_ORDER)


def clean_readings(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Repair the readings once for all analyses and return the clean ones, one row per measurement.

    A new folder gets the tables ``clean``, ``quarantine`` (unusable rows as stored, with
    a reason) and ``report`` (the numbers of clean, repeated and quarantined rows).
    """
    path = out_path or run_folder(spark, "clean-readings")
    stored = readings(spark, root)
    repaired = repair_readings(stored)
    first_uploads(repaired.filter(unusable().isNull())).select(*READINGS_ORDER).write.parquet(f"{path}/clean")
    repaired.withColumn("reason", unusable()).filter(F.col("reason").isNotNull()).select("stored.*", "reason").write.parquet(f"{path}/quarantine")
    clean, quarantined = (spark.read.parquet(f"{path}/{t}") for t in ("clean", "quarantine"))
    numbers = [clean.count(), quarantined.count()]
    spark.createDataFrame([(numbers[0], stored.count() - sum(numbers), numbers[1])],
                          "clean long, repeated long, quarantined long").write.parquet(f"{path}/report")
    return clean


def readings_store(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings with their UTC day, as stored in the day-partitioned store."""
    return store.store_rows(readings(spark, root))


def build_store(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the day-partitioned store as a new version of the table at ``out_path`` and return it.

    A rerun over the same input gives a version with the same rows.  The default is a table of the run.
    """
    path = out_path or run_folder(spark, "readings-store")
    return store.read_store(spark, store.write_next(readings_store(spark, root), path, by_day=True, most=readings(spark, root).count()))


def readings_incremental_load(spark: SparkSession, root: str, batches_per_run: int | None = None) -> DataFrame:
    """Load all upload batches in arrival order into a fresh store and return the final store.

    ``batches_per_run`` splits the load into several resumable runs; the
    store and its batch ledger live in a new folder under the checkpoint root.
    """
    base = run_folder(spark, "readings-store")
    store.load_all(spark, readings(spark, root), f"{base}/store", f"{base}/ledger", batches_per_run)
    return store.read_loaded(spark, f"{base}/store", f"{base}/ledger").select(*READINGS_ORDER, "day")


def raw_csv_archive(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Archive all readings as headerless CSV files and return what the files give back."""
    path = out_path or run_folder(spark, "reading-lines")
    write_reading_lines(readings(spark, root), path)
    return read_reading_lines(spark, path)


# Reference SQL (DuckDB dialect); the tests compare.
CLEAN_READINGS_SQL = """
WITH r AS (
  SELECT * REPLACE (upper(regexp_replace(detector_id, '^\\s+|\\s+$', '', 'g')) AS detector_id,
    CASE WHEN time_s >= 946684800 AND time_s < 4102444800 THEN time_s
         WHEN time_s // 1000 >= 946684800 AND time_s // 1000 < 4102444800 THEN time_s // 1000
         WHEN time_s // 1000000000 >= 946684800 AND time_s // 1000000000 < 4102444800 THEN time_s // 1000000000 END AS time_s)
  FROM readings)
SELECT detector_id, lat, lon, gamma_cps, neutron_cps, time_s, arg_min(upload_ts, (upload_ts, batch_id)) AS upload_ts,
       arg_min(batch_id, (upload_ts, batch_id)) AS batch_id, spectrum
FROM r
WHERE detector_id <> '' AND time_s IS NOT NULL AND gamma_cps > 0 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  AND NOT (lat = 0 AND lon = 0)
GROUP BY detector_id, lat, lon, gamma_cps, neutron_cps, time_s, spectrum
"""

READINGS_DEDUPE_SQL = """
SELECT detector_id, lat, lon, gamma_cps, neutron_cps, time_s,
       arg_min(upload_ts, (upload_ts, batch_id)) AS upload_ts, arg_min(batch_id, (upload_ts, batch_id)) AS batch_id,
       spectrum
FROM readings GROUP BY detector_id, lat, lon, gamma_cps, neutron_cps, time_s, spectrum
"""

READINGS_STORE_SQL = """
SELECT *, CASE WHEN time_s >= 946684800 AND time_s < 4102444800
               THEN CAST(to_timestamp(time_s) AT TIME ZONE 'UTC' AS DATE) END AS day
FROM (SELECT DISTINCT * FROM readings) r
"""
