"""Detector registry: current state per detector and the history of states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gammamap.functions.timefmt import good_time
from gammamap.operators.registry import (clean_action, current_registry, merge_history, merge_registry, registry_history,
                                         unique_events)
from gammamap.session import run_folder
from gammamap.sources.store import read_latest, write_next
from gammamap.sources.tables import load_table, readings


def detector_registry_current(spark: SparkSession, root: str) -> DataFrame:
    """One current row per detector from the change log."""
    return current_registry(load_table(spark, root, "detector_events"))


def upsert_registry(spark: SparkSession, root: str, registry_path: str | None = None) -> DataFrame:
    """Merge the log's current state into the versioned registry table at ``registry_path`` and return the table.

    Changed detectors are updated, new ones inserted, others left untouched;
    rerunning with the same log writes an identical version.  The default is a new table.
    """
    path = registry_path or run_folder(spark, "registry")
    updates = detector_registry_current(spark, root)
    merged = merge_registry(read_latest(spark, path), updates)
    return spark.read.parquet(write_next(merged, path))


def detector_registry_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity interval of every detector state."""
    return registry_history(load_table(spark, root, "detector_events"))


def write_registry_history(spark: SparkSession, root: str, path: str) -> str:
    """Write the history as a new version of a versioned table, ready for later merges."""
    return write_next(detector_registry_history(spark, root), path)


def registry_history_merge(spark: SparkSession, root: str, path: str | None = None, batches: int = 3) -> DataFrame:
    """Merge the change log into a saved history in ``batches`` ranges of event ids, and return the history.

    ``path`` is a versioned table, a new one by default.  Every merge writes one version, so a
    stopped run leaves the last whole version, and offering the log again completes it.
    """
    path = path or run_folder(spark, "registry-history")
    events = load_table(spark, root, "detector_events")
    first, last = events.agg(F.min("event_id"), F.max("event_id")).first()
    span = ((last or 0) - (first or 0)) // batches + 1
    for i in range(batches):
        part = events.where(F.floor((F.col("event_id") - F.lit(first or 0)) / span) == i)
        write_next(merge_history(read_latest(spark, path), part), path)
    return read_latest(spark, path)


def readings_with_detector_state(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with the registry state that its detector had when it measured.

    A detector's events are few, so they travel as one sorted array per id: readings
    are neither multiplied nor sorted, and a busy detector is split like any other.
    """
    told = lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+\z", ""))
    events = unique_events(load_table(spark, root, "detector_events")).select(
        told("detector_id").alias("told"), F.struct("event_ts", "event_id", "model", "firmware", "gain",
                                                   (clean_action() == "retire").alias("retired")).alias("event"))
    log = events.groupBy("told").agg(F.sort_array(F.collect_list("event")).alias("log"))
    rows = readings(spark, root).select("detector_id", "lat", "lon", "gamma_cps", "time_s", told("detector_id").alias("told"))
    until = F.when(good_time("time_s"), F.timestamp_seconds("time_s"))
    state = F.try_element_at(F.filter("log", lambda e: e["event_ts"] <= F.col("until")), F.lit(-1))
    return rows.withColumn("until", until).join(log, "told", "left").withColumn("state", state).select(
        "detector_id", "lat", "lon", "gamma_cps", "time_s", "state.event_id", "state.model", "state.firmware", "state.gain",
        "state.retired")


# Reference SQL (DuckDB dialect); the tests compare.
_EVENTS = "(SELECT DISTINCT ON (event_id) * FROM detector_events)"

DETECTOR_REGISTRY_CURRENT_SQL = f"""
SELECT detector_id,
       arg_max_null(model, (event_ts, event_id)) AS model, arg_max_null(firmware, (event_ts, event_id)) AS firmware,
       arg_max_null(phone_model, (event_ts, event_id)) AS phone_model, arg_max_null(owner, (event_ts, event_id)) AS owner,
       arg_max_null(gain, (event_ts, event_id)) AS gain,
       min(event_ts) FILTER (WHERE lower(trim(action)) = 'register') AS first_registered,
       max(event_ts) AS last_event_ts,
       arg_max(lower(trim(action)), (event_ts, event_id)) = 'retire' AS retired,
       count(DISTINCT event_id) AS events
FROM {_EVENTS} e GROUP BY detector_id
"""

DETECTOR_REGISTRY_HISTORY_SQL = f"""
SELECT event_id, detector_id, lower(trim(action)) AS action, model, firmware, phone_model, owner, gain,
       event_ts AS valid_from, lead(event_ts) OVER w AS valid_to, lead(event_id) OVER w IS NULL AS is_current
FROM {_EVENTS} e WINDOW w AS (PARTITION BY detector_id ORDER BY event_ts, event_id)
"""
