"""Detector registry from its change log: current state, history, merge.

Events equal in ``event_id`` are copies and count once.  The latest event of
a detector is the one with the greatest ``event_ts``, ties by the greater
``event_id``; an event recorded late with an older time therefore never
overrides newer state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ["model", "firmware", "phone_model", "owner", "gain"]


def clean_action(c="action"):
    """Action in lower case without surrounding white space."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unique_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``."""
    return events.dropDuplicates(["event_id"])


def current_registry(events: DataFrame) -> DataFrame:
    """One row per detector with its latest state, first registration, last event and event count."""
    ev = unique_events(events)
    order = F.struct("event_ts", "event_id")
    latest = F.struct(*[F.col(c) for c in STATE], clean_action().alias("action"))
    agg = ev.groupBy("detector_id").agg(
        F.max_by(latest, order).alias("_l"),
        F.min(F.when(clean_action() == "register", F.col("event_ts"))).alias("first_registered"),
        F.max("event_ts").alias("last_event_ts"),
        F.count_distinct("event_id").alias("events"))
    return agg.select("detector_id", *[F.col(f"_l.{c}").alias(c) for c in STATE],
                      "first_registered", "last_event_ts",
                      (F.col("_l.action") == "retire").alias("retired"), "events")


def merge_registry(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert: a detector keeps the state of its later event, from ``updates`` on a tie.

    ``updates`` may come from a part of the log.  ``events`` is then the larger of
    both counts, as the two parts may share events.
    """
    if existing is None:
        return updates
    both = existing.withColumn("_new", F.lit(0)).unionByName(updates.withColumn("_new", F.lit(1)))
    latest = F.max_by(F.struct(*STATE, "retired"), F.struct("last_event_ts", "_new"))
    return both.groupBy("detector_id").agg(
        latest.alias("_l"), F.min("first_registered").alias("first_registered"),
        F.max("last_event_ts").alias("last_event_ts"), F.max("events").alias("events")).select(
        *[F.col(f"_l.{c}").alias(c) if c in (*STATE, "retired") else F.col(c) for c in updates.columns])


def registry_history(events: DataFrame) -> DataFrame:
    """Validity interval of each detector state: one row per distinct event."""
    ev = unique_events(events)
    w = Window.partitionBy("detector_id").orderBy("event_ts", "event_id")
    is_last = F.lead("event_id").over(w).isNull()
    return ev.select("event_id", "detector_id", clean_action().alias("action"), *STATE,
                     F.col("event_ts").alias("valid_from"), F.lead("event_ts").over(w).alias("valid_to"),
                     is_last.alias("is_current"))


def merge_history(existing: DataFrame | None, events: DataFrame) -> DataFrame:
    """Fold new events, late ones included, into a history.

    Detectors with new events are recomputed from their own history, others are
    kept as they are.  Copies of events that the history holds add nothing.
    """
    if existing is None:
        return registry_history(events)
    touched = events.select(F.col("detector_id").alias("_id")).distinct()
    same = F.col("detector_id").eqNullSafe(F.col("_id"))
    columns = ["event_id", "detector_id", "action", *STATE, "event_ts"]
    earlier = existing.join(touched, same, "left_semi").withColumnRenamed("valid_from", "event_ts")
    return existing.join(touched, same, "left_anti").unionByName(
        registry_history(earlier.select(columns).union(events.select(columns))))
