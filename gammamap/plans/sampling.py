"""Seeded samples of one day's clean campus readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gammamap.functions.coords import round_coordinate
from gammamap.functions.timefmt import day_label, time_label
from gammamap.operators.filters import clean_readings
from gammamap.operators.sampling import bootstrap_copies, sample_rows
from gammamap.operators.sampling import sample_counts as count_samples
from gammamap.presets import CAMPUS, MARCH_11, SAMPLE_SEED
from gammamap.sources.tables import readings


def eligible_day(spark: SparkSession, root: str) -> DataFrame:
    """Clean campus readings of 11 March 2016 (campus day), all stored columns."""
    return clean_readings(readings(spark, root), CAMPUS, period=MARCH_11)


def sample_counts(spark: SparkSession, root: str) -> DataFrame:
    """Eligible and sampled counts at 10 % and 1 % with seed 1234."""
    return count_samples(eligible_day(spark, root), [0.1, 0.01], SAMPLE_SEED)


def training_sample(spark: SparkSession, root: str, fraction: float = 0.1) -> DataFrame:
    """Seeded 10 % sample of the day with UTC day and time labels and rounded coordinates."""
    kept = sample_rows(eligible_day(spark, root), fraction, SAMPLE_SEED)
    return kept.select(
        "detector_id", "lat", "lon", "gamma_cps", "time_s",
        day_label("time_s").alias("day"), time_label("time_s").alias("local_time"),
        round_coordinate("lat").alias("rounded_lat"), round_coordinate("lon").alias("rounded_lon"))


def training_sample_report(spark: SparkSession, root: str, fraction: float = 0.1) -> DataFrame:
    """The eligible and sampled row counts of the training sample."""
    return count_samples(eligible_day(spark, root), [fraction], SAMPLE_SEED)


def bootstrap_training_sets(spark: SparkSession, root: str, sets: int = 10, seed: int = SAMPLE_SEED) -> DataFrame:
    """Training sets drawn with replacement from the day's readings; rows drawn no times are a set's test data."""
    rows = eligible_day(spark, root).select("detector_id", "lat", "lon", "gamma_cps", "time_s")
    return bootstrap_copies(rows, sets, seed).select("set_no", *rows.columns, "copies")
