"""One row per measurement across exact repeats and later re-uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASUREMENT = ["detector_id", "lat", "lon", "gamma_cps", "neutron_cps", "time_s", "spectrum"]


def first_uploads(readings: DataFrame, identity=MEASUREMENT) -> DataFrame:
    """Keep each measurement's copy with the earliest ``upload_ts``, ties by smallest ``batch_id``.

    Grouping compares nulls as equal.  ``min_by`` merges partially on the
    map side, so a measurement uploaded many times costs no more than one
    row per partition in the shuffle.
    """
    first = F.min_by(F.struct("upload_ts", "batch_id"), F.struct("upload_ts", "batch_id"))
    agg = readings.groupBy(*identity).agg(first.alias("_f"))
    return agg.select(*identity, F.col("_f.upload_ts").alias("upload_ts"),
                      F.col("_f.batch_id").alias("batch_id"))
