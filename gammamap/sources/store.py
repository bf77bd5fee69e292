"""The day-partitioned readings store, its incremental loader, and versioned tables.

Writes are idempotent: a rerun over the same input leaves the same table.
The incremental loader writes whole upload batches in arrival order, each load
to a folder of its own, and then records the batches in a ledger.  Only loads
in the ledger are part of the store, so what a stopped run left behind is
never seen, and its batches are loaded again.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gammamap.functions.timefmt import utc_date
from gammamap.session import GROUPED_ROWS, materialize, parts_for, path_exists, spread


def with_day(df: DataFrame, time_col: str = "time_s") -> DataFrame:
    """Append ``day``, the UTC date of a plausible time, else null."""
    return df.withColumn("day", utc_date(time_col))


def store_rows(readings: DataFrame, most: int | None = None) -> DataFrame:
    """Distinct readings (all columns, nulls equal) with their UTC day.

    ``most`` is a number that the readings don't exceed; without one they are counted.
    """
    rows = readings.count() if most is None else most
    return with_day(spread(readings, ["detector_id", "time_s", "gamma_cps", "batch_id"], rows).distinct())


def write_store(rows: DataFrame, path: str, mode: str = "overwrite", most: int | None = None) -> None:
    """Write store rows partitioned by day.

    ``overwrite`` replaces the whole table, so rerunning gives the same table;
    ``append`` adds partitions' files.  ``most`` is a number that the rows don't exceed;
    without one they are counted.
    """
    # A task sorts its rows by day.  Parts are cut by number of rows, as their size on disk says little about memory:
    # each holds a few days, or a share of a large one.
    parts = parts_for(rows.sparkSession, rows.count() if most is None else most)
    rows.repartitionByRange(parts, "day", F.xxhash64(*rows.columns)).write.mode(mode).partitionBy("day").parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the store back with ``day`` as a date column."""
    return spark.read.option("basePath", path).parquet(path).withColumn("day", F.col("day").cast("date"))


def read_loaded(spark: SparkSession, store_path: str, ledger_path: str) -> DataFrame:
    """The rows of all loads that the ledger records."""
    loads = [r[0] for r in spark.read.parquet(ledger_path).select("load").distinct().collect()]
    return spark.read.option("basePath", store_path).parquet(*[f"{store_path}/load={x}" for x in sorted(loads)]).withColumn(
        "day", F.col("day").cast("date")).drop("load")


def batch_order(readings: DataFrame) -> DataFrame:
    """Upload batches with their arrival key: smallest ``upload_ts``, then ``batch_id``."""
    return readings.groupBy("batch_id").agg(F.min("upload_ts").alias("first_upload"))


def load_increment(spark: SparkSession, readings: DataFrame, store_path: str, ledger_path: str,
                   max_batches: int | None = None) -> int:
    """Append the next ``max_batches`` pending batches (all when None); return how many.

    Batches are taken in arrival order and their rows deduplicated.  The ledger
    then records the batches, which is what makes the load part of the store.
    """
    pending = batch_order(readings)
    if path_exists(spark, ledger_path):
        pending = pending.join(spark.read.parquet(ledger_path).select("batch_id"), "batch_id", "left_anti")
    if max_batches is not None:
        pending = pending.orderBy("first_upload", "batch_id").limit(max_batches)
    chosen = materialize(pending.select("batch_id"), "load-plan")
    n = chosen.count()
    if n:
        load = uuid.uuid4().hex
        # Too many batches to send to every task are looked up in parts, without sorting the readings.
        rows = readings.join(chosen.hint("shuffle_hash") if n > GROUPED_ROWS else chosen, "batch_id", "left_semi")
        most = rows.count()
        write_store(store_rows(rows, most).select(*readings.columns, "day"), f"{store_path}/load={load}", "overwrite", most)
        # One file, so that the load becomes visible whole or not at all.
        chosen.withColumn("load", F.lit(load)).coalesce(1).write.mode("append").parquet(ledger_path)
    return n


def load_all(spark: SparkSession, readings: DataFrame, store_path: str, ledger_path: str,
             batches_per_run: int | None = None) -> None:
    """Run increments until no batch is pending."""
    while load_increment(spark, readings, store_path, ledger_path, batches_per_run):
        if batches_per_run is None:
            break


_VERSION = re.compile(r"^version=(\d+)$")


def latest_version(spark: SparkSession, base: str, committed: bool = True) -> int | None:
    """Highest version under a table folder on any Hadoop file system; without ``committed`` also one left half-written."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    found = []
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if m and (not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            found.append(int(m.group(1)))
    return max(found) if found else None


def read_latest(spark: SparkSession, base: str) -> DataFrame | None:
    """The latest version of a versioned table, or None when there is none."""
    v = latest_version(spark, base)
    return None if v is None else spark.read.parquet(f"{base}/version={v}")


def write_next(df: DataFrame, base: str, by_day: bool = False, most: int | None = None) -> str:
    """Write ``df`` as the next version of a versioned table and return its path.

    ``by_day`` partitions it as :func:`write_store` does, which ``most`` is for.

    Readers never see a half-written version: a version counts only once its
    commit marker exists.  What a stopped run left is kept apart, not replaced.
    """
    v = latest_version(df.sparkSession, base, committed=False)
    path = f"{base}/version={0 if v is None else v + 1}"
    if by_day:
        write_store(df, path, "error", most)
    else:
        df.write.parquet(path)
    return path
