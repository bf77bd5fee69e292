"""Spark session helpers and the shared work folder.

Jobs that cut lineage or keep streaming state write under the folder named by
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
set by the operator; only a local session without one gets a fresh private
folder, so that tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = "local[*]", app_name: str = "gammamap",
                  shuffle_partitions: int | None = 8, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators assume.

    ``master=None`` keeps what ``spark-submit`` configured; on a cluster also
    pass ``shuffle_partitions=None`` and let adaptive execution size the
    shuffles from the configured default.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a private folder is created and registered; on a cluster an
    unset folder is an error, because a machine-local path would not survive
    the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    root = tempfile.mkdtemp(prefix="gammamap-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on any Hadoop file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


#: Rows that one task groups where nearly every row is a group of its own.
GROUPED_ROWS = 1_000_000


def parts_for(spark: SparkSession, rows: int) -> int:
    """Into how many parts to shuffle ``rows`` rows, so that none has many more than a million."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // GROUPED_ROWS))


def spread(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Shuffle ``df`` by ``keys`` into parts of about a million of its ``rows`` rows.

    For a grouping by these columns, or by more, where few rows are alike.  Adding up such
    groups before the shuffle saves nothing, and holds all rows of a file split in memory.
    The keys may not be floating-point numbers: Spark would shuffle again to group by those.
    """
    return df.repartition(parts_for(df.sparkSession, rows), *keys)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Used where one intermediate result feeds several branches of a plan: the
    input is scanned once, the lineage is cut, and a lost executor rereads the
    written table instead of recomputing it.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
