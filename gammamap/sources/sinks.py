"""Sinks: bracketed text lines, SQL over named frames, caching."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gammamap.session import materialize, run_folder


def row_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One ``value`` string per row: ``[a,b,c]`` with nulls written as ``null``."""
    cols = columns or df.columns
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    return df.select(F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]")).alias("value"))


def write_rows_text(df: DataFrame, path: str, columns: list[str] | None = None,
                    mode: str = "error") -> None:
    """Write one ``[a,b,c]`` text line per row into the new folder ``path``."""
    row_text(df, columns).write.mode(mode).text(path)


def save_lines(df: DataFrame, name: str, path: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """Save ``df`` as text lines in the new folder ``path`` and return its rows.

    The default is a folder of the run under the checkpoint folder.  The rows are computed once.
    """
    rows = materialize(df, name)
    write_rows_text(rows, path or run_folder(df.sparkSession, f"{name}-lines"), columns)
    return rows


def save_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Save ``df`` as a Parquet table in the new folder ``path``, by default one of the run, and return the saved table."""
    path = path or run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def sql_over(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL where ``{name}`` placeholders refer to the given DataFrames."""
    return spark.sql(query, **frames)


def cached(df: DataFrame) -> DataFrame:
    """Keep a reused result in memory, spilling to disk when it does not fit."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
