"""Headerless CSV scans and positional projections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gammamap.functions.values import to_double

READING_CSV = T.StructType([
    T.StructField("detector_id", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("gamma_cps", T.IntegerType()),
    T.StructField("neutron_cps", T.IntegerType()),
    T.StructField("time_s", T.LongType()),
])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = READING_CSV) -> DataFrame:
    """Headerless CSV scan; ``schema="infer"`` infers types with an extra pass.

    Extra trailing fields beyond the schema (spectrum channels) are ignored;
    malformed values become null.
    """
    reader = spark.read.option("header", "false").option("mode", "PERMISSIVE")
    if schema == "infer":
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def label_columns(df: DataFrame, positions: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Pick columns by position and give them names."""
    cols = df.columns
    return df.select(*[F.col(cols[p]).alias(n) for p, n in zip(positions, names)])


def typed_projection(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and order columns to ``schema``; unparseable values become null."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def write_reading_lines(readings: DataFrame, path: str) -> None:
    """Archive readings as headerless CSV: six fields, then the channels of a spectrum, if any.

    The detector id is percent-encoded, so that any text fits in a field and a line.
    Nulls become empty fields.
    """
    fields = [F.url_encode("detector_id"), *[F.col(c).cast("string") for c in READING_CSV.names[1:]]]
    channels = F.coalesce(F.transform("spectrum", lambda c: F.coalesce(c.cast("string"), F.lit(""))), F.array())
    line = F.concat(F.array(*[F.coalesce(f, F.lit("")) for f in fields]), channels)
    readings.select(F.array_join(line, ",").alias("value")).write.text(path)


def read_reading_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read archived lines back by position, labelled and typed; ``spectrum`` is null for lines of six fields."""
    n = len(READING_CSV)
    fields = spark.read.text(path).select(F.split("value", ",", -1).alias("f"))
    spectrum = F.when(F.size("f") > n, F.transform(F.slice("f", n + 1, F.size("f")), lambda c: c.try_cast("int")))
    raw = fields.select(*[F.col("f")[i] for i in range(n)], spectrum.alias("spectrum"))
    named = label_columns(raw, range(n + 1), [*READING_CSV.names, "spectrum"]).withColumn("detector_id", F.url_decode("detector_id"))
    return named.select(*[to_double(c, strict=False).alias(c) if c in ("lat", "lon") else F.col(c).try_cast(
        READING_CSV[c].dataType).alias(c) for c in READING_CSV.names], "spectrum")


def _quoted_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV whose quoted fields may hold commas, doubled quotes and line breaks; all columns are text."""
    return spark.read.options(header="false", multiLine="true", quote='"', escape='"').csv(path)


def read_points(spark: SparkSession, path: str, offset: int = 1, value: int | None = None) -> DataFrame:
    """Points ``x`` (longitude), ``y`` (latitude) from two adjacent CSV columns starting at ``offset``.

    Latitude comes before longitude, as in the network's own files, where the
    detector stands first.  ``value`` is the place of a number to keep with each point.
    """
    raw = _quoted_csv(spark, path)
    number = lambda place, name: F.col(raw.columns[place]).try_cast("double").alias(name)
    return raw.select(number(offset + 1, "x"), number(offset, "y"), *([] if value is None else [number(value, "value")]))


def read_rectangles(spark: SparkSession, path: str, offset: int = 0) -> DataFrame:
    """Rectangles from four CSV columns ``x1, y1, x2, y2`` at ``offset``, corners ordered.

    Lines that repeat another one count once, and those without all four numbers are left out.
    """
    raw = _quoted_csv(spark, path).distinct()
    corners = raw.select(*[F.col(raw.columns[offset + i]).try_cast("double").alias(c) for i, c in enumerate(("x1", "y1", "x2", "y2"))])
    return corners.dropna().select(F.least("x1", "x2").alias("min_x"), F.least("y1", "y2").alias("min_y"),
                                   F.greatest("x1", "x2").alias("max_x"), F.greatest("y1", "y2").alias("max_y"))
