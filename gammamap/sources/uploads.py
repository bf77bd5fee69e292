"""Parsing of raw headerless CSV upload lines, as Column expressions.

Phones write ``detector,lat,lon,gamma,neutron,time[,channel 0..4096]``.  A
line is split on commas; each field loses surrounding spaces and one pair of
surrounding double quotes.  Valid lines have 6 or 4103 fields, a non-empty
id, finite coordinates in range, 32-bit integer counts and channels, and an
integer time in [2000, 2100).  Every other line goes to the quarantine with
the first rule it breaks: ``blank``, ``field_count``, ``bad_number`` or
``out_of_range``.  The whole check is one projection, so it runs in
whole-stage generated code with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gammamap.presets import GOOD_TIME_HI, GOOD_TIME_LO
from gammamap.session import materialize

CHANNELS = 4097
BASE_FIELDS = 6
FULL_FIELDS = BASE_FIELDS + CHANNELS

INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def clean_field(c: Column) -> Column:
    """Strip surrounding spaces, then one pair of surrounding double quotes."""
    t = F.trim(c)
    return F.regexp_replace(t, r'^"(.*)"$', "$1")


def parse_int(c: Column) -> Column:
    """32-bit integer, or null when the text is not an integer in range."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_long(c: Column) -> Column:
    """64-bit integer, or null."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))


def parse_double(c: Column) -> Column:
    """Finite double, or null (``NaN``, ``n/a``, empty and infinities are rejected)."""
    d = F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Append typed fields, ``valid`` and ``reason`` to every raw line."""
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    parts = F.transform(F.split(text, ",", -1), clean_field)
    staged = lines.withColumns({"_text": text, "_f": parts})
    f = F.col("_f")
    n = F.size(f)
    staged = staged.withColumns({
        "detector_id": F.get(f, 0),
        "lat": parse_double(F.get(f, 1)), "lon": parse_double(F.get(f, 2)),
        "gamma_cps": parse_int(F.get(f, 3)), "neutron_cps": parse_int(F.get(f, 4)),
        "time_s": parse_long(F.get(f, 5)),
        "_ch": F.when(n == FULL_FIELDS, F.transform(F.slice(f, BASE_FIELDS + 1, CHANNELS), parse_int)),
    })
    numbers_ok = (F.col("detector_id") != "") & F.col("lat").isNotNull() & F.col("lon").isNotNull() \
        & F.col("gamma_cps").isNotNull() & F.col("neutron_cps").isNotNull() & F.col("time_s").isNotNull() \
        & F.coalesce(F.forall("_ch", lambda x: x.isNotNull()), F.lit(True))
    in_range = (F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0)
                & (F.col("time_s") >= GOOD_TIME_LO) & (F.col("time_s") < GOOD_TIME_HI))
    reason = (F.when(F.trim(F.col("_text")) == "", F.lit("blank"))
              .when(~n.isin(BASE_FIELDS, FULL_FIELDS), F.lit("field_count"))
              .when(~numbers_ok, F.lit("bad_number"))
              .when(~in_range, F.lit("out_of_range")))
    staged = staged.withColumns({"reason": reason, "spectrum": F.col("_ch")}).withColumn(
        "valid", F.col("reason").isNull()).drop("_text", "_f", "_ch")
    # Evaluate the parse once per line: filters on ``valid`` or ``reason`` stay
    # above this generator instead of being rewritten into copies of the
    # whole parsing expression.
    return staged.select(F.inline(F.array(F.struct(*[F.col(c) for c in staged.columns]))))


READING_COLUMNS = ["detector_id", "lat", "lon", "gamma_cps", "neutron_cps", "time_s", "spectrum"]


def valid_readings(parsed: DataFrame, keys=("file_path", "line_no")) -> DataFrame:
    """Typed readings of the valid lines."""
    return parsed.filter(F.col("valid")).select(*keys, *READING_COLUMNS)


def quarantine(parsed: DataFrame, keys=("file_path", "line_no"), line_col: str = "line") -> DataFrame:
    """Invalid lines with the first rule they break."""
    return parsed.filter(~F.col("valid")).select(*keys, line_col, "reason")


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw upload files as ``(file_path, line_no, line)``, line numbers from 1.

    Each upload file is one phone batch, so a whole file is read as one value
    and split into numbered lines.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_path"), "value")
    split = F.split(F.regexp_replace("value", "\n$", ""), "\n", -1)
    lines = files.select("file_path", F.posexplode(split).alias("_i", "line"))
    return lines.select("file_path", (F.col("_i") + 1).cast("int").alias("line_no"), "line")


def import_lines(spark: SparkSession, path: str) -> DataFrame:
    """Import raw CSV files of any size with line numbers: one row per line, typed, with the reason if it is invalid.

    A line ends at a line feed only.  A large file is read in many pieces; each numbers
    its own lines, and then starts after the lines of the pieces before it.  The typed
    lines are written once, so the file itself is read only once.  Columns:
    file_path, line_no from 1, the reading (null for invalid lines) and reason.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    typed = materialize(parse_lines(lines).drop("line"), "imported-lines")
    pieces = typed.groupBy("file_path", "piece").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_path").orderBy("piece")) - F.col("n")
    starts = pieces.select("file_path", "piece", (before + 1 - F.col("first")).alias("shift"))
    return typed.join(starts, ["file_path", "piece"]).select(
        "file_path", (F.col("at") + F.col("shift")).alias("line_no"),
        *[F.when(F.col("valid"), F.col(c)).alias(c) for c in READING_COLUMNS], "reason")


def ingest_uploads(lines: DataFrame, readings_path: str, quarantine_path: str,
                   mode: str = "overwrite") -> None:
    """Write valid lines to a readings table and invalid ones to a quarantine table."""
    parsed = parse_lines(lines)
    valid_readings(parsed).write.mode(mode).parquet(readings_path)
    quarantine(parsed).write.mode(mode).parquet(quarantine_path)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Typed readings from raw upload files of any size: valid lines only, channels in one array.

    Lines are read one by one, so Spark splits a large file over many tasks.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))
    return valid_readings(parse_lines(lines), keys=("file_path",))
