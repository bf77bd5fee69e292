"""Small public helpers: SQL over frames, positional projections, value structs, tiles, the CLI."""

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from gammamap.__main__ import analyses, main
from gammamap.functions.values import normalize_condition, quadratic_drift, to_double, to_feature, to_point
from gammamap.operators import raster
from gammamap.operators.formatting import fill_missing, format_readings, order_by_time, preview
from gammamap.sources.csv import label_columns, typed_projection
from gammamap.sources.sinks import cached, sql_over


def test_sql_over_named_frames(spark):
    a = spark.createDataFrame([(1, 10), (2, 20)], ["k", "v"])
    out = sql_over(spark, "SELECT k, v * 2 AS w FROM {a} WHERE k > 1", a=a).collect()
    assert [(r.k, r.w) for r in out] == [(2, 40)]
    assert cached(a).count() == 2


def test_positional_projection_and_types(spark):
    raw = spark.createDataFrame([("RD-1", "40.1", "x", "7")], ["_c0", "_c1", "_c2", "_c3"])
    named = label_columns(raw, [0, 1, 3], ["detector_id", "lat", "gamma_cps"])
    typed = typed_projection(named, T.StructType([T.StructField("detector_id", T.StringType()),
                                                  T.StructField("lat", T.DoubleType()),
                                                  T.StructField("gamma_cps", T.IntegerType())]))
    assert typed.collect()[0] == ("RD-1", 40.1, 7)
    bad = raw.select(to_double("_c2", strict=False).alias("d")).collect()[0].d
    assert bad is None


def test_points_features_and_drift(spark):
    df = spark.createDataFrame([(2.0, 3.0, 5)], ["x", "y", "z"])
    r = df.select(to_feature(to_point("x", "y"), "z").alias("f"), quadratic_drift("x", "y").alias("d")).collect()[0]
    assert (r.f.point.x, r.f.point.y, r.f.value) == (2.0, 3.0, 5.0)
    assert list(r.d) == [2.0, 3.0, 4.0, 6.0, 9.0]


def test_condition_labels(spark):
    df = spark.createDataFrame([(" overcast/FOG ",), ("partly cloudy",), ("hail",), (None,)], ["c"])
    got = [r.n for r in df.select(normalize_condition("c", "unknown").alias("n")).collect()]
    assert got == ["Overcast/Fog", "Partly Cloudy", "unknown", "unknown"]


def test_row_helpers(spark):
    df = spark.createDataFrame([(3, 40.123455, -88.2, None), (1, 40.1, -88.2, 5)],
                               "time_s long, lat double, lon double, gamma_cps int")
    assert [r.time_s for r in order_by_time(df).collect()] == [1, 3]
    assert preview(df, 1, ["time_s"]).collect()[0].time_s == 1
    assert [r.gamma_cps for r in fill_missing(df, {"gamma_cps": 0}).orderBy("time_s").collect()] == [5, 0]
    f = format_readings(df.withColumn("time_s", F.lit(1457676000)), "America/Chicago").collect()[0]
    assert (f.day, f.local_time) == ("11-03-2016 ", "00:00:00")


def test_tiles_are_written_one_row_each(spark):
    px = spark.createDataFrame([(0, 0, 9), (300, 10, 1), (255, 255, 2)], "px int, py int, a int")
    tiles = raster.raster_tiles(px)
    got = {(r.tile_x, r.tile_y): (r.pixels, r.alpha_sum, list(r.pixel_index)) for r in tiles.collect()}
    assert got == {(0, 0): (2, 11, [0, 255 * 256 + 255]), (1, 0): (1, 1, [10 * 256 + 44])}
    d = tempfile.mkdtemp(prefix="gammamap-tiles-")
    raster.write_raster_tiles(tiles, os.path.join(d, "t"))
    assert spark.read.parquet(os.path.join(d, "t")).count() == 2


def test_command_line_writes_an_analysis(spark, odd_root):
    assert "top_detectors" in analyses() and "build_store" not in analyses()
    d = tempfile.mkdtemp(prefix="gammamap-cli-")
    main(["top_detectors", odd_root, os.path.join(d, "top"), "--format", "csv", "--master", "local[2]"])
    rows = spark.read.option("header", "true").csv(os.path.join(d, "top")).collect()
    assert [r.rank for r in rows][:1] == ["1"]
