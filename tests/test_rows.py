"""Hand-written edge cases: filters, alarms, labels, sampling, uploads, rasters and sinks."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gammamap.functions.coords import grid_key, round_coordinate
from gammamap.functions.timefmt import day_bounds, day_label, local_date, time_label
from gammamap.operators import raster
from gammamap.operators.anomaly import poisson_alarms, stddev_alarms
from gammamap.operators.filters import below_cap, clean_readings, positive_counts, within_period, within_region
from gammamap.operators.sampling import sample_counts, sample_rows
from gammamap.operators.summary import iqr_fence, top_detectors
from gammamap.operators.tiles import lattice, transect
from gammamap.presets import CAMPUS, CAMPUS_WIDE, Box, Period
from gammamap.sources.csv import read_csv, read_points, read_rectangles
from gammamap.sources.sinks import write_rows_text
from gammamap.sources.store import read_store, store_rows, write_store
from gammamap.sources.uploads import parse_lines, read_upload_files

READ = T.StructType([T.StructField("detector_id", T.StringType()), T.StructField("lat", T.DoubleType()),
                     T.StructField("lon", T.DoubleType()), T.StructField("gamma_cps", T.IntegerType()),
                     T.StructField("time_s", T.LongType())])


def frame(spark, rows):
    return spark.createDataFrame(rows, READ)


def test_bounds_are_exclusive_and_nulls_fail(spark):
    b = CAMPUS_WIDE
    rows = [("a", b.lat_lo, -88.226, 5, 1), ("a", 40.112, b.lon_hi, 5, 1), ("a", 40.112, -88.226, 5, 1),
            ("a", None, -88.226, 5, 1), ("a", 40.112, -88.226, None, 1)]
    kept = within_region(positive_counts(frame(spark, rows)), b).collect()
    assert [(r.lat, r.lon) for r in kept] == [(40.112, -88.226)]
    per = within_period(frame(spark, [("a", 1.0, 1.0, 1, 10), ("a", 1.0, 1.0, 1, 11), ("a", 1.0, 1.0, 1, 20)]),
                        Period(10, 20)).collect()
    assert [r.time_s for r in per] == [11]


def test_positive_then_cap_keeps_one_and_ninety(spark):
    rows = [("a", 1.0, 1.0, g, 1) for g in (None, -1, 0, 1, 90, 91)]
    kept = below_cap(positive_counts(frame(spark, rows))).collect()
    assert sorted(r.gamma_cps for r in kept) == [1, 90]


@pytest.mark.parametrize("counts,alarms", [((1, 1, 4, 10), []), ((1, 1, 3, 11), [11])])
def test_poisson_trigger_is_strict(spark, counts, alarms):
    df = frame(spark, [("a", 1.0, 1.0, g, 1) for g in counts])
    assert [r.gamma_cps for r in poisson_alarms(df).collect()] == alarms


def test_empty_input_gives_empty_alarms(spark):
    df = frame(spark, [])
    assert poisson_alarms(df).collect() == [] and stddev_alarms(df).collect() == []
    assert clean_readings(df, CAMPUS).count() == 0


def test_grouped_alarms_use_their_own_background(spark):
    df = frame(spark, [("a", 1.0, 1.0, g, 1) for g in (1, 1, 3, 11)] + [("b", 1.0, 1.0, g, 1) for g in (100, 100)])
    got = poisson_alarms(df, by=["detector_id"]).collect()
    assert [(r.detector_id, r.gamma_cps) for r in got] == [("a", 11)]


@pytest.mark.parametrize("tz", ["UTC", "America/Chicago", "Asia/Tokyo"])
def test_labels_do_not_depend_on_session_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(1457676000,), (315532800 * 1000,)], ["time_s"])
        r = df.select(day_label("time_s").alias("d"), time_label("time_s").alias("t"),
                      time_label("time_s", "America/Chicago").alias("tl"),
                      local_date("time_s", "America/Chicago").alias("ld")).collect()
        assert (r[0].d, r[0].t, r[0].tl, r[0].ld) == ("11-03-2016 ", "06:00:00", "00:00:00", dt.date(2016, 3, 11))
        assert r[1].d is None and r[1].t is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_daylight_saving_day_has_23_hours(spark):
    df = spark.createDataFrame([(dt.date(2016, 3, 13),), (dt.date(2016, 3, 12),)], ["day"])
    start, end = day_bounds("day", "America/Chicago")
    got = [r.n for r in df.select((end - start).alias("n")).collect()]
    assert got == [23 * 3600, 24 * 3600]


def test_rounding_is_half_away_from_zero_on_decimal_value(spark):
    df = spark.createDataFrame([(40.123455,), (-88.223755,), (40.1,)], ["v"])
    assert [r.r for r in df.select(round_coordinate("v").alias("r")).collect()] == [40.12346, -88.22376, 40.1]


def test_grid_key_truncates_unless_floor(spark):
    df = spark.createDataFrame([(-0.00015,), (0.0009999999,)], ["v"])
    r = df.select(grid_key("v", 0.0, 0.0005).alias("t"), grid_key("v", 0.0, 0.0005, "floor").alias("f")).collect()
    assert (r[0].t, r[0].f) == (0, -1) and (r[1].t, r[1].f) == (1, 1)


def test_top_detectors_ties_by_id(spark):
    df = frame(spark, [("b", 1.0, 1.0, 1, 1), ("a", 1.0, 1.0, 1, 1), ("c", 1.0, 1.0, 1, 1), ("c", 1.0, 1.0, 1, 1)])
    assert [(r.rank, r.detector_id) for r in top_detectors(df, 2).collect()] == [(1, "c"), (2, "a")]


def test_iqr_fence_interpolates(spark):
    df = frame(spark, [("a", 1.0, 1.0, g, 1) for g in (1, 2, 3, 4, 100)])
    r = iqr_fence(df, by=["detector_id"]).collect()[0]
    assert (r.q1, r.q3, r.upper_fence, r.above) == (2.0, 4.0, 7.0, 1)


def test_sampling_is_reproducible_and_independent_of_partitioning(spark):
    base = spark.range(20000).select((F.col("id") % 5000).alias("v"))  # repeated rows on purpose
    a = sorted(r.v for r in sample_rows(base.repartition(3), 0.1, 1234).collect())
    b = sorted(r.v for r in sample_rows(base.repartition(11), 0.1, 1234).collect())
    assert a == b
    n, k = 20000, len(a)
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    counts = {r.fraction: r for r in sample_counts(base, [0.1, 0.01], 1234).collect()}
    assert counts[0.1].sampled == k and counts[0.1].eligible == n


def test_lattice_and_transect(spark):
    assert lattice(spark, (40.109028, 40.111495), (-88.23033, -88.228137), 0.001).count() == 9
    assert transect(spark, (40.109028, 40.111495), (-88.23033, -88.228137), 0.001).count() == 3
    assert lattice(spark, (40.109028, 40.116430), (-88.23033, -88.223750), 0.0001).count() == 75 * 66


# Made-up upload lines covering each validity rule.
LINES = [
    ("f", 1, "RD-1,40.1,-88.2,30,1,1457676000"),
    ("f", 2, " \"RD-2\" , 40.1 ,-88.2, 30 ,1, 1457676000\r"),
    ("f", 3, "detector,lat,lon,gamma,neutron,time"),
    ("f", 4, "   "),
    ("f", 5, "RD-1,40.1,-88.2,30,1"),
    ("f", 6, "RD-1,NaN,-88.2,30,1,1457676000"),
    ("f", 7, "RD-1,40.1,-88.2,30,1,1457676000000"),
    ("f", 8, "RD-1,95.0,-88.2,30,1,1457676000"),
    ("f", 9, ",40.1,-88.2,30,1,1457676000"),
    ("f", 10, "RD-1,40.1,-88.2,-1,n/a,1457676000"),
    ("f", 11, "RD-1,40.1,-88.2,-1,0,1457676000," + ",".join(str(c % 7) for c in range(4097))),
    ("f", 12, "RD-1,40.1,-88.2,-1,0,1457676000," + ",".join(str(c % 7) for c in range(4096))),
    ("f", 13, "RD-1,40.1,-88.2,3000000000,0,1457676000"),
]


def test_upload_line_rules(spark):
    lines = spark.createDataFrame(LINES, ["file_path", "line_no", "line"])
    got = {r.line_no: r for r in parse_lines(lines).collect()}
    reasons = {n: r.reason for n, r in got.items()}
    assert reasons == {1: None, 2: None, 3: "bad_number", 4: "blank", 5: "field_count", 6: "bad_number",
                       7: "out_of_range", 8: "out_of_range", 9: "bad_number", 10: "bad_number", 11: None,
                       12: "field_count", 13: "bad_number"}
    assert got[2].detector_id == "RD-2" and got[2].gamma_cps == 30
    assert got[11].gamma_cps == -1 and len(got[11].spectrum) == 4097 and got[11].spectrum[8] == 1
    assert got[1].spectrum is None


def test_upload_files_round_trip(spark):
    d = tempfile.mkdtemp(prefix="gammamap-up-")
    with open(os.path.join(d, "b1.csv"), "w") as fh:
        fh.write("RD-1,40.1,-88.2,30,1,1457676000\n\nRD-1,40.2,-88.2,31,1,1457676001\n")
    lines = read_upload_files(spark, d).collect()
    assert [(r.line_no, r.line) for r in sorted(lines, key=lambda r: r.line_no)] == [
        (1, "RD-1,40.1,-88.2,30,1,1457676000"), (2, ""), (3, "RD-1,40.2,-88.2,31,1,1457676001")]


def test_csv_scans(spark):
    d = tempfile.mkdtemp(prefix="gammamap-csv-")
    with open(os.path.join(d, "r.csv"), "w") as fh:
        fh.write("RD-1,40.1,-88.2,30,1,1457676000,0,1,2\nRD-2,40.3,-88.4,n/a,1,1457676001,0,1,2\n")
    rows = read_csv(spark, d).collect()
    assert rows[0].gamma_cps == 30 and rows[1].gamma_cps is None
    pts = read_points(spark, d, offset=1).collect()
    assert (pts[0].x, pts[0].y) == (-88.2, 40.1)
    rects = read_rectangles(spark, d, offset=1).collect()
    assert (rects[0].min_x, rects[0].max_x, rects[0].min_y, rects[0].max_y) == (30.0, 40.1, -88.2, 1.0)


def test_text_sink_writes_brackets_and_nulls(spark):
    d = tempfile.mkdtemp(prefix="gammamap-txt-")
    df = spark.createDataFrame([(1.5, None, 3)], "a double, b double, c int")
    write_rows_text(df, os.path.join(d, "out"))
    assert [r.value for r in spark.read.text(os.path.join(d, "out")).collect()] == ["[1.5,null,3]"]


def test_store_round_trip_is_idempotent(spark, odd_root):
    d = tempfile.mkdtemp(prefix="gammamap-store-")
    rows = store_rows(spark.read.parquet(f"{odd_root}/readings.parquet"))
    write_store(rows, os.path.join(d, "s"))
    first = sorted(map(tuple, read_store(spark, os.path.join(d, "s")).select(*rows.columns).collect()), key=repr)
    write_store(rows, os.path.join(d, "s"))
    second = sorted(map(tuple, read_store(spark, os.path.join(d, "s")).select(*rows.columns).collect()), key=repr)
    assert first == second and len(first) == rows.count()


def test_blur_keeps_mass_away_from_edges(spark):
    px = spark.createDataFrame([(50, 50, 3.0), (0, 0, 1.0)], ["px", "py", "value"])
    out = raster.blur(px, 100, 100, 5)
    total = out.agg(F.sum("value")).collect()[0][0]
    w = raster.gaussian_weights(5)
    corner = sum(w[5:]) ** 2
    assert math.isclose(total, 3.0 + corner, rel_tol=1e-9)


def test_colorize_and_overlay(spark):
    back = spark.createDataFrame([(0, 0, 2.0), (1, 0, 1.0), (2, 0, 0.001)], ["px", "py", "value"])
    col = {(r.px, r.py): r.a for r in raster.colorize(back).collect()}
    assert col == {(0, 0): 255, (1, 0): 128}
    front = spark.createDataFrame([(1, 0, 255, 255, 255, 255)], "px int, py int, r int, g int, b int, a int")
    out = {(r.px, r.py): (r.r, r.g, r.b, r.a) for r in raster.overlay(raster.colorize(back), front).collect()}
    assert out == {(0, 0): (0, 255, 0, 255), (1, 0): (255, 255, 255, 255)}


def test_rectangle_coverage_matches_explicit_cells(spark):
    ext = raster.Extent(0.0, 0.0, 10.0, 10.0)
    rects = spark.createDataFrame([(0.0, 0.0, 2.5, 2.5), (2.0, 2.0, 2.0, 2.0), (-5.0, 8.0, 20.0, 30.0)],
                                  ["min_x", "min_y", "max_x", "max_y"])
    got = {(r.px, r.py): r.rectangles for r in raster.rasterize_rectangles(spark, rects, ext, 10, 10).collect()}
    want = {}
    for x0, y0, x1, y1 in [(0, 0, 2.5, 2.5), (2, 2, 2, 2), (0, 8, 10, 10)]:
        c0, c1 = min(int(x0), 9), min(int(x1), 9)
        r0, r1 = min(int(10 - y1), 9), min(int(10 - y0), 9)
        for px in range(c0, c1 + 1):
            for py in range(r0, r1 + 1):
                want[(px, py)] = want.get((px, py), 0) + 1
    assert got == want


def test_box_is_frozen():
    with pytest.raises(Exception):
        Box(0, 1, 0, 1).lat_lo = 2


def test_sampling_of_file_rows_uses_their_position(spark):
    d = tempfile.mkdtemp(prefix="gammamap-sample-")
    # Every row repeated three times, so only the position tells copies apart.
    spark.range(3000).select((F.col("id") % 1000).alias("v")).coalesce(1).write.parquet(os.path.join(d, "t"))
    t = spark.read.parquet(os.path.join(d, "t"))
    a = sorted(r.v for r in sample_rows(t, 0.2, 1234).collect())
    b = sorted(r.v for r in sample_rows(t.filter(F.col("v") >= 0), 0.2, 1234).collect())
    assert a == b
    assert abs(len(a) - 600) <= 4 * math.sqrt(0.16 * 3000)
    assert len(set(a)) < len(a)
    plan = sample_rows(t, 0.2, 1234)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
