"""Alarm episodes, detector states, background changes, spectra, archives and image tiles against plain versions."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gammamap.plans import alarms, heatmaps, ingest, raster, registry
from gammamap.sources.csv import read_reading_lines, write_reading_lines
from gammamap.sources.tables import READINGS, load_table, readings

GOOD = (946684800, 4102444800)


@pytest.fixture(params=["sf001_root", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def test_alarm_episodes(spark, root):
    rows = alarms.campus_clean(spark, root).select("detector_id", "time_s", "gamma_cps", "lat", "lon").collect()
    mean = sum(r.gamma_cps for r in rows) / max(len(rows), 1)
    hot = defaultdict(list)
    for r in rows:
        if r.gamma_cps > mean + 3 * math.sqrt(mean) and GOOD[0] <= r.time_s < GOOD[1]:
            hot[r.detector_id].append(r)
    want = []
    for detector, own in hot.items():
        own.sort(key=lambda r: r.time_s)
        runs = [[own[0]]]
        for r in own[1:]:
            runs[-1].append(r) if r.time_s - runs[-1][-1].time_s <= 60 else runs.append([r])
        for run in runs:
            top = min(run, key=lambda r: (-r.gamma_cps, r.time_s, r.lat, r.lon))
            want.append((detector, run[0].time_s, run[-1].time_s, len(run), top.gamma_cps, top.lat, top.lon))
    assert sorted(map(tuple, alarms.alarm_episodes(spark, root).collect())) == sorted(want)


def test_detector_state(spark, root):
    told = lambda s: s.strip().lower()
    log = defaultdict(dict)
    for e in load_table(spark, root, "detector_events").withColumn("us", F.unix_micros("event_ts")).collect():
        log[told(e.detector_id)][e.us, e.event_id] = (e.event_id, e.model, e.firmware, e.gain, told(e.action) == "retire")
    want = []
    for r in readings(spark, root).select("detector_id", "lat", "lon", "gamma_cps", "time_s").collect():
        known = [k for k in log[told(r.detector_id)] if k[0] <= r.time_s * 1_000_000] if GOOD[0] <= r.time_s < GOOD[1] else []
        want.append((*r, *(log[told(r.detector_id)][max(known)] if known else (None,) * 5)))
    got = registry.readings_with_detector_state(spark, root).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_cell_background_changes(spark, root):
    rows = heatmaps.cell_background_changes(spark, root).collect()
    assert rows
    cells = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.day):
        before = cells[r.lat_key, r.lon_key]
        if before:
            expected = r.readings * sum(b.counts for b in before) / sum(b.readings for b in before)
            assert r.expected == pytest.approx(expected) and r.raised == (r.counts > r.expected + 3 * math.sqrt(r.expected))
        else:
            assert r.expected is None and r.raised is None
        before.append(r)


def test_source_spectra(spark, root):
    rows = alarms.source_spectra(spark, root).collect()
    kept = readings(spark, root).filter(
        "spectrum is not null and lat > 40.109028 and lat < 40.116430 and lon > -88.230338 and lon < -88.222401").select("spectrum").collect()
    assert len(rows) == load_table(spark, root, "source_sites").count() + 1
    assert sum(r.spectra for r in rows) == len(kept)
    total = np.zeros(4097, np.int64)
    for r in kept:
        part = np.array([c or 0 for c in r.spectrum[:4097]], np.int64)
        total[:len(part)] += part
    assert all(len(r.spectrum) == 4097 for r in rows)
    assert (np.sum([r.spectrum for r in rows], axis=0) == total).all()


def test_csv_archive_gives_every_value_back(spark, root):
    cols = ["detector_id", "lat", "lon", "gamma_cps", "neutron_cps", "time_s", "spectrum"]
    want = readings(spark, root).select(cols).withColumn("spectrum", F.when(F.size("spectrum") > 0, F.col("spectrum")))
    got = ingest.raw_csv_archive(spark, root)
    assert got.columns == cols and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_csv_archive_of_odd_text(spark, tmp_path):
    # Made-up ids with everything that could break a field or a line.
    ids = ["", " RD 1 ", 'a,"b"\\', "x\ny\r", "é🙂%20+"]
    rows = [(i, 0.1 + 0.2, None, None, 1, 5, None, None, [1, None, -3] if n % 2 else [None]) for n, i in enumerate(ids)]
    write_reading_lines(spark.createDataFrame(rows, READINGS), str(tmp_path / "lines"))
    got = read_reading_lines(spark, str(tmp_path / "lines")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((*r[:6], r[8])) for r in rows)


def test_image_tiles_give_the_image_back(spark, sf001_root):
    tiles = raster.map_image_tiles(spark, sf001_root).collect()
    assert len(tiles) == 24
    image = np.zeros((600, 1000, 4), int)
    for t in tiles:
        if t.image == "density":
            part = np.array(t.rgba).reshape(t.height, t.width, 4)
            image[256 * t.tile_y:256 * t.tile_y + t.height, 256 * t.tile_x:256 * t.tile_x + t.width] = part
    want = np.zeros_like(image)
    for p in raster.density_map(spark, sf001_root).collect():
        want[p.py, p.px] = p.r, p.g, p.b, p.a
    assert (image == want).all()


def test_day_folders_do_not_share_draws(spark, sf001_root, tmp_path):
    from gammamap.operators.sampling import sample_rows
    from gammamap.sources.store import read_store, store_rows, write_store
    write_store(store_rows(readings(spark, sf001_root)), str(tmp_path / "store"))
    stored = read_store(spark, str(tmp_path / "store"))
    n, kept = stored.count(), sample_rows(stored, 0.1).count()
    assert abs(kept - 0.1 * n) <= 4 * math.sqrt(0.09 * n)


def test_line_ends_and_white_space(spark):
    from gammamap.functions.values import normalize_condition
    from gammamap.sources.uploads import parse_lines
    # Made-up lines: one carriage return is dropped, a second one spoils the last field.
    lines = [("RD-1,40.1,-88.2,30,1,1457700000\r",), ("RD-1,40.1,-88.2,30,1,1457700000\r\r",), ("RD-1,40.1,-88.2,30\r,1,1457700000",)]
    assert [r.valid for r in parse_lines(spark.createDataFrame(lines, "line string")).collect()] == [True, False, False]
    sky = spark.createDataFrame([("\tclear\n",)], "c string").select(normalize_condition("c", None).alias("c"))
    assert sky.first().c == "Clear"
