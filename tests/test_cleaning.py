"""Repaired readings, candidate sources, sensitivities and corrected edge cases against plain versions."""

import math
from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from gammamap.operators.cells import connected_cells
from gammamap.operators.registry import registry_history
from gammamap.operators.sensitivity import relative_sensitivity
from gammamap.plans import alarms, heatmaps, ingest, summary
from gammamap.sources.tables import READINGS, load_table, readings
from tests.compare import assert_same


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_root"), request.getfixturevalue(f"duck_{request.param}")


def test_clean_readings(spark, tables, tmp_path):
    root, duck = tables
    clean = ingest.clean_readings(spark, root, f"{tmp_path}/a")
    assert_same(clean, duck, ingest.CLEAN_READINGS_SQL)
    report = spark.read.parquet(f"{tmp_path}/a/report").first()
    assert (report.clean, sum(report)) == (clean.count(), readings(spark, root).count())
    quarantine = spark.read.parquet(f"{tmp_path}/a/quarantine")
    assert quarantine.count() == report.quarantined and quarantine.columns == [*READINGS.names, "reason"]
    clean.write.parquet(f"{tmp_path}/again/readings.parquet")
    again = ingest.clean_readings(spark, f"{tmp_path}/again", f"{tmp_path}/b")
    assert again.exceptAll(clean).count() == 0 and again.count() == clean.count()


def test_candidate_sources(spark, tables):
    root, _ = tables
    rows = alarms.campus_clean(spark, root).collect()
    mean = sum(r.gamma_cps for r in rows) / len(rows)
    cells = defaultdict(list)
    for r in rows:
        cells[math.floor((r.lat - 40.109028) / 0.0001), math.floor((r.lon + 88.230338) / 0.0001)].append(r)
    hot = {c: median(r.gamma_cps for r in own) for c, own in cells.items()}
    left = {c for c, m in hot.items() if m > mean + 3 * math.sqrt(mean)}
    want = {}
    while left:
        group = {left.pop()}
        while near := {c for c in left if any(max(abs(c[0] - g[0]), abs(c[1] - g[1])) == 1 for g in group)}:
            group |= near
            left -= near
        own = [r for c in group for r in cells[c]]
        weight = sum(r.gamma_cps for r in own)
        top = min(group, key=lambda c: (-hot[c], c))
        want[top] = (hot[top], len(group), len(own), len({r.detector_id for r in own}),
                     sum(r.lat * r.gamma_cps for r in own) / weight, sum(r.lon * r.gamma_cps for r in own) / weight)
    got = {(r.lat_key, r.lon_key): r for r in alarms.candidate_sources(spark, root).collect()}
    assert set(got) == set(want)
    sites = load_table(spark, root, "source_sites").collect()
    for key, r in got.items():
        assert tuple(r)[2:8] == pytest.approx(want[key])
        scale = 111320 * math.cos(math.radians(40.109028))
        near = min(((math.hypot((s.lon - r.lon) * scale, (s.lat - r.lat) * 111320), s.site_id) for s in sites), default=(99, 0))
        assert r.site_id == (near[1] if near[0] < 50 else None)


def test_cells_that_touch_are_one_part(spark):
    cells = [(0, 0), (1, 1), (2, 0), (5, 5), (5, 6), (-3, 9)]
    found = {(r.y, r.x): r.part for r in connected_cells(spark.createDataFrame(cells, "y int, x int"), "y", "x").collect()}
    assert found[0, 0] == found[1, 1] == found[2, 0] and found[5, 5] == found[5, 6] and len(set(found.values())) == 3
    assert connected_cells(spark.createDataFrame([], "y int, x int"), "y", "x").count() == 0


def solved(counts):
    """Sensitivities by scaling rows and columns in turn; ``counts`` maps (detector, cell) to (n, y)."""
    s, b = {d: 1.0 for d, _ in counts}, {}
    for _ in range(20_000):
        for one, other, at in ((b, s, 1), (s, b, 0)):
            total, expected = defaultdict(float), defaultdict(float)
            for key, (n, y) in counts.items():
                total[key[at]] += y
                expected[key[at]] += n * other[key[1 - at]]
            one.update({k: total[k] / expected[k] for k in total})
    return s


def test_sensitivity_solves_the_balance(spark):
    rng = np.random.default_rng(4)
    rows = [(f"d{d}", int(rng.poisson(20 * (1 + d / 9)) + 1), c, 0) for d in range(7) for c in range(6) if (d < 5) == (c < 4) and (d + c) % 3
            for _ in range(rng.integers(1, 9))] + [("alone", 30, 50, 1)]
    counts = defaultdict(lambda: (0, 0))
    for d, g, c, _ in rows:
        counts[d, c] = counts[d, c][0] + 1, counts[d, c][1] + g
    want = solved(counts)
    got = {r.detector_id: r for r in relative_sensitivity(spark.createDataFrame(rows, "detector_id string, gamma_cps int, lat_key int, lon_key int"), ["lat_key", "lon_key"]).collect()}
    assert set(got) == set(want) and got["alone"].sensitivity == pytest.approx(1) and got["alone"].group_detectors == 1
    for a in ("d0", "d5"):
        group = [d for d in want if d != "alone" and (d < "d5") == (a < "d5")]
        shared = {d: got[d].sensitivity / want[d] for d in group if got[d].group_detectors == got[a].group_detectors}
        assert max(shared.values()) == pytest.approx(min(shared.values()), rel=1e-6)


def test_sensitivity_of_the_network(spark, tables):
    rows = heatmaps.detector_sensitivity(spark, tables[0]).collect()
    assert rows and all(r.sensitivity > 0 for r in rows)
    assert sum(r.sensitivity * r.readings for r in rows) == pytest.approx(sum(r.readings for r in rows))


def made_up(spark, path, rows):
    """A readings table of made-up rows that differ in the given fields only."""
    base = dict(detector_id="RD-1", lat=40.11, lon=-88.228, gamma_cps=30, neutron_cps=1, time_s=1457676000, upload_ts=None, batch_id=1, spectrum=None)
    spark.createDataFrame([tuple({**base, **r}[c] for c in READINGS.names) for r in rows], READINGS).write.parquet(f"{path}/readings.parquet")


def test_episodes_end_after_the_gap(spark, tmp_path):
    quiet = [{"gamma_cps": 10, "time_s": 1457676000 + i} for i in range(300)]
    made_up(spark, tmp_path, quiet + [{"gamma_cps": 500, "time_s": 1457680000 + t} for t in (0, 60, 121)])
    assert sorted(r.alarms for r in alarms.alarm_episodes(spark, str(tmp_path)).collect()) == [1, 2]


def test_spectra_that_differ_in_nulls_are_no_repeats(spark, tmp_path):
    made_up(spark, tmp_path, [{"spectrum": s} for s in (None, [], [None], [1, None, 2], [1, 2, None], [1, 2, None])])
    assert summary.reading_quality_report(spark, str(tmp_path)).first().repeats == 1


def test_white_space_around_actions(spark):
    events = spark.createDataFrame([(1, "RD-1", "2016-01-01", " Retire\t\n")], "event_id long, detector_id string, t string, action string").selectExpr(
        "event_id", "detector_id", "timestamp(t) AS event_ts", "action", *[f"'x' AS {c}" for c in ("model", "firmware", "phone_model", "owner", "gain")])
    assert registry_history(events).first().action == "retire"
