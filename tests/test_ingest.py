"""Upload parsing against a plain-Python parser, sinks, the store loader and registry merges."""

import math
import re
import tempfile

from pyspark.sql import functions as F

from gammamap.operators.registry import current_registry, merge_history, merge_registry, registry_history
from gammamap.plans import alarms, heatmaps, ingest, registry
from gammamap.sources import store
from gammamap.sources.store import read_latest
from gammamap.sources.tables import load_table, readings
from gammamap.sources.uploads import ingest_uploads

INT = re.compile(r"^[+-]?[0-9]+\Z")
DBL = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\Z")


def _field(f):
    f = f.strip(" ")
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        f = f[1:-1]
    return f


def _int(f, lo=-2 ** 31, hi=2 ** 31 - 1):
    if not INT.match(f):
        return None
    v = int(f)
    return v if lo <= v <= hi else None


def _dbl(f):
    if not DBL.match(f):
        return None
    v = float(f)
    return v if math.isfinite(v) else None


def parse_line(line):
    """Plain-Python statement of the validity rules: (reason, parsed fields)."""
    text = line[:-1] if line.endswith("\r") else line
    if text.strip(" ") == "":
        return "blank", None
    f = [_field(x) for x in text.split(",")]
    if len(f) not in (6, 4103):
        return "field_count", None
    lat, lon = _dbl(f[1]), _dbl(f[2])
    g, n = _int(f[3]), _int(f[4])
    t = _int(f[5], -2 ** 63, 2 ** 63 - 1)
    ch = [_int(c) for c in f[6:]] if len(f) == 4103 else None
    if f[0] == "" or None in (lat, lon, g, n, t) or (ch is not None and None in ch):
        return "bad_number", None
    if not (-90 <= lat <= 90 and -180 <= lon <= 180 and 946684800 <= t < 4102444800):
        return "out_of_range", None
    return None, (f[0], lat, lon, g, n, t, ch)


def test_parse_equals_plain_python(spark, odd_root, sf001_root):
    for root in (odd_root, sf001_root):
        lines = load_table(spark, root, "upload_lines").collect()
        want_valid, want_bad = {}, {}
        for r in lines:
            reason, vals = parse_line(r.line)
            if reason is None:
                want_valid[(r.file_path, r.line_no)] = vals
            else:
                want_bad[(r.file_path, r.line_no)] = reason
        got_valid = {(r.file_path, r.line_no): (r.detector_id, r.lat, r.lon, r.gamma_cps, r.neutron_cps,
                                                 r.time_s, None if r.spectrum is None else list(r.spectrum))
                     for r in ingest.parse_upload_lines(spark, root).collect()}
        got_bad = {(r.file_path, r.line_no): r.reason for r in ingest.upload_line_quarantine(spark, root).collect()}
        assert got_valid == want_valid
        assert got_bad == want_bad


def test_ingest_writes_both_tables(spark, odd_root):
    d = tempfile.mkdtemp(prefix="gammamap-ingest-")
    ingest_uploads(load_table(spark, odd_root, "upload_lines"), f"{d}/readings", f"{d}/quarantine")
    n_lines = load_table(spark, odd_root, "upload_lines").count()
    assert spark.read.parquet(f"{d}/readings").count() + spark.read.parquet(f"{d}/quarantine").count() == n_lines


def test_text_reports(spark, odd_root):
    d = tempfile.mkdtemp(prefix="gammamap-text-")
    alarms.write_alarm_report(spark, odd_root, f"{d}/alarms")
    lines = [r.value for r in spark.read.text(f"{d}/alarms").collect()]
    assert len(lines) == alarms.alarm_report(spark, odd_root).count()
    assert all(v.startswith("[") and v.endswith("]") and v.count(",") == 4 for v in lines)
    heatmaps.write_detector_heat_map(spark, odd_root, f"{d}/cells")
    cells = [r.value for r in spark.read.text(f"{d}/cells").collect()]
    assert all(v.count(",") == 2 for v in cells)


def test_incremental_load_resumes_and_skips_seen_batches(spark, odd_root):
    d = tempfile.mkdtemp(prefix="gammamap-inc-")
    r = readings(spark, odd_root)
    n_batches = r.select("batch_id").distinct().count()
    first = store.load_increment(spark, r, f"{d}/store", f"{d}/ledger", max_batches=3)
    assert first == min(3, n_batches)
    store.load_all(spark, r, f"{d}/store", f"{d}/ledger", batches_per_run=max(1, n_batches // 3))
    assert store.load_increment(spark, r, f"{d}/store", f"{d}/ledger") == 0
    got = store.read_loaded(spark, f"{d}/store", f"{d}/ledger").drop("day")
    assert got.count() == r.distinct().count()
    assert got.exceptAll(r.distinct()).count() == 0


def test_incremental_load_ignores_what_a_stopped_run_left(spark, odd_root):
    d = tempfile.mkdtemp(prefix="gammamap-inc2-")
    r = readings(spark, odd_root)
    store.load_increment(spark, r, f"{d}/store", f"{d}/ledger", max_batches=2)
    # Half of the remaining rows, written by a load that never reached the ledger.
    store.write_store(store.store_rows(r.filter("batch_id % 2 = 0")), f"{d}/store/load=stopped")
    store.load_all(spark, r, f"{d}/store", f"{d}/ledger")
    got = store.read_loaded(spark, f"{d}/store", f"{d}/ledger").drop("day")
    assert got.count() == r.distinct().count()
    assert got.exceptAll(r.distinct()).count() == 0


def test_registry_upsert_is_idempotent_and_keeps_others(spark, odd_root):
    d = tempfile.mkdtemp(prefix="gammamap-reg-")
    base = f"{d}/registry"
    current = registry.detector_registry_current(spark, odd_root)
    extra = current.limit(1).withColumn("detector_id", F.lit("RD-ONLY-IN-TABLE"))
    extra.write.parquet(f"{base}/version=0")
    registry.upsert_registry(spark, odd_root, base)
    first = sorted(map(repr, read_latest(spark, base).collect()))
    registry.upsert_registry(spark, odd_root, base)
    second = sorted(map(repr, read_latest(spark, base).collect()))
    assert first == second
    ids = {r.detector_id for r in read_latest(spark, base).collect()}
    assert "RD-ONLY-IN-TABLE" in ids and len(ids) == current.count() + 1


def test_history_merge_of_late_events_equals_full_history(spark, odd_root):
    events = load_table(spark, odd_root, "detector_events")
    early = events.filter(F.col("event_id") % 2 == 0)
    late = events.filter(F.col("event_id") % 2 == 1)
    merged = merge_history(registry_history(early), late)
    full = registry_history(events)
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, full.select(*merged.columns).collect()))


def test_history_merge_resumes_and_ignores_copies(spark, odd_root, tmp_path):
    full = sorted(map(repr, registry.detector_registry_history(spark, odd_root).collect()))
    for batches in (1, 4):
        # The second run offers the whole log again to a history that has it.
        for _ in range(2):
            merged = registry.registry_history_merge(spark, odd_root, f"{tmp_path}/history-{batches}", batches)
            assert sorted(map(repr, merged.collect())) == full


def test_registry_merge_keeps_newer_state(spark, odd_root):
    events = load_table(spark, odd_root, "detector_events")
    whole = current_registry(events)
    middle = events.agg(F.percentile_approx("event_ts", 0.5)).first()[0]
    merged = merge_registry(whole, current_registry(events.where(F.col("event_ts") < middle)))
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, whole.collect()))


def test_store_is_the_same_after_a_rerun(spark, odd_root, tmp_path):
    path = str(tmp_path / "store")
    first, again = (ingest.build_store(spark, odd_root, path) for _ in range(2))
    plain = ingest.readings_store(spark, odd_root)
    assert again.dtypes == plain.dtypes and again.count() == first.count() == plain.count()
    assert again.exceptAll(plain).count() == again.exceptAll(first).count() == 0
