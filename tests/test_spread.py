"""Groupings of nearly distinct readings: a task gets a bounded number of rows, and results stay whole."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from gammamap import session
from gammamap.plans import ingest, summary
from gammamap.sources import store
from gammamap.sources.tables import READINGS

ROWS = 300


@pytest.fixture
def root(spark, tmp_path, monkeypatch):
    """Made-up readings on 30 positions, one of them stored twice, and parts of 10 rows."""
    monkeypatch.setattr(session, "GROUPED_ROWS", 10)
    at = dt.datetime(2016, 3, 11, 12)
    rows = [("a", 40.1101 + i % 30 * 1e-5, -88.2281, 40, 0, 1457697600 + i % 3 * 86400, at, i, None) for i in range(ROWS - 1)]
    spark.createDataFrame([*rows, rows[0]], READINGS).write.parquet(f"{tmp_path}/readings.parquet")
    return str(tmp_path)


def first_shuffle(df) -> str:
    """What the rows are shuffled by before any of them are grouped."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line)
    step = next(line for line in reversed(plan[:scan]) if "Exchange" in line or "Aggregate" in line)
    return re.sub(r"#\d+L?", "", step)


def test_coverage(spark, root):
    found = summary.detector_coverage(spark, root)
    assert "hashpartitioning(detector_id, place, 30)" in first_shuffle(found)
    days = [dt.date(2016, 3, d) for d in (11, 13)]
    assert [tuple(r) for r in found.collect()] == [("a", ROWS, 1, 30, 3, *days)]


def test_quality_report(spark, root):
    found = summary.reading_quality_report(spark, root)
    assert "hashpartitioning(detector_id, time_s, gamma_cps, batch_id, 30)" in first_shuffle(found)
    assert found.first()[:2] == ("a", ROWS) and found.first().repeats == 1


def test_store(spark, root):
    assert "hashpartitioning(detector_id, time_s, gamma_cps, batch_id, 30)" in first_shuffle(ingest.readings_store(spark, root))
    assert ingest.build_store(spark, root).count() == ROWS - 1


def test_incremental_load(spark, root, monkeypatch):
    parts = []
    write = store.write_store
    monkeypatch.setattr(store, "write_store", lambda rows, *rest: (
        parts.append(rows._jdf.queryExecution().executedPlan().toString()), write(rows, *rest)))
    assert ingest.readings_incremental_load(spark, root).count() == ROWS - 1
    assert len(parts) == 1 and re.search(r"hashpartitioning\(detector_id.*, 30\), REPARTITION_BY_NUM", parts[0])


def rows_in_files(df) -> int:
    """Rows of the largest file that ``df`` is read from."""
    return df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]


def test_tasks_write_few_rows(spark, root, monkeypatch):
    # 100 rows fall on each of three days.  Batches are looked up in parts, as they outnumber a part's rows.
    monkeypatch.setattr(store, "GROUPED_ROWS", 10)
    loaded = ingest.readings_incremental_load(spark, root)
    assert loaded.count() == ROWS - 1 and rows_in_files(loaded) <= 30
    assert rows_in_files(ingest.build_store(spark, root)) <= 30
