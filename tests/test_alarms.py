"""Alarm analyses against their reference SQL, on the scale tables and the odd tables."""

import pytest

from gammamap.plans import alarms
from tests.compare import assert_same

CASES = [
    (alarms.alarm_report, alarms.ALARM_REPORT_SQL),
    (alarms.stddev_alarm_report, alarms.STDDEV_ALARM_REPORT_SQL),
    (alarms.alarm_comparison, alarms.ALARM_COMPARISON_SQL),
    (alarms.background_by_day, alarms.BACKGROUND_BY_DAY_SQL),
    (alarms.alarms_by_detector_day, alarms.ALARMS_BY_DETECTOR_DAY_SQL),
    (alarms.alarm_density_grid, alarms.ALARM_DENSITY_GRID_SQL),
    (alarms.alarm_site_attribution, alarms.ALARM_SITE_ATTRIBUTION_SQL),
    (alarms.unexplained_hot_cells, alarms.UNEXPLAINED_HOT_CELLS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001_root, duck_sf001, fn, sql):
    assert_same(fn(spark, sf001_root), duck_sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, fn, sql):
    assert_same(fn(spark, odd_root), duck_odd, sql)
