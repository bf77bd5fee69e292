"""Profiles and day-level analyses against their reference SQL."""

import pytest

from gammamap.plans import daily, summary
from tests.compare import assert_same

CASES = [
    (summary.count_by_detector, summary.COUNT_BY_DETECTOR_SQL),
    (summary.top_detectors, summary.TOP_DETECTORS_SQL),
    (summary.count_by_local_day, summary.COUNT_BY_LOCAL_DAY_SQL),
    (summary.detector_profile, summary.DETECTOR_PROFILE_SQL),
    (summary.iqr_fence, summary.IQR_FENCE_SQL),
    (summary.hourly_activity, summary.HOURLY_ACTIVITY_SQL),
    (summary.detector_coverage, summary.DETECTOR_COVERAGE_SQL),
    (summary.format_readings, summary.FORMAT_READINGS_SQL),
    (summary.fill_missing_readings, summary.FILL_MISSING_READINGS_SQL),
    (summary.select_readings, summary.SELECT_READINGS_SQL),
    (summary.space_time_extract, summary.SPACE_TIME_EXTRACT_SQL),
    (summary.reading_quality_report, summary.READING_QUALITY_REPORT_SQL),
    (daily.weather_daily_labels, daily.WEATHER_DAILY_LABELS_SQL),
    (daily.daily_counts_with_weather, daily.DAILY_COUNTS_WITH_WEATHER_SQL),
    (daily.daily_report, daily.DAILY_REPORT_SQL),
    (daily.weather_background, daily.WEATHER_BACKGROUND_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001_root, duck_sf001, fn, sql):
    assert_same(fn(spark, sf001_root), duck_sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, fn, sql):
    assert_same(fn(spark, odd_root), duck_odd, sql)
