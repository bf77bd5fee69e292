"""Heat maps, tracks, tiles and geostatistics inputs against brute-force reference SQL."""

import pytest

from pyspark.sql import functions as F

from gammamap.plans import geostat, heatmaps
from tests.compare import assert_same

CASES = [
    (heatmaps.campus_heat_map, heatmaps.CAMPUS_HEAT_MAP_SQL),
    (heatmaps.heat_map_by_day, heatmaps.HEAT_MAP_BY_DAY_SQL),
    (heatmaps.detector_heat_map, heatmaps.DETECTOR_HEAT_MAP_SQL),
    (heatmaps.detector_position_means, heatmaps.DETECTOR_POSITION_MEANS_SQL),
    (heatmaps.detector_track, heatmaps.DETECTOR_TRACK_SQL),
    (heatmaps.tile_assignment, heatmaps.TILE_ASSIGNMENT_SQL),
    (geostat.kriging_sites, geostat.KRIGING_SITES_SQL),
    (geostat.pairs_within_sites, geostat.PAIRS_WITHIN_SQL),
    (geostat.empirical_variogram, geostat.EMPIRICAL_VARIOGRAM_SQL),
    (geostat.variogram_by_day, geostat.VARIOGRAM_BY_DAY_SQL),
    (geostat.nearest_sites, geostat.NEAREST_SITES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001_root, duck_sf001, fn, sql):
    assert_same(fn(spark, sf001_root), duck_sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, fn, sql):
    assert_same(fn(spark, odd_root), duck_odd, sql)


def test_track_buckets_follow_the_time_and_stay_few(spark):
    # Made-up times: seconds, a day in milliseconds, microseconds, and the limits between them.
    times = [-5, 0, 1_520_000_000, 4_102_444_799, 4_102_444_800, *range(1_520_000_000_000, 1_520_086_400_000, 500_000),
             4_102_444_799_999, 4_102_444_800_000, 1_520_000_000_000_000]
    rows = spark.createDataFrame([(t,) for t in times], "t long").select("t", heatmaps._track_bucket(F.col("t"))).collect()
    buckets = [b for _, b in sorted(rows)]
    assert buckets == sorted(buckets)
    assert len(set(buckets[5:-3])) <= 25
