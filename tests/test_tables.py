"""Raster layers, ingestion and the registry against their reference SQL."""

import pytest

from gammamap.plans import ingest, raster, registry
from tests.compare import assert_same

CASES = [
    (raster.rasterize_points, raster.RASTERIZE_POINTS_SQL),
    (raster.mean_count_raster, raster.MEAN_COUNT_RASTER_SQL),
    (raster.footprint_rectangles, raster.FOOTPRINT_RECTANGLES_SQL),
    (raster.rasterize_footprints, raster.RASTERIZE_FOOTPRINTS_SQL),
    (ingest.readings_dedupe, ingest.READINGS_DEDUPE_SQL),
    (ingest.readings_store, ingest.READINGS_STORE_SQL),
    (ingest.readings_incremental_load, ingest.READINGS_STORE_SQL),
    (registry.detector_registry_current, registry.DETECTOR_REGISTRY_CURRENT_SQL),
    (registry.detector_registry_history, registry.DETECTOR_REGISTRY_HISTORY_SQL),
    (registry.registry_history_merge, registry.DETECTOR_REGISTRY_HISTORY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001_root, duck_sf001, fn, sql):
    assert_same(fn(spark, sf001_root), duck_sf001, sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, duck_odd, fn, sql):
    assert_same(fn(spark, odd_root), duck_odd, sql)
