"""Plan shape: filters reach the scan, needed columns only, and no cartesian joins anywhere."""

import pytest

from gammamap.__main__ import analyses
from gammamap.plans import alarms, geostat, heatmaps

STREAMS = {n for n in analyses() if n.startswith("stream_")}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_alarm_scan_is_pushed_down_and_pruned(spark, sf001_root):
    plan = _plan(alarms.alarm_report(spark, sf001_root))
    assert "PushedFilters: [IsNotNull(gamma_cps), IsNotNull(lat), IsNotNull(lon), GreaterThan(gamma_cps,0)" in plan
    assert "spectrum" not in plan and "CartesianProduct" not in plan


def test_heat_map_reads_only_its_columns(spark, sf001_root):
    plan = _plan(heatmaps.campus_heat_map(spark, sf001_root))
    assert "ReadSchema: struct<detector_id:string,lat:double,lon:double,gamma_cps:int>" in plan


def test_variogram_is_a_cell_equi_join(spark, sf001_root):
    plan = _plan(geostat.empirical_variogram(spark, sf001_root))
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name", sorted(set(analyses()) - STREAMS))
def test_no_cartesian_or_nested_loop_join(spark, sf001_root, name):
    plan = _plan(analyses()[name](spark, sf001_root))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
