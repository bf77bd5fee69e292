"""Held-out checks, samples with replacement and long-range variograms against plain versions."""

import math
import random

import numpy as np
import pytest

from gammamap.operators import variogram
from gammamap.operators.sampling import bootstrap_copies, sample_rows
from gammamap.plans import geostat, sampling, validation
from tests.compare import assert_same


def test_heat_map_cell_size(spark, sf001_root, duck_sf001, odd_root, duck_odd):
    assert_same(validation.heat_map_cell_size(spark, sf001_root), duck_sf001, validation.HEAT_MAP_CELL_SIZE_SQL)
    assert_same(validation.heat_map_cell_size(spark, odd_root), duck_odd, validation.HEAT_MAP_CELL_SIZE_SQL)


def test_bootstrap_sets_follow_the_poisson_law_in_any_partitions(spark, sf001_root):
    n = sampling.eligible_day(spark, sf001_root).count()
    rows = sampling.bootstrap_training_sets(spark, sf001_root).collect()
    assert len(rows) == 10 * n
    for k in range(10):
        copies = [r.copies for r in rows if r.set_no == k]
        assert len(copies) == n and abs(sum(copies) - n) <= 5 * math.sqrt(n)
        assert abs(copies.count(0) - math.exp(-1) * n) <= 2.5 * math.sqrt(n)
    df = spark.createDataFrame([(i % 40, None if i % 3 else "a") for i in range(300)], "a int, b string")
    draw = lambda d, seed=5: sorted(map(str, bootstrap_copies(d, 3, seed).collect()))
    assert draw(df) == draw(df.orderBy("b").coalesce(1)) == draw(df.repartition(7)) != draw(df, 6)


def test_sampling_with_replacement_repeats_rows_alike_in_any_partitions(spark):
    df = spark.range(4000).selectExpr("id % 3000 AS id")
    taken = [sorted(r.id for r in sample_rows(d, 1.5, replace=True).collect()) for d in (df, df.repartition(3))]
    assert taken[0] == taken[1] and abs(len(taken[0]) - 6000) < 400 and max(map(taken[0].count, range(50))) > 2


@pytest.mark.parametrize("paired", [10_000, 10])
def test_long_range_variogram(spark, monkeypatch, paired):
    monkeypatch.setattr(variogram, "PAIRED_SITES", paired)
    rng = np.random.default_rng(2)
    x, y = rng.uniform(0, 560, 3000), np.concatenate([rng.uniform(0, 820, 2000), rng.normal(300, 20, 1000)])
    z = 20 + np.sin(x / 90) * 3 + rng.normal(0, 1, 3000)
    sites = spark.createDataFrame(list(zip(map(float, y), map(float, x), map(float, x), map(float, y), map(float, z))),
                                  "lat double, lon double, x double, y double, z double")
    got = {r.bin: r for r in variogram.long_range_variogram(sites, 500.0, 50).collect()}
    a, b = np.triu_indices(3000, 1)
    d, g = np.hypot(x[a] - x[b], y[a] - y[b]), (z[a] - z[b]) ** 2
    assert sorted(got) == list(range(50))
    for k, r in got.items():
        at = (d >= 10 * k) & (d < 10 * k + 10)
        tolerance = 1e-9 if paired > 3000 else 0.02
        assert (r.pairs, r.mean_distance, r.gamma) == pytest.approx((at.sum(), d[at].mean(), g[at].mean() / 2), rel=tolerance)


def test_long_range_variogram_of_the_kriging_day(spark, sf001_root, duck_sf001):
    sql = geostat.EMPIRICAL_VARIOGRAM_SQL.replace("distance_m / 1.0", "distance_m / 10.0").replace("distance_m < 30", "distance_m < 500")
    assert_same(geostat.long_range_variogram(spark, sf001_root), duck_sf001, sql)
