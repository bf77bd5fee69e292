"""Geostatistics operators against brute-force NumPy versions and hand-computed cases."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from gammamap.operators.neighbors import nearest_neighbors, pairs_within
from gammamap.operators.variogram import candidate_ranges, empirical_variogram, fit_variogram, spherical
from gammamap.operators import variogram
from gammamap.plans import geostat


def _points(spark, rows, cols=("lat", "lon", "x", "y", "z")):
    return spark.createDataFrame([tuple(float(v) for v in r) for r in rows], list(cols))


def _random_sites(rng, n, clustered=True):
    if clustered:
        a = rng.normal(0, 15, size=(n // 2, 2))
        b = rng.uniform(-400, 400, size=(n - n // 2, 2))
        xy = np.vstack([a, b])
    else:
        xy = rng.uniform(-300, 300, size=(n, 2))
    xy = np.round(xy, 1)
    xy = np.unique(xy, axis=0)
    z = rng.normal(40, 6, size=len(xy))
    return [(i, i * 0.5, x, y, zz) for i, ((x, y), zz) in enumerate(zip(xy, z))]


@pytest.mark.parametrize("k,radius", [(5, 5000.0), (24, 5000.0), (3, 20.0), (1, 1.0)])
def test_nearest_neighbors_equals_brute_force(spark, k, radius):
    rng = np.random.default_rng(7 + k)
    sites = _random_sites(rng, 400)
    tx = np.vstack([rng.uniform(-600, 600, size=(60, 2)), rng.normal(0, 10, size=(20, 2)),
                    np.array([[s[2], s[3]] for s in sites[:5]])])
    targets = [(i, float(x), float(y)) for i, (x, y) in enumerate(tx)]
    sdf = _points(spark, sites)
    tdf = spark.createDataFrame(targets, ["tid", "x", "y"])
    got = nearest_neighbors(tdf, sdf, k, radius, ["tid"], ["lat", "lon"], ["lat", "lon"], base_cell=4.0)
    got = {(r.tid, r.rank): (r.site_lat, r.site_lon) for r in got.collect()}
    want = {}
    s_xy = np.array([[s[2], s[3]] for s in sites])
    for tid, x, y in targets:
        d = np.sqrt((s_xy[:, 0] - x) ** 2 + (s_xy[:, 1] - y) ** 2)
        order = sorted((dd, sites[i][0], sites[i][1]) for i, dd in enumerate(d) if dd <= radius)[:k]
        for rank, (_, la, lo) in enumerate(order, 1):
            want[(tid, rank)] = (la, lo)
    assert got == want


def test_nearest_neighbors_by_group_keeps_groups_apart(spark):
    rows = [("a", 0.0, 0.0, 0.0, 0.0, 1.0), ("b", 1.0, 0.0, 1.0, 0.0, 2.0), ("a", 2.0, 0.0, 50.0, 0.0, 3.0)]
    sdf = spark.createDataFrame(rows, ["g", "lat", "lon", "x", "y", "z"])
    tdf = spark.createDataFrame([("a", 1, 0.9, 0.0), ("b", 1, 0.9, 0.0)], ["g", "tid", "x", "y"])
    got = nearest_neighbors(tdf, sdf, 1, 100.0, ["tid"], ["lat"], ["lat"], by=["g"]).collect()
    assert sorted((r.g, r.site_lat) for r in got) == [("a", 0.0), ("b", 1.0)]


def test_pairs_within_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    sites = _random_sites(rng, 300)
    sdf = _points(spark, sites)
    got = pairs_within(sdf, 25.0, ["lat", "lon"]).collect()
    got = sorted((r.lat_a, r.lon_a, r.lat_b, r.lon_b) for r in got)
    want = []
    for i, a in enumerate(sites):
        for b in sites[i + 1:]:
            d = math.hypot(a[2] - b[2], a[3] - b[3])
            if d < 25.0:
                lo, hi = sorted([a, b], key=lambda s: (s[0], s[1]))
                want.append((lo[0], lo[1], hi[0], hi[1]))
    assert got == sorted(want)


def test_a_dense_cell_is_shared_between_tasks(spark):
    rng = np.random.default_rng(5)
    points = _points(spark, [(i, 0, float(x), float(y), 1) for i, (x, y) in enumerate(rng.random((3000, 2)) * 20)])
    pairs = pairs_within(points, 25.0, ["lat", "lon"])
    by_task = [r[1] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(by_task) == 3000 * 2999 // 2 - _far_pairs(points, 25.0)
    assert max(by_task) <= sum(by_task) / 4


def _far_pairs(points, limit):
    xy = np.array([(r.x, r.y) for r in points.collect()])
    apart = np.hypot(*(xy[:, None] - xy[None]).transpose(2, 0, 1))
    return int((np.triu(apart, 1) >= limit).sum())


def test_pairs_within_plans_an_equi_join(spark):
    sdf = _points(spark, [(0, 0, 0, 0, 1), (1, 1, 1, 1, 2)])
    plan = pairs_within(sdf, 30.0, ["lat", "lon"])._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_empirical_variogram_hand_case(spark):
    sdf = _points(spark, [(0, 0, 0, 0, 1), (1, 0, 1, 0, 3), (2, 0, 2, 0, 7)])
    got = {r.bin: (r.pairs, r.gamma) for r in empirical_variogram(sdf, 3.0, 3).collect()}
    assert got == {1: (2, 5.0), 2: (1, 18.0)}


def _fit_numpy(h, g, n, ranges):
    best = None
    for a in ranges:
        r = h / a
        f = np.where(h < a, 1.5 * r - 0.5 * r ** 3, 1.0)
        cands = [(0.0, 0.0)]
        cands.append((0.0, max(0.0, float((n * g * f).sum() / (n * f * f).sum()))))
        cands.append((max(0.0, float((n * g).sum() / n.sum())), 0.0))
        A = np.stack([np.ones_like(f), f], axis=1) * np.sqrt(n)[:, None]
        sol, *_ = np.linalg.lstsq(A, g * np.sqrt(n), rcond=None)
        if np.linalg.matrix_rank(A) == 2 and sol[0] >= 0 and sol[1] >= 0:
            cands.append((float(sol[0]), float(sol[1])))
        for c0, c1 in cands:
            sse = float((n * (g - (c0 + c1 * f)) ** 2).sum())
            if best is None or sse < best[0] - 1e-9 * abs(best[0]):
                best = (sse, c0, c1, a)
    return best


def test_fit_variogram_equals_brute_force(spark, sf001_root):
    bins = geostat.empirical_variogram(spark, sf001_root).toPandas()
    want = _fit_numpy(bins["mean_distance"].to_numpy(), bins["gamma"].to_numpy(),
                      bins["pairs"].to_numpy().astype(float), candidate_ranges())
    got = geostat.fit_variogram(spark, sf001_root).collect()[0]
    assert math.isclose(got.range_m, want[3], rel_tol=1e-12)
    assert math.isclose(got.nugget, want[1], rel_tol=1e-7, abs_tol=1e-9)
    assert math.isclose(got.partial_sill, want[2], rel_tol=1e-7, abs_tol=1e-9)
    assert math.isclose(got.sse, want[0], rel_tol=1e-7)


def test_fit_variogram_recovers_a_model(spark):
    h = np.arange(0.5, 30, 1.0)
    truth = (2.0, 10.0, 12.0)
    g = np.where(h < truth[2], truth[0] + truth[1] * (1.5 * h / truth[2] - 0.5 * (h / truth[2]) ** 3),
                 truth[0] + truth[1])
    bins = spark.createDataFrame([(int(i), 10, float(hh), float(gg)) for i, (hh, gg) in enumerate(zip(h, g))],
                                 ["bin", "pairs", "mean_distance", "gamma"])
    r = fit_variogram(bins, candidate_ranges()).collect()[0]
    assert math.isclose(r.range_m, 12.0, rel_tol=1e-9)
    assert math.isclose(r.nugget, 2.0, rel_tol=1e-6) and math.isclose(r.partial_sill, 10.0, rel_tol=1e-6)


def test_spherical_values(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (20.0,)], ["h"])
    got = [r.v for r in df.select(spherical("h", 1.0, 2.0, 10.0).alias("v")).collect()]
    assert got == [0.0, 1.0 + 2.0 * (0.75 - 0.0625), 3.0, 3.0]


def _krige_numpy(txy, sxy, z, c0, c1, a, k):
    d = np.sqrt(((sxy - txy) ** 2).sum(axis=1))
    order = sorted(range(len(d)), key=lambda i: (d[i], i))[:k]
    xs, zs = sxy[order], z[order]

    def gam(h):
        r = h / a
        v = np.where(h < a, c0 + c1 * (1.5 * r - 0.5 * r ** 3), c0 + c1)
        return np.where(h <= 0, 0.0, v)

    hij = np.sqrt(((xs[:, None, :] - xs[None, :, :]) ** 2).sum(-1))
    C = c0 + c1 - gam(hij)
    ct = c0 + c1 - gam(np.sqrt(((xs - txy) ** 2).sum(1)))
    u = xs - txy
    F_ = np.stack([np.ones(len(xs)), u[:, 0], u[:, 1], u[:, 0] ** 2, u[:, 0] * u[:, 1], u[:, 1] ** 2], 1)
    n = len(xs)
    A = np.zeros((n + 6, n + 6))
    A[:n, :n], A[:n, n:], A[n:, :n] = C, F_, F_.T
    b = np.concatenate([ct, [1, 0, 0, 0, 0, 0]])
    sol = np.linalg.solve(A, b)
    return sol[:n] @ zs, c0 + c1 - sol[:n] @ ct - sol[n:] @ b[n:]


def test_detrend_equals_least_squares(spark, sf001_root):
    got = geostat.detrend_quadratic(spark, sf001_root).toPandas().sort_values(["lat", "lon"])
    x, y, z = got["x"].to_numpy(), got["y"].to_numpy(), got["z"].to_numpy()
    A = np.stack([np.ones_like(x), x, y, x * x, x * y, y * y], 1)
    beta, *_ = np.linalg.lstsq(A, z, rcond=None)
    np.testing.assert_allclose(got["trend"].to_numpy(), A @ beta, rtol=1e-7, atol=1e-7)


def test_variogram_study_matches_tile_variogram(spark, sf001_root):
    from gammamap.presets import MARCH_20, SOUTHWEST_TILE
    from gammamap.sources.tables import readings
    study = geostat.variogram_study(readings(spark, sf001_root), SOUTHWEST_TILE, MARCH_20)
    tile = geostat.tile_variogram(spark, sf001_root)
    cols = tile.columns
    got = sorted(map(tuple, study.select(*cols).collect()))
    want = sorted(map(tuple, tile.collect()))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2]
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(g[2:], w[2:]))


def test_sample_variogram_nests_samples(spark, sf001_root):
    out = geostat.sample_variogram(spark, sf001_root, fractions=(0.2, 0.5, 1.0)).collect()
    sizes = {r.fraction: r.sample_rows for r in out}
    assert sizes[0.2] < sizes[0.5] < sizes[1.0]
    full = {r.bin: r.gamma for r in geostat.empirical_variogram(spark, sf001_root).collect()}
    got = {r.bin: r.gamma for r in out if r.fraction == 1.0}
    assert got.keys() == full.keys()
    assert all(math.isclose(got[b], full[b], rel_tol=1e-9) for b in full)


@pytest.mark.parametrize("dense", [False, True])
def test_variogram_sums_equal_all_pairs(spark, monkeypatch, dense):
    rng = np.random.default_rng(11)
    steps = np.unique(rng.integers(0, 900, size=(1500, 2)), axis=0)
    lat, lon = np.round(40.11 + steps[:, 0] * 1e-6, 6), np.round(-88.23 + steps[:, 1] * 1e-6, 6)
    x, y, z = (lon + 88.23) * 85130.0 - 40, (lat - 40.11) * 111320.0 - 40, rng.normal(40, 6, len(steps))
    if dense:  # every block is transformed, however few its sites
        monkeypatch.setattr(variogram, "MET", 0)
        monkeypatch.setattr(variogram, "DENSE", 0)
    got = {r.bin: r for r in empirical_variogram(_points(spark, zip(lat, lon, x, y, z)), 12.0, 6).collect()}
    i, j = np.triu_indices(len(x), 1)
    distance = np.hypot(x[i] - x[j], y[i] - y[j])
    for b in range(6):
        at = (distance >= 2 * b) & (distance < 2 * b + 2)
        assert got[b].pairs == at.sum()
        assert math.isclose(got[b].mean_distance, distance[at].mean(), rel_tol=1e-9)
        assert math.isclose(got[b].gamma, ((z[i] - z[j])[at] ** 2).mean() / 2, rel_tol=1e-9)


def test_dense_sites_are_copied_no_more_than_sparse_ones(spark):
    rng = np.random.default_rng(12)
    for side in (2000, 200):
        sites = _points(spark, [(i, 0, x, y, 1) for i, (x, y) in enumerate(rng.uniform(0, side, size=(4000, 2)))])
        assert 4000 <= variogram.in_blocks(sites, 30.0).count() <= 2.2 * 4000
