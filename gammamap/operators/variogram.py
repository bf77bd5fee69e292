"""Empirical semivariograms and the spherical model, fitted inside Spark.

Empirical variogram (Matheron): for the N pairs whose distance falls in a bin,
``gamma = sum((z_a - z_b)^2) / (2N)``.  Sites are grouped into square blocks, each
with copies of the sites around it, and a block's pairs are added up in bins where
they are met, so pairs are never stored or moved.

Spherical model (Cressie): ``s(0) = 0``; ``s(h) = c0 + c1*(1.5 h/a - 0.5 (h/a)^3)``
for ``0 < h < a`` and ``c0 + c1`` beyond.  For a fixed range ``a`` the model is
linear in ``c0, c1``, so the weighted least-squares fit over a grid of ranges
is a handful of sums per (group, range) and a closed-form 2 x 2 solve with
the non-negativity edges checked, all as Column expressions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gammamap.session import materialize

# The sums over pairs run in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def spherical(h, nugget, partial_sill, range_) -> Column:
    """The spherical model as a Column; ``h = 0`` gives 0."""
    def c(v):
        if isinstance(v, Column):
            return v
        return F.col(v) if isinstance(v, str) else F.lit(v)
    hc, c0, c1, a = c(h), c(nugget), c(partial_sill), c(range_)
    r = hc / a
    inside = c0 + c1 * (F.lit(1.5) * r - F.lit(0.5) * r * r * r)
    return F.when(hc <= 0, F.lit(0.0)).when(hc < a, inside).otherwise(c0 + c1)


def sites_from_readings(rows: DataFrame, by: Sequence[str] = (), value: str = "gamma_cps") -> DataFrame:
    """One site per distinct (lat, lon) within each group, with readings and mean value ``z``."""
    return rows.groupBy(*by, "lat", "lon").agg(F.count(F.lit(1)).alias("readings"),
                                               F.avg(value).alias("z"))


#: Side of a block of sites, in multiples of the largest distance of a pair.
BLOCK = 4
#: Comparisons up to which a block's sites are simply met.
MET = 5_000_000
#: Largest grid of positions that is transformed at once, and the pairs per position from which that is faster.
GRID = 8_000_000
DENSE = 40


def _met_sums(near: np.ndarray, own: int, max_distance: float, bins: int) -> np.ndarray:
    """Pairs, distances and squared differences per bin, of a block's own sites and all sites near them.

    ``near`` has the rows x, y, z, lat and lon; its first ``own`` columns are the block's
    own sites.  Only the strip above a site is compared with it, so a pair counts once.
    """
    order = np.lexsort((near[4], near[3], near[0], near[1]))
    near, places = near[:, order], np.flatnonzero(order < own)
    sums = np.zeros((3, bins))
    at, part = 0, max(1, min(128, 4_000_000 // near.shape[1]))
    while at < own:
        mine = places[at:at + part]
        at += part
        a = near[:, mine]
        first, last = mine[0], np.searchsorted(near[1], a[1, -1] + max_distance, "right")
        b = near[:, first:last]
        square = (a[0][:, None] - b[0]) ** 2 + (a[1][:, None] - b[1]) ** 2
        i, j = np.divmod(np.flatnonzero(square <= max_distance ** 2 * (1 + 1e-9)), last - first)
        above = j > mine[i] - first
        i, j = i[above], j[above]
        distance = np.sqrt(square[i, j])
        kept = (distance < max_distance) & ((distance > 0) | (a[3, i] != b[3, j]) | (a[4, i] != b[4, j]))
        if not kept.all():
            i, j, distance = i[kept], j[kept], distance[kept]
        place = np.minimum((distance / (max_distance / bins)).astype(int), bins - 1)
        for row, weight in enumerate((None, distance, np.nan_to_num((a[2, i] - b[2, j]) ** 2))):
            sums[row] += np.bincount(place, weight, bins)
    return sums


def _smooth(size: int) -> int:
    """The next size without prime factors above 5, which transforms fast."""
    while True:
        rest = size
        for p in (2, 3, 5):
            while rest % p == 0:
                rest //= p
        if rest == 1:
            return size
        size += 1


def _grid_sums(near: np.ndarray, own: int, max_distance: float, bins: int) -> np.ndarray | None:
    """The sums of :func:`_met_sums` by Fourier transform, for dense sites in whole millionths of a degree.

    The work depends on the area, not on the number of pairs.  None if the sites
    lie otherwise, or are so few that meeting them is faster.
    """
    steps, places = [], []
    for metres, degrees in ((near[0], near[4]), (near[1], near[3])):
        place = np.rint(degrees * 1e6)
        first, last = place.argmin(), place.argmax()
        if not np.isfinite(near).all() or place[first] == place[last] or np.abs(degrees * 1e6 - place).max() > 1e-3:
            return None
        step = (metres[last] - metres[first]) / (place[last] - place[first])
        place -= place[first]
        if step <= 0 or np.abs(metres - metres[first] - place * step).max() > 1e-6:
            return None
        steps.append(step)
        places.append(place.astype(int))
    reach = [int(max_distance / step) + 1 for step in steps]
    # Pairs reach at most as far as the sites do, so there is room for every offset without wrapping.
    shape = tuple(_smooth(int(p.max()) + r + 1) for p, r in zip(places, reach))
    cells = shape[0] * shape[1]
    flat = places[0] * shape[1] + places[1]
    if cells > GRID or own * near.shape[1] < DENSE * cells or len(np.unique(flat)) < len(flat):
        return None
    mean = near[2].mean()

    def transforms(at: np.ndarray, z: np.ndarray) -> list[np.ndarray]:
        grids = []
        for values in (1.0, z - mean, (z - mean) ** 2):
            grid = np.zeros(cells)
            grid[at] = values
            grids.append(np.fft.rfft2(grid.reshape(shape)))
        return grids
    n, s, q = transforms(flat[:own], near[2, :own])
    n2, s2, q2 = transforms(flat, near[2])
    offsets = [np.minimum(np.arange(size), size - np.arange(size)) * step for size, step in zip(shape, steps)]
    distance = np.hypot(offsets[0][:, None], offsets[1][None, :])
    # Only offsets upwards, and to the right in the same row, so that a pair counts once.
    east, north = (np.arange(size) for size in shape)
    upwards = ((north > 0) & (north <= reach[1]))[None, :] | ((north == 0)[None, :] & ((east > 0) & (east <= reach[0]))[:, None])
    within = (distance < max_distance) & upwards
    pairs = np.rint(np.fft.irfft2(np.conj(n) * n2, shape)[within])
    squares = np.fft.irfft2(np.conj(q) * n2 + np.conj(n) * q2 - 2 * np.conj(s) * s2, shape)[within]
    distance = distance[within]
    place = np.minimum(np.floor(distance / (max_distance / bins)).astype(int), bins - 1)
    return np.stack([np.bincount(place, w, bins) for w in (pairs, pairs * distance, np.where(pairs > 0, squares, 0))])


def _block_sums(sites: pa.Table, max_distance: float, bins: int) -> dict[str, np.ndarray]:
    """Sums per bin over the pairs whose lower site lies in this block."""
    mine = sites["_own"].to_numpy()
    near = np.stack([sites[c].to_numpy().astype(float) for c in ("x", "y", "z", "lat", "lon")])
    near, own = np.concatenate([near[:, mine], near[:, ~mine]], axis=1), int(mine.sum())
    sums = _grid_sums(near, own, max_distance, bins) if own * near.shape[1] > MET else None
    if sums is None:
        sums = _met_sums(near, own, max_distance, bins)
    found = np.flatnonzero(sums[0])
    return {"bin": found.astype("int32"), "_n": sums[0, found].astype("int64"), "_d": sums[1, found],
            "_q": np.maximum(sums[2, found], 0)}


def in_blocks(sites: DataFrame, max_distance: float) -> DataFrame:
    """Each site in its own block (``_bx``, ``_by``; ``_own`` is true) and in those below and beside it within reach."""
    side = BLOCK * max_distance
    cell = lambda c, off=0.0: F.floor((F.col(c) + F.lit(off)) / F.lit(side)).cast("long")
    # A millimetre more than the distance, so that rounding loses no pair.
    reach = max_distance + 1e-3
    across, down = F.sequence(cell("x", -reach), cell("x", reach)), F.sequence(cell("y", -reach), cell("y"))
    return sites.withColumn("_bx", F.explode(across)).withColumn("_by", F.explode(down)).withColumn(
        "_own", (F.col("_bx") == cell("x")) & (F.col("_by") == cell("y")))


def empirical_variogram(sites: DataFrame, max_distance: float, bins: int = 30,
                        by: Sequence[str] = ()) -> DataFrame:
    """Per group and distance bin: pairs, mean distance and semivariance ``gamma``.

    ``sites`` has ``lat``, ``lon`` (the site key), ``x``, ``y`` and ``z``.  Every pair
    counts.  A site goes to its own block and to those below and beside it within reach,
    less than two on average, however many sites there are.  Blocks are dealt to a fixed number
    of partitions, because adaptive execution can't see how many pairs they make.
    """
    by = list(by)
    base = materialize(sites.select(*by, "lat", "lon", "x", "y", "z"), "variogram-sites")
    copies = in_blocks(base, max_distance)
    filled = copies.filter("_own").select(*by, "_bx", "_by").distinct()
    key = [*by, "_bx", "_by"]
    schema = T.StructType([*(base.schema[c] for c in by), T.StructField("bin", T.IntegerType()), T.StructField("_n", T.LongType()),
                           T.StructField("_d", T.DoubleType()), T.StructField("_q", T.DoubleType())])

    def run(values: tuple, block: pa.Table) -> pa.Table:
        sums = _block_sums(block, max_distance, bins)
        group = {c: pa.array([v.as_py()] * len(sums["bin"]), v.type) for c, v in zip(by, values)}
        return pa.table(group | sums)
    tasks = int(sites.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = copies.join(filled, key, "left_semi").repartition(tasks, *reversed(key)).groupBy(*key).applyInArrow(run, schema)
    pairs = F.sum("_n")
    return sums.groupBy(*by, "bin").agg(pairs.alias("pairs"), (F.sum("_d") / pairs).alias("mean_distance"),
                                        (F.sum("_q") / (2 * pairs)).alias("gamma"))


def candidate_ranges(step: float = 0.3, count: int = 100) -> list[float]:
    """The grid of ranges ``step * i`` for ``i = 1..count``."""
    return [step * i for i in range(1, count + 1)]


def fit_variogram(bins: DataFrame, ranges: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Weighted least-squares spherical fit per group over a grid of ranges.

    Minimizes ``sum n_b (g_b - s(h_b))^2`` over ``c0, c1 >= 0`` and the given
    ranges; ties go to the smaller range.  ``bins`` has ``pairs``,
    ``mean_distance`` and ``gamma``.  Output: ``by``, ``nugget``,
    ``partial_sill``, ``range_m``, ``sse`` and ``bins``.
    """
    grid = bins.withColumn("range_m", F.explode(F.array(*[F.lit(float(r)) for r in ranges])))
    h, a = F.col("mean_distance"), F.col("range_m")
    r = h / a
    f = F.when(h < a, F.lit(1.5) * r - F.lit(0.5) * r * r * r).otherwise(F.lit(1.0))
    n, g = F.col("pairs").cast("double"), F.col("gamma")
    sums = grid.groupBy(*by, "range_m").agg(
        F.sum(n).alias("sn"), F.sum(n * f).alias("snf"), F.sum(n * f * f).alias("snff"),
        F.sum(n * g).alias("sng"), F.sum(n * g * f).alias("sngf"), F.sum(n * g * g).alias("sngg"),
        F.count(F.lit(1)).alias("bins"))
    sn, snf, snff = F.col("sn"), F.col("snf"), F.col("snff")
    sng, sngf, sngg = F.col("sng"), F.col("sngf"), F.col("sngg")

    def sse(c0, c1):
        return (sngg - 2 * c0 * sng - 2 * c1 * sngf + c0 * c0 * sn
                + 2 * c0 * c1 * snf + c1 * c1 * snff)

    det = sn * snff - snf * snf
    rel = F.abs(det) / (sn * snff)
    int_c0 = (sng * snff - snf * sngf) / det
    int_c1 = (sn * sngf - snf * sng) / det
    edge_c1 = F.greatest(F.lit(0.0), F.when(snff > 0, sngf / snff).otherwise(F.lit(0.0)))
    edge_c0 = F.greatest(F.lit(0.0), sng / sn)
    cands = F.array(
        F.struct(sse(F.lit(0.0), F.lit(0.0)).alias("sse"), F.lit(3).alias("kind"),
                 F.lit(0.0).alias("c0"), F.lit(0.0).alias("c1")),
        F.struct(sse(F.lit(0.0), edge_c1).alias("sse"), F.lit(2).alias("kind"),
                 F.lit(0.0).alias("c0"), edge_c1.alias("c1")),
        F.struct(sse(edge_c0, F.lit(0.0)).alias("sse"), F.lit(1).alias("kind"),
                 edge_c0.alias("c0"), F.lit(0.0).alias("c1")),
        F.when((rel > F.lit(1e-12)) & (int_c0 >= 0) & (int_c1 >= 0),
               F.struct(sse(int_c0, int_c1).alias("sse"), F.lit(0).alias("kind"),
                        int_c0.alias("c0"), int_c1.alias("c1"))))
    best_per_range = sums.select(
        *by, "range_m", "bins",
        F.array_min(F.filter(cands, lambda s: s.isNotNull())).alias("best"))
    # Ranges whose errors differ from the best only by rounding (summation order
    # varies between runs) count as tied, and ties go to the smaller range.
    mins = best_per_range.groupBy(*by).agg(F.min("best.sse").alias("_min"))
    scored = best_per_range.join(mins, list(by)) if by else best_per_range.select(
        "*", mins.select("_min").scalar().alias("_min"))
    tol = F.lit(1e-9) * F.greatest(F.abs(F.col("_min")), F.lit(1e-12))
    within = scored.filter(F.col("best.sse") <= F.col("_min") + tol)
    top = within.groupBy(*by).agg(
        F.min_by(F.struct("best", "range_m", "bins"), F.col("range_m")).alias("_t"))
    return top.select(*by, F.col("_t.best.c0").alias("nugget"), F.col("_t.best.c1").alias("partial_sill"),
                      F.col("_t.range_m").alias("range_m"),
                      F.greatest(F.col("_t.best.sse"), F.lit(0.0)).alias("sse"),
                      F.col("_t.bins").cast("bigint").alias("bins"))


#: Sites up to which a long-range variogram meets every pair, and the side in metres of the cells beyond.
PAIRED_SITES = 5000
LAG_CELL = 0.5


def _lag_sums(cells: pd.DataFrame, cell: float, max_distance: float, bins: int) -> pd.DataFrame:
    """Variogram bins from cells (cx, cy, n, s, q) whose pairs at equal offsets are added up by Fourier transform."""
    cx, cy = (cells[c].to_numpy() - cells[c].min() for c in ("cx", "cy"))
    reach = int(max_distance / cell) + 1
    shape = cx.max() + 1 + reach, cy.max() + 1 + reach  # room for every offset up to the distance without wrapping

    def transform(values: pd.Series) -> np.ndarray:
        grid = np.zeros(shape)
        grid[cx, cy] = values
        return np.fft.rfft2(grid)
    n, s, q = (transform(cells[c]) for c in "nsq")
    pairs = np.rint(np.fft.irfft2(np.abs(n) ** 2, shape))
    pairs[0, 0] -= cells.n.sum()  # no site pairs with itself
    squares = np.fft.irfft2(2 * (np.conj(n) * q).real - 2 * np.abs(s) ** 2, shape)
    steps = [np.minimum(np.arange(size), size - np.arange(size)) * cell for size in shape]
    distance = np.hypot(steps[0][:, None], steps[1][None, :])
    distance[0, 0] = 0.5214 * cell  # the mean distance of two points in a square
    near = (distance < max_distance) & (pairs > 0)
    at = (distance[near] / (max_distance / bins)).astype(int)
    count, length, square = (np.bincount(at, w, bins) / 2 for w in (pairs[near], pairs[near] * distance[near], squares[near]))
    found = np.flatnonzero(count)
    return pd.DataFrame({"bin": found.astype("int32"), "pairs": count[found].astype("int64"),
                         "mean_distance": length[found] / count[found], "gamma": np.maximum(square[found], 0) / (2 * count[found])})


def long_range_variogram(sites: DataFrame, max_distance: float, bins: int) -> DataFrame:
    """Variogram bins for distances at which the pairs of ``sites`` (lat, lon, x, y, z) are too many to meet.

    Few sites are paired one by one.  More are first added up in cells of half a metre;
    the pairs of cells at each offset then follow from a Fourier transform of the area,
    so work grows with the area, not with the sites.  That moves a pair by less than a
    cell, which matters only in bins of few pairs.  The cells of the area must fit a task.
    """
    if sites.count() <= PAIRED_SITES:
        return empirical_variogram(sites, max_distance, bins)
    mean = sites.agg(F.avg("z")).scalar()
    cells = sites.select(*[F.floor(F.col(c) / LAG_CELL).alias(f"c{c}") for c in "xy"], (F.col("z") - mean).alias("z")).groupBy(
        "cx", "cy").agg(F.count("*").alias("n"), F.sum("z").alias("s"), F.sum(F.col("z") ** 2).alias("q"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            yield _lag_sums(pd.concat(parts), LAG_CELL, max_distance, bins)
    return cells.repartition(1).mapInPandas(run, "bin int, pairs long, mean_distance double, gamma double")
