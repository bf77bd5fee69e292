"""Distance joins in a planar metric frame, written as grid-cell equi-joins.

A bare distance predicate plans as a nested-loop join.  Here every point gets
an integer cell, one side is replicated to the neighbouring cells, and Spark
runs an ordinary hash or sort-merge join on the cell key, followed by the
exact distance test.  Dense cells are split by their number of points.

``nearest_neighbors`` is exact: sites in the order of a space-filling curve are cut
into leaves of 256 with their bounding boxes.  The boxes and counts bound the distance
of a target's ``k``-th nearest site, so only the leaves within that bound are compared
with it, also for targets far from all sites.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gammamap.session import materialize

# The comparisons run in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Points of a cell that one part of it pairs up.
PART_POINTS = 64


def _cell(c: str, size: float) -> Column:
    return F.floor(F.col(c) / F.lit(size)).cast("long")


def _spread(df: DataFrame, reach: int, cx: str = "_cx", cy: str = "_cy") -> DataFrame:
    """Replicate each row to the (2*reach+1)^2 cells around its own."""
    steps = F.sequence(F.lit(-reach), F.lit(reach))
    return (df.withColumn("_ox", F.explode(steps)).withColumn("_oy", F.explode(steps))
            .withColumns({cx: F.col(cx) + F.col("_ox"), cy: F.col(cy) + F.col("_oy")})
            .drop("_ox", "_oy"))


def _lex_less(a: Sequence[str], b: Sequence[str]) -> Column:
    """Lexicographic ``a < b`` over column lists."""
    cond = None
    for i in reversed(range(len(a))):
        here = F.col(a[i]) < F.col(b[i])
        if cond is None:
            cond = here
        else:
            cond = here | ((F.col(a[i]) == F.col(b[i])) & cond)
    return cond


# Own cell plus the four neighbours in the forward half-plane: every pair of
# adjacent distinct cells is met from exactly one side.
_FORWARD = ((0, 0), (1, -1), (1, 0), (1, 1), (0, 1))


def pairs_within(points: DataFrame, max_distance: float, key: Sequence[str],
                 by: Sequence[str] = (), x: str = "x", y: str = "y",
                 carry: Sequence[str] = ()) -> DataFrame:
    """Every unordered pair of points closer than ``max_distance``, each pair once.

    Output: ``by`` columns, ``<key>_a``, ``<key>_b`` (the smaller key first),
    ``<carry>_a``, ``<carry>_b`` and ``distance``.  Cells have side
    ``max_distance``; each point meets its own cell and four of its eight
    neighbours, which halves the join compared with the full 3 x 3 block.

    A cell of n points is met in ``ceil(n / 64)`` parts: its own points are
    spread over them, and the points that meet it are copied to each.  The
    parts are dealt to a fixed number of partitions, because adaptive execution
    merges partitions by their bytes and can't see how many pairs they make.
    The points are written once, so counting them doesn't compute them again.
    """
    cols = list(key) + list(carry)
    base = materialize(points.select(*by, *cols, x, y).withColumns(
        {"_cx": _cell(x, max_distance), "_cy": _cell(y, max_distance)}), "pair-points")
    cells = [*by, "_cx", "_cy"]
    parts = base.groupBy(*cells).agg(F.ceil(F.count(F.lit(1)) / F.lit(PART_POINTS)).cast("int").alias("_parts")).filter(
        F.col("_parts") > 1)
    left = base.join(parts, cells, "left").withColumn(
        "_part", F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.coalesce(F.col("_parts"), F.lit(1))).cast("int"))
    left = left.select(*by, *[F.col(c).alias(f"{c}_l") for c in cols],
                       F.col(x).alias("_xl"), F.col(y).alias("_yl"), "_cx", "_cy", "_part")
    offs = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _FORWARD])
    right = (base.select(*by, *[F.col(c).alias(f"{c}_r") for c in cols],
                         F.col(x).alias("_xr"), F.col(y).alias("_yr"), "_cx", "_cy",
                         F.explode(offs).alias("_o"))
             .withColumns({"_cx": F.col("_cx") - F.col("_o.dx"), "_cy": F.col("_cy") - F.col("_o.dy"),
                           "_same": (F.col("_o.dx") == 0) & (F.col("_o.dy") == 0)})
             .drop("_o"))
    right = (right.join(parts, cells, "left")
             .withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_parts"), F.lit(1)) - 1)))
             .drop("_parts"))
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = left.repartition(tasks, *cells, "_part").join(right.repartition(tasks, *cells, "_part"), [*cells, "_part"])
    dx = F.col("_xl") - F.col("_xr")
    dy = F.col("_yl") - F.col("_yr")
    l_first = _lex_less([f"{k}_l" for k in key], [f"{k}_r" for k in key])
    near = joined.withColumn("distance", F.sqrt(dx * dx + dy * dy)).filter(
        (F.col("distance") < F.lit(max_distance)) & (~F.col("_same") | l_first))
    near = near.withColumn("_lf", l_first)
    out = [F.when(F.col("_lf"), F.col(f"{c}_l")).otherwise(F.col(f"{c}_r")).alias(f"{c}_a") for c in cols]
    out += [F.when(F.col("_lf"), F.col(f"{c}_r")).otherwise(F.col(f"{c}_l")).alias(f"{c}_b") for c in cols]
    return near.select(*by, *out, "distance")


#: Sites of a leaf, and targets that are looked up together.
LEAF = 256
GROUP = 1024
#: Distances computed at once.
COMPARED = 2_000_000


def _in_runs(df: DataFrame, by: Sequence[str], x: str, y: str, cell: float, size: int, run: str) -> DataFrame:
    """Write ``df`` along a space-filling curve over cells of side ``cell``, numbered in runs of ``size`` rows."""
    def bits(c: str) -> Column:
        # The bits of a cell number, spread to every second place.
        v = F.least(F.greatest(F.floor(F.col(c) / F.lit(cell)).cast("long") + F.lit(1 << 30), F.lit(0)), F.lit((1 << 31) - 1))
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                            (2, 0x3333333333333333), (1, 0x5555555555555555)):
            v = v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))
        return v
    placed = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumn(
        "_curve", bits(x).bitwiseOR(F.shiftleft(bits(y), 1)))
    ordered = placed.repartitionByRange(*by, "_curve").sortWithinPartitions(*by, "_curve").drop("_curve")
    # These ids count the rows of each partition from a multiple of 2^33.
    return materialize(ordered.withColumn(run, F.floor(F.monotonically_increasing_id() / F.lit(size))), f"runs-{size}")


def _leaves(tx: np.ndarray, ty: np.ndarray, boxes: np.ndarray, k: int, radius: float) -> np.ndarray:
    """Places of the leaves that may hold one of the ``k`` nearest sites of any target.

    ``boxes`` has the rows least x, largest x, least y, largest y and number of sites.
    """
    def bounds(x0, x1, y0, y1, of: np.ndarray) -> np.ndarray:
        # Nearest places of leaves and the largest distance needed, with room for rounding.
        dx, dy = np.maximum(of[0] - x1, x0 - of[1]), np.maximum(of[2] - y1, y0 - of[3])
        near = np.hypot(np.maximum(dx, 0), np.maximum(dy, 0))
        far = np.hypot(np.maximum(of[1] - x0, x1 - of[0]), np.maximum(of[3] - y0, y1 - of[2]))
        order = np.argsort(far, axis=1)
        held = np.cumsum(of[4][order], axis=1) >= k
        last = np.take_along_axis(far, np.take_along_axis(order, held.argmax(axis=1)[:, None], 1), 1)
        limit = np.minimum(np.where(held[:, -1:], last, np.inf), radius)
        return near <= limit * (1 + 1e-9) + 1e-9
    together = bounds(*(np.array([[v]]) for v in (tx.min(), tx.max(), ty.min(), ty.max())), boxes)[0]
    some = np.flatnonzero(together)
    wanted = np.zeros(len(some), bool)
    step = max(1, COMPARED // max(1, len(some)))
    for at in range(0, len(tx), step):
        x, y = tx[at:at + step, None], ty[at:at + step, None]
        wanted |= bounds(x, x, y, y, boxes[:, some]).any(axis=0)
    return some[wanted]


def _nearest(tx: np.ndarray, ty: np.ndarray, sx: np.ndarray, sy: np.ndarray, starts: np.ndarray, boxes: np.ndarray,
             ties: np.ndarray, k: int, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Target, site, rank and distance of the nearest sites; leaf i holds the sites from ``starts[i]`` to ``starts[i + 1]``."""
    parts = [(0, len(tx))]
    while parts:
        lo, hi = parts.pop()
        leaves = _leaves(tx[lo:hi], ty[lo:hi], boxes, k, radius)
        count = int(boxes[4, leaves].sum())
        if not count:
            continue
        if count * (hi - lo) > COMPARED and hi - lo > 1:
            parts += [(lo, (lo + hi) // 2), ((lo + hi) // 2, hi)]
            continue
        at = np.concatenate([np.arange(starts[leaf], starts[leaf + 1]) for leaf in leaves])
        distance = np.sqrt((sx[at] - tx[lo:hi, None]) ** 2 + (sy[at] - ty[lo:hi, None]) ** 2)
        limit = np.full((hi - lo, 1), radius)
        if count > k:
            limit = np.minimum(limit, np.partition(distance, k - 1, axis=1)[:, k - 1:k])
        t, s = np.nonzero(distance <= limit)
        d, s = distance[t, s], at[s]
        order = np.lexsort((ties[s], d, t))
        t, s, d = t[order], s[order], d[order]
        rank = np.arange(len(t)) - np.searchsorted(t, t) + 1
        kept = rank <= k
        yield t[kept] + lo, s[kept], rank[kept], d[kept]


def nearest_neighbors(targets: DataFrame, sites: DataFrame, k: int, radius: float,
                      target_key: Sequence[str], site_cols: Sequence[str],
                      tie_break: Sequence[str], by: Sequence[str] = (),
                      base_cell: float = 0.25, x: str = "x", y: str = "y") -> DataFrame:
    """The ``k`` nearest sites within ``radius`` (inclusive) of every target.

    ``targets`` has ``target_key``, ``by``, ``x``, ``y``; ``sites`` has
    ``site_cols``, ``by``, ``x``, ``y``.  Ties in distance go by ``tie_break``
    (site columns, ascending).  Output: ``by``, ``target_key``, ``rank`` from
    1, the site columns prefixed ``site_``, ``site_x``, ``site_y`` and
    ``distance``.  Targets without a site in range do not appear.

    ``base_cell`` is the side of the cells whose order keeps near sites together.
    One row per leaf of 256 sites comes to the driver; sites and targets never do.
    """
    by, target_key, site_cols = list(by), list(target_key), list(site_cols)
    held = _in_runs(sites.select(*by, *[F.col(c).alias(f"site_{c}") for c in site_cols], F.col(x).alias("site_x"),
                                 F.col(y).alias("site_y")), by, "site_x", "site_y", base_cell, LEAF, "_leaf")
    asked = _in_runs(targets.select(*by, *target_key, F.col(x).alias("_tx"), F.col(y).alias("_ty")).distinct(),
                     by, "_tx", "_ty", base_cell, GROUP, "_group")
    edges = held.groupBy(*by, "_leaf").agg(F.min("site_x"), F.max("site_x"), F.min("site_y"), F.max("site_y"), F.count("*")).collect()
    found: dict[tuple, list] = {}
    for r in edges:
        found.setdefault(tuple(r[:len(by)]), []).append(r[len(by):])
    boxes = {group: (np.array([r[0] for r in rows]), np.array([r[1:] for r in rows], float).T) for group, rows in found.items()}
    fields = [asked.schema[c] for c in by]

    def wanted(values: tuple, group: pa.Table) -> pa.Table:
        of = tuple(v.as_py() for v in values[:-1])
        leaf = np.array([], "int64")
        if of in boxes:
            ids, edges = boxes[of]
            leaf = ids[_leaves(group["_tx"].to_numpy(), group["_ty"].to_numpy(), edges, k, radius)]
        same = {c: pa.array([v.as_py()] * len(leaf), v.type) for c, v in zip([*by, "_group"], values)}
        return pa.table(same | {"_leaf": leaf})
    number = lambda c: T.StructField(c, T.LongType())
    pairs = asked.groupBy(*by, "_group").applyInArrow(wanted, T.StructType([*fields, number("_group"), number("_leaf")]))
    near = held.join(pairs, [*by, "_leaf"])
    names = [f"site_{c}" for c in site_cols] + ["site_x", "site_y"]
    schema = T.StructType([*fields, *(asked.schema[c] for c in target_key), T.StructField("rank", T.IntegerType()),
                           *(held.schema[c] for c in names), T.StructField("distance", T.DoubleType())])

    def search(group: pa.Table, sites: pa.Table) -> pa.Table:
        sites = sites.sort_by("_leaf")
        tx, ty, sx, sy = (t[c].to_numpy() for t, c in ((group, "_tx"), (group, "_ty"), (sites, "site_x"), (sites, "site_y")))
        parts = []
        if len(sx) and len(tx):
            starts = np.append(np.unique(sites["_leaf"].to_numpy(), return_index=True)[1], len(sx))
            edges = np.stack([f.reduceat(v, starts[:-1]) for v in (sx, sy) for f in (np.minimum, np.maximum)] + [np.diff(starts)])
            ties = np.empty(len(sx), "int64")
            order = pa.compute.sort_indices(sites, [(f"site_{c}", "ascending") for c in tie_break], null_placement="at_start")
            ties[order.to_numpy()] = np.arange(len(sx))
            parts = list(_nearest(tx, ty, sx, sy, starts, edges, ties, k, radius))
        t, s, rank, distance = (np.concatenate(c) for c in zip(*parts)) if parts else [np.array([], "int64")] * 4
        out = {c: group[c].take(pa.array(t)) for c in [*by, *target_key]} | {"rank": rank.astype("int32")}
        return pa.table(out | {c: sites[c].take(pa.array(s)) for c in names} | {"distance": distance.astype(float)})
    return asked.groupBy(*by, "_group").cogroup(near.groupBy(*by, "_group")).applyInArrow(search, schema)


def nearest_others(sites: DataFrame, k: int, radius: float, key: Sequence[str] = ("lat", "lon"),
                   site_cols: Sequence[str] = ("lat", "lon", "z")) -> DataFrame:
    """The ``k`` nearest *other* sites of every site, in the columns of :func:`nearest_neighbors`.

    One neighbour more is looked up, because a site is its own nearest one.
    """
    found = nearest_neighbors(sites.select(*key, "x", "y"), sites, k + 1, radius, list(key), list(site_cols), list(key))
    own = reduce(and_, [F.col(c) == F.col(f"site_{c}") for c in key])
    place = F.row_number().over(Window.partitionBy(*key).orderBy("rank"))
    return found.filter(~own).withColumn("rank", place).filter(F.col("rank") <= k)


def nearest_within(points: DataFrame, sites: DataFrame, radius: float, point_key: Sequence[str],
                   site_key: str, x: str = "x", y: str = "y") -> DataFrame:
    """For each point, the single nearest site closer than ``radius`` (ties to the smaller key).

    A cell join with cell side ``radius``: sites are replicated to the 3 x 3
    cells around them.  Points without such a site do not appear.
    """
    pts = points.select(*point_key, F.col(x).alias("_px"), F.col(y).alias("_py")).withColumns(
        {"_cx": _cell("_px", radius), "_cy": _cell("_py", radius)})
    st = _spread(sites.select(F.col(site_key).alias("_site"), F.col(x).alias("_sx"), F.col(y).alias("_sy"))
                 .withColumns({"_cx": _cell("_sx", radius), "_cy": _cell("_sy", radius)}), 1)
    dx = F.col("_px") - F.col("_sx")
    dy = F.col("_py") - F.col("_sy")
    cand = pts.join(st, ["_cx", "_cy"]).withColumn("_d", F.sqrt(dx * dx + dy * dy)).filter(
        F.col("_d") < F.lit(radius))
    best = cand.groupBy(*point_key).agg(F.min_by(F.struct("_site", "_d"), F.struct("_d", "_site")).alias("_b"))
    return best.select(*point_key, F.col("_b._site").alias(site_key), F.col("_b._d").alias("distance"))
