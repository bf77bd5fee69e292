"""Reproducible Bernoulli sampling that does not depend on partitioning.

Each row is kept when a 64-bit hash of the seed and the row's identity falls
below ``fraction``.  For rows read from files the identity is the file name,
with its partition folders, and the row's position in it (Spark's ``_metadata`` column), so every row,
identical copies included, is an independent draw and no shuffle is needed.
Other frames use the row's content plus its occurrence number among
identical rows, which needs one grouping.  With a key column the hash of the
key alone decides.  Either way a rerun on another cluster size or after a
lost executor keeps exactly the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_TWO_63 = float(2 ** 63)


def unit_hash(seed: int, *cols) -> Column:
    """A hash of ``seed`` and ``cols`` mapped uniformly onto [0, 1)."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.abs(h.cast("double")) / F.lit(_TWO_63)


def _with_occurrence(df: DataFrame) -> DataFrame:
    cols = df.columns
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_occ"))


def _file_position(df: DataFrame) -> list[Column] | None:
    try:
        # Files in different partition folders can share a name.
        below_root = F.regexp_extract("_metadata.file_path", r"((?:[^/]+=[^/]*/)*[^/]+)$", 1)
        cols = [below_root, F.col("_metadata.row_index")]
        df.select(*cols).schema
        return cols
    except AnalysisException:
        return None


def sample_draw(df: DataFrame, seed: int, key: str | None = None) -> DataFrame:
    """Append ``_u``, a reproducible uniform draw per row (per key when given)."""
    if key is not None:
        return df.withColumn("_u", unit_hash(seed, F.col(key)))
    position = _file_position(df)
    if position is not None:
        return df.withColumn("_u", unit_hash(seed, *position))
    occ = _with_occurrence(df)
    return occ.withColumn("_u", unit_hash(seed, *[F.col(c) for c in df.columns], F.col("_occ"))).drop("_occ")


def poisson_copies(draw, mean: float) -> Column:
    """How often a row with the uniform ``draw`` is taken: Poisson distributed with ``mean``."""
    shares, total, k = [], 0.0, 0
    while total < 1 - 2 ** -53 and k < mean + 12 * math.sqrt(mean) + 20:
        total += math.exp(-mean + k * math.log(mean) - math.lgamma(k + 1))
        shares.append(total)
        k += 1
    u = F.col(draw) if isinstance(draw, str) else draw
    return F.size(F.filter(F.array(*map(F.lit, shares)), lambda s: s <= u))


def bootstrap_copies(df: DataFrame, sets: int, seed: int, mean: float = 1.0) -> DataFrame:
    """How often each row of ``df`` is drawn into each of ``sets`` samples with replacement.

    Adds ``set_no`` from 0 and ``copies``.  A draw depends on the row's content and its
    number among equal rows only, so files and partitions don't matter.
    """
    each = _with_occurrence(df).withColumn("set_no", F.explode(F.sequence(F.lit(0), F.lit(sets - 1))))
    draw = unit_hash(seed, F.col("set_no"), *[F.col(c) for c in df.columns], F.col("_occ"))
    return each.withColumn("copies", poisson_copies(draw, mean)).drop("_occ")


def sample_rows(df: DataFrame, fraction: float, seed: int = 1234, key: str | None = None,
                replace: bool = False) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    ``replace=True`` draws with replacement: each row comes out a number of times
    that is Poisson distributed with mean ``fraction``.
    """
    if replace:
        copies = sample_draw(df, seed, key).withColumn("_copies", poisson_copies("_u", fraction)).filter(F.col("_copies") > 0)
        return copies.withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(df.columns)
    return sample_draw(df, seed, key).filter(F.col("_u") < F.lit(fraction)).drop("_u")


def sample_counts(df: DataFrame, fractions: Sequence[float], seed: int = 1234,
                  key: str | None = None) -> DataFrame:
    """Eligible and sampled row counts at several fractions, from one aggregation."""
    drawn = sample_draw(df, seed, key)
    aggs = [F.count(F.lit(1)).alias("eligible")]
    aggs += [F.count_if(F.col("_u") < F.lit(f)).alias(f"s{i}") for i, f in enumerate(fractions)]
    wide = drawn.agg(*aggs)
    rows = [F.struct(F.lit(float(f)).alias("fraction"), F.col("eligible"), F.col(f"s{i}").alias("sampled"))
            for i, f in enumerate(fractions)]
    return wide.select(F.inline(F.array(*rows)))
