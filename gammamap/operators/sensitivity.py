"""Relative sensitivities of detectors, from the cells that they share.

Detector d in cell c should count s(d) b(c) on average, with a sensitivity s and a
background b.  For given backgrounds the best sensitivities follow at once, so only the
backgrounds are searched for, by Newton steps.  Detectors stay distributed: each step is
one job that adds up a vector and a matrix over the cells, of which a map has only so many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gammamap.session import materialize

#: Newton steps at most, and the relative error of the totals that ends them.
STEPS, CLOSE = 60, 1e-10
#: Tasks that add up their detectors.
TASKS = 32


def _sums(detectors: DataFrame, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts expected per cell at the log backgrounds ``logs``, and how they change with these."""
    size = len(logs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        background, expected, change = np.exp(logs), np.zeros(size), np.zeros((size, size))
        for b in batches:
            for at, n, counts in zip(b.cells, b.n, b.counts):
                share = n * background[at]
                share /= share.sum()
                expected[at] += counts * share
                change[np.ix_(at, at)] += counts * (np.diag(share) - np.outer(share, share))
        yield pd.DataFrame({"expected": [expected.tobytes()], "change": [change.tobytes()]})
    parts = detectors.coalesce(TASKS).mapInPandas(run, "expected binary, change binary").collect()
    return (sum(np.frombuffer(p.expected) for p in parts), sum(np.frombuffer(p.change).reshape(size, size) for p in parts))


def _groups(linked: np.ndarray) -> np.ndarray:
    """A number for each cell that is the same for all cells linked with it, directly or through others."""
    group, linked = np.arange(len(linked)), linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(linked, group[None, :], len(group)).min(axis=1)
        if (least == group).all():
            return group
        group = np.minimum(group, least)


def relative_sensitivity(readings: DataFrame, cell: list[str]) -> DataFrame:
    """Sensitivity of each detector in ``readings`` (detector_id, gamma_cps > 0, and the columns ``cell``).

    Detectors that share cells, directly or through others, form a group, whose mean
    sensitivity over all readings is 1.  Returns detector_id, readings, cells,
    group_detectors and sensitivity.
    """
    spark = readings.sparkSession
    totals = materialize(readings.groupBy("detector_id", *cell).agg(F.count("*").alias("n"), F.sum("gamma_cps").alias("y")), "shared-cells")
    cells = totals.groupBy(*cell).agg(F.sum("n").alias("n"), F.sum("y").alias("y")).orderBy(*cell).toPandas()
    numbered = spark.createDataFrame([(*map(int, row), i) for i, row in enumerate(cells[cell].itertuples(index=False))],
                                     ", ".join(f"{c} long" for c in cell) + ", at int")
    detectors = materialize(totals.join(F.broadcast(numbered), cell).groupBy("detector_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "n"))).alias("all"), F.sum("y").cast("double").alias("counts")).select(
        "detector_id", F.col("all.at").alias("cells"), F.col("all.n").alias("n"), "counts"), "detectors")
    if cells.empty:
        group, background = np.zeros(0, int), np.zeros(0)
    else:
        counted = cells.y.to_numpy(float)
        logs = np.log(counted / cells.n.to_numpy(float))
        for _ in range(STEPS):
            expected, change = _sums(detectors, logs)
            if np.abs(expected - counted).max() <= CLOSE * counted.max():
                break
            logs = logs + np.clip(np.linalg.lstsq(change, counted - expected, rcond=1e-12)[0], -1, 1)
        group, background = _groups(change != 0), np.exp(logs)
    known = F.broadcast(spark.createDataFrame([(i, int(g), float(b)) for i, (g, b) in enumerate(zip(group, background))],
                                              "at int, part int, background double"))
    raw = detectors.select("detector_id", "counts", F.inline(F.arrays_zip(F.col("cells").alias("at"), F.col("n").alias("n")))).join(
        known, "at").groupBy("detector_id", "part", "counts").agg(
        F.sum("n").alias("readings"), F.count("*").alias("cells"), F.sum(F.col("n") * F.col("background")).alias("expected"))
    raw = raw.withColumn("s", F.col("counts") / F.col("expected"))
    means = raw.groupBy("part").agg(F.count("*").alias("group_detectors"),
                                    (F.sum(F.col("s") * F.col("readings")) / F.sum("readings")).alias("mean"))
    return raw.join(means, "part").select("detector_id", "readings", "cells", "group_detectors", (F.col("s") / F.col("mean")).alias("sensitivity"))
