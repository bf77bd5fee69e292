"""Count-rate alarms against a background level.

The Poisson trigger is ``mean + k*sqrt(mean)``: for counting statistics the
variance equals the mean.  The empirical trigger uses the population standard
deviation instead.  The background is measured on the same rows that are
screened, anomalies included.

With no grouping the statistics form a one-row scalar subquery that Spark
evaluates once and inlines into the filter; per-group statistics are joined
back on the group keys, and adaptive execution chooses a broadcast when the
statistics are small and a skew-split shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def background_stats(df: DataFrame, value: str = "gamma_cps", by: Sequence[str] = (),
                     k: float = 3.0) -> DataFrame:
    """Per group (or overall): rows, mean, population stddev and both triggers."""
    v = F.col(value)
    stats = df.groupBy(*by).agg(
        F.count(v).alias("readings"),
        F.avg(v).alias("mean_gamma"),
        F.stddev_pop(v).alias("stddev_pop"),
    )
    return stats.withColumns({
        "poisson_trigger": F.col("mean_gamma") + F.lit(k) * F.sqrt("mean_gamma"),
        "stddev_trigger": F.col("mean_gamma") + F.lit(k) * F.col("stddev_pop"),
    })


def background_mean(df: DataFrame, value: str = "gamma_cps", by: Sequence[str] = ()) -> DataFrame:
    """Mean count per group, the background level."""
    return df.groupBy(*by).agg(F.avg(value).alias("mean_gamma"))


def background_stddev(df: DataFrame, value: str = "gamma_cps", by: Sequence[str] = ()) -> DataFrame:
    """Population standard deviation of the count per group."""
    return df.groupBy(*by).agg(F.stddev_pop(value).alias("stddev_pop"))


def poisson_trigger(df: DataFrame, value: str = "gamma_cps", k: float = 3.0) -> Column:
    """Scalar-subquery column ``mean + k*sqrt(mean)`` over all rows of ``df``."""
    m = F.avg(value)
    return df.agg((m + F.lit(k) * F.sqrt(m)).alias("trigger")).scalar()


def stddev_trigger(df: DataFrame, value: str = "gamma_cps", k: float = 3.0) -> Column:
    """Scalar-subquery column ``mean + k*stddev_pop`` over all rows of ``df``."""
    return df.agg((F.avg(value) + F.lit(k) * F.stddev_pop(value)).alias("trigger")).scalar()


def _grouped_alarms(df: DataFrame, value: str, by: Sequence[str], k: float,
                    trigger_col: str) -> DataFrame:
    stats = background_stats(df, value, by, k).select(*by, "mean_gamma", trigger_col)
    joined = df.join(stats, list(by), "inner")
    return joined.filter(F.col(value) > F.col(trigger_col))


def poisson_alarms(df: DataFrame, value: str = "gamma_cps", k: float = 3.0,
                   by: Sequence[str] = ()) -> DataFrame:
    """Rows whose count exceeds ``mean + k*sqrt(mean)`` of their group."""
    if not by:
        return df.filter(F.col(value) > poisson_trigger(df, value, k))
    return _grouped_alarms(df, value, by, k, "poisson_trigger")


def stddev_alarms(df: DataFrame, value: str = "gamma_cps", k: float = 3.0,
                  by: Sequence[str] = ()) -> DataFrame:
    """Rows whose count exceeds ``mean + k*stddev_pop`` of their group."""
    if not by:
        return df.filter(F.col(value) > stddev_trigger(df, value, k))
    return _grouped_alarms(df, value, by, k, "stddev_trigger")
