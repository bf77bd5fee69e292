"""Ordered tracks without a global single-task window.

A global ``row_number`` or ``lag`` over all rows of a detector would sort them
in one task.  Instead rows are cut into ordered buckets (hours of time); each
bucket is numbered on its own, a small table of bucket sizes gives the
running offsets, and the previous row at a bucket boundary comes from the
last row of the preceding non-empty bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_rows(df: DataFrame, order: Sequence[str], bucket: Column,
                  carry: Sequence[str]) -> DataFrame:
    """Number rows 1..n in ``order`` and attach the previous row's ``carry`` columns.

    ``bucket`` must be non-decreasing in ``order``.  Adds ``seq`` and
    ``prev_<c>`` for each ``c`` in ``carry`` (null on the first row).
    """
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy("_bucket").orderBy(*order)
    numbered = b.withColumn("_rn", F.row_number().over(w))
    for c in carry:
        numbered = numbered.withColumn(f"prev_{c}", F.lag(c).over(w))

    order_struct = F.struct(*[F.col(c) for c in order])
    carry_struct = F.struct(*[F.col(c).alias(c) for c in carry])
    per_bucket = b.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by(carry_struct, order_struct).alias("_last"))
    wb = Window.orderBy("_bucket")
    per_bucket = per_bucket.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.lag("_last").over(wb).alias("_prev_last"))

    joined = numbered.join(per_bucket, "_bucket")
    out = joined.withColumn("seq", (F.col("_offset") + F.col("_rn")).cast("bigint"))
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col("_prev_last")[c])
                             .otherwise(F.col(f"prev_{c}")))
    return out.drop("_bucket", "_rn", "_offset", "_prev_last")
