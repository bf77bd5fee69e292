"""Rasterization on pixel tables: scatter and density layers, blur, color, overlay, tiles.

Images are sparse DataFrames of ``(px, py, value)`` with ``px`` counted from
the left and ``py`` from the top.  Rectangle coverage uses a 2-D difference
array: each rectangle adds four signed corner deltas and two running sums
(along rows, then along columns) give the coverage of every pixel, so the
cost grows with the number of rectangles plus the image size, not with the
area the rectangles cover.  The running sums are windows over one image row
or column, whose size is bounded by the image width or height.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gammamap.presets import Extent


def pixel_x(x, extent: Extent, width: int) -> Column:
    """Column index ``floor((x - min_x)/(max_x - min_x)*width)`` clamped to ``[0, width-1]``."""
    c = F.col(x) if isinstance(x, str) else x
    raw = F.floor((c - F.lit(extent.min_x)) / F.lit(extent.max_x - extent.min_x) * F.lit(width))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(width - 1)).cast("int")


def pixel_y(y, extent: Extent, height: int) -> Column:
    """Row index from the top ``floor((max_y - y)/(max_y - min_y)*height)`` clamped."""
    c = F.col(y) if isinstance(y, str) else y
    raw = F.floor((F.lit(extent.max_y) - c) / F.lit(extent.max_y - extent.min_y) * F.lit(height))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(height - 1)).cast("int")


def in_extent(extent: Extent, x: str = "lon", y: str = "lat") -> Column:
    """Inclusive extent test."""
    return ((F.col(x) >= extent.min_x) & (F.col(x) <= extent.max_x)
            & (F.col(y) >= extent.min_y) & (F.col(y) <= extent.max_y))


def rasterize_points(points: DataFrame, extent: Extent, width: int, height: int,
                     x: str = "lon", y: str = "lat", value: str | None = None) -> DataFrame:
    """Points per pixel (and the mean of ``value`` when given) inside the inclusive extent."""
    inside = points.filter(in_extent(extent, x, y))
    px = inside.select(pixel_x(x, extent, width).alias("px"), pixel_y(y, extent, height).alias("py"),
                       *([F.col(value)] if value else []))
    aggs = [F.count(F.lit(1)).alias("points")]
    if value:
        aggs.append(F.avg(value).alias("mean"))
    return px.groupBy("px", "py").agg(*aggs)


def normalize_rectangles(rects: DataFrame) -> DataFrame:
    """Exact repeats once, rows with a null corner dropped, corners ordered; adds width and height."""
    r = rects.distinct().filter(F.col("min_x").isNotNull() & F.col("max_x").isNotNull()
                                & F.col("min_y").isNotNull() & F.col("max_y").isNotNull())
    r = r.select("footprint_id", "kind",
                 F.least("min_x", "max_x").alias("min_x"), F.least("min_y", "max_y").alias("min_y"),
                 F.greatest("min_x", "max_x").alias("max_x"), F.greatest("min_y", "max_y").alias("max_y"))
    return r.withColumns({"width": F.col("max_x") - F.col("min_x"),
                          "height": F.col("max_y") - F.col("min_y")})


def pixel_grid(spark: SparkSession, width: int, height: int) -> DataFrame:
    """Every pixel of a ``width`` x ``height`` image."""
    ids = spark.range(width * height)
    return ids.select((F.col("id") % width).cast("int").alias("px"),
                      F.floor(F.col("id") / width).cast("int").alias("py"))


def rasterize_rectangles(spark: SparkSession, rects: DataFrame, extent: Extent, width: int,
                         height: int) -> DataFrame:
    """How many rectangles cover each pixel; rectangles are clipped to the extent.

    ``rects`` has normalized ``min_x, min_y, max_x, max_y``.  A rectangle
    covers columns ``col(min_x)..col(max_x)`` and rows ``row(max_y)..row(min_y)``;
    a zero-area one covers the pixels it touches.
    """
    meets = ((F.col("max_x") >= extent.min_x) & (F.col("min_x") <= extent.max_x)
             & (F.col("max_y") >= extent.min_y) & (F.col("min_y") <= extent.max_y))
    r = rects.filter(meets).select(
        pixel_x(F.greatest("min_x", F.lit(extent.min_x)), extent, width).alias("c0"),
        pixel_x(F.least("max_x", F.lit(extent.max_x)), extent, width).alias("c1"),
        pixel_y(F.least("max_y", F.lit(extent.max_y)), extent, height).alias("r0"),
        pixel_y(F.greatest("min_y", F.lit(extent.min_y)), extent, height).alias("r1"))
    one, c1p, r1p = F.lit(1), F.col("c1") + 1, F.col("r1") + 1
    corners = F.array(
        F.struct(F.col("c0").alias("px"), F.col("r0").alias("py"), one.alias("d")),
        F.struct(c1p.alias("px"), F.col("r0").alias("py"), (-one).alias("d")),
        F.struct(F.col("c0").alias("px"), r1p.alias("py"), (-one).alias("d")),
        F.struct(c1p.alias("px"), r1p.alias("py"), one.alias("d")))
    deltas = (r.select(F.inline(corners))
              .filter((F.col("px") < width) & (F.col("py") < height))
              .groupBy("px", "py").agg(F.sum("d").alias("d")))
    dense = pixel_grid(spark, width, height).join(deltas, ["px", "py"], "left").fillna(0, ["d"])
    row_run = Window.partitionBy("py").orderBy("px").rowsBetween(Window.unboundedPreceding, 0)
    col_run = Window.partitionBy("px").orderBy("py").rowsBetween(Window.unboundedPreceding, 0)
    cover = dense.withColumn("_r", F.sum("d").over(row_run)).withColumn(
        "rectangles", F.sum("_r").over(col_run))
    return cover.filter(F.col("rectangles") > 0).select(
        "px", "py", F.col("rectangles").cast("bigint").alias("rectangles"))


def gaussian_weights(radius: int) -> list[float]:
    """Normalized Gaussian weights for offsets ``-radius..radius`` with ``sigma = radius/3``."""
    s = radius / 3.0
    raw = [math.exp(-(o * o) / (2 * s * s)) for o in range(-radius, radius + 1)]
    total = sum(raw)
    return [w / total for w in raw]


def _blur_pass(pixels: DataFrame, axis: str, limit: int, weights: list[float]) -> DataFrame:
    """Blur along ``axis``: each image row or column is one list, so a pixel is shuffled once."""
    line = "py" if axis == "px" else "px"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at, places, values in zip(b["line"], b["places"], b["values"]):
                full = np.zeros(limit)
                full[places] = values
                full = np.convolve(full, weights)[len(weights) // 2:][:limit]
                kept = np.flatnonzero(full)
                yield pd.DataFrame({line: np.full(len(kept), at, np.int32), axis: kept.astype(np.int32), "value": full[kept]})
    lines = pixels.groupBy(F.col(line).alias("line")).agg(F.collect_list(F.struct(axis, "value")).alias("all"))
    return lines.select("line", F.col(f"all.{axis}").alias("places"), F.col("all.value").alias("values")).mapInPandas(
        run, f"{line} int, {axis} int, value double")


def blur(pixels: DataFrame, width: int, height: int, radius: int = 5, floor: float = 1e-12) -> DataFrame:
    """Separable Gaussian blur with zero padding; keeps pixels with ``value > floor``."""
    w = gaussian_weights(radius)
    once = _blur_pass(pixels.select("px", "py", F.col("value").cast("double")), "px", width, w)
    twice = _blur_pass(once, "py", height, w)
    return twice.filter(F.col("value") > floor)


def colorize(pixels: DataFrame, base=(0, 255, 0)) -> DataFrame:
    """Fixed color with opacity ``round(255*v/vmax)``; pixels with opacity 0 are dropped."""
    vmax = pixels.agg(F.max("value")).scalar()
    a = F.round(F.lit(255.0) * F.col("value") / vmax).cast("int")
    out = pixels.select("px", "py", F.lit(base[0]).alias("r"), F.lit(base[1]).alias("g"),
                        F.lit(base[2]).alias("b"), a.alias("a"))
    return out.filter(F.col("a") > 0)


def overlay(back: DataFrame, front: DataFrame) -> DataFrame:
    """Source-over compositing of RGBA pixel tables; absent pixels are transparent."""
    b = back.select("px", "py", *[F.col(c).alias(f"{c}_b") for c in "rgba"])
    f = front.select("px", "py", *[F.col(c).alias(f"{c}_f") for c in "rgba"])
    j = b.join(f, ["px", "py"], "full")
    af = F.coalesce(F.col("a_f"), F.lit(0)) / F.lit(255.0)
    ab = F.coalesce(F.col("a_b"), F.lit(0)) / F.lit(255.0)
    ao = af + ab * (F.lit(1.0) - af)

    def chan(c):
        cf = F.coalesce(F.col(f"{c}_f"), F.lit(0))
        cb = F.coalesce(F.col(f"{c}_b"), F.lit(0))
        return F.round((cf * af + cb * ab * (F.lit(1.0) - af)) / ao).cast("int")

    out = j.select("px", "py", chan("r").alias("r"), chan("g").alias("g"), chan("b").alias("b"),
                   F.round(F.lit(255.0) * ao).cast("int").alias("a"))
    return out.filter(F.col("a") > 0)


def raster_tiles(pixels: DataFrame, tile_size: int = 256) -> DataFrame:
    """Group RGBA pixels into square tiles with a sorted in-tile pixel index."""
    t = pixels.select(
        F.floor(F.col("px") / tile_size).cast("int").alias("tile_x"),
        F.floor(F.col("py") / tile_size).cast("int").alias("tile_y"), "a",
        ((F.col("py") % tile_size) * tile_size + (F.col("px") % tile_size)).cast("int").alias("_i"))
    return t.groupBy("tile_x", "tile_y").agg(
        F.count(F.lit(1)).alias("pixels"), F.sum("a").cast("bigint").alias("alpha_sum"),
        F.sort_array(F.collect_list("_i")).alias("pixel_index"))


def write_raster_tiles(tiles: DataFrame, path: str, mode: str = "error") -> None:
    """Save a tile table, one row per tile, as Parquet."""
    tiles.write.mode(mode).parquet(path)


def image_tiles(pixels: DataFrame, image: str, width: int, height: int, tile_size: int = 256) -> DataFrame:
    """Cut an image into tiles that hold its colours: one row per tile, transparent ones included.

    ``rgba`` lists r, g, b and a of each pixel, row by row from the upper left; tiles at
    the right and lower edge are smaller.
    """
    def side(tile, full):
        return F.least(F.lit(tile_size), F.lit(full) - F.col(tile) * tile_size).cast("int")
    tiles = pixels.sparkSession.range(1).select(
        F.lit(image).alias("image"), F.explode(F.sequence(F.lit(0), F.lit((width - 1) // tile_size))).alias("tile_x")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit((height - 1) // tile_size))).alias("tile_y")).withColumns(
        {"width": side("tile_x", width), "height": side("tile_y", height)})
    slots = tiles.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("width") * F.col("height") - 1))).withColumns({
        "px": (F.col("tile_x") * tile_size + F.col("at") % F.col("width")).cast("int"),
        "py": (F.col("tile_y") * tile_size + F.floor(F.col("at") / F.col("width"))).cast("int")})
    colour = F.array(*[F.coalesce(c, F.lit(0)) for c in "rgba"])
    return slots.join(pixels.select("px", "py", *"rgba"), ["px", "py"], "left").groupBy(*tiles.columns).agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("at", colour.alias("c")))), lambda p: p["c"])).alias("rgba"))
