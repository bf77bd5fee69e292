"""Image layers of the campus and of the US mainland as pixel tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gammamap.operators import raster
from gammamap.presets import CAMPUS_EXTENT, COUNT_CAP, US_MAINLAND
from gammamap.session import run_folder
from gammamap.sources.sinks import save_table
from gammamap.sources.csv import read_points, read_rectangles
from gammamap.sources.tables import load_table, readings

POINTS_SIZE = (1000, 600)
FOOTPRINT_SIZE = (800, 500)
BLUR_RADIUS = 5


def footprint_rectangles(spark: SparkSession, root: str) -> DataFrame:
    """Footprint rectangles with ordered corners; incomplete ones dropped, repeats once."""
    return raster.normalize_rectangles(load_table(spark, root, "footprints")).select(
        "footprint_id", "kind", "min_x", "min_y", "max_x", "max_y", "width", "height")


def rasterize_points(spark: SparkSession, root: str) -> DataFrame:
    """Scatter layer: clean readings per pixel of a 1000 x 600 image of the wide campus box."""
    pts = readings(spark, root).filter(F.col("gamma_cps") > 0).select("lat", "lon")
    return raster.rasterize_points(pts, CAMPUS_EXTENT, *POINTS_SIZE)


def mean_count_raster(spark: SparkSession, root: str) -> DataFrame:
    """Mean clean, capped count per pixel of the 1000 x 600 campus image."""
    pts = readings(spark, root).filter((F.col("gamma_cps") > 0) & (F.col("gamma_cps") < COUNT_CAP))
    px = raster.rasterize_points(pts.select("lat", "lon", "gamma_cps"), CAMPUS_EXTENT, *POINTS_SIZE,
                                 value="gamma_cps")
    return px.select("px", "py", F.col("points").alias("readings"), F.col("mean").alias("mean_gamma"))


def rasterize_footprints(spark: SparkSession, root: str) -> DataFrame:
    """Density layer: footprint rectangles covering each pixel of an 800 x 500 US image."""
    rects = raster.normalize_rectangles(load_table(spark, root, "footprints"))
    return raster.rasterize_rectangles(spark, rects, US_MAINLAND, *FOOTPRINT_SIZE)


def blur_layer(spark: SparkSession, root: str) -> DataFrame:
    """The footprint density layer smoothed with a radius-5 Gaussian blur."""
    dens = rasterize_footprints(spark, root).select("px", "py", F.col("rectangles").alias("value"))
    return raster.blur(dens, *FOOTPRINT_SIZE, radius=BLUR_RADIUS)


def colorize_layer(spark: SparkSession, root: str) -> DataFrame:
    """The blurred density as green pixels whose opacity grows with density."""
    return raster.colorize(blur_layer(spark, root))


def _white(pixels: DataFrame) -> DataFrame:
    return pixels.select("px", "py", *[F.lit(255).alias(c) for c in "rgba"])


def scatter_image(spark: SparkSession, root: str) -> DataFrame:
    """The scatter layer as opaque white pixels."""
    return _white(rasterize_points(spark, root))


def density_image(rects: DataFrame) -> DataFrame:
    """The blurred, colored density of normalized rectangles on the campus."""
    w, h = POINTS_SIZE
    dens = raster.rasterize_rectangles(rects.sparkSession, rects, CAMPUS_EXTENT, w, h)
    return raster.colorize(raster.blur(dens.select("px", "py", F.col("rectangles").alias("value")), w, h, BLUR_RADIUS))


def density_map(spark: SparkSession, root: str) -> DataFrame:
    """Blurred, colored footprint density on the campus with the readings scatter laid over it."""
    rects = raster.normalize_rectangles(load_table(spark, root, "footprints"))
    return raster.overlay(density_image(rects), scatter_image(spark, root))


def density_map_of_files(spark: SparkSession, points_path: str, rectangles_path: str) -> DataFrame:
    """The density map drawn from headerless CSV files, read by column position.

    Points are detector, latitude, longitude and count, of which positive ones are
    drawn; rectangles are two corners, x before y.  Further columns are ignored.
    """
    points = read_points(spark, points_path, offset=1, value=3).filter(F.col("value") > 0)
    return raster.overlay(density_image(read_rectangles(spark, rectangles_path)), _white(
        raster.rasterize_points(points, CAMPUS_EXTENT, *POINTS_SIZE, x="x", y="y")))


def raster_tiles(spark: SparkSession, root: str) -> DataFrame:
    """The density map cut into 256 x 256 tiles."""
    return raster.raster_tiles(density_map(spark, root))


def map_image_tiles(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Save the scatter image and the density map as tiles with their colours, and return the saved table."""
    path = out_path or run_folder(spark, "image-tiles")
    images = {"scatter": scatter_image(spark, root), "density": density_map(spark, root)}
    tiles = reduce(DataFrame.union, [raster.image_tiles(p, name, *POINTS_SIZE) for name, p in images.items()])
    raster.write_raster_tiles(tiles, path)
    return spark.read.parquet(path)


def write_density_tiles(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Render the density map, save it as a table of tiles and return the saved table."""
    return save_table(raster_tiles(spark, root), "density-tiles", out_path)


# Reference SQL (DuckDB dialect); the tests compare.
RASTERIZE_POINTS_SQL = """
SELECT CAST(least(floor((lon + 88.230338::DOUBLE) / (-88.222401::DOUBLE + 88.230338::DOUBLE) * 1000), 999) AS INTEGER) AS px,
       CAST(least(floor((40.116430::DOUBLE - lat) / (40.116430::DOUBLE - 40.109028::DOUBLE) * 600), 599) AS INTEGER) AS py,
       count(*) AS points
FROM readings
WHERE gamma_cps > 0 AND lon >= -88.230338 AND lon <= -88.222401 AND lat >= 40.109028 AND lat <= 40.116430
GROUP BY 1, 2
"""

MEAN_COUNT_RASTER_SQL = """
SELECT CAST(least(floor((lon + 88.230338::DOUBLE) / (-88.222401::DOUBLE + 88.230338::DOUBLE) * 1000), 999) AS INTEGER) AS px,
       CAST(least(floor((40.116430::DOUBLE - lat) / (40.116430::DOUBLE - 40.109028::DOUBLE) * 600), 599) AS INTEGER) AS py,
       count(*) AS readings, avg(gamma_cps) AS mean_gamma
FROM readings
WHERE gamma_cps > 0 AND gamma_cps < 91 AND lon >= -88.230338 AND lon <= -88.222401
  AND lat >= 40.109028 AND lat <= 40.116430
GROUP BY 1, 2
"""

FOOTPRINT_RECTANGLES_SQL = """
SELECT footprint_id, kind, least(min_x, max_x) AS min_x, least(min_y, max_y) AS min_y,
       greatest(min_x, max_x) AS max_x, greatest(min_y, max_y) AS max_y,
       greatest(min_x, max_x) - least(min_x, max_x) AS width, greatest(min_y, max_y) - least(min_y, max_y) AS height
FROM (SELECT DISTINCT * FROM footprints) f
WHERE min_x IS NOT NULL AND max_x IS NOT NULL AND min_y IS NOT NULL AND max_y IS NOT NULL
"""

RASTERIZE_FOOTPRINTS_SQL = f"""
WITH r AS ({FOOTPRINT_RECTANGLES_SQL}),
e AS (SELECT -126.790180::DOUBLE AS x0, -64.630926::DOUBLE AS x1, 24.863836::DOUBLE AS y0, 50.0::DOUBLE AS y1),
c AS (
  SELECT least(greatest(floor((greatest(min_x, x0) - x0) / (x1 - x0) * 800), 0), 799)::BIGINT AS c0,
         least(greatest(floor((least(max_x, x1) - x0) / (x1 - x0) * 800), 0), 799)::BIGINT AS c1,
         least(greatest(floor((y1 - least(max_y, y1)) / (y1 - y0) * 500), 0), 499)::BIGINT AS r0,
         least(greatest(floor((y1 - greatest(min_y, y0)) / (y1 - y0) * 500), 0), 499)::BIGINT AS r1
  FROM r, e WHERE max_x >= x0 AND min_x <= x1 AND max_y >= y0 AND min_y <= y1)
SELECT CAST(px AS INTEGER) AS px, CAST(py AS INTEGER) AS py, count(*) AS rectangles
FROM c, range(c0, c1 + 1) AS t1(px), range(r0, r1 + 1) AS t2(py)
GROUP BY 1, 2
"""


def _cover_sql(x0: float, x1: float, y0: float, y1: float, w: int, h: int) -> str:
    return f"""
WITH r AS ({FOOTPRINT_RECTANGLES_SQL}),
e AS (SELECT {x0}::DOUBLE AS x0, {x1}::DOUBLE AS x1, {y0}::DOUBLE AS y0, {y1}::DOUBLE AS y1),
c AS (
  SELECT least(greatest(floor((greatest(min_x, x0) - x0) / (x1 - x0) * {w}), 0), {w - 1})::BIGINT AS c0,
         least(greatest(floor((least(max_x, x1) - x0) / (x1 - x0) * {w}), 0), {w - 1})::BIGINT AS c1,
         least(greatest(floor((y1 - least(max_y, y1)) / (y1 - y0) * {h}), 0), {h - 1})::BIGINT AS r0,
         least(greatest(floor((y1 - greatest(min_y, y0)) / (y1 - y0) * {h}), 0), {h - 1})::BIGINT AS r1
  FROM r, e WHERE max_x >= x0 AND min_x <= x1 AND max_y >= y0 AND min_y <= y1)
SELECT CAST(px AS INTEGER) AS px, CAST(py AS INTEGER) AS py, count(*) AS rectangles
FROM c, range(c0, c1 + 1) AS t1(px), range(r0, r1 + 1) AS t2(py)
GROUP BY 1, 2
"""


def _blur_sql(layer_sql: str, w: int, h: int) -> str:
    return f"""
WITH v AS ({layer_sql}),
g AS (SELECT o, exp(-(o * o) / (2 * (5.0 / 3.0) * (5.0 / 3.0))) AS g FROM range(-5, 6) t(o)),
k AS (SELECT o, g / sum(g) OVER () AS g FROM g)
SELECT CAST(px + a.o AS INTEGER) AS px, CAST(py + b.o AS INTEGER) AS py, sum(a.g * b.g * rectangles) AS value
FROM v, k a, k b
WHERE px + a.o BETWEEN 0 AND {w - 1} AND py + b.o BETWEEN 0 AND {h - 1}
GROUP BY 1, 2 HAVING sum(a.g * b.g * rectangles) > 1e-12
"""


def _colorize_sql(layer_sql: str) -> str:
    return f"""
WITH v AS ({layer_sql})
SELECT px, py, 0 AS r, 255 AS g, 0 AS b, CAST(round(255.0 * value / (SELECT max(value) FROM v)) AS INTEGER) AS a
FROM v WHERE round(255.0 * value / (SELECT max(value) FROM v)) > 0
"""


BLUR_LAYER_SQL = _blur_sql(RASTERIZE_FOOTPRINTS_SQL, 800, 500)

COLORIZE_LAYER_SQL = _colorize_sql(BLUR_LAYER_SQL)

DENSITY_MAP_SQL = f"""
WITH back AS ({_colorize_sql(_blur_sql(_cover_sql(-88.230338, -88.222401, 40.109028, 40.116430, 1000, 600), 1000, 600))}),
front AS (SELECT px, py, 255 AS r, 255 AS g, 255 AS b, 255 AS a FROM ({RASTERIZE_POINTS_SQL}) p),
j AS (SELECT coalesce(f.px, b.px) AS px, coalesce(f.py, b.py) AS py,
             coalesce(f.a, 0) / 255.0 AS af, coalesce(b.a, 0) / 255.0 AS ab,
             coalesce(f.r, 0) AS rf, coalesce(f.g, 0) AS gf, coalesce(f.b, 0) AS bf,
             coalesce(b.r, 0) AS rb, coalesce(b.g, 0) AS gb, coalesce(b.b, 0) AS bb
      FROM back b FULL OUTER JOIN front f ON b.px = f.px AND b.py = f.py),
o AS (SELECT *, af + ab * (1 - af) AS ao FROM j)
SELECT px, py,
       CAST(round((rf * af + rb * ab * (1 - af)) / ao) AS INTEGER) AS r,
       CAST(round((gf * af + gb * ab * (1 - af)) / ao) AS INTEGER) AS g,
       CAST(round((bf * af + bb * ab * (1 - af)) / ao) AS INTEGER) AS b,
       CAST(round(255 * ao) AS INTEGER) AS a
FROM o WHERE round(255 * ao) > 0
"""

RASTER_TILES_SQL = f"""
SELECT CAST(floor(px / 256) AS INTEGER) AS tile_x, CAST(floor(py / 256) AS INTEGER) AS tile_y,
       count(*) AS pixels, CAST(sum(a) AS BIGINT) AS alpha_sum,
       list_sort(list(CAST((py % 256) * 256 + (px % 256) AS INTEGER))) AS pixel_index
FROM ({DENSITY_MAP_SQL}) d GROUP BY 1, 2
"""
