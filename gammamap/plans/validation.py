"""Checks of the maps against held-out data: which interpolation to trust, and which cell size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gammamap.functions.timefmt import utc_date
from gammamap.operators.filters import clean_readings
from gammamap.operators.kriging import idw, universal_kriging
from gammamap.operators.neighbors import nearest_others
from gammamap.plans.geostat import K_NEIGHBOURS, RADIUS_M
from gammamap.plans.interpolation import sites_and_model
from gammamap.presets import COUNT_CAP, NORTH_QUAD, NORTH_QUAD_ORIGIN
from gammamap.session import materialize, run_folder
from gammamap.sources.tables import readings

CELL_SIZES = (0.00005, 0.0001, 0.0002, 0.0005, 0.001)


def interpolation_errors(predicted: DataFrame) -> DataFrame:
    """Sites, mean error and root mean square error of each method, over the sites that it predicts."""
    methods = F.array(*[F.struct(F.lit(m).alias("method"), (F.col(m) - F.col("z")).alias("error")) for m in ("kriging", "idw")])
    return predicted.select(F.inline(methods)).groupBy("method").agg(
        F.count("error").alias("sites"), F.avg("error").alias("mean_error"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"))


def interpolation_cross_validation(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Predict every kriging site from its 24 nearest other sites, by kriging and by inverse distance.

    Saves the predictions and each method's errors as the tables ``sites`` and
    ``errors`` of a new folder, and returns the predictions.
    """
    path = out_path or run_folder(spark, "cross-validation")
    sites, model = sites_and_model(spark, root)
    others = materialize(nearest_others(sites, K_NEIGHBOURS, RADIUS_M), "other-sites")
    key = ["lat", "lon"]
    kriged = universal_kriging(sites, sites, model, key, neighbours=others).withColumnRenamed("prediction", "kriging")
    weighted = idw(sites, sites, key, neighbours=others).select(*key, F.col("prediction").alias("idw"))
    sites.select(*key, "z").join(kriged, key).join(weighted, key).select(
        *key, "z", "neighbours", "kriging", "variance", "status", "idw").write.parquet(f"{path}/sites")
    predicted = spark.read.parquet(f"{path}/sites")
    interpolation_errors(predicted).write.parquet(f"{path}/errors")
    return predicted


def heat_map_cell_size(spark: SparkSession, root: str, sizes: tuple[float, ...] = CELL_SIZES) -> DataFrame:
    """How well heat maps of several cell sizes predict each day's counts on the north quad from all other days.

    Counts are first added up by cell and day, so the readings are scanned once for
    all sizes.  A cell without readings on other days predicts the mean of those days.
    """
    lat0, lon0 = NORTH_QUAD_ORIGIN
    rows = clean_readings(readings(spark, root), NORTH_QUAD, cap=COUNT_CAP, good_times=True)
    g = F.col("gamma_cps").cast("double")
    sized = rows.select(utc_date("time_s").alias("day"), "lat", "lon", g.alias("g"), F.explode(
        F.array(*map(F.lit, sizes))).alias("cell_size"))
    key = ["cell_size", "y", "x"]
    days = materialize(sized.groupBy(
        "cell_size", F.floor((F.col("lat") - lat0) / F.col("cell_size")).alias("y"),
        F.floor((F.col("lon") - lon0) / F.col("cell_size")).alias("x"), "day").agg(
        F.count("*").alias("n"), F.sum("g").alias("s"), F.sum(F.col("g") ** 2).alias("q")), "cell-days")
    total = lambda by, mark: days.groupBy(*by).agg(F.sum("n").alias(f"n_{mark}"), F.sum("s").alias(f"s_{mark}"))
    joined = days.join(total(key, "cell"), key).join(total(["cell_size", "day"], "day"), ["cell_size", "day"]).join(
        total(["cell_size"], "all"), "cell_size")
    seen = F.col("n_cell") > F.col("n")
    others = F.when(F.col("n_all") > F.col("n_day"), (F.col("s_all") - F.col("s_day")) / (F.col("n_all") - F.col("n_day")))
    guess = joined.withColumn("p", F.when(seen, (F.col("s_cell") - F.col("s")) / (F.col("n_cell") - F.col("n"))).otherwise(others))
    squares = F.col("q") - 2 * F.col("p") * F.col("s") + F.col("n") * F.col("p") ** 2
    return guess.groupBy("cell_size").agg(
        F.count_distinct("y", "x").alias("cells"), F.sum("n").alias("readings"),
        F.sum(F.when(seen, 0).otherwise(F.col("n"))).alias("unseen"),
        F.sqrt(F.greatest(F.sum(squares), F.lit(0.0)) / F.sum("n")).alias("rmse")).select(
        "cell_size", "cells", "readings", "unseen", F.when(F.col("rmse").isNotNull(), F.col("rmse")).alias("rmse"))


# Reference SQL (DuckDB dialect), reading by reading; the tests compare.
HEAT_MAP_CELL_SIZE_SQL = """
WITH r AS (SELECT gamma_cps AS g, lat, lon, time_s // 86400 AS day, row_number() OVER () AS id FROM readings
           WHERE gamma_cps > 0 AND gamma_cps < 91 AND lat > 40.111471 AND lat < 40.112206
             AND lon > -88.227652 AND lon < -88.226517 AND time_s >= 946684800 AND time_s < 4102444800),
c AS (SELECT r.*, s AS cell_size, floor((lat - 40.111471::DOUBLE) / s) AS y, floor((lon + 88.227652::DOUBLE) / s) AS x
      FROM r, (SELECT unnest([0.00005, 0.0001, 0.0002, 0.0005, 0.001]::DOUBLE[]) AS s)),
d AS (SELECT cell_size, y, x, day, count(*) AS n, sum(g) AS s FROM c GROUP BY ALL),
p AS (SELECT c.cell_size, c.y, c.x, c.g,
             (SELECT sum(d.s) / sum(d.n) FROM d WHERE d.cell_size = c.cell_size AND d.y = c.y AND d.x = c.x AND d.day <> c.day) AS near,
             (SELECT sum(d.s) / sum(d.n) FROM d WHERE d.cell_size = c.cell_size AND d.day <> c.day) AS rest
      FROM c)
SELECT cell_size, count(DISTINCT (y, x)) AS cells, count(*) AS readings, count(*) FILTER (near IS NULL) AS unseen,
       sqrt(avg((g - coalesce(near, rest)) ** 2)) AS rmse
FROM p GROUP BY cell_size
"""
