"""Geostatistics of the kriging day: sites, pairs, neighbours, variograms, trend.

The kriging day is 11 March 2016 in campus time; sites are the distinct
positions measured that day inside the kriging area with counts in (0, 91),
each carrying the mean count ``z`` and local coordinates in metres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gammamap.functions.coords import local_x, local_y
from gammamap.functions.timefmt import utc_date
from gammamap.operators.filters import clean_readings
from gammamap.operators.kriging import attach, detrend
from gammamap.operators.neighbors import nearest_neighbors, pairs_within
from gammamap.operators.sampling import sample_draw, sample_rows
from gammamap.operators.tiles import assign_tiles
from gammamap.operators.variogram import (
    candidate_ranges,
    empirical_variogram as variogram_bins,
    fit_variogram as fit_model,
    long_range_variogram as long_range_bins,
    sites_from_readings,
    spherical,
)
from gammamap.presets import (
    COUNT_CAP,
    KRIGING_AREA,
    KRIGING_ORIGIN,
    MARCH_11,
    MARCH_20,
    SAMPLE_SEED,
    SOUTHWEST_TILE,
    TILE_LAT_CUTS,
    TILE_LON_CUTS,
    Box,
    Period,
)
from gammamap.session import materialize
from gammamap.sources.tables import load_table, readings

MAX_DISTANCE_M = 30.0
BINS = 30
K_NEIGHBOURS = 24
RADIUS_M = 5000.0


def with_metres(df: DataFrame) -> DataFrame:
    """Append ``x``/``y`` in metres from the kriging origin."""
    lat0, lon0 = KRIGING_ORIGIN
    return df.withColumns({"x": local_x("lon", lon0), "y": local_y("lat", lat0)})


def day_rows(spark: SparkSession, root: str, region: Box = KRIGING_AREA,
             period: Period = MARCH_11) -> DataFrame:
    """Readings of one period and region with counts in (0, 91)."""
    return clean_readings(readings(spark, root), region, period=period, cap=COUNT_CAP)


def kriging_sites(spark: SparkSession, root: str) -> DataFrame:
    """One site per distinct position of the kriging day: readings, mean count z, x, y."""
    sites = sites_from_readings(day_rows(spark, root).select("lat", "lon", "gamma_cps"))
    return with_metres(sites).select("lat", "lon", "readings", "z", "x", "y")


def pairs_within_sites(spark: SparkSession, root: str, max_distance: float = MAX_DISTANCE_M) -> DataFrame:
    """Every unordered pair of kriging sites closer than ``max_distance`` metres."""
    pairs = pairs_within(kriging_sites(spark, root), max_distance, ["lat", "lon"], carry=["z"])
    return pairs.select("lat_a", "lon_a", "lat_b", "lon_b", F.col("distance").alias("distance_m"),
                        ((F.col("z_a") - F.col("z_b")) ** 2).alias("dz2"))


def survey_targets(spark: SparkSession, root: str) -> DataFrame:
    """Survey points with a position, in metres from the kriging origin."""
    pts = load_table(spark, root, "survey_points").filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return with_metres(pts.select("point_id", "lat", "lon"))


def nearest_sites(spark: SparkSession, root: str, k: int = K_NEIGHBOURS,
                  radius: float = RADIUS_M) -> DataFrame:
    """For each located survey point, its ``k`` nearest kriging sites within ``radius``."""
    nb = nearest_neighbors(survey_targets(spark, root), kriging_sites(spark, root), k, radius,
                           ["point_id"], ["lat", "lon"], ["lat", "lon"])
    return nb.select("point_id", "rank", "site_lat", "site_lon", F.col("distance").alias("distance_m"))


def empirical_variogram(spark: SparkSession, root: str) -> DataFrame:
    """Semivariogram of the kriging day in one-metre bins up to 30 m."""
    return variogram_bins(kriging_sites(spark, root), MAX_DISTANCE_M, BINS).select(
        "bin", "pairs", "mean_distance", "gamma")


def long_range_variogram(spark: SparkSession, root: str, max_distance: float = 500.0, bins: int = 50) -> DataFrame:
    """Semivariogram of the kriging day up to 500 m: over what distance the background stays alike."""
    sites = materialize(kriging_sites(spark, root), "kriging-sites")
    return long_range_bins(sites, max_distance, bins).select("bin", "pairs", "mean_distance", "gamma")


def variogram_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Semivariogram of the kriging area for every UTC day, one job for all days."""
    rows = clean_readings(readings(spark, root), KRIGING_AREA, cap=COUNT_CAP, good_times=True)
    rows = rows.select(utc_date("time_s").alias("day"), "lat", "lon", "gamma_cps")
    sites = with_metres(sites_from_readings(rows, by=["day"]))
    return variogram_bins(sites, MAX_DISTANCE_M, BINS, by=["day"]).select(
        "day", "bin", "pairs", "mean_distance", "gamma")


def fitted_model(spark: SparkSession, root: str) -> DataFrame:
    """The spherical model fitted to the kriging day's variogram (zero or one row)."""
    bins = variogram_bins(kriging_sites(spark, root), MAX_DISTANCE_M, BINS)
    return fit_model(bins, candidate_ranges())


def fit_variogram(spark: SparkSession, root: str) -> DataFrame:
    """Nugget, partial sill and range of the kriging day (one row, none without bins)."""
    return fitted_model(spark, root).select("nugget", "partial_sill", "range_m", "sse", "bins")


def spherical_curve(spark: SparkSession, root: str, max_h: int = 30) -> DataFrame:
    """The fitted model at whole metres 0..30, for plotting against the bins."""
    model = fitted_model(spark, root)
    h = model.select("nugget", "partial_sill", "range_m",
                     F.explode(F.sequence(F.lit(0), F.lit(max_h))).alias("h_m"))
    return h.select("h_m", spherical(F.col("h_m").cast("double"), "nugget", "partial_sill",
                                     "range_m").alias("gamma_model"))


def detrend_quadratic(spark: SparkSession, root: str) -> DataFrame:
    """Quadratic trend surface of the kriging day's sites and each site's residual."""
    return detrend(kriging_sites(spark, root)).select("lat", "lon", "x", "y", "z", "trend", "residual")


def tile_variogram(spark: SparkSession, root: str) -> DataFrame:
    """Variogram study of the south-west tile on 20 March 2016: bins with the fitted model."""
    rows = day_rows(spark, root, SOUTHWEST_TILE, MARCH_20).select("lat", "lon", "gamma_cps")
    sites = with_metres(sites_from_readings(rows))
    bins = variogram_bins(sites, MAX_DISTANCE_M, BINS)
    model = fit_model(bins, candidate_ranges())
    joined = attach(bins, model, [], ["nugget", "partial_sill", "range_m"])
    return joined.filter(F.col("range_m").isNotNull()).select(
        "bin", "pairs", "mean_distance", "gamma", "nugget", "partial_sill", "range_m",
        spherical("mean_distance", "nugget", "partial_sill", "range_m").alias("model_gamma"))


def sample_variogram(spark: SparkSession, root: str, fractions: tuple[float, ...] = (0.01,)) -> DataFrame:
    """Variogram and spherical fit of seeded samples of the kriging day's readings.

    Probes how large an input the fit takes: every fraction is fitted in the
    same job (the samples are nested, a smaller one inside each larger one),
    and each bin row carries its sample's row and site counts next to the
    fitted model.
    """
    drawn = sample_draw(day_rows(spark, root).select("lat", "lon", "gamma_cps"), SAMPLE_SEED)
    fr = F.array(*[F.lit(float(f)) for f in fractions])
    rows = drawn.select("lat", "lon", "gamma_cps",
                        F.explode(F.filter(fr, lambda f: F.col("_u") < f)).alias("fraction"))
    by = ["fraction"]
    sizes = rows.groupBy("fraction").agg(F.count(F.lit(1)).alias("sample_rows"),
                                         F.count_distinct("lat", "lon").alias("sample_sites"))
    sites = with_metres(sites_from_readings(rows, by=by))
    bins = variogram_bins(sites, MAX_DISTANCE_M, BINS, by=by)
    model = fit_model(bins, candidate_ranges(), by=by)
    out = attach(attach(bins, model, by, ["nugget", "partial_sill", "range_m"]), sizes, by,
                 ["sample_rows", "sample_sites"])
    return out.select("fraction", "bin", "pairs", "mean_distance", "gamma", "nugget", "partial_sill", "range_m",
                      spherical("mean_distance", "nugget", "partial_sill", "range_m").alias("model_gamma"),
                      "sample_rows", "sample_sites")


def tiled_sites(spark: SparkSession, root: str) -> DataFrame:
    """Kriging-day sites per 3 x 3 tile (tiles by half-open cuts)."""
    rows = readings(spark, root).filter(
        (F.col("gamma_cps") > 0) & (F.col("gamma_cps") < COUNT_CAP)
        & (F.col("time_s") > MARCH_11.start_s) & (F.col("time_s") < MARCH_11.end_s))
    tiled = assign_tiles(rows.select("lat", "lon", "gamma_cps"), TILE_LAT_CUTS, TILE_LON_CUTS)
    return with_metres(sites_from_readings(tiled, by=["tile_row", "tile_col"]))


def tile_models(spark: SparkSession, root: str) -> DataFrame:
    """Per tile: sites, pairs and the fitted spherical model (tiles with pairs only)."""
    sites = tiled_sites(spark, root)
    by = ["tile_row", "tile_col"]
    bins = variogram_bins(sites, MAX_DISTANCE_M, BINS, by=by)
    model = fit_model(bins, candidate_ranges(), by=by)
    pairs = bins.groupBy(*by).agg(F.sum("pairs").alias("pairs"))
    counts = sites.groupBy(*by).agg(F.count(F.lit(1)).alias("sites"))
    return model.join(pairs, by).join(counts, by).select(
        "tile_row", "tile_col", "sites", "pairs", "nugget", "partial_sill", "range_m")


def variogram_by_tile(spark: SparkSession, root: str) -> DataFrame:
    """A separate spherical model for each tile of the kriging area on the kriging day."""
    return tile_models(spark, root)


# Reference SQL (DuckDB dialect), brute force over all pairs; the tests compare.
KRIGING_SITES_SQL = """
SELECT lat, lon, count(*) AS readings, avg(gamma_cps) AS z,
       (lon + 88.23033::DOUBLE) * 111320 * cos(radians(40.109028)) AS x,
       (lat - 40.109028::DOUBLE) * 111320 AS y
FROM readings
WHERE gamma_cps > 0 AND gamma_cps < 91 AND lat > 40.10902 AND lat < 40.116430
  AND lon > -88.23033 AND lon < -88.223750 AND time_s > 1457676000 AND time_s < 1457762400
GROUP BY lat, lon
"""

_SITE_PAIRS = f"""
WITH s AS ({KRIGING_SITES_SQL}),
p AS (SELECT a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b,
             sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance_m,
             (a.z - b.z) * (a.z - b.z) AS dz2
      FROM s a, s b WHERE (a.lat < b.lat OR (a.lat = b.lat AND a.lon < b.lon)))
"""

PAIRS_WITHIN_SQL = _SITE_PAIRS + "SELECT * FROM p WHERE distance_m < 30"

EMPIRICAL_VARIOGRAM_SQL = _SITE_PAIRS + """
SELECT CAST(floor(distance_m / 1.0) AS INTEGER) AS bin, count(*) AS pairs, avg(distance_m) AS mean_distance,
       sum(dz2) / (2.0 * count(*)) AS gamma
FROM p WHERE distance_m < 30 GROUP BY 1
"""

VARIOGRAM_BY_DAY_SQL = """
WITH s AS (
  SELECT CAST(to_timestamp(time_s) AT TIME ZONE 'UTC' AS DATE) AS day, lat, lon, avg(gamma_cps) AS z,
         (lon + 88.23033::DOUBLE) * 111320 * cos(radians(40.109028)) AS x, (lat - 40.109028::DOUBLE) * 111320 AS y
  FROM readings
  WHERE gamma_cps > 0 AND gamma_cps < 91 AND lat > 40.10902 AND lat < 40.116430
    AND lon > -88.23033 AND lon < -88.223750 AND time_s >= 946684800 AND time_s < 4102444800
  GROUP BY 1, lat, lon),
p AS (SELECT a.day, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS d, (a.z - b.z) * (a.z - b.z) AS dz2
      FROM s a JOIN s b ON a.day = b.day AND (a.lat < b.lat OR (a.lat = b.lat AND a.lon < b.lon)))
SELECT day, CAST(floor(d) AS INTEGER) AS bin, count(*) AS pairs, avg(d) AS mean_distance,
       sum(dz2) / (2.0 * count(*)) AS gamma
FROM p WHERE d < 30 GROUP BY 1, 2
"""

NEAREST_SITES_SQL = f"""
WITH s AS ({KRIGING_SITES_SQL}),
t AS (SELECT point_id, (lon + 88.23033::DOUBLE) * 111320 * cos(radians(40.109028)) AS x,
             (lat - 40.109028::DOUBLE) * 111320 AS y
      FROM survey_points WHERE lat IS NOT NULL AND lon IS NOT NULL),
c AS (SELECT t.point_id, s.lat AS site_lat, s.lon AS site_lon,
             sqrt((s.x - t.x) * (s.x - t.x) + (s.y - t.y) * (s.y - t.y)) AS distance_m
      FROM t, s),
r AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY distance_m, site_lat, site_lon) AS rank
      FROM c WHERE distance_m <= 5000)
SELECT point_id, CAST(rank AS INTEGER) AS rank, site_lat, site_lon, distance_m FROM r WHERE rank <= 24
"""


def variogram_study(rows: DataFrame, region: Box, period: Period, fraction: float | None = None,
                    seed: int = SAMPLE_SEED) -> DataFrame:
    """Variogram bins with the fitted spherical model for one region and period.

    ``rows`` are raw readings.  Without ``fraction`` the count cap applies;
    with it, a seeded sample of the positive counts is taken instead.
    """
    if fraction is None:
        chosen = clean_readings(rows, region, period=period, cap=COUNT_CAP)
    else:
        chosen = sample_rows(clean_readings(rows, region, period=period), fraction, seed)
    sites = with_metres(sites_from_readings(chosen.select("lat", "lon", "gamma_cps")))
    bins = variogram_bins(sites, MAX_DISTANCE_M, BINS)
    model = fit_model(bins, candidate_ranges())
    out = attach(bins, model, [], ["nugget", "partial_sill", "range_m"])
    return out.withColumn("model_gamma", spherical("mean_distance", "nugget", "partial_sill", "range_m"))
