"""K-means jobs over ``geo_points`` and the seed table ``init_centers``.

* kmeans_assign / kmeans_step / kmeans_center_shift — one labelling, one
  Lloyd round, and how far each seed moved in that round.
* kmeans_fit — rounds until every centre moves at most 1.0 (at most 51).
* kmeans_label — at most 6 rounds (squared shift below 0.01), then every
  point stored with its final centre.
* kmeans_cost — within-cluster squared distance before and after the fit.
* cluster_profile — size, mean distance and bounding box per final cluster.
* kmeans_unseeded — 20 clusters started by Spark ML's k-means||.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marmot.operators import clustering as km
from marmot.session import fresh_path
from marmot.sources.materialize import materialize
from marmot.sources.tables import read_table

FIT_MAX_ITER, FIT_TOL = 51, 1.0
LABEL_MAX_ITER, LABEL_TOL2 = 6, 0.01
SHIFT_TOL = 1.0
UNSEEDED_K, UNSEEDED_SEED = 20, 42


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "geo_points")


def _seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "init_centers")


def kmeans_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    seeds = km.collect_centers(_seeds(spark, base_dir))
    return km.assign(_points(spark, base_dir), seeds).select("pid", "cluster_id")


def kmeans_step(spark: SparkSession, base_dir: str) -> DataFrame:
    seeds = km.collect_centers(_seeds(spark, base_dir))
    return km.step(_points(spark, base_dir), seeds)


def kmeans_center_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    seeds = _seeds(spark, base_dir)
    new = km.step(_points(spark, base_dir), km.collect_centers(seeds))
    return km.center_shift(seeds, new, SHIFT_TOL)


def _fit(spark: SparkSession, base_dir: str) -> km.FitResult:
    seeds = km.collect_centers(_seeds(spark, base_dir))
    return km.fit(_points(spark, base_dir), seeds, FIT_MAX_ITER, FIT_TOL)


def _label_fit(spark: SparkSession, base_dir: str) -> km.FitResult:
    seeds = km.collect_centers(_seeds(spark, base_dir))
    return km.fit(_points(spark, base_dir), seeds, LABEL_MAX_ITER, LABEL_TOL2,
                  squared_strict=True)


def kmeans_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return km.fit_table(spark, _fit(spark, base_dir))


def kmeans_label(spark: SparkSession, base_dir: str) -> DataFrame:
    result = _label_fit(spark, base_dir)
    labelled = km.label(_points(spark, base_dir), result.centers)
    return materialize(labelled, fresh_path(spark, "kmeans-labels"))


def kmeans_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    seeds = km.collect_centers(_seeds(spark, base_dir))
    final = _fit(spark, base_dir).centers
    return km.usable_points(_points(spark, base_dir)).agg(
        km.cost(seeds).alias("initial_cost"), km.cost(final).alias("final_cost"))


def cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    result = _label_fit(spark, base_dir)
    return km.cluster_profile(km.label(_points(spark, base_dir), result.centers, keep_xy=True))


def kmeans_unseeded(spark: SparkSession, base_dir: str) -> DataFrame:
    return km.unseeded(_points(spark, base_dir), UNSEEDED_K, UNSEEDED_SEED)


_NEAREST = (
    "WITH p AS (SELECT pid, x, y FROM geo_points WHERE x IS NOT NULL AND y IS NOT NULL), "
    "a AS (SELECT p.pid, p.x, p.y, arg_min(c.cluster_id, [(p.x - c.cx) * (p.x - c.cx) + "
    "(p.y - c.cy) * (p.y - c.cy), c.cluster_id]) AS cluster_id FROM p, init_centers c "
    "GROUP BY p.pid, p.x, p.y) ")

KMEANS_ASSIGN_SQL = _NEAREST + "SELECT pid, cluster_id FROM a"

KMEANS_STEP_SQL = (_NEAREST + "SELECT cluster_id, sum(x) / count(*) AS cx, "
                   "sum(y) / count(*) AS cy, count(*) AS n FROM a GROUP BY cluster_id")

KMEANS_CENTER_SHIFT_SQL = (
    "WITH s AS (" + KMEANS_STEP_SQL + "), d AS (SELECT s.cluster_id, "
    "sqrt((s.cx - c.cx) * (s.cx - c.cx) + (s.cy - c.cy) * (s.cy - c.cy)) AS shift "
    "FROM s JOIN init_centers c ON c.cluster_id = s.cluster_id) "
    "SELECT cluster_id, shift, shift <= 1.0 AS converged, "
    "bool_and(shift <= 1.0) OVER () AS done FROM d")
