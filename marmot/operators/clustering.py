"""Seeded k-means (Lloyd's algorithm) on DataFrames.

The k centres are the only state that crosses the driver: k rows per round,
bounded by the parameter k.  Labelling a point is a built-in expression
(``array_min`` over per-centre (squared distance, cluster_id) structs, so
ties go to the smaller cluster id), without a join and without moving points
between tasks.  Sums of integer coordinates are exact, so the result does
not depend on how the points are partitioned.

Inside the iteration the centres change every round; as literals they would
make Spark generate and compile new code each round, which costs more than
the round itself.  The rounds therefore compute each task's per-cluster
partial sums with NumPy over Arrow batches (``mapInPandas``, at most k rows
out per task) and add them up with one small grouped aggregate.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

Center = tuple[int, float, float]


@dataclass
class FitResult:
    centers: list[Center]
    counts: dict[int, int]
    rounds: int
    converged: bool


def usable_points(points: DataFrame) -> DataFrame:
    """Points with both coordinates; the only ones k-means considers."""
    return points.filter(F.col("x").isNotNull() & F.col("y").isNotNull()).select("pid", "x", "y")


def collect_centers(centers: DataFrame) -> list[Center]:
    """The (small, k-row) centre table as a list ordered by cluster_id."""
    rows = centers.select("cluster_id", "cx", "cy").orderBy("cluster_id").collect()
    return [(int(r[0]), float(r[1]), float(r[2])) for r in rows]


def _squared(cx: float, cy: float) -> Column:
    dx = F.col("x").cast("double") - F.lit(cx)
    dy = F.col("y").cast("double") - F.lit(cy)
    return dx * dx + dy * dy


def nearest(centers: Sequence[Center]) -> Column:
    """struct(d2, cluster_id) of the nearest centre; ties to the smaller id."""
    if not centers:
        raise ValueError("k-means needs at least one centre")
    return F.array_min(F.array(*[
        F.struct(_squared(cx, cy).alias("d2"), F.lit(cid).alias("cluster_id"))
        for cid, cx, cy in centers]))


def assign(points: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """(pid, x, y, cluster_id, d2) for every usable point."""
    best = nearest(centers)
    return usable_points(points).select(
        "pid", "x", "y", best["cluster_id"].alias("cluster_id"), best["d2"].alias("d2"))


def step(points: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """One round: (cluster_id, cx, cy, n), the mean of each non-empty cluster."""
    return (assign(points, centers).groupBy("cluster_id")
            .agg(F.sum(F.col("x").cast("long")).alias("_sx"),
                 F.sum(F.col("y").cast("long")).alias("_sy"),
                 F.count(F.lit(1)).alias("n"))
            .select("cluster_id", (F.col("_sx") / F.col("n")).alias("cx"),
                    (F.col("_sy") / F.col("n")).alias("cy"), "n"))


def _partial_sums(centers: Sequence[Center]):
    ids = np.array([c[0] for c in centers], dtype=np.int32)
    cxy = np.array([[c[1], c[2]] for c in centers], dtype=np.float64)

    def per_task(batches):
        sx = np.zeros(len(ids), dtype=np.int64)
        sy = np.zeros(len(ids), dtype=np.int64)
        n = np.zeros(len(ids), dtype=np.int64)
        for pdf in batches:
            x = pdf["x"].to_numpy(dtype=np.int64)
            y = pdf["y"].to_numpy(dtype=np.int64)
            dx = x.astype(np.float64)[:, None] - cxy[None, :, 0]
            dy = y.astype(np.float64)[:, None] - cxy[None, :, 1]
            nearest_idx = np.argmin(dx * dx + dy * dy, axis=1)
            # Per-batch sums of coordinates stay far below 2^53, so the
            # float weights of bincount are exact before the integer cast.
            sx += np.rint(np.bincount(nearest_idx, weights=x, minlength=len(ids))).astype(np.int64)
            sy += np.rint(np.bincount(nearest_idx, weights=y, minlength=len(ids))).astype(np.int64)
            n += np.bincount(nearest_idx, minlength=len(ids)).astype(np.int64)
        keep = n > 0
        yield pd.DataFrame({"cluster_id": ids[keep], "sx": sx[keep], "sy": sy[keep],
                            "n": n[keep]})

    return per_task


def round_sums(points: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """(cluster_id, sx, sy, n) of one Lloyd round over usable points.

    Same assignment rule as ``assign`` (ties to the first, smallest id, as
    the centres are sorted by id); exact integer sums.
    """
    ordered = sorted(centers)
    return (points.select("x", "y")
            .mapInPandas(_partial_sums(ordered), "cluster_id int, sx long, sy long, n long")
            .groupBy("cluster_id")
            .agg(F.sum("sx").alias("sx"), F.sum("sy").alias("sy"), F.sum("n").alias("n")))


def center_shift(old: DataFrame, new: DataFrame, tol: float) -> DataFrame:
    """(cluster_id, shift, converged, done) for clusters present in both tables.

    ``done`` is the AND of every row's flag; the window spans at most k rows.
    """
    joined = old.select("cluster_id", F.col("cx").alias("ox"), F.col("cy").alias("oy")).join(
        new.select("cluster_id", "cx", "cy"), "cluster_id")
    dx, dy = F.col("cx") - F.col("ox"), F.col("cy") - F.col("oy")
    shift = F.sqrt(dx * dx + dy * dy)
    flagged = joined.select("cluster_id", shift.alias("shift")).withColumn(
        "converged", F.col("shift") <= F.lit(tol))
    return flagged.withColumn("done", F.bool_and("converged").over(Window.partitionBy()))


def _shift2(a: Center, b: Center) -> float:
    return (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2


def fit(points: DataFrame, seeds: Sequence[Center], max_iter: int, tol: float,
        squared_strict: bool = False) -> FitResult:
    """Lloyd rounds from the seeds until every surviving centre has settled.

    Default rule: Euclidean shift <= tol.  With ``squared_strict`` the rule
    is squared shift < tol.  A centre without points disappears for good;
    cluster ids are kept.  Points are cached for the rounds and released.
    """
    usable = usable_points(points)
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    if usable.rdd.getNumPartitions() < parallelism:
        # A small input read as one split would run every round in one task.
        usable = usable.repartition(parallelism)
    cached = usable.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centers = list(seeds)
        counts: dict[int, int] = {}
        for rounds in range(1, max_iter + 1):
            rows = round_sums(cached, centers).collect()
            new = sorted((int(r["cluster_id"]), r["sx"] / r["n"], r["sy"] / r["n"]) for r in rows)
            counts = {int(r["cluster_id"]): int(r["n"]) for r in rows}
            old = {c[0]: c for c in centers}
            moved = [_shift2(old[c[0]], c) for c in new]
            if squared_strict:
                settled = all(m < tol for m in moved)
            else:
                settled = all(math.sqrt(m) <= tol for m in moved)
            centers = new
            if settled:
                return FitResult(centers, counts, rounds, True)
        return FitResult(centers, counts, max_iter, False)
    finally:
        cached.unpersist()


def fit_table(spark: SparkSession, result: FitResult) -> DataFrame:
    """The fitted centres as (cluster_id, cx, cy, n, rounds, converged)."""
    rows = [(cid, cx, cy, result.counts.get(cid, 0), result.rounds, result.converged)
            for cid, cx, cy in result.centers]
    return spark.createDataFrame(
        rows, "cluster_id int, cx double, cy double, n long, rounds int, converged boolean")


def label(points: DataFrame, centers: Sequence[Center], keep_xy: bool = False) -> DataFrame:
    """(pid, cluster_id, cx, cy): every usable point with its nearest final centre."""
    lookup = F.create_map(*[x for cid, cx, cy in centers
                            for x in (F.lit(cid), F.struct(F.lit(cx).alias("cx"),
                                                           F.lit(cy).alias("cy")))])
    centre = F.element_at(lookup, F.col("cluster_id"))
    extra = ["x", "y"] if keep_xy else []
    return assign(points, centers).select("pid", "cluster_id", centre["cx"].alias("cx"),
                                          centre["cy"].alias("cy"), *extra)


def cost(centers: Sequence[Center]) -> Column:
    """Aggregate: within-cluster sum of squared distances to the nearest centre."""
    return F.sum(nearest(centers)["d2"])


def cluster_profile(labelled: DataFrame) -> DataFrame:
    """Per cluster: size, mean distance to its centre and bounding box.

    ``labelled`` holds pid, cluster_id, cx, cy, x and y of every point.
    """
    dx, dy = F.col("x") - F.col("cx"), F.col("y") - F.col("cy")
    dist = F.sqrt(dx * dx + dy * dy)
    return labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(dist).alias("mean_dist"),
        F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"))


def unseeded(points: DataFrame, k: int, seed: int, max_iter: int = 20) -> DataFrame:
    """K-means whose starting centres Spark ML chooses (k-means||).

    Returns (cluster_id, cx, cy, n) with n the points nearest each centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    usable = usable_points(points)
    vectors = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(usable)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(vectors)
    centers = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    counts = step(usable, centers).select("cluster_id", "n")
    spark = points.sparkSession
    table = spark.createDataFrame(centers, "cluster_id int, cx double, cy double")
    return table.join(counts, "cluster_id", "left").select(
        "cluster_id", "cx", "cy", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"))
