import math

import numpy as np
import pandas as pd
import pytest

from marmot.operators import clustering as km
from marmot.plans import kmeans
from tests.oracle import assert_same

CASES = [
    ("kmeans_assign", kmeans.KMEANS_ASSIGN_SQL),
    ("kmeans_step", kmeans.KMEANS_STEP_SQL),
    ("kmeans_center_shift", kmeans.KMEANS_CENTER_SHIFT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_same(getattr(kmeans, name)(spark, base), base, sql)


def _brute_fit(pts, seeds, max_iter, settled):
    """Plain numpy Lloyd rounds with the same tie and removal rules."""
    centers = sorted(seeds)
    xy = pts[["x", "y"]].to_numpy(dtype=float)
    counts = {}
    for rounds in range(1, max_iter + 1):
        ids = np.array([c[0] for c in centers])
        cxy = np.array([[c[1], c[2]] for c in centers])
        d2 = ((xy[:, None, :] - cxy[None, :, :]) ** 2).sum(axis=2)
        lab = ids[np.argmin(d2, axis=1)]  # argmin keeps the first (smallest id) on ties
        new = []
        for cid in sorted(set(lab.tolist())):
            sel = xy[lab == cid]
            new.append((cid, sel[:, 0].sum() / len(sel), sel[:, 1].sum() / len(sel)))
        counts = {cid: int((lab == cid).sum()) for cid in set(lab.tolist())}
        old = {c[0]: c for c in centers}
        moved = [(old[c][1] - x) ** 2 + (old[c][2] - y) ** 2 for c, x, y in new]
        centers = new
        if all(settled(m) for m in moved):
            return centers, counts, rounds, True
    return centers, counts, max_iter, False


def _inputs(spark, base):
    pts = spark.read.parquet(f"{base}/geo_points.parquet").toPandas().dropna()
    seeds = km.collect_centers(spark.read.parquet(f"{base}/init_centers.parquet"))
    return pts, seeds


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_fit_matches_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    pts, seeds = _inputs(spark, base)
    centers, counts, rounds, conv = _brute_fit(pts, seeds, 51, lambda m: math.sqrt(m) <= 1.0)
    got = kmeans.kmeans_fit(spark, base).orderBy("cluster_id").collect()
    assert [r.cluster_id for r in got] == [c[0] for c in centers]
    for r, c in zip(got, centers):
        assert r.cx == pytest.approx(c[1], abs=1e-9) and r.cy == pytest.approx(c[2], abs=1e-9)
        assert r.n == counts[c[0]] and r.rounds == rounds and r.converged == conv


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_label_profile_and_cost(spark, request, folder):
    base = request.getfixturevalue(folder)
    pts, seeds = _inputs(spark, base)
    centers, _, _, _ = _brute_fit(pts, seeds, 6, lambda m: m < 0.01)
    labels = kmeans.kmeans_label(spark, base).toPandas().set_index("pid").sort_index()
    assert len(labels) == len(pts)
    cmap = {c[0]: c for c in centers}
    xy = pts.set_index("pid").sort_index()
    for pid, row in labels.iterrows():
        x, y = xy.loc[pid, "x"], xy.loc[pid, "y"]
        best = min(centers, key=lambda c: ((x - c[1]) ** 2 + (y - c[2]) ** 2, c[0]))
        assert row.cluster_id == best[0]
        assert row.cx == pytest.approx(cmap[best[0]][1])
    prof = kmeans.cluster_profile(spark, base).toPandas()
    assert prof.n.sum() == len(pts)
    cost = kmeans.kmeans_cost(spark, base).first()
    assert cost.final_cost <= cost.initial_cost + 1e-6


def test_tiny_case_drops_empty_cluster(spark):
    pts = spark.createDataFrame([(1, 0, 0), (2, 0, 2), (3, 10, 0), (4, 10, 2), (5, 5, 0)],
                                "pid long, x int, y int")
    seeds = [(0, 0.0, 0.0), (1, 10.0, 0.0), (2, 99.0, 99.0)]
    got = sorted(tuple(r) for r in km.step(pts.filter("pid < 5"), seeds).collect())
    assert got == [(0, 0.0, 1.0, 2), (1, 10.0, 1.0, 2)]
    tie = {r.pid: r.cluster_id for r in km.assign(pts, seeds).collect()}
    assert tie[5] == 0


def test_unseeded_runs(spark, sf0001):
    out = kmeans.kmeans_unseeded(spark, sf0001).toPandas()
    assert len(out) == 20 and out.n.sum() > 0
