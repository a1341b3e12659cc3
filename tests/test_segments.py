"""Segments: rows lie nearest their own centre, and odd tables work."""

import numpy as np
import pytest

from marmot.operators.segments import segments
from marmot.plans import customers
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_customer_segments(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = customers.customer_segments(spark, base).toPandas().sort_values("cid").reset_index(drop=True)
    _, want = duck(base, "SELECT cid, count(*) AS n, CAST(avg(total) AS DOUBLE), max(ts) FROM "
                   "(SELECT DISTINCT ON (tid) * FROM purchases) WHERE cid IS NOT NULL "
                   "GROUP BY cid HAVING count(total) > 0 ORDER BY cid")
    assert [tuple(row) for row in want] and got["cid"].tolist() == [row[0] for row in want]
    assert got["n"].tolist() == [row[1] for row in want]
    assert np.allclose(got["mean_total"], [float(row[2]) for row in want])
    features = np.column_stack([np.log(got["n"]), got["mean_total"], got["last_ts"].astype("int64") / 1e9])
    features /= features.std(axis=0)
    own = got["segment"].to_numpy()
    assert set(own) == set(range(5))
    centres = np.array([features[own == k].mean(axis=0) for k in range(5)])
    apart = ((features[:, None] - centres) ** 2).sum(axis=2)
    nearer = apart.min(axis=1) < apart[np.arange(len(own)), own] - 1e-9
    assert nearer.sum() <= np.ceil(len(own) / 100)


@pytest.mark.parametrize("values,groups", [([], 0), ([1.0], 1), ([2.0] * 4, 1), ([1.0, 1.0, 5.0], 2),
                                           ([0.0, 0.1, 9.0, 9.1, 50.0, 51.0], 3)])
def test_few_different_rows(spark, values, groups):
    rows = spark.createDataFrame([(k, v, 7) for k, v in enumerate(values)], "id int, v double, same int")
    got = segments(rows, {"v": "v", "same": "same"}, 3).collect()
    assert len(got) == len(values) and len({row.segment for row in got}) == groups
    assert len({(row.v, row.segment) for row in got}) == len(set(values))
