import math

import pytest

from marmot.plans import customers
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_buyers_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    _, exact = duck(base, "SELECT a.country_code, count(DISTINCT p.cid) FROM purchases p "
                          "JOIN accounts a ON a.cid = p.cid GROUP BY 1")
    want = {k: v for k, v in exact}
    got = {r.country_code: r.buyers for r in customers.approx_buyers_by_country(spark, base).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantile_ranks_within_one_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    _, rows = duck(base, "SELECT a.country_code, list(p.total ORDER BY p.total) FROM "
                         "(SELECT DISTINCT * FROM purchases) p JOIN accounts a ON a.cid = p.cid "
                         "WHERE p.total IS NOT NULL GROUP BY 1")
    want = {k: v for k, v in rows}
    got = {r.country_code: r for r in customers.approx_total_quantiles(spark, base).collect()}
    assert set(got) == set(want)
    for k, totals in want.items():
        n = len(totals)
        assert got[k].n == n
        for q, value in ((0.5, got[k].p50), (0.9, got[k].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, t in enumerate(totals) if t == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
