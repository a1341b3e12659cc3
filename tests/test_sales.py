"""Visits, revenue classes and merges on small made-up rows with exact limits."""

import datetime as dt
from decimal import Decimal

import pytest

from marmot.operators import sales
from marmot.sources.tables import PURCHASES, read_table

START = dt.datetime(2026, 3, 1, 23, 0, tzinfo=dt.timezone.utc)


def money(value):
    return Decimal(value).quantize(Decimal("0.01"))


def purchases_of(spark, rows):
    """Purchases from (tid, cid, total, hours after the start)."""
    return spark.createDataFrame([(tid, cid, None if total is None else money(total), 1, "x",
                                   START + dt.timedelta(hours=hours)) for tid, cid, total, hours in rows], PURCHASES)


def test_exactly_a_day_apart_is_one_visit(spark):
    just_over = 24 + 1 / 3_600_000
    rows = [(1, 1, 5, 0), (2, 1, 5, 24), (2, 1, 5, 24), (3, 1, None, 48), (4, 1, -3, 48 + just_over),
            (5, 2, None, 0), (6, None, 9, 0)]
    found = sorted((r.cid, r.visit, r.n, float(r.revenue)) for r in sales.visits(purchases_of(spark, rows)).collect())
    assert found == [(1, 1, 3, 10.0), (1, 2, 1, -3.0), (2, 1, 1, 0.0)]


def test_classes_at_their_exact_limits(spark):
    totals = [80, 15, 5, 0, -7]
    rows = [(k, k, total, 0) for k, total in enumerate(totals)]
    found = {r.cid: (r.pos, r["class"]) for r in sales.abc_classes(purchases_of(spark, rows)).collect()}
    assert found == {0: (1, "A"), 1: (2, "B"), 2: (3, "C"), 3: (4, "C"), 4: (5, "C")}
    assert sales.abc_classes(purchases_of(spark, [])).collect() == []


def test_subtotals_add_up(spark, odd):
    rows = sales.monthly_sales_cube(read_table(spark, odd, "accounts"), read_table(spark, odd, "purchases")).collect()
    per_set = {}
    for r in rows:
        n, revenue = per_set.get(r.dims, (0, 0))
        per_set[r.dims] = (n + r.n, revenue + r.revenue)
    assert len(per_set) == 8 and len(set(per_set.values())) == 1
