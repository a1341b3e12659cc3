from pyspark.sql import functions as F

from marmot.operators import generators as g


def _same(a, b):
    return sorted(a.collect()) == sorted(b.collect())


def test_customers_ranges_and_partition_independence(spark):
    one = g.gen_customers(spark, 500, 7, partitions=1)
    many = g.gen_customers(spark, 500, 7, partitions=7)
    assert _same(one, many)
    rows = one.collect()
    assert [r.cid for r in sorted(rows)] == list(range(1, 501))
    for r in rows:
        first, last = r.name.split(" ")
        assert 11 <= len(first) + len(last) <= 20 and first.istitle() and last.istitle()
        assert 10 <= r.age <= 70 and 1 <= r.country_code <= 10
        assert 100 <= float(r.salary) <= 10000
    other = g.gen_customers(spark, 500, 8, partitions=3)
    assert not _same(one, other)


def test_transactions_exact_per_customer(spark):
    tx = g.gen_transactions(spark, 37, 11, 5, partitions=4)
    counts = {r.cid: r["count"] for r in tx.groupBy("cid").count().collect()}
    assert counts == {c: 11 for c in range(1, 38)}
    rows = sorted(tx.collect())
    assert [r.tid for r in rows] == list(range(1, 37 * 11 + 1))
    assert all(rows[i].cid != rows[i + 1].cid for i in range(len(rows) - 1))
    assert all(20 <= len(r.description) <= 50 and r.description.isalpha() for r in rows)
    assert all(10 <= float(r.total) <= 1000 and 1 <= r.num_items <= 10 for r in rows)
    assert _same(tx, g.gen_transactions(spark, 37, 11, 5, partitions=1))


def test_points_and_rects(spark):
    pts = g.gen_points(spark, 1000, 50, 3, partitions=3)
    assert _same(pts, g.gen_points(spark, 1000, 50, 3, partitions=1))
    assert pts.filter((F.col("x") < 1) | (F.col("x") > 50) | (F.col("y") < 1)
                      | (F.col("y") > 50)).count() == 0
    rects = g.gen_rects(spark, 300, 100, 5, 20, 3, partitions=2)
    ids = sorted(int(r.rect_id[1:]) for r in rects.collect())
    assert ids == list(range(300))
    assert rects.filter((F.col("w") < 1) | (F.col("w") > 5) | (F.col("h") > 20)).count() == 0
