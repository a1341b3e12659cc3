import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marmot.operators import ingest
from marmot.plans import ingest as jobs
from marmot.sources.delimited import read_delimited, write_delimited
from tests.oracle import assert_same

CASES = [
    ("ingest_accounts", jobs.INGEST_ACCOUNTS_SQL),
    ("ingest_purchases", jobs.INGEST_PURCHASES_SQL),
    ("export_purchases_delimited", jobs.EXPORT_PURCHASES_DELIMITED_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql):
    base = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, base), base, sql)


def test_name_cleaning_and_quarantine(spark):
    # made-up account rows for the test
    rows = [(1, '  "Lee, Ann"\t', 30, 3, None), (2, "   ", 5, 3, None), (3, '""', None, 11, None),
            (4, 'Ann "A" Lee', 70, 10, Decimal("100.00"))]
    df = spark.createDataFrame(rows, "cid long, name string, age int, country_code int, "
                                     "salary decimal(10,2)")
    split = ingest.split_accounts(df)
    clean = {r.cid: r.name for r in split.clean.collect()}
    assert clean == {1: "Lee, Ann", 4: 'Ann "A" Lee'}
    bad = {r.cid: r.reason for r in split.quarantine.collect()}
    assert set(bad) == {2, 3} and "age" in bad[2] and "country_code" in bad[3]


def test_delimited_round_trip_with_awkward_text(spark, scratch):
    # made-up rows for the test: tabs, quotes, newlines, blanks and empty text
    rows = [(1, 5, "1.50", 2, "a\tb", "2026-03-01 10:00:00.123456"),
            (2, None, None, None, "", "2026-03-01 00:00:00"),
            (3, 7, "-3.00", 10, None, "2026-12-31 23:59:59.999999"),
            (4, 8, "10.00", 1, ' say "hi"\nthere ', "2026-06-01 12:00:00")]
    df = spark.createDataFrame(rows, "tid long, cid long, total string, num_items int, "
                                     "description string, ts string").select(
        "tid", "cid", F.col("total").cast("decimal(12,2)").alias("total"), "num_items",
        "description", F.to_timestamp("ts").alias("ts"))
    out = os.path.join(scratch, "tsv")
    write_delimited(df, out, sep="\t", files=2)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 2
    back = read_delimited(spark, out, df.schema, sep="\t")
    assert sorted(back.collect()) == sorted(df.collect())


def test_export_is_four_even_files_that_many_tasks_read(spark, scratch):
    spark.range(20000).selectExpr(
        "id AS tid", "id % 7 AS cid", "CAST(1 AS DECIMAL(12,2)) AS total", "1 AS num_items", "'say \"hi\"' AS description",
        "TIMESTAMP '2026-01-01 10:00:00' AS ts").write.parquet(os.path.join(scratch, "purchases.parquet"))
    size, cost = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = {key: spark.conf.get(key) for key in (size, cost)}
    spark.conf.set(size, "64k")
    spark.conf.set(cost, "1k")
    try:
        back = jobs.export_purchases_delimited(spark, scratch)
        sizes = [os.path.getsize(f.removeprefix("file://")) for f in back.inputFiles()]
        assert len(sizes) == 4 and max(sizes) < 1.1 * min(sizes)
        assert back.rdd.getNumPartitions() > 4
        assert back.exceptAll(spark.read.parquet(os.path.join(scratch, "purchases.parquet"))).isEmpty() and back.count() == 20000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_read_delimited_drops_malformed_lines(spark, scratch):
    from pyspark.sql import types as T

    path = os.path.join(scratch, "rows.csv")
    with open(path, "w") as f:
        # made-up rows for the test; the second has text where a number belongs
        f.write('1,"Lee, Ann",30\n2,Bob,old\n3,Cy,41\n4,Di,50,more\n5,Ed\n')
    schema = T.StructType([T.StructField("cid", T.LongType()),
                           T.StructField("name", T.StringType()),
                           T.StructField("age", T.IntegerType())])
    for multi_line in (True, False):
        rows = read_delimited(spark, path, schema, on_bad="drop", multi_line=multi_line)
        assert [tuple(r) for r in sorted(rows.collect())] == [
            (1, "Lee, Ann", 30), (3, "Cy", 41), (5, "Ed", None)]
        assert rows.count() == rows.select("name").count() == len(rows.select("name").collect()) == 3


def test_rerun_replaces_the_account_table(spark, sf0001, scratch):
    first = sorted(map(str, jobs.ingest_accounts(spark, sf0001, scratch + "/out").collect()))
    again = jobs.ingest_accounts(spark, sf0001, scratch + "/out", mode="overwrite")
    assert sorted(map(str, again.collect())) == first
