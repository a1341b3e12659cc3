"""Ingest and export jobs over ``accounts`` and ``purchases`` of a folder.

* ingest_accounts — clean names, quarantine out-of-range rows, store the rest.
* ingest_purchases — drop copies, quarantine invalid rows, store the rest by
  UTC sale date.
* export_purchases_delimited — tab-separated part files, read back exactly.

Outputs go below the session's shared folder unless told otherwise; each job returns its clean
table as stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marmot.operators import ingest
from marmot.operators.reports import distinct_purchases
from marmot.session import fresh_path
from marmot.sources.delimited import read_delimited, rows_span_lines, write_delimited
from marmot.sources.tables import PURCHASES, read_table

EXPORT_FILES = 4

PURCHASE_FIELDS = T.StructType([
    T.StructField("tid", T.LongType()),
    T.StructField("cid", T.LongType()),
    T.StructField("total", T.DecimalType(12, 2)),
    T.StructField("num_items", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])


def ingest_accounts(spark: SparkSession, base_dir: str, out: str | None = None,
                    mode: str = "errorifexists") -> DataFrame:
    """The clean account table, stored below ``out`` or a fresh folder.

    ``mode='overwrite'`` lets a rerun replace the tables of an earlier run.
    """
    out = out or fresh_path(spark, "accounts-ingest")
    split = ingest.split_accounts(read_table(spark, base_dir, "accounts"))
    ingest.write_split(split, os.path.join(out, "clean"), os.path.join(out, "quarantine"), mode=mode)
    return spark.read.parquet(os.path.join(out, "clean")).select(*split.clean.columns)


def ingest_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    out = fresh_path(spark, "purchases-ingest")
    split = ingest.split_purchases(read_table(spark, base_dir, "purchases"))
    ingest.write_split(split, os.path.join(out, "clean"), os.path.join(out, "quarantine"),
                       partition_by=("sale_date",))
    return spark.read.parquet(os.path.join(out, "clean")).select(*split.clean.columns)


def export_purchases_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    out = fresh_path(spark, "purchases-tsv")
    rows = distinct_purchases(read_table(spark, base_dir, "purchases"))
    write_delimited(rows.select(*[f.name for f in PURCHASES.fields]), out, sep="\t",
                    files=EXPORT_FILES)
    # Without line breaks in fields, many tasks can share each file.
    return read_delimited(spark, out, PURCHASE_FIELDS, sep="\t", multi_line=rows_span_lines(spark, out))


INGEST_ACCOUNTS_SQL = """
WITH t AS (SELECT *, regexp_replace(name, '^[ \\t]+|[ \\t]+$', '', 'g') AS n1 FROM accounts),
u AS (SELECT *, CASE WHEN length(n1) >= 2 AND starts_with(n1, '"') AND ends_with(n1, '"')
                THEN substr(n1, 2, length(n1) - 2) ELSE n1 END AS n2 FROM t)
SELECT cid, nullif(regexp_replace(n2, '^[ \\t]+|[ \\t]+$', '', 'g'), '') AS name, age,
       country_code, salary
FROM u
WHERE (age IS NULL OR age BETWEEN 10 AND 70)
  AND (country_code IS NULL OR country_code BETWEEN 1 AND 10)
  AND (salary IS NULL OR salary BETWEEN 100 AND 10000)
"""

INGEST_PURCHASES_SQL = """
SELECT DISTINCT tid, cid, total, num_items, description, ts,
       CAST(timezone('UTC', ts) AS DATE) AS sale_date
FROM purchases
WHERE cid IS NOT NULL AND total IS NOT NULL AND num_items BETWEEN 1 AND 10
"""

EXPORT_PURCHASES_DELIMITED_SQL = "SELECT DISTINCT * FROM purchases"
