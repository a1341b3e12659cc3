"""Generator jobs.  Each makes a stand-in for one table of a folder: it reads
that table's footer for column names and types, which the output repeats,
and copies none of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marmot.operators import generators as g
from marmot.sources.tables import schema_of

SEED = 42
CUSTOMERS = 50_000
PER_CUSTOMER = 100
POINTS = 13_107_200
RECTS = 6_553_600
EXTENT = 10_000
MAX_W, MAX_H = 5, 20
BRACE_RECORDS = 524_288
BRACE_FILES = 8


def _schema(spark: SparkSession, base_dir: str, table: str, columns: list[str]) -> T.StructType:
    stored = schema_of(spark, base_dir, table)
    return T.StructType([stored[c] for c in columns])


def gen_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    schema = _schema(spark, base_dir, "accounts",
                     ["cid", "name", "age", "country_code", "salary"])
    return g.gen_customers(spark, CUSTOMERS, SEED, schema)


def gen_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    schema = _schema(spark, base_dir, "purchases",
                     ["tid", "cid", "total", "num_items", "description"])
    return g.gen_transactions(spark, CUSTOMERS, PER_CUSTOMER, SEED, schema)


def gen_points(spark: SparkSession, base_dir: str) -> DataFrame:
    schema = _schema(spark, base_dir, "geo_points", ["pid", "x", "y"])
    return g.gen_points(spark, POINTS, EXTENT, SEED, schema)


def gen_rects(spark: SparkSession, base_dir: str) -> DataFrame:
    schema = _schema(spark, base_dir, "rects", ["rect_id", "x", "y", "w", "h"])
    return g.gen_rects(spark, RECTS, EXTENT, MAX_W, MAX_H, SEED, schema)


def gen_brace_records(spark: SparkSession, base_dir: str) -> DataFrame:
    schema = _schema(spark, base_dir, "record_lines", ["file_name", "line_no", "line"])
    return g.gen_brace_records(spark, BRACE_RECORDS, BRACE_FILES, SEED, schema)
