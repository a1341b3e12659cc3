"""Declared schemas of the raw tables and a typed reader for them.

Every job reads its input with an explicit schema, so a file whose physical
types drift fails loudly instead of being silently re-inferred, and the
Parquet scan only materialises the columns a plan asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marmot.session import table_path

ACCOUNTS = T.StructType([
    T.StructField("cid", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country_code", T.IntegerType()),
    T.StructField("salary", T.DecimalType(10, 2)),
])

PURCHASES = T.StructType([
    T.StructField("tid", T.LongType(), False),
    T.StructField("cid", T.LongType()),
    T.StructField("total", T.DecimalType(12, 2)),
    T.StructField("num_items", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("ts", T.TimestampType(), False),
])

GEO_POINTS = T.StructType([
    T.StructField("pid", T.LongType(), False),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
])

RECTS = T.StructType([
    T.StructField("rect_id", T.StringType(), False),
    T.StructField("x", T.IntegerType(), False),
    T.StructField("y", T.IntegerType(), False),
    T.StructField("w", T.IntegerType()),
    T.StructField("h", T.IntegerType()),
])

INIT_CENTERS = T.StructType([
    T.StructField("cluster_id", T.IntegerType(), False),
    T.StructField("cx", T.DoubleType(), False),
    T.StructField("cy", T.DoubleType(), False),
])

RECORD_LINES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

_NAME = T.StructType([
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("aka", T.StringType()),
])

RAW_AWARD = T.StructType([
    T.StructField("award", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("by", T.StringType()),
])

BIOS = T.StructType([
    T.StructField("_id", T.StringType(), False),
    T.StructField("name", _NAME),
    T.StructField("title", T.StringType()),
    T.StructField("birth", T.TimestampType()),
    T.StructField("death", T.TimestampType()),
    T.StructField("contribs", T.ArrayType(T.StringType())),
    T.StructField("awards", T.ArrayType(RAW_AWARD)),
    T.StructField("comments", T.ArrayType(T.StringType())),
])

TREE_LINKS = T.StructType([
    T.StructField("node_id", T.StringType(), False),
    T.StructField("parent", T.StringType()),
])

TREE_CHILDREN = T.StructType([
    T.StructField("node_id", T.StringType(), False),
    T.StructField("children", T.ArrayType(T.StringType())),
])

TEXT_LINES = T.StructType([
    T.StructField("doc_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

QUERY_WINDOWS = T.StructType([
    T.StructField("window_id", T.LongType(), False),
    T.StructField("x1", T.IntegerType()),
    T.StructField("y1", T.IntegerType()),
    T.StructField("x2", T.IntegerType()),
    T.StructField("y2", T.IntegerType()),
])

SCHEMAS = {
    "accounts": ACCOUNTS,
    "purchases": PURCHASES,
    "geo_points": GEO_POINTS,
    "rects": RECTS,
    "init_centers": INIT_CENTERS,
    "record_lines": RECORD_LINES,
    "bios": BIOS,
    "tree_links": TREE_LINKS,
    "tree_children": TREE_CHILDREN,
    "text_lines": TEXT_LINES,
    "query_windows": QUERY_WINDOWS,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table of a folder of Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def schema_of(spark: SparkSession, base_dir: str, name: str) -> T.StructType:
    """The stored schema of a table, read from its footer without scanning rows."""
    return spark.read.parquet(table_path(base_dir, name)).schema
