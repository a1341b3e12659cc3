"""Loading nested person documents into a typed collection.

Raw documents carry award years as text (' 2001', 'unknown', null) and ids
that are either decimal numbers or 24-hex object ids.  The loaded collection
has integer years, an ``id_kind`` ('num' or 'oid') and an ``id_num`` so that
every later query can order ids the same way: numbers by value, then object
ids by text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marmot.functions.text import trim_blanks
from marmot.sources.tables import BIOS, read_table

OID_PATTERN = r"^[0-9a-fA-F]{24}$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

NAME = T.StructType([
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("aka", T.StringType()),
])

AWARD = T.StructType([
    T.StructField("award", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("by", T.StringType()),
])

LOADED = T.StructType([
    T.StructField("_id", T.StringType(), False),
    T.StructField("id_kind", T.StringType()),
    T.StructField("id_num", T.LongType()),
    T.StructField("name", NAME),
    T.StructField("title", T.StringType()),
    T.StructField("birth", T.TimestampType()),
    T.StructField("death", T.TimestampType()),
    T.StructField("contribs", T.ArrayType(T.StringType())),
    T.StructField("awards", T.ArrayType(AWARD)),
    T.StructField("comments", T.ArrayType(T.StringType())),
])

COLUMNS = [f.name for f in LOADED.fields]


def id_kind(id_col: Column) -> Column:
    return F.when(id_col.rlike(OID_PATTERN), F.lit("oid")).otherwise(F.lit("num"))


def id_num(id_col: Column) -> Column:
    return F.when(~id_col.rlike(OID_PATTERN), id_col.try_cast("bigint"))


def with_id_columns(docs: DataFrame) -> DataFrame:
    """(Re)compute id_kind and id_num from _id."""
    return docs.withColumn("id_kind", id_kind(F.col("_id"))).withColumn(
        "id_num", id_num(F.col("_id")))


def year_as_int(text: Column) -> Column:
    """Award year text trimmed of blanks, as int when it is an integer, else null."""
    trimmed = trim_blanks(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("int"))


def load_bios(raw: DataFrame) -> DataFrame:
    """Typed collection from raw documents; everything but years kept as is."""
    awards = F.transform(
        "awards",
        lambda a: F.struct(a["award"].alias("award"), year_as_int(a["year"]).alias("year"),
                           a["by"].alias("by")))
    return raw.select(
        "_id", id_kind(F.col("_id")).alias("id_kind"), id_num(F.col("_id")).alias("id_num"),
        "name", "title", "birth", "death", "contribs", awards.alias("awards"), "comments")


def read_bios_json(spark: SparkSession, path: str) -> DataFrame:
    """The loaded collection from JSON-lines documents read with the declared schema.

    Years are read as text whatever their JSON type, so a numeric 2011 and a
    string "2011" load alike.
    """
    return load_bios(spark.read.schema(BIOS).json(path))


def read_bios(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded collection of the ``bios`` table of a folder."""
    return load_bios(read_table(spark, base_dir, "bios"))


def id_order() -> list[Column]:
    """Sort columns of id order: numeric ids by value, then object ids by text."""
    return [(F.col("id_kind") == "oid").asc(), F.col("id_num").asc_nulls_first(),
            F.col("_id").asc()]


def id_key() -> Column:
    """A struct whose natural ordering is id order, for min/max and sorted lists."""
    return F.struct((F.col("id_kind") == "oid").alias("is_oid"), F.col("id_num").alias("num"),
                    F.col("_id").alias("text"))


def new_documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Documents given as dicts (absent fields null), in the loaded layout."""
    filled = [{c: row.get(c) for c in COLUMNS} for row in rows]
    return with_id_columns(spark.createDataFrame(filled, LOADED))
