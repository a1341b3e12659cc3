"""Headerless delimited files: typed reads and exact-round-trip writes.

Fields are separated by one character (comma or tab), lines end with a
newline, nulls are empty fields, and a field that holds the separator, a
newline or a double quote, or that is the empty string, is enclosed in
double quotes with inner quotes doubled.  Decimals keep their scale and
timestamps are ISO-8601 UTC with microseconds, so reading a written file
back with the same schema gives the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marmot.session import fresh_path

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
NULL_MARKER = "\u0000"

_COMMON = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "lineSep": "\n",
}


def _in_shares(df: DataFrame, shares: int) -> DataFrame:
    """The rows in so many equal partitions, each read from a compact Parquet table instead of a shuffle."""
    path = fresh_path(df.sparkSession, "delimited-shares")
    share = F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(shares)).cast("int")
    df.withColumn("_share", share).write.partitionBy("_share").option("compression", "zstd").parquet(path)
    stored = df.sparkSession.read.schema(T.StructType([*df.schema, T.StructField("_share", T.IntegerType())])).parquet(path)
    parts = [stored.filter(F.col("_share") == k).coalesce(1) for k in range(shares)]
    # A union of nothing but single partitions is one partition; the first part, always empty, prevents that.
    return reduce(DataFrame.union, parts, stored.filter(F.col("_share") < 0)).drop("_share")


def rows_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of files from ``write_delimited`` holds a line break.

    There every quote encloses a field or is doubled inside one, so a line with
    an odd number of them begins or ends inside a field.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path, lineSep="\n").filter(quotes % 2 == 1).isEmpty()


def write_delimited(df: DataFrame, path: str, sep: str = ",", files: int | None = None,
                    mode: str = "errorifexists") -> None:
    """Write df as headerless delimited part files, ``files`` of them if given.

    An existing folder is an error unless ``mode`` says otherwise.
    """
    out = _in_shares(df, files) if files else df
    (out.write.mode(mode).options(**_COMMON)
     .option("sep", sep).option("emptyValue", '""').csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   on_bad: str = "fail", multi_line: bool = True) -> DataFrame:
    """Read headerless delimited files with a declared schema.

    ``on_bad='fail'`` raises on a malformed line.  ``'drop'`` skips a line with
    a value that does not fit its type or with too many fields, whichever
    columns are used later; fields missing at its end are null.  Quoted fields
    may span lines unless ``multi_line`` is false, which lets several tasks
    share a large file.
    """
    if on_bad not in ("fail", "drop"):
        raise ValueError("on_bad must be 'fail' or 'drop'")
    spare = "_more"
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema]
                         + [T.StructField(spare, T.StringType())])
    # The parser hands an unquoted empty field over as ``nullValue`` and a
    # quoted one as ``emptyValue``; a marker that never occurs in text keeps
    # the two apart, so null reads back null and "" reads back empty.
    rows = (spark.read.schema(schema if on_bad == "fail" else texts).options(**_COMMON)
            .option("sep", sep).option("nullValue", NULL_MARKER).option("emptyValue", "")
            .option("multiLine", str(multi_line).lower())
            .option("mode", "FAILFAST" if on_bad == "fail" else "PERMISSIVE").csv(path))
    if on_bad == "fail":
        return rows
    fits = F.col(spare).isNull()
    for field in schema:
        fits = fits & (F.col(field.name).isNull()
                       | F.col(field.name).try_cast(field.dataType).isNotNull())
    return rows.filter(fits).select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])
