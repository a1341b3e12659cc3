"""Plain text files as numbered lines."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def name_below(folder: str) -> Column:
    """Name of the file a row was read from, relative to the (absolute) folder that was read."""
    depth = len([part for part in urlsplit(folder).path.split("/") if part])
    path = F.regexp_replace("_metadata.file_path", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    inside = F.regexp_replace(path, f"^(/+[^/]+){{{depth}}}/+", "")
    return F.url_decode(F.regexp_replace(inside, r"\+", "%2B"))


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line) of all text files below a folder, in no order, with relative names."""
    return spark.read.option("recursiveFileLookup", True).text(folder).select(
        name_below(folder).alias("file_name"), F.col("value").alias("line"))


def read_lines(spark: SparkSession, path: str, below: bool = False) -> DataFrame:
    """(file_name, line_no, line) of all text files of a path, numbered from 1.

    With ``below``, files in subfolders count too, and names are relative to the
    path.  Spark reads a large file in several blocks.  Lines are numbered inside
    their block and shifted by the number of lines in the blocks before, so no
    task ever holds a whole file.
    """
    lines = spark.read.option("recursiveFileLookup", below).text(path).select(
        (name_below(path) if below else F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_order"), F.col("value").alias("line"))
    block = Window.partitionBy("file_name", "_block")
    before = Window.partitionBy("file_name").orderBy("_block")
    starts = lines.groupBy("file_name", "_block").count().select(
        "file_name", "_block", (F.sum("count").over(before) - F.col("count")).alias("_before"))
    return (lines.withColumn("_rank", F.row_number().over(block.orderBy("_order")))
            .join(starts, ["file_name", "_block"])
            .select("file_name", (F.col("_before") + F.col("_rank")).alias("line_no"), "line"))
