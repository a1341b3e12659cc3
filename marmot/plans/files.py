"""Jobs that start from a folder of text files, in subfolders of any depth.

* customers_from_export_files — the current customer table from brace-record
  exports: the latest record of each customer wins, records without a usable id
  are quarantined.
* doc_keywords — the ten words that best set each text file apart from the rest.

File names in the results are relative to the folder, which is given by an
absolute path or URL.  How Spark splits the files makes no difference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marmot.operators import words
from marmot.session import fresh_path
from marmot.sources.brace import record_fields, record_texts
from marmot.sources.lines import read_folder, read_lines
from marmot.sources.materialize import materialize

ID_FIELD = "Customer ID"
FIELDS = ("Salary", "Gender")
MISSING = "?"
KEYWORDS = 10


def customers_from_export_files(spark: SparkSession, folder: str, id_field: str = ID_FIELD,
                                fields: Sequence[str] = FIELDS, missing: str = MISSING,
                                out: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """One row per integer id: the fields of its last record, as text, and that record's file.

    Files count in order of name, records in order of position; a later record
    replaces an earlier one whole.  The table and the ``quarantine`` of records
    without an integer id are written below ``out``, or below a fresh folder.  To
    let a rerun replace both tables there, give ``mode='overwrite'``.
    """
    out = out or fresh_path(spark, "customers-from-files")
    records = materialize(record_fields(record_texts(read_lines(spark, folder, below=True)), id_field, fields, missing),
                          fresh_path(spark, "export-records"))
    materialize(records.where("id IS NULL"), f"{out}/quarantine", mode=mode)
    place = F.struct("file_name", "line_no", "part")
    last = records.where("id IS NOT NULL").groupBy("id").agg(
        F.max_by(F.struct("file_name", "values"), place).alias("last"))
    column = lambda name: name.strip().lower().replace(" ", "_")
    return materialize(last.select(
        F.col("id").alias(column(id_field)), *[F.col("last.values")[at].alias(column(name))
                                               for at, name in enumerate(fields)], "last.file_name"),
        f"{out}/customers", mode=mode)


def doc_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return words.keywords(read_folder(spark, folder).withColumnRenamed("file_name", "doc_name"), KEYWORDS)
