"""Cleaning and validation of raw customer and purchase tables.

Each ingest splits its input into a clean table and a quarantine table that
holds every rejected row once with the reasons it failed.  Both are written
through Spark's commit protocol, to fresh folders or, if told so, in place of
the tables of an earlier run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marmot.functions.text import blank_to_null, trim_blanks, utc_date
from marmot.operators.reports import distinct_purchases


@dataclass
class Split:
    clean: DataFrame
    quarantine: DataFrame


def clean_name(col: Column) -> Column:
    """Trim blanks, drop one pair of enclosing double quotes, trim again; '' is null."""
    once = trim_blanks(col)
    quoted = once.rlike(r'(?s)^".*"$') & (F.length(once) >= 2)
    unquoted = F.when(quoted, once.substr(F.lit(2), F.length(once) - 2)).otherwise(once)
    return blank_to_null(trim_blanks(unquoted))


def _outside(col: str, lo, hi) -> Column:
    c = F.col(col)
    return F.when(c.isNotNull() & ~c.between(lo, hi), F.lit(f"{col} outside {lo}..{hi}"))


def _split(rows: DataFrame, reasons: list[Column], columns: list[str]) -> Split:
    reason = F.concat_ws("; ", *reasons)
    tagged = rows.withColumn("_reason", reason)
    clean = tagged.filter(F.col("_reason") == "").select(*columns)
    quarantine = tagged.filter(F.col("_reason") != "").select(
        *columns, F.col("_reason").alias("reason"))
    return Split(clean, quarantine)


def split_accounts(accounts: DataFrame) -> Split:
    """Clean names; reject ages, countries or salaries out of range (nulls pass)."""
    cleaned = accounts.withColumn("name", clean_name(F.col("name")))
    reasons = [_outside("age", 10, 70), _outside("country_code", 1, 10),
               _outside("salary", 100, 10000)]
    return _split(cleaned, reasons, ["cid", "name", "age", "country_code", "salary"])


def check_purchases(rows: DataFrame) -> Split:
    """Reject null cid or total and num_items null or not 1..10; ``rows`` has sale_date."""
    reasons = [
        F.when(F.col("cid").isNull(), F.lit("cid is null")),
        F.when(F.col("total").isNull(), F.lit("total is null")),
        F.when(F.col("num_items").isNull(), F.lit("num_items is null")),
        _outside("num_items", 1, 10),
    ]
    return _split(rows, reasons, ["tid", "cid", "total", "num_items", "description", "ts",
                                  "sale_date"])


def split_purchases(purchases: DataFrame) -> Split:
    """Clean and rejected purchases, one row per tid.

    Copies are equal and share their verdict, so each side drops its own: the
    quarantine shuffles only the few invalid rows.
    """
    split = check_purchases(purchases.withColumn("sale_date", utc_date("ts")))
    return Split(distinct_purchases(split.clean), distinct_purchases(split.quarantine))


def write_split(split: Split, clean_path: str, quarantine_path: str,
                partition_by: tuple[str, ...] = (), mode: str = "errorifexists") -> None:
    """Write both tables.

    By default an existing table is an error; each run of the ingest jobs
    writes to a fresh folder, so a rerun yields an equal table beside the
    old one.  ``mode='overwrite'`` replaces the tables in place.

    With partition columns, rows are first range-partitioned on them (and on
    the first other column, so one busy partition value is still spread over
    several tasks): each task then writes files for only a few partition
    values instead of one small file for every value it happens to hold.
    """
    clean = split.clean
    if partition_by:
        spread = [c for c in clean.columns if c not in partition_by][:1]
        clean = clean.repartitionByRange(*partition_by, *spread)
    writer = clean.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(clean_path)
    split.quarantine.write.mode(mode).parquet(quarantine_path)
