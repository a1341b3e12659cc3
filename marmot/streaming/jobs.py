"""Structured Streaming versions of the word-count, purchase and brace-record jobs.

Each job is a streaming query with a checkpoint location: on restart it
resumes from the last committed micro-batch, so nothing is lost and nothing
is counted twice.  Every micro-batch writes into folders named after its batch
id and replaces them if it is replayed.

* Copies of a purchase are found among what earlier batches have stored,
  however late they arrive, and no genuine row is ever too late.  Copies carry
  the same ts, so only the sale dates that occur in a batch are read.
* Running totals are stored as each batch's own additions.  Every
  ``FOLD_EVERY``-th batch stores the totals so far instead, so a reader never
  adds up more than that many batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marmot.functions.text import utc_date
from marmot.operators.ingest import check_purchases
from marmot.operators.reports import distinct_purchases
from marmot.operators.words import word_count
from marmot.sources.brace import brace_records

BATCH = "batch_id"
FOLD_EVERY = 16
#: What the running totals need of a purchase; its texts, most of its bytes, stay unread.
TOTALS_COLUMNS = ("tid", "cid", "total", "ts")
Sink = Callable[[DataFrame, int], None]


def _write_batch(rows: DataFrame, batch_id: int, path: str, partition_by: Sequence[str] = ()) -> None:
    out = rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
    if partition_by:
        out = out.repartition(*partition_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH).parquet(path))


def _start(frame: DataFrame, sink: Sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = frame.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(sink).start()


def running_totals(spark: SparkSession, path: str, keys: Sequence[str], sums: Sequence[str],
                   schema: T.StructType | None = None, before: int | None = None) -> DataFrame:
    """Totals per key over all stored batches, or over those before a batch."""
    reader = spark.read.schema(T.StructType([*schema, T.StructField(BATCH, T.LongType())])) if schema \
        else spark.read
    stored = reader.parquet(path)
    if before is not None:
        stored = stored.filter(F.col(BATCH) < before)
    last = stored.agg(F.max(BATCH)).first()[0] or 0
    recent = stored.filter(F.col(BATCH) >= last // FOLD_EVERY * FOLD_EVERY)
    return recent.groupBy(*keys).agg(*[F.sum(c).cast(stored.schema[c].dataType).alias(c) for c in sums])


def add_to_totals(changes: DataFrame, batch_id: int, path: str, keys: Sequence[str],
                  sums: Sequence[str]) -> None:
    """Store a batch's additions, or the totals so far when it is time to fold."""
    if batch_id and batch_id % FOLD_EVERY == 0:
        earlier = running_totals(changes.sparkSession, path, keys, sums, changes.schema, batch_id)
        changes = changes.unionByName(earlier).groupBy(*keys).agg(
            *[F.sum(c).cast(changes.schema[c].dataType).alias(c) for c in sums])
    _write_batch(changes, batch_id, path)


def first_deliveries(batch: DataFrame, batch_id: int, seen_path: str, store: Sink | None = None) -> DataFrame:
    """The batch's purchases that no earlier batch had, one row per tid.

    They are handed to ``store``, then their ids are stored by sale date.  What the
    same batch stored in an attempt that was cut short does not count as seen.
    """
    spark = batch.sparkSession
    rows = distinct_purchases(batch).withColumn("sale_date", utc_date("ts"))
    if batch_id:
        days = [r[0] for r in batch.select(utc_date("ts")).distinct().collect()]
        seen = (spark.read.schema(f"tid long, sale_date date, {BATCH} long").parquet(seen_path)
                .filter((F.col(BATCH) < batch_id) & F.col("sale_date").isin(days)))
        rows = rows.join(seen.select("tid"), "tid", "left_anti")
    rows = rows.select(*batch.columns, "sale_date").persist()
    # Writing to seen_path makes Spark forget rows cached from it, so they are used before.
    if store:
        store(rows, batch_id)
    _write_batch(rows.select("tid", "sale_date"), batch_id, seen_path, ("sale_date",))
    return rows


def _purchase_sink(out: str, store: Sink) -> Sink:
    """Hand each batch's first deliveries to ``store``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        first_deliveries(batch, batch_id, os.path.join(out, "seen"), store).unpersist()
    return sink


def word_count_stream(lines: DataFrame, out: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep (word, n) current while text lines arrive."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        add_to_totals(word_count(batch), batch_id, out, ["word"], ["n"])

    return _start(lines, sink, checkpoint, available_now)


def current_word_counts(spark: SparkSession, out: str) -> DataFrame:
    return running_totals(spark, out, ["word"], ["n"])


def customer_totals_stream(purchases: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep per-cid purchase counts and exact totals current."""
    def store(rows: DataFrame, batch_id: int) -> None:
        changes = (rows.filter(F.col("cid").isNotNull()).groupBy("cid")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(22,2)").alias("total")))
        add_to_totals(changes, batch_id, os.path.join(out, "totals"), ["cid"], ["n", "total"])

    return _start(purchases.select(*TOTALS_COLUMNS), _purchase_sink(out, store), checkpoint, available_now)


def current_customer_totals(spark: SparkSession, out: str) -> DataFrame:
    return running_totals(spark, os.path.join(out, "totals"), ["cid"], ["n", "total"])


def daily_revenue_stream(purchases: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep per-(UTC day, buyer) counts and revenue current; late rows keep their day."""
    def store(rows: DataFrame, batch_id: int) -> None:
        changes = rows.groupBy("sale_date", "cid").agg(
            F.count(F.lit(1)).alias("n"), F.sum("total").cast("decimal(22,2)").alias("revenue"))
        add_to_totals(changes, batch_id, os.path.join(out, "days"), ["sale_date", "cid"],
                      ["n", "revenue"])

    return _start(purchases.select(*TOTALS_COLUMNS), _purchase_sink(out, store), checkpoint, available_now)


def current_daily_revenue(spark: SparkSession, out: str) -> DataFrame:
    per_buyer = running_totals(spark, os.path.join(out, "days"), ["sale_date", "cid"],
                               ["n", "revenue"])
    return per_buyer.groupBy("sale_date").agg(
        F.sum("n").alias("n"), F.count("cid").alias("buyers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))


def ingest_purchases_stream(purchases: DataFrame, out: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Append valid, de-duplicated purchases by sale date; quarantine the rest."""
    def store(rows: DataFrame, batch_id: int) -> None:
        split = check_purchases(rows)
        _write_batch(split.clean, batch_id, os.path.join(out, "clean"), ("sale_date",))
        _write_batch(split.quarantine, batch_id, os.path.join(out, "quarantine"))

    return _start(purchases, _purchase_sink(out, store), checkpoint, available_now)


def ingested_purchases(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "clean")).select(
        "tid", "cid", "total", "num_items", "description", "ts", "sale_date")


def brace_ingest_stream(lines: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Parse brace records of each arriving export file and append them.

    Every file arrives whole, so the records of a micro-batch never reach
    into another batch.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(brace_records(batch), batch_id, out)

    return _start(lines, sink, checkpoint, available_now)


def ingested_records(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).drop(BATCH)
