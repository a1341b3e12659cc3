"""From raw documents to balanced training shards, in five stages.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps.
`run` writes every result to the shared folder before the next stage reads it,
so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marmot.llm.contamination import benchmark_leaks
from marmot.llm.mixture import mix_sources
from marmot.llm.near_duplicates import near_duplicates
from marmot.llm.quality import judge_documents
from marmot.llm.shards import assign_shards, spread_slots
from marmot.session import fresh_path, table_path
from marmot.sources.materialize import materialize

SHARDS = 8


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines.

    A null, empty or very short text fails.  `n_chars` follows the clean text.
    """
    clean = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return judge_documents(docs).where("kept").select(
        *[clean.get(name, F.col("row").getField(name)).alias(name) for name in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows repeated with the same id and text leave one row.  Rows without an id
    are only compared with each other, for equal texts.
    """
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; rows without an id stay."""
    items = spark.read.parquet(table_path(base_dir, "benchmark"))
    leaked = benchmark_leaks(docs, items).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the mix takes, as often as it takes them, shuffled in each task.

    A null source is a source of its own; null and empty texts have no words to take.
    """
    copies = mix_sources(docs, shards=SHARDS).select("row", F.posexplode("shards").alias("copy", "shard"))
    return copies.sortWithinPartitions("shard", F.xxhash64("row.doc_id", "copy")).select("row.*")


def sharded_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents with the shard and the slot they go to, copies of one spread over their shard.

    Null and empty texts are dealt like others; rows without an id by their other columns.
    """
    return spread_slots(assign_shards(docs, SHARDS), SHARDS, docs.count())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark leaks", unseen_documents),
    ("source mixture", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take the documents of a folder of tables through all stages."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), fresh_path(spark, name.replace(" ", "-")))
    return docs
