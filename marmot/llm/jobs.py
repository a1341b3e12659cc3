"""Jobs over a folder of tables: each runs one operator over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marmot.llm.contamination import benchmark_leaks
from marmot.llm.licenses import license_report
from marmot.llm.line_templates import drop_recurring_lines
from marmot.llm.mixture import document_mixture
from marmot.llm.near_duplicates import near_duplicates
from marmot.llm.quality import document_quality
from marmot.llm.quality_model import quality_scores
from marmot.llm.secret_scan import secret_report
from marmot.llm.shards import document_shards
from marmot.llm.token_counts import count_tokens, read_pieces
from marmot.session import table_path


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of every document under 85% shared shingles, and which one stays."""
    return near_duplicates(documents(spark, base_dir), percent=85)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    return document_mixture(documents(spark, base_dir))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of words, symbols and repetitions of every document, and its verdict."""
    return document_quality(documents(spark, base_dir))


def training_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of equal row counts, with every document's slot."""
    return document_shards(documents(spark, base_dir), 8)


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_report(documents(spark, base_dir))


def token_counts(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document under a unigram model.

    `vocabulary` is a sentencepiece model file.  Counts equal the tokenizer's own
    only for a unigram model.  The default, piece_bpe_32k.model in TOKENIZER_DIR,
    is a merge model: its pieces are weighed by rank, so the counts are an
    estimate and not what that tokenizer would return.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(documents(spark, base_dir), read_pieces(path))


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return benchmark_leaks(documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "benchmark")))


def documents_without_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(documents(spark, base_dir))


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(documents(spark, base_dir))


def learned_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every document by a classifier that learns from the labelled ones."""
    return quality_scores(documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "labels")))
