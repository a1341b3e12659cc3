"""Word counts over lines of text.

A word is a maximal run of characters other than blanks (space, tab,
newline, carriage return, form feed) and commas, compared exactly.  Word
frequencies are heavily skewed; counting is a grouped count whose partial
aggregation collapses a frequent word to one row per task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marmot.functions.text import words
from marmot.session import fresh_path
from marmot.sources.materialize import materialize


def word_occurrences(lines: DataFrame, col: str = "line") -> DataFrame:
    return lines.select(F.explode(words(col)).alias("word"))


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """(word, n) for every distinct word of the lines."""
    return word_occurrences(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(lines: DataFrame, k: int = 100, col: str = "line") -> DataFrame:
    """(rank, word, n) of the k most frequent words, ties by word."""
    top = word_count(lines, col).orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(order).alias("rank"), "word", "n")


def frequent_words(lines: DataFrame, share: float, col: str = "line") -> DataFrame:
    """Words making up at least ``share`` of all words, with their counts.

    Counts are exact (a grouped count scales with the vocabulary, not the
    text), so every reported word truly meets the share and none is missed.
    The total is one row, joined to the counts in the same plan.
    """
    counts = word_count(lines, col)
    total = counts.agg(F.sum("n").alias("total"))
    return (counts.join(F.broadcast(total), F.col("n") >= share * F.col("total"))
            .select("word", "n"))


def keywords(lines: DataFrame, k: int = 10, doc: str = "doc_name", col: str = "line") -> DataFrame:
    """(doc, rank, word, n, docs, score): the k words that best set each document apart.

    A word counts for more the more often the document has it (n) and the fewer
    documents do (docs): n * ln(documents with words / docs).  Ties go by word.
    Occurrences are counted per document before anything is shuffled by word.
    """
    counts = materialize(
        lines.select(doc, F.explode(words(col)).alias("word")).groupBy(doc, "word").agg(F.count("*").alias("n")),
        fresh_path(lines.sparkSession, "document-words"))
    documents = counts.select(doc).distinct().count()
    spread = counts.groupBy("word").agg(F.count("*").alias("docs"))
    score = F.round(F.col("n") * F.log(F.lit(documents) / F.col("docs")), 6)
    order = Window.partitionBy(doc).orderBy(F.desc("score"), "word")
    return (counts.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select(doc, "rank", "word", "n", "docs", "score"))
