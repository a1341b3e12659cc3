"""Line-first cleaning: drop failing lines, then documents that lose too much.

Every line is judged on its own.  It fails if it is a navigation bar, is full
of symbols, shouts, repeats a few words over and over, or is for a good
part a boilerplate notice.  Lines without any word count for nothing.  What is left is the clean
text; a document whose failing lines hold more than a given share of its
characters is rejected.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marmot.llm.columns import words

SYMBOLS, BARS = "#*$%&|<>", "|»›>"
#: Notices and buttons that a site puts on every page, in lower case: English,
#: German, Spanish, French.
BOILERPLATE = [
    "all rights reserved", "accept cookies", "cookie policy", "enable javascript", "lorem ipsum", "privacy policy",
    "share on facebook", "share on twitter", "sign up for our newsletter", "skip to content", "terms of use",
    "alle rechte vorbehalten", "auf facebook teilen", "cookies akzeptieren", "datenschutzerklärung",
    "newsletter abonnieren", "nutzungsbedingungen",
    "aceptar cookies", "compartir en facebook", "política de cookies", "política de privacidad",
    "términos de uso", "todos los derechos reservados",
    "accepter les cookies", "conditions d'utilisation", "mentions légales", "partager sur facebook",
    "politique de confidentialité", "tous droits réservés"]
#: Parts of words that tell a text with notices: every notice has one of them.
TELLING = ["cookie", "facebook", "twitter", "newsletter", "javascript", "reserv", "réserv", "vorbehalten", "privac",
           "datenschutz", "confidentialit", "lorem ipsum", "skip to content", "terms of use", "nutzungsbed",
           "términos de uso", "d'utilisation", "mentions l"]
#: Share of a line's words that its notices must make up for the line to fail.
LEAST_NOTICE = 0.2
#: Most bars, symbols and exclamation marks per word, and fewest different words per word.
MOST_BARS, MOST_SYMBOLS, MOST_SHOUTS, LEAST_VARIETY = 0.3, 0.6, 0.5, 0.25
#: A long line needs no more different words than this, however long it is.
FEW_WORDS = 25
#: Words from which on a line can fail for its bars, shouts or repetitions.
LONG_LINE = 8
#: Largest share of characters in failing lines that a kept document may have.
MOST_LOST = 0.3
#: Fewest words of a document, and largest percentage of them in repeated windows.
LEAST_WORDS, MOST_REPEATED, WINDOW = 20, 30, 8


def count_of(text: Column, characters: str) -> Column:
    """Number of characters of a text that are among `characters`."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]", ""))


def _line_fails(one: Column, marks: Column, notice: Column) -> Column:
    """Whether a line is navigation, symbols, shouting, repetition or boilerplate.

    `marks` and `notice` say whether the whole text has any symbol, bar or
    exclamation mark, and any telling part of a notice; most texts have none, which settles most
    rules for all of their lines.
    """
    line, n = one["line"], F.size(one["words"])
    mixed = marks & ((count_of(line, SYMBOLS) > MOST_SYMBOLS * n) | (n >= LONG_LINE) & (
        (count_of(line, BARS) > MOST_BARS * n) | (count_of(line, "!") > MOST_SHOUTS * n)))
    dull = (n >= LONG_LINE) & (F.size(F.array_distinct(one["words"])) < F.least(LEAST_VARIETY * n, F.lit(FEW_WORDS)))
    return mixed | dull | notice & (_notice_words(F.lower(line)) >= F.greatest(LEAST_NOTICE * n, F.lit(1)))


def _notice_words(line: Column) -> Column:
    """Number of words of a lower-case line that belong to notices."""
    found = F.regexp_extract_all(line, F.lit("(" + "|".join(BOILERPLATE) + ")"))
    return F.aggregate(found, F.lit(0), lambda total, phrase: total + F.size(F.split(phrase, " ")))


def clean_lines(docs: DataFrame, text_col: str = "text", most_lost: float = MOST_LOST) -> DataFrame:
    """Each row as `row`, with `lines`, `clean_text`, `lost` and `accepted`.

    `lines` holds each line with its words, `lost` the share of characters in
    failing lines.  A null or empty text has nothing to lose: it is accepted, and
    its clean text is the text itself.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # One element, so that the text is lower-cased once for all parts.
    notice = F.exists(F.array(F.lower(text)), lambda low: reduce(or_, map(low.contains, TELLING)))
    # Lines without tabs and the like are split at single blanks, which is quicker.
    tabs = text.rlike("[\t\x0b\f\r]")
    said = lambda line: F.when(tabs, words(line)).otherwise(F.array_remove(F.split(line, " "), ""))
    read = docs.select(
        F.struct("*").alias("row"), text.rlike(f"[{SYMBOLS}{BARS}!]").alias("marks"), notice.alias("notice"),
        F.transform(F.split(text, "\n"), lambda line: F.struct(
            line.alias("line"), said(line).alias("words"))).alias("lines"))
    judged = read.select("row", "lines", F.transform("lines", lambda one: _line_fails(
        one, F.col("marks"), F.col("notice"))).alias("fails"))
    text = F.col("row").getField(text_col)
    kept = F.filter("lines", lambda one, at: ~F.get("fails", at))
    clean = F.when(F.array_contains("fails", True), F.array_join(kept["line"], "\n")).otherwise(text)
    lost = 1 - F.coalesce(F.length("clean_text") / F.nullif(F.length(text), F.lit(0)), F.lit(1.0))
    return (judged.select("row", "lines", clean.alias("clean_text"))
            .select("row", "lines", "clean_text", lost.alias("lost"), (lost <= most_lost).alias("accepted")))


def repeated_words(docs: DataFrame, said: str, result: str, window: int = WINDOW) -> DataFrame:
    """Add the number of words that lie in a window of words found twice or more.

    `said` names an array of words; `window` is a power of two.  Codes of one
    word are joined to codes of 2, 4 and then 8 words.  Equal codes are
    neighbours once sorted, and only texts with equal codes are sorted.
    """
    codes = docs.withColumn(result, F.transform(said, lambda word: F.xxhash64(word)))
    width = 1
    while width < window:
        later = F.slice(result, width + 1, F.size(result))
        codes = codes.withColumn(result, F.zip_with(result, later, lambda a, b: F.xxhash64(a, b)))
        width *= 2
    codes = codes.withColumn(result, F.slice(
        result, 1, F.greatest(F.size(result) - (window - 1), F.lit(0))))
    repeats = F.size(F.array_distinct(result)) < F.size(result)
    ordered = codes.withColumn(result, F.when(repeats, F.sort_array(F.transform(
        result, lambda code, at: F.struct(code.alias("code"), at.alias("at"))))))
    starts = ordered.withColumn(result, F.sort_array(F.transform(F.filter(
        result, lambda one, k: (one["code"] == F.get(result, k - 1)["code"])
        | F.coalesce(one["code"] == F.get(result, k + 1)["code"], F.lit(False))),
        lambda one: one["at"])))
    covered = F.transform(result, lambda at, k: F.least(
        F.lit(window), F.coalesce(F.get(result, k + 1) - at, F.lit(window))))
    return starts.withColumn(result, F.coalesce(
        F.aggregate(covered, F.lit(0), lambda total, part: total + part), F.lit(0)).cast("long"))


def judge_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each row as `row`, with its clean text, counts and verdict.

    The base rules fail a document of fewer than 20 words, or with more than 30%
    of its words in repeated windows of 8 words.  A document is kept if it
    passes them and its lines pass as well.  A null text has no words.
    """
    text = F.coalesce(F.col("row").getField(text_col), F.lit(""))
    spoken = F.filter("lines", lambda one: F.size(one["words"]) > 0)["line"]
    counted = clean_lines(docs, text_col).select(
        "row", "clean_text", "accepted", F.flatten("lines.words").alias("said"),
        F.length(F.regexp_replace(text, "[ \\t-\\r]+", "")).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).cast("long").alias("n_symbols"), spoken.alias("spoken"))
    counted = counted.select(
        "row", "clean_text", "accepted", "said", F.size("said").cast("long").alias("n_words"),
        "word_chars", "n_symbols",
        (F.size("spoken") - F.size(F.array_distinct("spoken"))).cast("long").alias("n_dup_lines"))
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    judged = repeated_words(counted, "said", "n_repeat_words").select(
        "row", "clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("accepted")).alias("kept"))
    # The observed number also keeps a later filter on the verdict from moving
    # below the counts, where they would be evaluated once more for each use.
    return judged.observe("quality", F.count_if("kept").alias("kept_documents"))


def document_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_documents(docs.select("doc_id", "text")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
