"""Queries over the loaded person-document collection.

Conditions on arrays are written with higher-order functions (``exists``,
``filter``, ``transform``) so that every document is tested inside one task,
without exploding and re-grouping.  Null arrays make those functions return
null, so each predicate is wrapped in ``coalesce(..., false)``.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marmot.operators.chunks import chunked_lists
from marmot.functions.text import terms, utc_date
from marmot.operators.ranking import positions
from marmot.session import fresh_path
from marmot.sources.documents import id_key, id_order
from marmot.sources.materialize import materialize


def is_true(col: Column) -> Column:
    return F.coalesce(col, F.lit(False))


def name_is(first: str, last: str) -> Column:
    return is_true((F.col("name.first") == first) & (F.col("name.last") == last))


def has_element(array: str, value) -> Column:
    return is_true(F.array_contains(F.col(array), value))


def award_count(docs: DataFrame) -> Column:
    return F.when(F.col("awards").isNull(), F.lit(0)).otherwise(F.size("awards"))


def award_counts(docs: DataFrame) -> DataFrame:
    """How many awards elements carry each exact award name."""
    return (docs.select(F.explode("awards.award").alias("award"))
            .filter(F.col("award").isNotNull())
            .groupBy("award").agg(F.count(F.lit(1)).alias("n")))


def award_org_year_counts(docs: DataFrame) -> DataFrame:
    """Awards elements per (by, year), nulls forming their own groups."""
    return (docs.select(F.inline("awards"))
            .groupBy("by", "year").agg(F.count(F.lit(1)).alias("n")))


def distinct_award_orgs(docs: DataFrame) -> DataFrame:
    """Every distinct non-null awards[].by value, compared exactly."""
    return (docs.select(F.explode("awards.by").alias("by"))
            .filter(F.col("by").isNotNull()).distinct())


def ids_by_birth_year(docs: DataFrame) -> DataFrame:
    """Ids per UTC birth year (-1 without birth), each list in id order."""
    year = F.coalesce(F.year(utc_date("birth")), F.lit(-1)).alias("year")
    grouped = (docs.groupBy(year)
               .agg(F.sort_array(F.collect_list(id_key())).alias("_keys")))
    return grouped.select("year", F.size("_keys").cast("bigint").alias("n"),
                          F.col("_keys.text").alias("ids"))


def birth_year_id_chunks(docs: DataFrame, size: int = 10_000) -> DataFrame:
    """Ids per UTC birth year (-1 without birth), in id-ordered lists of at most ``size``."""
    year = F.coalesce(F.year(utc_date("birth")), F.lit(-1)).alias("year")
    return chunked_lists(docs.select(year, id_key().alias("id")), "year", "id", size).select(
        "year", "chunk", "n", F.col("items.text").alias("ids"))


def bio_id_range(docs: DataFrame) -> DataFrame:
    """Smallest and largest id in id order."""
    return docs.agg(F.min(id_key()).alias("lo"), F.max(id_key()).alias("hi")).select(
        F.col("lo.text").alias("min_id"), F.col("hi.text").alias("max_id"))


def bio_count(docs: DataFrame) -> DataFrame:
    return docs.agg(F.count(F.lit(1)).alias("n"))


def bio_with_max_id(docs: DataFrame) -> DataFrame:
    """The whole document that is last in id order."""
    return docs.orderBy((F.col("id_kind") == "oid").desc(), F.col("id_num").desc_nulls_last(),
                        F.col("_id").desc()).limit(1)


def contrib_popularity(docs: DataFrame) -> DataFrame:
    """Distinct people per contribution, numbered from the most common."""
    counts = (docs.select(F.explode(F.array_distinct("contribs")).alias("contribution"))
              .groupBy("contribution").agg(F.count(F.lit(1)).alias("people")))
    return positions(counts, [F.col("people").desc(), F.col("contribution").asc()]).select(
        "contribution", "people", "pos")


def find_bio_by_name(docs: DataFrame, first: str, last: str) -> DataFrame:
    return docs.filter(name_is(first, last)).select("_id", "name", "contribs")


def bios_with_contrib(docs: DataFrame, value: str) -> DataFrame:
    return docs.filter(has_element("contribs", value)).select("_id", "name", "contribs")


def award_after_year(docs: DataFrame, award: str, after: int,
                     same_element: bool = True) -> DataFrame:
    """People with a named award given after a year.

    With ``same_element`` both conditions must hold on one awards element;
    otherwise they may be met by different elements.
    """
    if same_element:
        cond = F.exists("awards", lambda a: is_true((a["award"] == award) & (a["year"] > after)))
    else:
        cond = (F.exists("awards", lambda a: is_true(a["award"] == award))
                & F.exists("awards", lambda a: is_true(a["year"] > after)))
    return docs.filter(is_true(cond)).select("_id", "name", "awards")


def few_awards_or_contrib(docs: DataFrame, n: int, value: str) -> DataFrame:
    """People with fewer than n awards (null counts 0) or holding a contribution."""
    count = award_count(docs)
    return (docs.filter((count < n) | has_element("contribs", value))
            .select("_id", count.alias("n_awards"), "contribs"))


def first_name_regex_sorted(docs: DataFrame, pattern: str) -> DataFrame:
    """Documents whose first name contains a regex match, numbered by last name."""
    matches = docs.filter(is_true(F.col("name.first").rlike(pattern))).select(
        "_id", "id_kind", "id_num", F.col("name.first").alias("first"),
        F.col("name.last").alias("last"))
    order = [F.col("last").asc_nulls_last(), *id_order()]
    return positions(matches, order).select("pos", "_id", "first", "last")


def two_awards_in_year(docs: DataFrame, year: int, at_least: int = 2) -> DataFrame:
    """People with at least ``at_least`` awards elements from one year."""
    n = F.size(F.filter("awards", lambda a: is_true(a["year"] == year)))
    return (docs.filter(F.col("awards").isNotNull())
            .select("_id", F.col("name.first").alias("first"),
                    F.col("name.last").alias("last"), n.alias("n"))
            .filter(F.col("n") >= at_least))


def _people_by_contribution(docs: DataFrame, anchor_id: str) -> DataFrame:
    """(contribution, person): everyone who shares a contribution of the anchor.

    The anchor's distinct contributions come from a single document, so the
    table joined against is bounded by one row's array and is broadcast.
    """
    wanted = (docs.filter(F.col("_id") == anchor_id)
              .select(F.explode(F.array_distinct("contribs")).alias("contribution")))
    held = docs.select(id_key().alias("_key"), "name",
                       F.explode(F.array_distinct("contribs")).alias("contribution"))
    person = F.struct(F.col("_key"), F.struct(F.col("name.first").alias("first"),
                                              F.col("name.last").alias("last")).alias("who"))
    named = F.when(F.col("name").isNull(), F.struct(
        F.col("_key"), F.lit(None).cast("struct<first:string,last:string>").alias("who"))
    ).otherwise(person)
    return held.join(F.broadcast(wanted), "contribution").select("contribution", named.alias("person"))


def contrib_peer_chunks(docs: DataFrame, anchor_id: str, size: int = 1000) -> DataFrame:
    """(contribution, chunk, n, people): the peers of each contribution, at most ``size`` in a list."""
    return (chunked_lists(_people_by_contribution(docs, anchor_id), "contribution", "person", size)
            .select("contribution", "chunk", "n", F.col("items.who").alias("people")))


def contrib_peers(docs: DataFrame, anchor_id: str) -> DataFrame:
    """For each contribution of the anchor, the names of all who share it."""
    return (_people_by_contribution(docs, anchor_id)
            .groupBy("contribution")
            .agg(F.sort_array(F.collect_list("person")).alias("_people"))
            .select("contribution", F.col("_people.who").alias("people")))


def first_bio_by_org(docs: DataFrame, by: str) -> DataFrame:
    """The first document in id order with an award given by ``by``."""
    cond = is_true(F.exists("awards", lambda a: is_true(a["by"] == by)))
    return docs.filter(cond).orderBy(*id_order()).limit(1).select("_id", "name", "awards")


def searched_values(docs: DataFrame) -> Column:
    """Every searched string value of a document as one array.

    Names (first, last, aka), title, contributions, comments, and the award
    name and organisation of every awards element.
    """
    empty = F.array().cast("array<string>")
    return F.concat(
        F.array(F.col("name.first"), F.col("name.last"), F.col("name.aka"), F.col("title")),
        F.coalesce(F.col("contribs"), empty),
        F.coalesce(F.col("comments"), empty),
        F.coalesce(F.col("awards.award"), empty),
        F.coalesce(F.col("awards.by"), empty),
    )


def document_terms(docs: DataFrame) -> Column:
    """Distinct lower-cased letter/digit terms of all searched values."""
    values = F.filter(searched_values(docs), lambda v: v.isNotNull())
    return F.array_distinct(F.flatten(F.transform(values, lambda v: terms(v))))


def text_postings(docs: DataFrame) -> DataFrame:
    """(term, _id) for every distinct term of every document.

    Terms are de-duplicated inside each document, so no shuffle is needed.
    """
    return docs.select(F.explode(document_terms(docs)).alias("term"), "_id")


def search_term(postings: DataFrame, term: str) -> DataFrame:
    """Ids of documents whose postings hold the lower-cased term."""
    return postings.filter(F.col("term") == term.lower()).select("_id")


def search_ranked(docs: DataFrame, query: str, k: int = 20, strength: float = 1.2,
                  by_length: float = 0.75) -> DataFrame:
    """(rank, _id, score): the k documents most relevant to a query of several words.

    Okapi BM25 over all searched values: rare words count for more, repeated ones
    for ever less, and long documents need more of them.  ``strength`` says how
    much repetition counts, ``by_length`` how much length does.  Equal scores go in
    id order.  Documents are counted in one pass that keeps a few numbers of each.
    """
    spark = docs.sparkSession
    asked = spark.range(1).select(F.array_distinct(terms(F.lit(query))).alias("terms")).first()["terms"]
    if not asked:
        return docs.select(F.lit(0).alias("rank"), "_id", F.lit(0.0).alias("score")).limit(0)
    values = F.filter(searched_values(docs), lambda v: v.isNotNull())
    said = docs.select(id_key().alias("key"), F.flatten(F.transform(values, terms)).alias("said"))
    found = materialize(said.select("key", F.size("said").alias("len"), *[
        (F.size("said") - F.size(F.array_remove("said", word))).alias(f"f{at}") for at, word in enumerate(asked)]),
        fresh_path(spark, "term-counts"))
    totals = found.agg(F.count("*").alias("n"), F.avg("len").alias("len"), *[
        F.count_if(F.col(f"f{at}") > 0).alias(f"d{at}") for at in range(len(asked))]).first()
    length = strength * (1 - by_length + by_length * F.col("len") / F.lit(totals["len"]))
    score = sum((F.lit(log(1 + (totals["n"] - totals[f"d{at}"] + 0.5) / (totals[f"d{at}"] + 0.5)))
                 * F.col(f"f{at}") * (strength + 1) / (F.col(f"f{at}") + length) for at in range(len(asked))), F.lit(0.0))
    best = (found.where(" OR ".join(f"f{at} > 0" for at in range(len(asked))))
            .select("key", F.round(score, 6).alias("score")).orderBy(F.desc("score"), "key").limit(k))
    return best.select(F.row_number().over(Window.orderBy(F.desc("score"), "key")).alias("rank"),
                       F.col("key.text").alias("_id"), "score")


def phrase_hit(docs: DataFrame, phrase: str) -> Column:
    wanted = phrase.lower()
    return is_true(F.exists(searched_values(docs),
                            lambda v: is_true(F.lower(v).contains(wanted))))


def search_phrase(docs: DataFrame, phrase: str) -> DataFrame:
    """Ids of documents with the phrase inside one searched value, any case."""
    return docs.filter(phrase_hit(docs, phrase)).select("_id")


def text_search_union(docs: DataFrame, term: str, phrase: str) -> DataFrame:
    """Documents matched by the term or the phrase, each once.

    Both tests run on the same row, so the union needs neither a join nor a
    de-duplication; matched_by prefers 'term'.
    """
    term_hit = is_true(F.array_contains(document_terms(docs), term.lower()))
    return (docs.select("_id", term_hit.alias("_t"), phrase_hit(docs, phrase).alias("_p"))
            .filter(F.col("_t") | F.col("_p"))
            .select("_id", F.when(F.col("_t"), "term").otherwise("phrase").alias("matched_by")))
