"""Bulk edits of the document collection, each a DataFrame-to-DataFrame step.

An edit returns the whole collection after the change.  Edits that must not
create duplicate ids check for a clash first with a distributed semi-join
and raise before anything is written.  A null predicate never matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marmot.operators.documents import is_true, name_is
from marmot.sources.documents import id_key, id_kind, id_num


class IdClash(ValueError):
    """An edit would give two documents the same _id."""


def _ensure_absent(docs: DataFrame, ids: DataFrame) -> None:
    clash = docs.select("_id").join(ids.select("_id"), "_id", "left_semi").limit(1).collect()
    if clash:
        raise IdClash(f"_id {clash[0]['_id']!r} already exists")


def insert(docs: DataFrame, new: DataFrame) -> DataFrame:
    """All documents plus the new ones; fails if a new _id exists or repeats."""
    repeated = new.groupBy("_id").count().filter(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise IdClash(f"_id {repeated[0]['_id']!r} is inserted twice")
    _ensure_absent(docs, new)
    return docs.unionByName(new.select(*docs.columns))


def rekey(docs: DataFrame, old_id: str, new_id: str) -> DataFrame:
    """Give the document ``old_id`` the id ``new_id``; fails if new_id exists."""
    spark = docs.sparkSession
    _ensure_absent(docs, spark.createDataFrame([(new_id,)], "_id string"))
    hit = F.col("_id") == old_id
    new_col = F.lit(new_id)
    return docs.select(*[
        F.when(hit, new_col).otherwise(F.col("_id")).alias("_id") if c == "_id" else
        F.when(hit, id_kind(new_col)).otherwise(F.col(c)).alias(c) if c == "id_kind" else
        F.when(hit, id_num(new_col)).otherwise(F.col(c)).alias(c) if c == "id_num" else
        F.col(c)
        for c in docs.columns])


def _replace(docs: DataFrame, column: str, value: Column) -> DataFrame:
    return docs.select(*[value.alias(c) if c == column else F.col(c) for c in docs.columns])


def push(docs: DataFrame, where: Column, array: str, value: str) -> DataFrame:
    """Append value to the array of matching documents; a null array starts empty."""
    grown = F.array_append(F.coalesce(F.col(array), F.array().cast("array<string>")),
                           F.lit(value))
    return _replace(docs, array, F.when(is_true(where), grown).otherwise(F.col(array)))


def set_field(docs: DataFrame, where: Column, column: str, value: Column) -> DataFrame:
    """Set a column of the matching documents to value."""
    return _replace(docs, column, F.when(is_true(where), value).otherwise(F.col(column)))


def set_string_array(docs: DataFrame, where: Column, column: str,
                     values: Sequence[str]) -> DataFrame:
    return set_field(docs, where, column, F.array(*[F.lit(v) for v in values]))


def unset_field(docs: DataFrame, column: str) -> DataFrame:
    """Remove a field from every document."""
    return docs.drop(column)


def delete_where(docs: DataFrame, where: Column) -> DataFrame:
    """Drop the documents for which where is true; null keeps the document."""
    return docs.filter(~is_true(where))


def holds_award_year(year: int) -> Column:
    return F.exists("awards", lambda a: is_true(a["year"] == year))


def delete_with_award_year(docs: DataFrame, year: int) -> DataFrame:
    return delete_where(docs, holds_award_year(year))


def pull_awards_of_year(docs: DataFrame, year: int) -> DataFrame:
    """Remove the awards elements of a year; null years and null arrays stay."""
    kept = F.filter("awards", lambda a: ~is_true(a["year"] == year))
    return _replace(docs, "awards", kept)


def update_first_award(docs: DataFrame, by: str, year: int,
                       where: Column | None = None) -> DataFrame:
    """Set the year of the first awards element given by ``by`` in each document.

    ``where`` limits the edit to documents for which it is true.
    """
    chosen = F.lit(True) if where is None else is_true(where)
    first = F.array_position(
        F.transform("awards", lambda a: chosen & is_true(a["by"] == by)), True)
    edited = F.transform(
        "awards",
        lambda a, i: F.when(i + 1 == first, a.withField("year", F.lit(year))).otherwise(a))
    return _replace(docs, "awards", edited)


def add_to_set_from(docs: DataFrame, source_id: str, target_id: str,
                    array: str = "contribs") -> DataFrame:
    """Append to the target's array each distinct source value it lacks.

    The target keeps its list as it is, repeats included; source values follow
    in source order.  The source is one document, so its row is broadcast.
    """
    source = (docs.filter((F.col("_id") == source_id) & (F.size(array) > 0))
              .select(F.lit(target_id).alias("_id"), F.col(array).alias("_src")))
    current = F.coalesce(F.col(array), F.array().cast("array<string>"))
    merged = F.when(F.col("_src").isNull(), F.col(array)).otherwise(
        F.concat(current, F.array_except(F.col("_src"), current)))
    return (docs.join(F.broadcast(source), "_id", "left")
            .select(*[merged.alias(c) if c == array else F.col(c) for c in docs.columns]))


def delete_ids(docs: DataFrame, ids: Sequence[str] | DataFrame) -> DataFrame:
    """Drop documents by id: a short literal list, or a table of ids (anti-join)."""
    if isinstance(ids, DataFrame):
        return docs.join(ids.select("_id"), "_id", "left_anti").select(*docs.columns)
    return docs.filter(~F.col("_id").isin(list(ids)))


def match_name(first: str, last: str) -> Column:
    return name_is(first, last)


def push_to_first(docs: DataFrame, where: Column, array: str, value: str) -> DataFrame:
    """Append value to the array of only the first matching document in id order."""
    first = (docs.filter(is_true(where)).agg(F.min(id_key()).alias("_key"))
             .select(F.col("_key.text").alias("_first")))
    chosen = docs.join(F.broadcast(first))  # one row
    return push(chosen, F.col("_id") == F.col("_first"), array, value).select(*docs.columns)
