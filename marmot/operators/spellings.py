"""One standard spelling for the award and organisation names of a collection.

Names are variants of each other if they are equal without regard to case and
white space.  The most frequent exact spelling becomes the standard.  Only names
that differ from their standard travel back to the documents that hold them, as a
small map per document, so the collection itself is joined once, by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("award", "by")


def plain_form(name: Column) -> Column:
    """What all variants of a name share: lower case, single blanks, none at the ends."""
    return F.btrim(F.regexp_replace(F.lower(name), r"\s+", " "))


def standard_spellings(docs: DataFrame) -> DataFrame:
    """(field, spelling, n, standard) of every name in the awards; ties go to the first by code point."""
    names = docs.select(F.explode("awards").alias("one")).select(F.explode(F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(f"one.{field}").alias("spelling")) for field in FIELDS])).alias("name"))
    counts = names.select("name.*").where("spelling IS NOT NULL").groupBy("field", "spelling").agg(F.count("*").alias("n"))
    counts = counts.withColumn("form", plain_form(F.col("spelling")))
    standard = counts.groupBy("field", "form").agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("standard"))
    return counts.join(standard, ["field", "form"]).select("field", "spelling", "n", "standard")


def unify_award_names(docs: DataFrame, spellings: DataFrame) -> DataFrame:
    """The collection with every award and organisation name in its standard spelling."""
    changed = spellings.where("spelling != standard").select("field", "spelling", "standard")
    held = docs.select("_id", F.explode("awards").alias("one")).select("_id", F.explode(F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(f"one.{field}").alias("spelling")) for field in FIELDS])).alias("name"))
    maps = (held.select("_id", "name.*").distinct().join(changed, ["field", "spelling"])
            .groupBy("_id").agg(F.map_from_entries(F.collect_list(
                F.struct(F.struct("field", "spelling"), "standard"))).alias("_standards")))

    def standard(field: str, name: Column) -> Column:
        key = F.struct(F.lit(field).alias("field"), name.alias("spelling"))
        return F.coalesce(F.try_element_at("_standards", key), name).alias(field)

    awards = F.transform("awards", lambda one: F.struct(
        standard("award", one["award"]), one["year"].alias("year"), standard("by", one["by"])))
    return docs.join(maps, "_id", "left").withColumn(
        "awards", F.when(F.col("_standards").isNull(), F.col("awards")).otherwise(awards)).select(*docs.columns)
