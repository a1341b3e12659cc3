"""Mix sources to target weights, and deal the mix to output shards.

Targets are shares of all words by weight; no source gives more than three
times its own size, and what it cannot give is shared among the others.  A
source's documents are cut into blocks by a hash.  A source gives its blocks in
a fixed random order, as often as its target needs, and picks documents of one
last block so that it ends next to its target.  A splitting tree deals the
drawn blocks to shards: each node deals half of its blocks to either child, so
the number of a source's blocks in a shard follows the multivariate
hypergeometric distribution, with no block lost or dealt twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marmot.llm.columns import words
from marmot.session import fresh_path
from marmot.sources.materialize import materialize

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Documents of all sources that share a block number, about.
BLOCK_DOCUMENTS = 4096


def join_nulls(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
               also: str = "true") -> DataFrame:
    """Join on keys of equal names, null equal to null, and the condition `also`."""
    other = right.withColumnsRenamed({key: f"other_{key}" for key in keys})
    same = F.expr(" and ".join(f"{key} <=> other_{key}" for key in keys) + f" and {also}")
    return left.join(other, same, how).drop(*[f"other_{key}" for key in keys])


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Words to take from each source; `sizes` has `source` and `size`.

    Weights repeat over the sources in code-point order, null last.  Filling
    sources in order of how soon they reach their limit, the final level of
    words per weight is the highest level met on the way.
    """
    every = Window.partitionBy()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.lit([float(w) for w in weights]), (rank - 1) % len(weights) + 1)
    limits = totals.withColumn("weight", weight).withColumn("limit", most_copies * F.col("source_size"))
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.sum("limit").over(soonest.rowsBetween(Window.unboundedPreceding, 0)) - F.col("limit")
    rest = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) - before) / rest
    return limits.withColumn("level", level).select(
        "source", "source_size",
        F.least(F.col("limit").cast("double"), F.col("weight") * F.max("level").over(every)).alias("target"))


def _drawn_blocks(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Each block with its number of whole draws and the documents picked from it once more."""
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("words"))
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    given = join_nulls(blocks, targets, ["source"]) \
        .withColumn("passes", F.floor(F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0)))) \
        .withColumn("left", F.col("target") - F.col("passes") * F.col("source_size") - F.sum("words").over(order)) \
        .select("source", "block", (F.col("passes") + (F.col("left") >= 0).cast("int")).cast("int").alias("draws"),
                F.when((F.col("left") < 0) & (F.col("left") + F.col("words") > 0),
                       F.col("left") + F.col("words")).alias("part"))
    docs = join_nulls(sized, given.where("part is not null"), ["source", "block"])
    # From the largest document down, each one that still fits is picked.
    fits = F.aggregate(
        F.reverse(F.sort_array(F.collect_list(F.struct("size", "id")))),
        F.struct(F.max("part").alias("left"), F.array().cast("array<long>").alias("picked")),
        lambda held, doc: F.when(doc["size"] <= held["left"], F.struct(
            (held["left"] - doc["size"]).alias("left"),
            F.concat(held["picked"], F.array(doc["id"])).alias("picked"))).otherwise(held))
    picked = docs.groupBy("source", "block").agg(fits["picked"].alias("picked"))
    return join_nulls(given, picked, ["source", "block"], "left") \
        .select("source", "block", "draws", "picked")


def deal_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each source's quota `n` of blocks among `shards` (a power of two).

    Every node of the tree deals exactly half of its blocks, in random order, to
    its left child.  Returns `source`, `shard` and the half-open range `start`
    to `end` of the source's permuted blocks that the shard receives.
    """
    if shards & (shards - 1):
        raise ValueError("the number of shards must be a power of two")
    split = quotas.select("source", F.lit(0).alias("shard"), "n")
    for depth in range(shards.bit_length() - 1):
        node = Window.partitionBy("shard")
        random = F.xxhash64(F.lit(seed), F.lit(depth), "source", "block")
        split = (split.where("n > 0").withColumn("block", F.explode(F.sequence(F.lit(1), "n")))
                 .withColumn("right", (2 * F.row_number().over(node.orderBy(random, "source", "block"))
                                       > F.count("*").over(node)).cast("int"))
                 .groupBy("source", (2 * F.col("shard") + F.col("right")).alias("shard"))
                 .agg(F.count("*").cast("int").alias("n")))
    ends = F.sum("n").over(Window.partitionBy("source").orderBy("shard"))
    return split.select("source", "shard", (ends - F.col("n")).alias("start"), ends.alias("end"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = WEIGHTS, shards: int = 8, seed: int = 1,
                size: Column | None = None) -> DataFrame:
    """Each row as `row`, with `size`, `source_size`, `target` and `shards`.

    `shards` names the output shard of each copy that the mix takes of a
    document; it is empty for one that is left out, and has at most three
    entries.  The same rows give the same mix.  A null source is a source of its
    own, null and blank texts have size 0.  Rows that share an id are picked
    together; rows without an id are only taken with their whole block.  `size` gives
    the words of a row where they are known without its text.
    """
    spark = docs.sparkSession
    parts = [F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"),
             (F.size(words(F.col(text_col))) if size is None else size).cast("long").alias("size")]
    sized = materialize(docs.select(*parts), fresh_path(spark, "sizes"))
    n_blocks = sized.count() // BLOCK_DOCUMENTS + 1
    block = F.pmod(F.xxhash64(F.lit(seed), "id", "size"), F.lit(n_blocks)).cast("int")
    sized = sized.withColumn("block", block)
    targets = materialize(source_targets(sized, weights), fresh_path(spark, "targets"))
    drawn = materialize(_drawn_blocks(sized, targets, seed), fresh_path(spark, "blocks"))

    whole = F.transform(F.sequence(F.lit(1), F.col("draws")), lambda k: F.lit(False))
    uses = F.concat(F.when(F.col("draws") > 0, whole).otherwise(F.array().cast("array<boolean>")),
                    F.when(F.col("picked").isNotNull(), F.array(F.lit(True)))
                    .otherwise(F.array().cast("array<boolean>")))
    copies = drawn.select("source", "block", "picked", F.posexplode(uses).alias("copy", "partly"))
    order = Window.partitionBy("source").orderBy("copy", F.xxhash64(F.lit(seed), "block"), "block")
    places = copies.withColumn("place", F.row_number().over(order) - 1)
    ranges = deal_blocks(copies.groupBy("source").agg(F.count("*").cast("int").alias("n")), shards, seed)
    dealt = (join_nulls(places, ranges, ["source"], also="place >= start and place < end")
             .groupBy("source", "block").agg(
                 F.first("picked").alias("picked"),
                 F.sort_array(F.collect_list(F.struct("partly", "shard"))).alias("uses")))

    rows = docs.select(F.struct("*").alias("row"), *parts).withColumn("block", block)
    placed = join_nulls(join_nulls(rows, dealt, ["source", "block"], "left"), targets, ["source"])
    taken = F.filter("uses", lambda use: ~use["partly"]
                     | F.coalesce(F.array_contains("picked", F.col("id")), F.lit(False)))
    return placed.select(
        "row", "size", "source_size", "target",
        F.coalesce(F.transform(taken, lambda use: use["shard"]), F.array().cast("array<int>")).alias("shards"))


def document_mixture(docs: DataFrame) -> DataFrame:
    """For every document, its source's size and target and the words the mix takes of it."""
    counted = docs.select("doc_id", "source", F.size(words(F.col("text"))).alias("n_words"))
    return mix_sources(counted, size=F.col("n_words")).select(
        "row.doc_id", "size", "source_size", "target",
        (F.col("size") * F.size("shards")).cast("long").alias("taken"), "shards")
