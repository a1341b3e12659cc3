"""Near-duplicate documents: banded MinHash candidates, verified step by step.

A document's set holds its distinct five-word shingles.  Documents with equal
sets fall into one class first, so only one text of each class is compared.
Classes that agree in a whole band of their MinHash signatures are candidates.
Each candidate pair is compared on one batch of signature values after another
and given up as soon as the posterior probability that it reaches the wanted
similarity falls below a chosen miss probability.  Only documents with a partner
left then send their texts, to have surviving pairs checked on full sets.  A
bucket of any size is cut into blocks that meet two at a time, and every pair of
blocks reports only a spanning forest, so a group of n near copies costs n rows,
not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from marmot.llm.shingles import MinHasher, shingle_codes, words_of
from marmot.operators.components import connected_components
from marmot.session import fresh_path
from marmot.sources.materialize import materialize

#: A pair at 80% similarity shares none of 24 bands of 5 values with
#: probability 7e-5, one at 85% with 8e-7.
BANDS, ROWS = 24, 5
#: Signature values compared before each pruning decision.
BATCH = 24
#: Probability of giving up a pair that does reach the wanted similarity.
MISS = 1e-6
#: Size of the table that tells which texts are wanted, in 64-bit words.
FILTER_WORDS = 1 << 17
#: Members and shingles that one block of a bucket holds, about.
BLOCK_MEMBERS, BLOCK_SHINGLES = 1024, 2_000_000


def least_agreement(percent: int, values: int, miss: float = MISS) -> int:
    """Fewest agreements among `values` compared at which a pair stays alive.

    With a uniform prior, the posterior probability that the similarity is at
    least p after m of n agreements is that of at most m successes in n + 1
    draws of probability p.
    """
    p, tail = percent / 100, 0.0
    for m in range(values + 1):
        tail += comb(values + 1, m) * p**m * (1 - p) ** (values + 1 - m)
        if tail >= miss:
            return m
    return values


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = MinHasher(BANDS, ROWS)
    for batch in batches:
        sets = [np.unique(shingle_codes(words_of(text))) for text in batch["text"]]
        signatures = [hasher.signature(codes) if len(codes) else None for codes in sets]
        yield pd.DataFrame({
            "id": batch["id"],
            "n_shingles": [len(codes) for codes in sets],
            "digest": [xxh3_128_digest(codes.tobytes()) for codes in sets],
            "signature": [None if values is None else values.tobytes() for values in signatures],
            "bands": [None if values is None else hasher.band_keys(values) for values in signatures],
        })


def partners(sides: np.ndarray, signatures: np.ndarray, band: int, percent: int,
             miss: float = MISS) -> Iterator[tuple[int, np.ndarray]]:
    """For each member of a cell, the later ones that may still reach the similarity.

    Members of one side only meet those of the other, if there are two sides.
    A pair that shares an earlier band is left to that band's bucket.
    """
    steps = [(at, min(at + BATCH, signatures.shape[1]))
             for at in range(0, signatures.shape[1], BATCH)]
    least = [least_agreement(percent, end, miss) for _, end in steps]
    split = sides.min() != sides.max()
    for i in range(len(sides) - 1):
        alive = np.arange(i + 1, len(sides))
        if split:
            alive = alive[sides[alive] != sides[i]]
        agree = np.zeros(len(alive), np.int64)
        for (start, end), enough in zip(steps, least):
            agree += (signatures[alive, start:end] == signatures[i, start:end]).sum(axis=1)
            alive, agree = alive[agree >= enough], agree[agree >= enough]
        if band and len(alive):
            same = signatures[alive, : band * ROWS] == signatures[i, : band * ROWS]
            alive = alive[~same.reshape(len(alive), band, ROWS).all(axis=2).any(axis=1)]
        yield i, alive


def spanning_links(ids: np.ndarray, sides: np.ndarray, signatures: np.ndarray,
                   sets: list[np.ndarray], band: int, percent: int,
                   miss: float = MISS) -> list[tuple[int, int]]:
    """Links (member, smallest member) that connect what is similar in one cell.

    Pairs already connected here are not checked again.
    """
    order = np.argsort(ids, kind="stable")
    ids, sides, signatures = ids[order], sides[order], signatures[order]
    sets = [sets[k] for k in order]
    sizes = np.array([len(codes) for codes in sets])
    root = np.arange(len(ids))
    for i, alive in partners(sides, signatures, band, percent, miss):
        alive = alive[root[alive] != root[i]]
        if not len(alive):
            continue
        others = np.concatenate([sets[j] for j in alive])
        found = np.searchsorted(sets[i], others)
        found[found == sizes[i]] = 0
        starts = np.concatenate([[0], np.cumsum(sizes[alive])[:-1]])
        shared = np.add.reduceat(sets[i][found] == others, starts, dtype=np.int64)
        union = sizes[i] + sizes[alive] - shared
        for j in alive[100 * shared >= percent * union]:
            low, high = sorted((root[i], root[j]))
            root[root == high] = low
    return [(int(ids[k]), int(ids[root[k]])) for k in range(len(ids)) if root[k] != k]


def _keep_partnered(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Members of each cell that have a partner left once signatures are compared."""
    for batch in batches:
        rows = []
        for band, key, cell, members in zip(batch["band"], batch["key"], batch["cell"], batch["members"]):
            signatures = np.stack([np.frombuffer(m["signature"], np.uint32) for m in members])
            found = np.zeros(len(members), bool)
            for i, alive in partners(np.array([m["side"] for m in members]), signatures, band, percent):
                found[i] |= len(alive) > 0
                found[alive] = True
            rows += [(band, key, cell, members[k]["id"], members[k]["side"]) for k in np.flatnonzero(found)]
        yield pd.DataFrame(rows, columns=["band", "key", "cell", "id", "side"])


def _verify(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    hasher = MinHasher(BANDS, ROWS)
    for batch in batches:
        links = []
        for band, members in zip(batch["band"], batch["members"]):
            sets = [np.unique(shingle_codes(words_of(m["text"]))) for m in members]
            links += spanning_links(
                np.array([m["id"] for m in members], np.int64),
                np.array([m["side"] for m in members]),
                np.stack([hasher.signature(codes) for codes in sets]), sets, band, percent)
        yield pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 80) -> DataFrame:
    """Component of every document under "shares at least `percent`% of shingles".

    Returns one row per input row: the id, `n_shingles`, `component_id` (the
    smallest id it can reach over links, itself included) and `kept`, true for
    the document that stands for its component.  Fewer than five words make one
    shingle.  A null or blank text has no shingles and stands alone.  Rows that
    share an id count as one document.  A row without an id is compared with
    nothing and kept, with a null component.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("binary").alias("text"))
    sketches = materialize(
        texts.mapInPandas(_sketch, "id long, n_shingles long, digest binary, signature binary, "
                                  "bands array<long>"),
        fresh_path(spark, "sketches"))
    known = sketches.where("id is not null and n_shingles > 0")
    classes = known.groupBy("digest").agg(F.min("id").alias("class_id"))
    banded = (known.join(classes.select(F.col("class_id").alias("id"), "digest"),
                         ["id", "digest"], "left_semi")
              .select("id", "n_shingles", F.posexplode("bands").alias("band", "key")))
    links = _links(texts, known.select("id", "signature"), banded, percent)
    labels = connected_components(links)
    placed = (known.select("id", "digest").join(classes, "digest")
              .join(labels.withColumnRenamed("node", "class_id"), "class_id", "left")
              .groupBy("id").agg(F.min(F.coalesce("component", "class_id")).alias("component_id")))
    component: Column = F.coalesce("component_id", "id")
    return (sketches.select("id", "n_shingles").join(placed, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


def _may_hold(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows whose id may be among the wanted ones, by a table of bits of fixed size.

    All wanted rows pass, and few others until there are millions of wanted ids.
    """
    code = F.pmod(F.xxhash64("id"), F.lit(64 * FILTER_WORDS)).alias("_code")
    word, bit = F.shiftright("_code", 6).alias("_word"), F.expr("shiftleft(1L, cast(_code % 64 as int))")
    bits = wanted.select(code).select(word, bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return (rows.select("*", code).select("*", word)
            .join(F.broadcast(bits), "_word")  # at most FILTER_WORDS rows
            .where(F.col("_bits").bitwiseAND(bit) != 0).select(*rows.columns))


def _links(texts: DataFrame, signatures: DataFrame, banded: DataFrame, percent: int) -> DataFrame:
    """Verified links between classes that meet in a bucket."""
    # Most keys stand alone and go first.  The rest grow with the corpus, so they are never broadcast.
    common = banded.groupBy("key").count().where("count > 1").select("key").hint("shuffle_hash")
    banded = materialize(banded.join(common, "key", "left_semi").select("id", "n_shingles", "band", "key"),
                         fresh_path(texts.sparkSession, "shared-bands"))
    members = F.struct(F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high"),
                       F.bit_xor(F.xxhash64("id")).alias("mark"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_MEMBERS,
                               F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    buckets = (banded.groupBy("band", "key").agg(members.alias("members"), blocks.alias("blocks"))
               .where("members.n > 1")
               # Buckets of several bands often hold the same members: the first band's stays.
               .groupBy("members").agg(F.min(F.struct("band", "key", "blocks")).alias("bucket"))
               .select("bucket.*"))
    met = materialize(banded.select("id", "band", "key").join(buckets, ["band", "key"]),
                      fresh_path(texts.sparkSession, "buckets"))
    side = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cells = (met.withColumn("side", side)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("cell", F.concat_ws("-", F.least("side", "other"), F.greatest("side", "other"))))
    partnered = materialize(
        cells.join(signatures.distinct(), "id").groupBy("band", "key", "cell")
        .agg(F.collect_list(F.struct("id", "side", "signature")).alias("members"))
        .where(F.size("members") > 1)
        .mapInPandas(partial(_keep_partnered, percent=percent),
                     "band int, key long, cell string, id long, side int"),
        fresh_path(texts.sparkSession, "partners"))
    # Texts travel to their cells, not their shingle codes, which take more room.
    return (partnered.join(_may_hold(texts, partnered), "id").groupBy("band", "key", "cell")
            .agg(F.collect_list(F.struct("id", "side", "text")).alias("members"))
            .where(F.size("members") > 1).select("band", "members")
            .mapInPandas(partial(_verify, percent=percent), "a long, b long"))
