"""Benchmark passages inside documents, found by fingerprints of item-sized windows.

Every benchmark item gets a 128-bit SimHash of its five-word shingles, weighted
by how few different item texts share them in the whole benchmark.  Fingerprints
are indexed in eight blocks of 16 bits, and a window looks under all values up to
three bits away from each of its own: two fingerprints within 31 bits agree so
far in at least one block, so none within that radius is missed.  In a document, a window of an item's length is fingerprinted wherever
one of the item's shingles stands in its place; windows without any shingle of
the benchmark cannot be similar to it.  Candidates from the index are verified
by their exact weighted shingle similarity.

The benchmark is a set of queries.  One reading of the documents looks for about
eight million bytes of them, some ten thousands of items; a larger benchmark takes
another reading for each further part, so no task ever holds more.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from marmot.llm.licenses import TO_WORDS
from marmot.llm.shingles import MIX, SHINGLE_WORDS, mix, shingle_codes
from marmot.session import fresh_path
from marmot.sources.materialize import materialize

BLOCKS, BLOCK_BITS, NEAR_BITS = 8, 16, 3
RADIUS = BLOCKS * (NEAR_BITS + 1) - 1
#: Bytes of item texts that one reading of the documents looks for, about.
BYTES_AT_ONCE = 1 << 23
NEAR_MASKS = np.array([sum(1 << bit for bit in bits) for size in range(NEAR_BITS + 1)
                       for bits in combinations(range(BLOCK_BITS), size)], np.uint16)
#: Where the values of each block begin in an index over all blocks.
BLOCK_STARTS = np.arange(BLOCKS)[:, None] << BLOCK_BITS


def simhash(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """128-bit fingerprint of weighted codes, as eight 16-bit blocks."""
    both = np.stack([codes, mix(codes + MIX)], axis=1).view(np.uint8)
    bits = np.unpackbits(both, axis=1).astype(np.float32)
    return np.packbits(weights @ (2 * bits - 1) > 0).view(np.uint16)


def weighted_similarity(a: np.ndarray, b: np.ndarray, weight_of) -> float:
    """Sum of the smaller over sum of the larger weighted counts of two code lists.

    Codes that only `a` has weigh as much as those of `b` on average.
    """
    codes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    in_a = np.bincount(place[: len(a)], minlength=len(codes))
    in_b = np.bincount(place[len(a):], minlength=len(codes))
    weights = weight_of(codes)
    weights = np.where(in_b > 0, weights, weights @ in_b / len(b))
    return float(weights @ np.minimum(in_a, in_b) / (weights @ np.maximum(in_a, in_b)))


def item_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TO_WORDS).split()


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`counts[k]` consecutive numbers from `starts[k]` on, for every k."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class PassageIndex:
    """Finds windows of a text that are similar to one of the items.

    An item may come several times, with different texts.

    `shared` has the number of different item texts that hold a shingle, for
    those that more than one holds.
    """

    def __init__(self, items: Sequence[tuple[object, bytes | None]], shared: dict[int, int] | None = None) -> None:
        words = [(item, said) for item, text in items if (said := item_words(text))]
        self.names = [item for item, _ in words]
        self.codes = [shingle_codes(said) for _, said in words]
        self.lengths = np.array([len(said) for _, said in words])
        self.shortest = int(self.lengths.min()) if self.names else 0
        found = np.concatenate([np.empty(0, np.uint64), *self.codes])
        owners = np.repeat(np.arange(len(self.names)), [len(c) for c in self.codes])
        offsets = np.concatenate([np.empty(0, np.int64), *[np.arange(len(c)) for c in self.codes]])
        order = np.argsort(found, kind="stable")
        self.found, self.owners, self.offsets = found[order], owners[order], offsets[order].astype(np.int64)
        self.known = np.unique(found)
        self.weights = np.array([1 / (shared or {}).get(code, 1) for code in self.known.view(np.int64).tolist()])
        self.prints = np.array([simhash(c, self.weight(c)) for c in self.codes],
                               np.uint16).reshape(-1, BLOCKS)
        values = (self.prints + BLOCK_STARTS.T).ravel()
        order = np.argsort(values, kind="stable")
        self.ranked = order // BLOCKS
        self.starts = np.searchsorted(values[order], np.arange((BLOCKS << BLOCK_BITS) + 1))

    def weight(self, codes: np.ndarray) -> np.ndarray:
        """One over the number of item texts that hold a shingle; the mean of the others if none does."""
        at = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        held, weights = self.known[at] == codes, self.weights[at]
        return weights if held.all() else np.where(held, weights, weights[held].mean() if held.any() else 1.0)

    def within_radius(self, window: np.ndarray) -> np.ndarray:
        """Items whose fingerprints differ from the window's in at most RADIUS bits."""
        values = ((window[:, None] ^ NEAR_MASKS) + BLOCK_STARTS).ravel()
        first = self.starts[values]
        items = np.unique(self.ranked[spans(first, self.starts[values + 1] - first)])
        return items[np.bitwise_count(self.prints[items] ^ window).sum(axis=1) <= RADIUS]

    def search(self, text: bytes | None, percent: int) -> list[tuple[object, int, float]]:
        """(item, first word, similarity) of the best window in a text for each text of an item."""
        words = item_words(text)
        if not self.names or not words:
            return []
        codes = shingle_codes(words)
        if len(words) >= SHINGLE_WORDS > self.shortest:  # short items are one shingle of their own length
            sizes = range(self.shortest, SHINGLE_WORDS)
            runs = [(size, shingle_codes(words, size)) for size in sizes] + [(SHINGLE_WORDS, codes)]
        else:
            runs = [(min(len(words), SHINGLE_WORDS), codes)]
        best: dict[int, tuple[float, int]] = {}
        for size, codes in runs:
            low = np.searchsorted(self.found, codes)
            hits = np.flatnonzero(self.found[np.minimum(low, len(self.found) - 1)] == codes)
            if not len(hits):
                continue
            counts = np.searchsorted(self.found, codes[hits], "right") - low[hits]
            places = spans(low[hits], counts)
            starts = np.maximum(np.repeat(hits, counts) - self.offsets[places], 0)
            widths = np.maximum(self.lengths[self.owners[places]] - size + 1, 1)
            for start, width in np.unique(np.stack([starts, widths]), axis=1).T.tolist():
                window = codes[start:start + width]
                for k in self.within_radius(simhash(window, self.weight(window))).tolist():
                    similar = weighted_similarity(window, self.codes[k], self.weight)
                    if 100 * similar >= percent and (similar, -start) > best.get(k, (0.0, 0)):
                        best[k] = (similar, -start)
        return [(self.names[k], -start, similar) for k, (similar, start) in sorted(best.items())]


def _item_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each shingle of a text once, with a code of the text's words."""
    for batch in batches:
        for whole, text in zip(batch["whole"], batch["text"]):
            words = item_words(text)
            yield pd.DataFrame({"code": np.unique(shingle_codes(words)).view(np.int64)}).assign(
                whole=whole, said=xxh3_64_intdigest(b" ".join(words)) >> 1)


def with_shared_shingles(queries: DataFrame) -> DataFrame:
    """Add `shared`: those shingles of each text that others hold too, with the number of holders."""
    coded = queries.withColumn("whole", F.xxhash64("text"))
    shingles = coded.select("whole", "text").where("text is not null").distinct() \
        .mapInPandas(_item_shingles, "code long, whole long, said long")
    holders = shingles.groupBy("code").agg(F.count_distinct("said").alias("holders")).where("holders > 1")
    shared = shingles.join(holders, "code").groupBy("whole").agg(
        F.collect_list(F.struct("code", "holders")).alias("shared"))
    return coded.join(shared, "whole", "left").select("item", "text", "shared")


def _search(batches: Iterator[pd.DataFrame], items: list[tuple[object, bytes | None]],
            shared: dict[int, int], percent: int) -> Iterator[pd.DataFrame]:
    index = PassageIndex(items, shared)
    for batch in batches:
        found = [(doc, *leak) for doc, text in zip(batch["id"].astype(object), batch["text"])
                 for leak in index.search(text, percent)]
        yield pd.DataFrame(found, columns=["id", "item", "first_word", "similarity"])


def benchmark_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row per document id and benchmark item it contains: where, and how similar.

    `first_word` counts from 0.  All texts of an item are looked for, and the most
    similar window counts, the first at a tie.  Repeated rows count once, and rows
    without an id as one document.  Null and blank items and documents match nothing.
    """
    queries = items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("binary").alias("text")).distinct()
    queries = materialize(with_shared_shingles(queries), fresh_path(docs.sparkSession, "benchmark-items"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    size = queries.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = size // BYTES_AT_ONCE + 1
    kinds = [table.schema[name].dataType.simpleString() for table, name in ((docs, id_col), (items, item_col))]
    found = []
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        named = sorted(((row["item"], row["text"]) for row in part), key=str)
        shared = {one["code"]: one["holders"] for row in part for one in row["shared"] or []}
        found.append(texts.mapInPandas(
            partial(_search, items=named, shared=shared, percent=percent),
            f"id {kinds[0]}, item {kinds[1]}, first_word long, similarity double"))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before"))).alias("best")
    return reduce(DataFrame.unionByName, found).groupBy("id", "item").agg(best).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.before")).alias("first_word"),
        "best.similarity")
