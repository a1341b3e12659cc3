"""A quality classifier that learns from document labels which passages matter.

A document is a bag of passages of 64 words.  Every passage is encoded from what
holds in any language: which kinds of characters follow each other, and how
often its words repeat.  A gated attention unit weighs the passages, and the
weighted mean of their encodings gives the document's score.  Only documents are
labelled; the weights of passages are learnt.  The network is small, is trained
in NumPy on a bounded sample of labelled documents, and reads whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of a passage, and bytes of a text that are encoded at once.
PASSAGE, SECTION = 64, 1 << 20
#: Most documents of each label to learn from, and most passages of each of these.
SAMPLE, SAMPLE_PASSAGES = 2000, 32
#: Units that encode a passage, and units of its attention.
HIDDEN, ATTENTION = 24, 12
#: Score from which a document counts as good.
GOOD = 0.3

#: Kinds of bytes: white space, line break, small letter, capital, digit, part of a
#: character beyond ASCII, and each ASCII punctuation mark.
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
KIND = np.full(256, 5, np.uint16)
KIND[:33] = 0
KIND[10] = 1
for first, last, kind in ((b"a", b"z", 2), (b"A", b"Z", 3), (b"0", b"9", 4)):
    KIND[first[0]: last[0] + 1] = kind
KIND[list(MARKS)] = np.arange(6, 6 + len(MARKS))
KINDS = 6 + len(MARKS)
#: Frequencies of neighbouring kinds, distinct words, words equal to the one before, length of words.
WIDTH = KINDS**2 + 3
SPACE = re.compile(rb"[ \t-\r]")


def sections(text: bytes) -> Iterator[bytes]:
    """A text in pieces of about SECTION bytes, cut at white space."""
    start = 0
    while start < len(text):
        cut = SPACE.search(text, start + SECTION)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def encode(section: bytes) -> np.ndarray:
    """One row of values from 0 to 255 for each passage."""
    words = section.split()
    if not words:
        return np.zeros((0, WIDTH), np.uint8)
    count = -(-len(words) // PASSAGE)
    data = np.frombuffer(section, np.uint8)
    kinds = KIND[data].astype(np.int32)
    filled = (data != 32) & ((data < 9) | (data > 13))
    starts = filled & ~np.concatenate([[False], filled[:-1]])
    passage = np.maximum(np.cumsum(starts) - 1, 0) // PASSAGE
    pairs = np.bincount(passage[1:] * KINDS**2 + kinds[:-1] * KINDS + kinds[1:], minlength=count * KINDS**2)
    pairs = pairs.reshape(count, KINDS**2)
    codes = np.fromiter(map(hash, words), np.int64, len(words))
    owner = np.arange(len(words)) // PASSAGE
    sizes = np.bincount(owner)
    order = np.lexsort((codes, owner))
    fresh = np.concatenate([[True], (np.diff(codes[order]) != 0) | (np.diff(owner[order]) != 0)])
    distinct = np.bincount(owner[order][fresh], minlength=count) / sizes
    same = np.concatenate([[False], (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])])
    repeated = np.bincount(owner[same], minlength=count) / sizes
    length = np.minimum(np.bincount(owner, np.fromiter(map(len, words), np.int64, len(words))) / sizes / 32, 1)
    shares = np.sqrt(pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1))
    return np.round(255 * np.column_stack([shares, distinct, repeated, length])).astype(np.uint8)


def passages(text: bytes | None) -> Iterator[np.ndarray]:
    """Encoded passages of a text, section by section; a text without words has none."""
    return (rows for rows in map(encode, sections(text or b"")) if len(rows))


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


class Network(NamedTuple):
    """Encoder, gated attention and document score; arrays in the order of training."""

    encoder: np.ndarray
    offset: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    blank: float = 0.5  # score of a text without words

    def read(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encodings, both sides of the gate, and attention before it is normalised."""
        coded = np.tanh(rows @ self.encoder + self.offset)
        content, gate = np.tanh(coded @ self.content), _logistic(coded @ self.gate)
        return coded, content, gate, np.clip((content * gate) @ self.attention, -30, 30)

    def score(self, text: bytes | None) -> float:
        """Chance that a text is good; sections add up, so a text may be of any length."""
        total, mean = 0.0, np.zeros(len(self.weights), np.float32)
        for rows in passages(text):
            coded, _, _, attention = self.read(rows / np.float32(255))
            weight = np.exp(attention)
            total += weight.sum()
            mean += weight @ coded
        if not total:
            return self.blank
        return float(_logistic(mean / total @ self.weights + self.bias[0]))


def _slopes(net: Network, rows: np.ndarray, bags: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean log loss in every parameter; `bags` numbers the documents of the rows."""
    coded, content, gate, attention = net.read(rows)
    weight = np.exp(attention)
    weight /= np.bincount(bags, weight)[bags]
    starts = np.flatnonzero(np.diff(bags, prepend=-1))
    mean = np.add.reduceat(weight[:, None] * coded, starts)
    error = (_logistic(mean @ net.weights + net.bias) - labels) / len(labels)
    back = (error[:, None] * net.weights)[bags]
    pull = (coded * back).sum(axis=1)
    pull = weight * (pull - np.bincount(bags, weight * pull)[bags])
    gated = pull[:, None] * net.attention
    to_content, to_gate = gated * gate * (1 - content**2), gated * content * gate * (1 - gate)
    to_coded = (weight[:, None] * back + to_content @ net.content.T + to_gate @ net.gate.T) * (1 - coded**2)
    return [rows.T @ to_coded, to_coded.sum(axis=0), coded.T @ to_content, coded.T @ to_gate,
            (content * gate).T @ pull, mean.T @ error, error.sum(keepdims=True)]


def train(bags: list[np.ndarray], labels: np.ndarray, steps: int = 600, batch: int = 64, rate: float = 0.003,
          decay: float = 1e-3, seed: int = 1) -> Network:
    """Fit by Adam on documents given as encoded passages, with labels 0 and 1 as frequent as they are.

    With one label only, or none, every text gets that label's smoothed share.  Texts
    without words get the share of good ones among their like, held near that of all.
    """
    draw = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    filled = np.array([len(bag) > 0 for bag in bags], bool)
    blank = float((labels[~filled].sum() + share) / ((~filled).sum() + 1))
    bags, labels = [bag for bag in bags if len(bag)], labels[filled]
    shapes = [(WIDTH, HIDDEN), HIDDEN, (HIDDEN, ATTENTION), (HIDDEN, ATTENTION), ATTENTION, HIDDEN, 1]
    values = [draw.normal(0, 0.3, shape) if at not in (1, 6) else np.zeros(shape) for at, shape in enumerate(shapes)]
    values[6] += np.log(share / (1 - share))
    if len(set(labels.tolist())) < 2:
        values[5] *= 0
        return Network(*values, blank)
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        chosen = draw.integers(0, len(bags), batch)
        rows = np.concatenate([bags[k] for k in chosen]) / 255
        owner = np.repeat(np.arange(batch), [len(bags[k]) for k in chosen])
        for at, slope in enumerate(_slopes(Network(*values), rows, owner, labels[chosen])):
            means[at] += 0.1 * (slope - means[at])
            squares[at] += 0.01 * (slope**2 - squares[at])
            values[at] -= rate * (means[at] / (1 - 0.9**step) / (np.sqrt(squares[at] / (1 - 0.99**step)) + 1e-8)
                                  + decay * values[at] * (at not in (1, 6)))
    return Network(*[value.astype(np.float32) for value in values], blank)


def _encode_sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Up to SAMPLE_PASSAGES passages of each text, evenly spread over it."""
    for batch in batches:
        found = []
        for text in batch["text"]:
            rows = np.concatenate([np.zeros((0, WIDTH), np.uint8), *passages(text)])
            if not len(rows):
                found.append(b"")
                continue
            found.append(rows[np.unique(np.linspace(0, len(rows) - 1, SAMPLE_PASSAGES).astype(int))].tobytes())
        yield pd.DataFrame({"mark": batch["mark"], "label": batch["label"], "passages": found})


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample: int = SAMPLE) -> Network:
    """Train on at most `sample` labelled documents of each label, chosen by a hash of their ids.

    Labels are 1 for good and 0 for bad; other labels, and rows without an id, teach
    nothing.  A document whose id has both labels, or several rows, is used once for each.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .where("id is not null and label in (0, 1)").distinct().withColumn("mark", F.xxhash64("id"))
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    # A limit on the hash leaves little more than the sample to be sorted.
    near = [known.where((F.col("label") == label) & (
        F.pmod("mark", F.lit(1_000_000)) <= int(1_000_000 * min(1.0, 1.3 * (sample + 50) / count))))
        .orderBy("mark").limit(sample) for label, count in sorted(counts.items())]
    if not near:
        return train([], np.empty(0))
    chosen = near[0] if len(near) == 1 else near[0].unionByName(near[1])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = (texts.join(F.broadcast(chosen), "id")  # at most `sample` rows for each label
            .select("mark", "label", "text")
            .mapInPandas(_encode_sample, "mark long, label int, passages binary").collect())
    rows.sort(key=lambda row: (row["mark"], row["label"], bytes(row["passages"])))
    return train([np.frombuffer(row["passages"], np.uint8).reshape(-1, WIDTH) for row in rows],
                 np.array([row["label"] for row in rows], float))


def _score(batches: Iterator[pd.DataFrame], network: Network) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "score": [network.score(text) for text in batch["text"]]})


def score_quality(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and `score`, from 0 to 1, of every row; higher is better.

    Only the text counts, so repeated texts score alike.  A null, empty or blank
    text has no passages and gets what labels say of such texts.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInPandas(partial(_score, network=network), f"id {kind}, score double")
            .withColumnRenamed("id", id_col))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores learnt from four fifths of the labels; `held_out` documents teach nothing."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    network = learn_quality(docs, labels.where(~held_out))
    return score_quality(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
