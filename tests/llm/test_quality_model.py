"""The attention-based classifier: slopes, held-out accuracy on made-up texts, odd rows."""

import random

import numpy as np
import pytest

from marmot.llm import quality_model as quality


def made_text(draw, good, words=300):
    """Invented words; in a bad text one stretch is full of symbols or repeats itself."""
    said = ["".join(draw.choices("abcdefghijklmnop", k=draw.randrange(2, 9))) for _ in range(words)]
    if not good:
        start, kind = draw.randrange(words // 2), draw.randrange(2)
        for k in range(start, words - words // 8):
            said[k] = said[k] + "$$$" if kind else said[start]
    return " ".join(said)


def test_slopes_equal_small_differences():
    draw = np.random.default_rng(2)
    shapes = [(quality.WIDTH, 5), 5, (5, 4), (5, 4), 4, 5, 1]
    values = [draw.normal(0, 0.5, shape) for shape in shapes]
    rows, bags, labels = draw.random((7, quality.WIDTH)), np.array([0, 0, 0, 1, 2, 2, 2]), np.array([1, 0, 1])

    def loss():
        coded, _, _, attention = quality.Network(*values).read(rows)
        total = 0.0
        for bag, label in enumerate(labels):
            weight = np.exp(attention[bags == bag])
            chance = quality._logistic(weight @ coded[bags == bag] / weight.sum() @ values[5] + values[6][0])
            total -= np.log(chance if label else 1 - chance)
        return total / len(labels)

    for value, slope in zip(values, quality._slopes(quality.Network(*values), rows, bags, labels)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value[at] += 1e-5
        high = loss()
        value[at] -= 2e-5
        assert (high - loss()) / 2e-5 == pytest.approx(slope[at], rel=1e-3)
        value[at] += 1e-5


def test_learns_from_document_labels(spark):
    draw = random.Random(5)
    rows = [(k, made_text(draw, k % 4 > 0), int(k % 4 > 0)) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = {row.doc_id: row for row in quality.quality_scores(docs.drop("quality"), docs.drop("text")).collect()}
    held = [k for k in scored if scored[k].held_out]
    assert 80 < len(held) < 160
    assert np.mean([scored[k].predicted == (k % 4 > 0) for k in held]) >= 0.95


def test_sections_add_up(monkeypatch):
    """A text read in many sections scores like one read whole, but for passages cut at their ends."""
    draw = random.Random(1)
    texts = [made_text(draw, k % 2, 2000).encode() for k in range(40)]
    network = quality.train([np.concatenate(list(quality.passages(t))) for t in texts], np.arange(40) % 2.0, steps=150)
    whole = [network.score(text) for text in texts]
    monkeypatch.setattr(quality, "SECTION", 3000)
    assert b"".join(quality.sections(texts[0])) == texts[0]
    assert np.allclose(whole, [network.score(text) for text in texts], atol=0.1)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (2, ""), (None, "some words"), (3, "x" * 3_000_000), (4, "é " * 5)]
    docs = spark.createDataFrame([(*row, "a") for row in rows], "doc_id int, text string, score string")
    labels = spark.createDataFrame([(1, 1), (None, 1), (2, None), (9, 0)], "doc_id int, quality int")
    for some in (labels, labels.limit(0)):
        got = quality.quality_scores(docs, some).collect()
        assert len(got) == 6 and all(0 <= row.score <= 1 for row in got)
    assert quality.quality_scores(docs.limit(0), labels).count() == 0
