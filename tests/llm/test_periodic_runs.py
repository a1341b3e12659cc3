"""Runs of repeated words, against a search through all periods."""

import hashlib
import random

import numpy as np
import pytest

from marmot.llm import periodic_runs as runs


def all_runs(words):
    """Every stretch with at least four periods, by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= 4 * period and end > start:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda run: (run[0], run[2]))


def made_words(draw, size):
    """Made-up words from a small vocabulary, with stretches copied at some distance."""
    words = [draw.randrange(draw.choice([2, 3, 50, 1000])) for _ in range(size)]
    for _ in range(draw.randrange(5)):
        at, period = draw.randrange(size), draw.randrange(1, size // 3 + 2)
        for k in range(at + period, min(size, at + draw.randrange(2, 9) * period)):
            words[k] = words[k - period]
    return words


@pytest.mark.parametrize("seed", range(8))
def test_equal_to_trying_every_period(seed):
    draw = random.Random(seed)
    for _ in range(60):
        words = made_words(draw, draw.choice([1, 3, 8, 40, 150, 700]))
        assert runs.find_runs(np.array(words, np.uint64)) == all_runs(words), words


def test_texts_searched_together_stay_apart():
    texts = [b"a a a".split(), b"a a a a a a".split(), [], b"x y x y x y x y z".split()]
    assert runs._runs_of_texts(texts) == [[], [(0, 6, 1)], [], [(0, 8, 2)]]


def test_long_periods():
    draw = random.Random(3)
    block = [draw.randrange(10**6) for _ in range(20_000)]
    words = np.array([7, *block * 4, 8], np.uint64)
    assert runs.find_runs(words) == [(1, 80_001, 20_000)]
    assert runs.find_runs(words[:-2]) == []


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n ", "x"), (4, "go go go go go go", "x"), (4, "go go go go go go", "x"),
            (None, "one", "x"), (5, "a b a b\ta b a b\na b a b end", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    got = sorted(((r.doc_id, [tuple(run) for run in r.runs], r.collapsed)
                  for r in runs.periodic_runs(docs).collect()), key=repr)
    assert got == sorted([(1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 6, 1)], "go"), (4, [(0, 6, 1)], "go"),
                          (None, [], "one"), (5, [(0, 12, 2)], "a b end")], key=repr)
    assert runs.periodic_runs(docs.limit(0)).count() == 0


def test_report(spark):
    docs = spark.createDataFrame([(1, "k " + "a b c " * 5 + "z z z z z z"), (2, "plain")], "doc_id long, text string")
    first, second = runs.run_report(docs).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 1, 15, 3, 5000)
    assert first.runs_sha256 == hashlib.sha256(b"1,15,3\n16,6,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"k a b c z").hexdigest()
    assert tuple(second)[:6] == (2, 0, None, None, None, None)
    assert second.runs_sha256 == hashlib.sha256(b"").hexdigest()
