"""Benchmark leaks: planted passages are found, clean documents left alone."""

import random
from collections import Counter

import numpy as np

from marmot.llm import contamination
from marmot.llm.contamination import RADIUS, PassageIndex, benchmark_leaks

DOCS = "doc_id long, text string, item_id string, similarity string"
ITEMS = "item_id int, text string, doc_id string"


def made_up_corpus():
    """Invented sentences; every third document holds one item, some with edits."""
    draw = random.Random(8)
    words = [f"w{k}" for k in range(3000)]
    items = [" ".join(draw.choices(words, k=draw.randint(15, 60))) for _ in range(60)]
    docs, want = [], {}
    for k in range(180):
        text = draw.choices(words, k=draw.randint(0, 300))
        if k % 3 == 0:
            passage = items[k // 3].split()
            if k % 2 and len(passage) > 45:
                passage[20] = "changed"
            at = draw.randint(0, len(text))
            text[at:at] = passage
            want[k] = (k // 3, at)
        docs.append((k, ", ".join(text).upper() if k % 5 == 0 else " ".join(text), None, None))
    return docs, items, want


def test_planted_passages_are_found_and_nothing_else(spark, monkeypatch):
    docs, items, want = made_up_corpus()
    queries = [(k, text, None) for k, text in enumerate(items)] + [
        (900, None, None), (901, " . ", None), (None, None, None), (5, items[5], None), (902, "two words", None)]
    docs += [(500, None, None, None), (501, "", None, None), (None, "two  words", None, None),
             (502, "long " * 50_000 + items[7], None, None)]
    want |= {502: (7, 50_000), None: (902, 0)}
    for at_once in (1 << 23, 3000):
        monkeypatch.setattr(contamination, "BYTES_AT_ONCE", at_once)
        found = benchmark_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, ITEMS)).collect()
        assert {r.doc_id: (r.item_id, r.first_word) for r in found} == want
        assert len(found) == len(want) and all(0.8 <= r.similarity <= 1 for r in found)


def test_items_with_the_same_text_are_found_as_one_alone_would_be(spark, monkeypatch):
    draw = random.Random(10)
    words = [f"w{k}" for k in range(3000)]
    item, start = draw.choices(words, k=60), draw.choices(words, k=20)
    half_shared = [" ".join(start + draw.choices(words, k=40)) for _ in range(30)]
    queries = [(k, " ".join(item), None) for k in range(2)] + [(k + 2, text, None) for k, text in enumerate(half_shared)]
    other = half_shared[0].split()
    docs = [(1, " ".join([*item[:30], "changed", *item[31:]]), None, None),
            (2, " ".join([*other[:40], "changed", *other[41:]]), None, None)]
    results = []
    for at_once in (1 << 23, 1000):
        monkeypatch.setattr(contamination, "BYTES_AT_ONCE", at_once)
        found = benchmark_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, ITEMS)).collect()
        results.append(sorted((r.doc_id, r.item_id, r.first_word, round(r.similarity, 9)) for r in found))
    assert results[0] == results[1]
    assert [row[:3] for row in results[0]][:2] == [(1, 0, 0), (1, 1, 0)]


def test_index_returns_every_fingerprint_within_the_radius():
    _, items, _ = made_up_corpus()
    index, draw = PassageIndex([(k, text.encode()) for k, text in enumerate(items)]), np.random.default_rng(9)
    for k, original in enumerate(index.prints):
        bits = np.unpackbits(original.view(np.uint8))
        bits[draw.choice(128, RADIUS, replace=False)] ^= 1
        assert k in index.within_radius(np.packbits(bits).view(np.uint16))


def test_every_text_of_an_item_is_looked_for_and_repeated_rows_count_once(spark):
    _, items, _ = made_up_corpus()
    queries = [(1, items[0], None), (1, items[1], None), (1, items[1], None), (2, items[2], None)]
    docs = [(10, f"start {items[0]}", None, None), (11, items[1], None, None), (11, items[1], None, None),
            (12, f"{items[1]} between {items[0]} {items[2]} {items[2]}", None, None)]
    found = benchmark_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, ITEMS)).collect()
    third = len(f"{items[1]} between {items[0]}".split())
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [
        (10, 1, 1), (11, 1, 0), (12, 1, 0), (12, 2, third)]


def best_similarity(text, item, holders):
    """The highest weighted similarity of an item to any window of its length, tried one by one."""
    runs = lambda words: Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    words, wanted = text.split(), runs(item.split())
    usual = sum(n / holders[run] for run, n in wanted.items()) / wanted.total()
    weight = lambda run: 1 / holders[run] if run in wanted else usual
    best = 0
    for at in range(max(len(words) - len(item.split()), 0) + 1):
        here = runs(words[at:at + len(item.split())])
        largest = sum(weight(run) * n for run, n in (wanted | here).items())
        best = max(best, sum(weight(run) * n for run, n in (wanted & here).items()) / largest)
    return best


def test_results_match_a_comparison_of_every_window(spark):
    draw = random.Random(12)
    words = [f"w{k}" for k in range(500)]
    shared = draw.choices(words, k=8)
    items = [" ".join(shared * (k % 3 == 0) + draw.choices(words, k=draw.randint(20, 50))) for k in range(12)]
    holders = Counter(run for item in items for run in {tuple(item.split()[k:k + 5]) for k in range(len(item.split()) - 4)})
    docs = []
    for k in range(60):
        passage = items[k % 12].split()
        for _ in range(k // 12):
            passage[draw.randrange(len(passage))] = "changed"
        docs.append((k, " ".join(draw.choices(words, k=15) + passage + draw.choices(words, k=15)), None, None))
    queries = [(k, item, None) for k, item in enumerate(items)]
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_leaks(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, ITEMS)).collect()}
    want = {(doc[0], k): best for doc in docs for k, item in enumerate(items)
            if (best := best_similarity(doc[1], item, holders)) >= 0.8}
    assert found.keys() == want.keys() and 12 < len(want) < 60
    assert all(abs(found[pair] - want[pair]) < 1e-9 for pair in want)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    some = spark.createDataFrame([(1, "a b c d e f", None, None)], DOCS)
    assert benchmark_leaks(docs, items).collect() == benchmark_leaks(some, items).collect() == []
