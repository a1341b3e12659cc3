"""Mixture targets against a step-by-step filling, and what the mix takes."""

import random
from collections import Counter

import pytest

from marmot.llm import mixture
from marmot.llm.mixture import deal_blocks, document_mixture, mix_sources

SCHEMA = "doc_id long, text string, source string, size long, block int"


def filled(sizes, weights=(5, 2, 1)):
    """Reshare the excess over three times a source's size until none is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        free = total - sum(3 * sizes[s] for s in full)
        share = {s: free * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = {s for s in rest if share[s] > 3 * sizes[s]}
        if not above:
            return {s: 3 * sizes[s] if s in full else share[s] for s in names}
        full |= above


@pytest.mark.parametrize("block_documents", [4096, 40])
def test_sources_come_near_their_targets(spark, monkeypatch, block_documents):
    monkeypatch.setattr(mixture, "BLOCK_DOCUMENTS", block_documents)
    draw = random.Random(2)
    sources = ["a", "B", "é", "zz", None, "tiny", "hot"]
    rows = [(k, "w " * min(600, int(draw.paretovariate(1) * 20)), draw.choices(sources, [9, 9, 9, 9, 9, 1, 30])[0], 1, 2)
            for k in range(900)] + [(5000, None, "a", None, None), (5001, " ", "blank", None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = document_mixture(table).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    sizes, taken, largest = Counter(), Counter(), Counter()
    source_of = {r[0]: r[2] for r in rows}
    for r in found:
        source = source_of[r.doc_id]
        sizes[source] += r.size
        taken[source] += r.taken
        largest[source] = max(largest[source], r.size, 1)
        assert r.taken <= 3 * r.size and len(r.shards) <= 3
    want = filled(sizes)
    for r in found:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and abs(r.target - want[source]) < 1e-6 * max(1, want[source])
        assert 0 <= r.target - taken[source] < largest[source]
    assert sorted(map(str, document_mixture(table).collect())) == sorted(map(str, found))


def test_tree_deals_every_block_once_and_evenly(spark):
    quotas = spark.createDataFrame([("a", 500), ("b", 37), (None, 300), ("none", 0)], "source string, n int")
    dealt = deal_blocks(quotas, 8, 5).collect()
    shards = Counter()
    for source, n in [("a", 500), ("b", 37), (None, 300)]:
        ranges = sorted((r.start, r.end) for r in dealt if r.source == source)
        assert ranges[0][0] == 0 and ranges[-1][1] == n
        assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    for r in dealt:
        shards[r.shard] += r.end - r.start
    assert max(shards.values()) - min(shards.values()) <= 3
    with pytest.raises(ValueError):
        deal_blocks(quotas, 6, 5)


def test_missing_ids_and_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b", "s", None, None), (1, "a b", "s", None, None), (1, "a b", "s", None, None)]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r.size * len(r.shards) for r in found) == 6
