"""Shards: exact balance, gapless slots, few moves when a shard is added."""

import zlib
from collections import Counter

from marmot.llm.shards import assign_shards, document_shards, spread_slots

SCHEMA = "doc_id long, text string, row string, point int"


def test_documents_are_dealt_evenly(spark):
    rows = [(k, "é" * (k % 7), "r", 1) for k in range(1003)] + [(5000, None, None, None)]
    found = document_shards(spark.createDataFrame(rows, SCHEMA), 8).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    sizes = Counter(r.shard for r in found)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, count in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(count))
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in found)


def test_repeated_and_missing_keys_and_clashing_columns(spark):
    rows = [(None, f"t{k}", None, k) for k in range(40)] + [(3, "same", "r", 0)] * 400
    table = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("row", "shard")
    found = assign_shards(table, 4)
    assert found.columns == ["doc_id", "text", "point", "shard", "slot"]
    assert Counter(r.shard for r in found.collect()) == {s: 110 for s in range(4)}
    assert len({(r.shard, r.slot) for r in found.collect()}) == 440


def test_copies_are_spread_over_their_shard(spark):
    rows = [(k, f"t{k}", f"s{k % 4}", 0) for k in range(401) for _ in range(3)]
    found = spread_slots(assign_shards(spark.createDataFrame(rows, SCHEMA), 4), 4, len(rows)).collect()
    slots, sources = {}, Counter((r.shard, r.row) for r in found)
    for r in found:
        slots.setdefault((r.shard, r.doc_id), []).append(r.slot)
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    for shard in range(4):
        held = sorted(r.slot for r in found if r.shard == shard)
        assert held == list(range(len(held)))
        assert all(0.15 < sources[shard, f"s{k}"] / len(held) < 0.35 for k in range(4))
    assert all(b - a > 20 for held in slots.values() for a, b in zip(sorted(held), sorted(held)[1:]))


def test_no_rows(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA), 4).collect() == []


def test_adding_a_shard_moves_few_keys(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "doc_id")
    grown = assign_shards(keys, 9).withColumnRenamed("shard", "grown")
    moved = assign_shards(keys, 8).join(grown, "doc_id").where("shard != grown").count()
    assert moved < 0.35 * 20_000  # dealing by hash modulo count would move 8 of 9
