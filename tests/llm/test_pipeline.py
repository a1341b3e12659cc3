"""The whole pipeline over a small table with planted cases."""

import random
from collections import Counter

import corpus_pipeline
from corpus_pipeline import STAGES, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size long, shard int"


def made_up_tables(spark, folder):
    """Invented documents: junk, copies, benchmark passages and clean prose."""
    draw = random.Random(14)
    words = [f"w{k}" for k in range(2000)]
    prose = lambda n: " ".join(draw.choices(words, k=n)) + "."
    leak = prose(30)
    texts = {k: prose(draw.randint(30, 90)) for k in range(150)}
    texts |= {200: "BUY!! NOW!! " * 30, 201: "a | b | c | d | " * 20, 202: None, 203: "", 204: "too short"}
    texts |= {210: texts[5], 211: texts[5] + " w1", 212: texts[6].upper()}
    texts |= {220: prose(50) + " " + leak + " " + prose(50), 230: prose(40_000)}
    rows = [(k, text, None, f"s{k % 4}" if k % 7 else None, None, "x", 1, 2) for k, text in texts.items()]
    spark.createDataFrame(rows + rows[3:4], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id int, text string") \
        .write.parquet(f"{folder}/benchmark.parquet")
    return set(range(150)) | {230}


def test_clean_documents_reach_the_mix(spark, scratch):
    clean = made_up_tables(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.schema.names == [column.split()[0] for column in SCHEMA.split(", ")]
        docs = spark.createDataFrame(docs.collect(), SCHEMA)
    assert Counter(r.doc_id for r in docs.collect()) == dict.fromkeys(clean, 1)
    final = run(spark, scratch).collect()
    assert {r.doc_id for r in final} <= clean
    sizes = Counter(r.shard for r in final)
    assert len(sizes) == corpus_pipeline.SHARDS and max(sizes.values()) - min(sizes.values()) <= 1


def test_every_stage_takes_an_empty_table(spark, scratch):
    made_up_tables(spark, scratch)
    for name, stage in STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), scratch).collect() == [], name
