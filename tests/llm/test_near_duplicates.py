"""Near duplicates against a brute-force comparison of all pairs."""

import random
import re

from pyspark.sql import functions as F

from marmot.llm import near_duplicates as near
from marmot.llm.near_duplicates import least_agreement, near_duplicates

SCHEMA = "doc_id long, text string, digest string, component long"


def brute_force(rows, percent):
    """Component of every id, from plain Python sets of words."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                low = min(component[i], component[j])
                if i < j and component[i] != component[j] and 100 * len(a & b) >= percent * len(a | b) > 0:
                    component[i] = component[j] = low
                    changed = True
    return {i: (len(sets[i]), component[i]) for i in sets}


def made_up_copies(seed, groups, copies):
    """Invented word salad in groups of copies with a few changed words."""
    draw = random.Random(seed)
    words = [f"w{k}é" for k in range(400)]
    rows = []
    for _ in range(groups):
        base = draw.choices(words, k=draw.randint(3, 120))
        for _ in range(copies):
            text = list(base)
            for _ in range(draw.randint(0, 3)):
                text[draw.randrange(len(text))] = draw.choice(words)
            rows.append(" ".join(text))
    draw.shuffle(rows)
    return [(k, text, "x", None) for k, text in enumerate(rows)]


def result_of(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_matches_brute_force(spark):
    rows = made_up_copies(3, 12, 9) + [
        (900, None, None, None), (901, "", None, None), (902, " \t\n", None, None),
        (903, "One two", None, None), (904, "one\ttwo ", None, None), (905, "one two three", None, None),
        (906, "word " * 30_000, None, None), (907, "word " * 40_000, None, None)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), percent=85)
    assert result_of(found) == brute_force(rows, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.collect())


def test_blocks_of_a_bucket_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_MEMBERS", 8)
    rows = made_up_copies(5, 2, 50)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), percent=80)
    assert result_of(found) == brute_force(rows, 80)


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c d e f", None, None), (4, "a b c d e f", None, None), (4, "a b c d e f", None, None)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (4, 4, True), (4, 4, True)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_pruning_bound_keeps_pairs_at_the_threshold():
    assert least_agreement(80, 24, 0.5) <= 20
    assert least_agreement(80, 24, 1e-6) < least_agreement(80, 24, 1e-2)


def test_filter_keeps_all_wanted_rows(spark):
    rows, wanted = spark.range(-500, 20_000).select("id", (-F.col("id")).alias("word")), spark.range(-500, 20_000, 97)
    kept = near._may_hold(rows, wanted)
    assert kept.columns == ["id", "word"] and kept.join(wanted, "id").count() == wanted.count()
    assert kept.count() < 1.2 * wanted.count()
