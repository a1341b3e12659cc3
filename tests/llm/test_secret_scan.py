"""Secret scans: exact patterns, and held-out accuracy of the network."""

import hashlib
import random
import re
import string

import numpy as np

from marmot.llm import secret_scan
from marmot.llm.secret_scan import PIECE, find_secrets, learn_secrets, readings, secret_report, train

SCHEMA = "doc_id long, text string, spans string, id long"
BASE = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    ("access", "AKIA[A-Z0-9]+"), ("hex", "[0-9a-f]+")]


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(BASE):
        for m in re.finditer(pattern, text, re.ASCII):
            if len(m[2] if kind == "assign" else m[0]) >= {"assign": 8, "access": 16, "hex": 32}[kind]:
                found.append((m.start(), order, m.end()))
    return [f"{BASE[kind][0]}:{start}:{end}" for start, kind, end in sorted(found)]


def made_up_texts(count):
    """Invented prose with made-up credentials and harmless numbers."""
    draw = random.Random(11)
    token = lambda letters, n: "".join(draw.choices(letters, k=n))
    parts = [lambda: "the boats came in, é 🎉 and", lambda: f"PassWord = '{token('abcXYZ019_', draw.randint(5, 20))}'",
             lambda: f"AKIA{token('ABCDEFXYZ0123456789', draw.randint(9, 17))}", lambda: token("0123456789abcdef", draw.randint(28, 70)),
             lambda: f"api_key:token={token('qwerty12345', 12)}", lambda: f"order-{token('0123456789', 14)}",
             lambda: f"harbour-report-{draw.randint(1900, 2030)}", lambda: "toKen : short"]
    return [" ".join(draw.choice(parts)() for _ in range(draw.randint(1, 9))) for _ in range(count)]


def test_patterns_match_plain_expressions(spark):
    texts = [None, "", "token=" * 500 + "a" * 9, "f" * 100_000] + made_up_texts(300)
    rows = [(k, text, "x", None) for k, text in enumerate(texts)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in secret_report(table).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        want = plain_spans(text or "")
        assert found[k].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [s for s in found[k].spans.split(",") if s and not s.startswith("learned")] == want
        assert (found[k].n_assign, found[k].n_access, found[k].n_hex) == tuple(
            sum(s.startswith(kind) for s in want) for kind, _ in BASE)
    assert sorted(map(str, secret_report(table).collect())) == sorted(map(str, found.values()))


def test_network_tells_random_keys_from_words_on_unseen_examples():
    draw = random.Random(12)
    examples, labels = [], []
    for k in range(1200):
        random_key = "".join(draw.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789", k=draw.randint(20, 60)))
        plain = "-".join(draw.choices(["harbour", "report", "boats", "nets", "crew", "2024", "17"], k=4)) + "-2024"
        text = f"see {random_key if k % 2 else plain} for more"
        examples.append(readings(text, 4, len(text) - 9)[0])
        labels.append(k % 2)
    codes, labels = np.stack(examples), np.array(labels)
    network = train(codes[:800], labels[:800])
    said = network.probabilities(codes[800:]) >= network.threshold
    assert said[labels[800:] == 1].mean() > 0.95 and said[labels[800:] == 0].mean() < 0.05


def made_up_corpus(draw, count):
    """Invented prose with made-up keys after a keyword, and harmless numbers, paths and names."""
    words = "harbour report boats nets crew morning quiet rain island ferry letter window garden".split()
    letters = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789"
    prose = lambda: " ".join(draw.choices(words, k=12))
    key = lambda: "1" + "".join(draw.choices(letters, k=draw.randint(20, 50)))
    harmless = lambda: draw.choice(["-", "/", "_"]).join(draw.choices(words, k=4)) + f"-{draw.randint(1, 9999)}"
    number = lambda: "".join(draw.choices("0123456789", k=16))
    return prose, key, harmless, number, [
        f"{prose()} {draw.choice(['token', 'password'])} = {key()} {prose()} {harmless()} {prose()} {number()} {prose()}"
        for _ in range(count)]


def test_keys_that_no_pattern_matches_are_found(spark):
    draw = random.Random(15)
    prose, key, harmless, number, texts = made_up_corpus(draw, 400)
    # Made-up service keys without a keyword stand in the same documents, so they must not count as harmless.
    texts = [f"{text} {key()} {prose()}" for text in texts]
    network = learn_secrets(spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], SCHEMA))
    bare = [f"{prose()} {key()} {prose()}" for _ in range(300)]
    plain = [f"{prose()} {draw.choice([harmless, number])()} {prose()}" for _ in range(300)]
    rows = [(k, text, None, None) for k, text in enumerate(bare + plain)]
    found = {r.doc_id for r in find_secrets(spark.createDataFrame(rows, SCHEMA), network).collect() if r.spans}
    assert not any(plain_spans(text) for text in bare)
    assert len([k for k in found if k < 300]) > 0.95 * 300 and len([k for k in found if k >= 300]) < 0.05 * 300


def test_rare_secrets_are_learnt_from_and_the_sample_is_bounded(spark, monkeypatch):
    draw = random.Random(16)
    prose, key, _, _, texts = made_up_corpus(draw, 3)
    rows = [(k, f"{prose()} {k}", None, None) for k in range(30_000)] + [(k, t, None, None) for k, t in enumerate(texts)]
    assert learn_secrets(spark.createDataFrame(rows, SCHEMA))
    taken = []
    monkeypatch.setattr(secret_scan, "learn", taken.extend)
    monkeypatch.setattr(secret_scan, "SAMPLE", 20)
    many = [(None, f"{prose()} token = {key()} {prose()}", None, None) for _ in range(500)]  # made-up keys
    learn_secrets(spark.createDataFrame(many, SCHEMA))
    assert len(taken) <= 80 and sum(group == secret_scan.IN_PROSE for group, _, _ in taken) == 20


def test_plain_runs_are_told_from_random_ones_however_long():
    harmless = secret_scan.HARMLESS.fullmatch
    assert harmless("src/main/java/HttpServer2") and harmless("4111-1111-1111-1111") and harmless("harbour_report-2024")
    assert not harmless("a" * 50_000 + "1b") and not harmless("aB3dE5fG7hJ9kL1mN")


def test_long_candidates_are_read_to_their_end_and_no_rows(spark):
    assert len(readings("x" * 1000, 0, 1000)) == -(-1000 // PIECE)
    assert find_secrets(spark.createDataFrame([], SCHEMA), None).collect() == []
    assert secret_report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_finds_keys_of_kinds_it_never_saw(spark, sf001):
    """Trained on a corpus whose findings are of few kinds; all keys here are made up for the test."""
    network = secret_scan.learn_secrets(spark.read.parquet(f"{sf001}/documents.parquet"))
    draw = random.Random(5)
    letters = string.ascii_letters + string.digits
    any_of = lambda alphabet, size: "".join(draw.choices(alphabet, k=size))
    name = lambda: "_".join(draw.choices(["report", "final", "draft", "Summer", "holiday", "minutes"], k=3))
    secret = [lambda: "ghp_" + any_of(letters, 36), lambda: "sk-" + any_of(letters, 32),
              lambda: any_of(letters + "-_", 43)]
    harmless = [lambda: "-".join(any_of("0123456789abcdef", size) for size in (8, 4, 4, 4, 12)),
                lambda: f"{name()}_{draw.randint(1, 2026)}", lambda: any_of("0123456789", 16)]

    def share(make):
        found = 0
        for _ in range(200):
            text = f"Please look at {make()} before the meeting starts"
            found += any(network.probabilities(secret_scan.readings(text, *span)).max() >= network.threshold
                         for span in secret_scan.candidates(text, []))
        return found / 200

    assert min(map(share, secret)) >= 0.9 and max(map(share, harmless)) < 0.05
