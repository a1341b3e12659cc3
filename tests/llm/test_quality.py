"""Quality counts against plain Python, and line rules on typical lines."""

import random
import re
from collections import Counter

from marmot.llm.quality import BOILERPLATE, TELLING, clean_lines, document_quality

SCHEMA = "doc_id long, text string, lines string, said long"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    inside = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_counts_match_plain_python(spark):
    draw = random.Random(1)
    texts = [None, "", " \n\t\x0b", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 9, "é b #\n é b #\n\n \n"]
    for _ in range(60):
        parts = [" ".join(draw.choices("ab cd é# ef\x0c |g\r h i".split(" "), k=draw.randint(1, 30))) for _ in range(4)]
        texts.append("\n".join(draw.choices(parts, k=draw.randint(1, 9))))
    texts.append(" ".join(str(k) for k in range(60_000)) + " tail" * 10_000)
    rows = [(k, text, "x", 1) for k, text in enumerate(texts)]
    for row in document_quality(spark.createDataFrame(rows, SCHEMA)).collect():
        want = plain_counts(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (row.kept and row.base_failed)


def test_failing_lines_go_and_documents_that_lose_too_much(spark):
    prose = "The harbour was quiet that morning, and two boats came in before the rain.\n" \
            "Nobody asked where they had been; the nets were empty & the crews were tired.\nShe waited."
    bar = "Home | News | Sport | Weather | Travel | Shop | About | Contact"
    docs = [(1, prose, None, None), (2, f"{bar}\n{prose}", None, None), (3, f"{bar}\n{bar}\nShe waited.", None, None),
            (4, None, None, None), (5, "", None, None), (6, "go " * 40 + "\n" + prose[:40], None, None),
            (7, "BUY!! NOW!! " * 20, None, None), (8, "All rights reserved.\n" + prose * 3, None, None)]
    found = {r.row.doc_id: r for r in clean_lines(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert {k for k, r in found.items() if r.accepted} == {1, 2, 4, 5, 8}
    assert found[1].clean_text == found[2].clean_text == prose
    assert found[4].clean_text is None and found[8].clean_text == prose * 3


def test_an_article_that_mentions_a_notice_keeps_its_text(spark):
    article = " ".join(f"word{k}" for k in range(60))
    texts = [f"{article} a privacy policy {article}", f"{article} All rights reserved.",
             f"{article}\nRead our privacy policy and terms of use.", f"{article}\n© 2020 Example Ltd. All rights reserved."]
    rows = [(k, text, None, None) for k, text in enumerate(texts)]
    found = {r.row.doc_id: r for r in clean_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(r.accepted for r in found.values())
    assert [found[k].clean_text for k in range(4)] == [*texts[:2], article, article]


def test_notices_and_paths_of_other_languages_go(spark):
    article = " ".join(f"word{k}" for k in range(60))
    lines = ["Alle Rechte vorbehalten.", "Todos los derechos reservados.", "© 2021 Exemple. Tous droits réservés.",
             "Share on Facebook", "Home > News > Sport > Football > Results", "POLÍTICA DE PRIVACIDAD"]
    prose = ["Er hat sich alle Rechte an dem Buch gesichert.", "Si a > b y b > c, entonces a es mayor que c."]
    rows = [(k, f"{line}\n{article}", None, None) for k, line in enumerate(lines + prose)]
    found = {r.row.doc_id: r.clean_text for r in clean_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[k] for k in range(len(rows))] == [article] * len(lines) + [f"{line}\n{article}" for line in prose]


def test_every_notice_has_a_telling_part():
    assert all(any(part in notice for part in TELLING) for notice in BOILERPLATE)


def test_no_documents(spark):
    assert document_quality(spark.createDataFrame([], SCHEMA)).collect() == []
