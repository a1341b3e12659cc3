"""License scans against plain searches and planted edits."""

import random
import re

import pytest

from marmot.llm.licenses import NOTICES, PHRASES, TELLING, NoticeFinder, license_report

SCHEMA = "doc_id long, text string, phrases string, id long"


def test_phrases_match_a_plain_search(spark):
    draw = random.Random(4)
    bits = ["Under the MIT\tLicense", "apache, license VERSION 2", "cc by-nc", "cc by", "nc", "é", "x", "mit", "."]
    texts = [None, "", "...", "cc by nc cc by nc", "under the mit license", "ünder the mit license",
             "under the mit licenses", "word " * 50_000 + "CC-BY-NC 4.0"]
    texts += [" ".join(draw.choices(bits, k=12)) for _ in range(60)]
    rows = [(k, text, None, 1) for k, text in enumerate(texts)]
    for row in license_report(spark.createDataFrame(rows, SCHEMA)).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (
            (min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_notices_with_edits_are_found():
    draw, finder = random.Random(5), NoticeFinder()
    for label, edits, words in NOTICES * 20:
        text = [list(word) for word in words.split()]
        for _ in range(draw.randint(0, edits)):  # anywhere but in the words that tell licenses apart
            word = draw.choice([word for word in text if "".join(word) not in TELLING and len(word) > 3])
            at = draw.randrange(1, len(word) - 1)
            word[at:at + 1] = draw.choice([[], ["q"], [word[at], "q"]])
        found = finder.find("some words before " + " ".join(map("".join, text)) + " and after")
        assert found and max(f[3] for f in found) <= edits
        if edits > 2 and label not in ("gpl-2", "gpl-3"):
            assert label in [f[2] for f in found]


@pytest.mark.parametrize("text", ["licensed under cc by nd 4 0", "licensed under the apache license version 1 1",
                                  "mozilla public license version 1 1", "gnu general public license version 1",
                                  "licensed under the apache license version 21"])
def test_other_licenses_are_not_taken_for_known_ones(text):
    assert NoticeFinder().find(f" it is {text} since then ") == []


def test_prose_and_near_misses_have_no_notice():
    finder = NoticeFinder()
    assert finder.find(" the boats were licensed by the harbour under an old law ") == []
    assert [f[2] for f in finder.find("the gnu general public license version 3 applies")] == ["gpl-3"]


def test_no_documents(spark):
    assert license_report(spark.createDataFrame([], SCHEMA)).collect() == []
