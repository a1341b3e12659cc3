"""Recurring templates: variable fields, verbatim passages, untouched prose."""

import random

import numpy as np
import pandas as pd

from marmot.llm.line_templates import _read_lines, agreeing, drop_recurring_lines

SCHEMA = "doc_id long, text string, line string, id int"


def test_templates_go_and_prose_stays(spark):
    draw = random.Random(13)
    prose = lambda: " ".join(draw.choices([f"w{k}" for k in range(500)], k=draw.randint(6, 40)))
    passage = " ".join(draw.choices([f"w{k}" for k in range(500)], k=60))
    texts, want = [], []
    for k in range(60):
        lines = [prose(), prose()]
        recurring = []
        if k % 3 == 0:  # one field varies
            recurring.append((1, f"This article was last updated by {draw.choice('abcdefgh')}{k} on Monday evening"))
        if k % 4 == 0:
            recurring.append((2, passage))
        if k < 3:  # in too few documents
            lines.append("A line that only three of all documents ever have")
        for at, line in recurring:
            lines.insert(at, line)
        texts.append("\n".join(lines))
        want.append(sorted(lines.index(line) for _, line in recurring))
    rows = [(k, text, None, 1) for k, text in enumerate(texts)] + [
        (100, None, None, None), (101, "", None, None), (102, "short line\nshort line", None, None),
        (None, passage, None, None), (103, "very " * 50_000, None, None)]
    found = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for k, text in enumerate(texts):
        assert found[k].dropped == want[k]
        assert found[k].text == "\n".join(l for at, l in enumerate(text.split("\n")) if at not in want[k])
    assert found[100].text is None and found[100].n_lines == 0
    assert found[102].dropped == found[103].dropped == found[None].dropped == []


def dropped_lines(spark, rows):
    table = spark.createDataFrame([(k, text, None, None) for k, text in rows], SCHEMA)
    return [r.dropped for r in drop_recurring_lines(table).orderBy("doc_id").collect()]


def test_copies_with_a_changed_word_go_with_their_passage(spark):
    draw = random.Random(14)
    passage = draw.choices([f"w{k}" for k in range(500)], k=30)
    texts = [" ".join(passage)] * 6
    for at in range(30):
        texts.append(" ".join(passage[:at] + ["changed"] + passage[at + 1:]))
    texts.append(" ".join(passage[:15] + [f"other{k}" for k in range(15)]))
    assert dropped_lines(spark, enumerate(texts)) == [[0]] * 36 + [[]]


def test_fields_stay_fields_however_many_lines_there_are(spark):
    texts = [f"Updated on {day} at {hour} by the desk of the harbour office"
             for day in ("Monday", "Tuesday", "Friday") for hour in range(10)] * 10
    assert dropped_lines(spark, enumerate(texts)) == [[0]] * 300


def test_short_lines_go_if_they_recur_in_all_words(spark):
    texts = [f"All rights reserved.\n\nPage {k} of many\nEnd" for k in range(5)] + ["All rights granted.\n\n"]
    assert dropped_lines(spark, enumerate(texts)) == [[0, 2, 3]] * 5 + [[]]


def test_repeated_rows_count_once_and_rows_of_one_id_keep_their_own_lines(spark):
    same = "The ferry to the island leaves at"
    texts = [(k, f"{same} {k} past {k + 50} from pier {k + 90} with {k + 70} aboard") for k in range(4)]
    rows = texts * 6 + [(k, f"Notice for every page\nOnly here {'abcde'[k - 10]}") for k in range(10, 15)]
    rows.append((10, "Another text"))
    found = drop_recurring_lines(spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)).collect()
    assert len(found) == len(rows)
    assert all(r.dropped == ([0] if r.text.startswith("Only") else []) for r in found)


def template_lines(k, draw):
    """Made-up lines in which numbers, names or dates vary."""
    month = draw.choice(["May", "June", "July"])
    return [f"Page {k} of {200 + k}", f"Posted on {k % 28 + 1} {month} 1994 by user{k}",
            f"Invoice {k} dated {k % 9}/8/2020 total {k}.50 paid by card {7000 + k}",
            f"Written for the evening paper by {draw.choice(NAMES)} with all rights reserved"]


NAMES = ["Ann", "Bo", "Cy", "Dee", "Eve", "Flo", "Gus", "Hal"]


def test_templates_go_whatever_else_there_is(spark):
    draw = random.Random(3)
    letters = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    texts = ["\n".join(template_lines(k, draw)) for k in range(60)]
    assert dropped_lines(spark, enumerate(texts)) == [[0, 1, 2, 3]] * 60
    other = ["\n".join(" ".join(["Written", "for", "the", *draw.choices(letters, k=9)]) for _ in range(20))
             for _ in range(100)]
    assert dropped_lines(spark, enumerate(texts + other)) == [[0, 1, 2, 3]] * 60 + [[]] * 100


def test_recall_against_all_pairs():
    """Most lines that agree with a common line in enough words are found through one of the trees."""
    draw = random.Random(8)
    letters = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    found = wanted = 0
    for _ in range(300):
        first = draw.choices(letters, k=draw.randint(7, 60))
        line = list(first)
        for at in draw.sample(range(len(line)), draw.randint(1, 2)):
            line[at] = "other"
        if sum(a == b for a, b in zip(first, line)) < agreeing(np.array([len(line)]))[0]:
            continue
        wanted += 1
        text = "\n".join([" ".join(first), " ".join(line)]).encode()
        (rows,) = _read_lines(iter([pd.DataFrame({"id": [1], "copy": [1], "text": [text]})]))
        found += any(rows[leaf][0] == rows[leaf][1] for leaf in ("front", "back"))
    assert wanted > 200 and found >= 0.9 * wanted


def test_no_documents(spark):
    assert drop_recurring_lines(spark.createDataFrame([], SCHEMA)).collect() == []
