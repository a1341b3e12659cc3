"""License notices in texts: exact phrases, and short notices with small errors.

Texts are reduced to lower-case words joined by single blanks.  A notice that
may differ in k edits is cut into k + 1 pieces; however the edits fall, one
piece is left unharmed.  One pass over a text finds all pieces, and only around
them does a bounded-error match check the notice and its number of edits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words are runs of ASCII digits and letters and of all characters beyond ASCII.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or c >= 97 and c <= 122 or c >= 128 else 32
                 for c in range(256))
#: Phrases that name a license wherever their words stand together.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Label, most edits and words of short notices.
NOTICES = [
    ("apache-2", 3, "licensed under the apache license version 2 0"),
    ("bsd", 8, "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", 1, "licensed under cc by nc 4 0"),
    ("cc-by-nc", 3, "creative commons attribution noncommercial"),
    ("cc-by-sa", 1, "licensed under cc by sa 4 0"),
    ("cc-by-sa", 3, "creative commons attribution sharealike"),
    ("gpl-2", 2, "gnu general public license version 2"),
    ("gpl-3", 2, "gnu general public license version 3"),
    ("lgpl", 2, "gnu lesser general public license"),
    ("mit", 2, "released under the mit license"),
    ("mit", 6, "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mpl-2", 2, "mozilla public license version 2 0"),
]

#: Words that tell one license from another; a notice's own must stand unchanged.
TELLING = {"2", "3", "nc", "sa", "mit", "lesser"}


def whole_words(text: str, start: int, end: int) -> set[str]:
    """The words of a span, those that its ends cut included whole."""
    last = text.find(" ", end)
    return set(text[text.rfind(" ", 0, start + 1) + 1: last if last >= 0 else len(text)].split())


class NoticeFinder:
    """Finds notices with bounded errors in texts of words and single blanks."""

    def __init__(self, notices: Sequence[tuple[str, int, str]] = NOTICES) -> None:
        self.notices = notices
        self.telling = [TELLING.intersection(words.split()) for _, _, words in notices]
        self.patterns = [regex.compile(f"(?b)(?:{regex.escape(words)}){{e<={edits}}}")
                         for _, edits, words in notices]
        uses: dict[str, list[tuple[int, int]]] = {}
        for k, (_, edits, words) in enumerate(notices):
            cuts = [len(words) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                uses.setdefault(words[start:end], []).append((k, start))
        self.pieces = ahocorasick.Automaton()
        for piece, places in uses.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, str, int, float]]:
        """(start, end, label, edits, score) of notices, without overlaps, fewest edits first."""
        found, checked = set(), set()
        for end, (length, places) in self.pieces.iter(text):
            for k, offset in places:
                label, edits, words = self.notices[k]
                begin = end + 1 - length - offset
                if (k, begin) in checked:
                    continue
                checked.add((k, begin))
                low = max(0, begin - edits)
                match = self.patterns[k].search(text, low, begin + len(words) + edits)
                if match and self.telling[k] <= whole_words(text, *match.span()):
                    errors = sum(match.fuzzy_counts)
                    found.add((errors / len(words), match.start(), match.end(), label, errors))
        kept: list[tuple[int, int, str, int, float]] = []
        taken = np.zeros(len(text) + 1 if found else 0, bool)
        for share, start, end, label, errors in sorted(found):
            if not taken[start:end].any():
                taken[start:end] = True
                kept.append((start, end, label, errors, 1 - share))
        return sorted(kept)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    finder = NoticeFinder()
    phrases = [(f" {words} ".encode(), label) for words, label in PHRASES.items()]
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = (text or b"").translate(TO_WORDS).split()
            joined = b" " + b" ".join(words) + b" "
            places = []
            for phrase, label in phrases:
                at = joined.find(phrase)
                while at >= 0:
                    places.append((at, label))
                    at = joined.find(phrase, at + 1)
            plain = joined.decode(errors="replace")
            notices = finder.find(plain)
            if places:
                blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
                places = [{"label": label, "word": int(np.searchsorted(blanks, at))} for at, label in places]
            if notices:
                blanks = np.array([m.start() for m in regex.finditer(" ", plain)])
                notices = [{"label": label, "first_word": int(np.searchsorted(blanks, start, "right")) - 1,
                            "last_word": int(np.searchsorted(blanks, end - 1, "right")) - 1,
                            "edits": edits, "score": score} for start, end, label, edits, score in notices]
            rows.append((len(words), places, notices))
        yield pd.DataFrame(rows, columns=["n_words", "phrases", "notices"]).assign(id=batch["id"].array)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words, exact phrases and fuzzy notices of each text, one row per input row.

    `phrases` has each place (label, word from 0) of each phrase; `notices` has
    label, first and last word, edits and score of each notice.  A null text has
    no words.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInPandas(_scan, f"id {kind}, n_words long, phrases array<struct<label:string,word:long>>, "
                                "notices array<struct<label:string,first_word:long,last_word:long,"
                                "edits:int,score:double>>")
            .withColumnRenamed("id", id_col))


def license_report(docs: DataFrame) -> DataFrame:
    """License labels of every document and how sure they are (an exact phrase scores 1)."""
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return find_licenses(docs).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(
            F.coalesce(F.array_max("notices.score"), F.lit(0.0))).alias("score"))
