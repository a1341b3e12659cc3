"""Token counts of a unigram tokenizer, without making the tokens.

A vocabulary gives each piece a log-probability.  An Aho-Corasick automaton
lists the pieces that end at each character, and dynamic programming carries
the best score and its number of pieces from character to character.  Ties go
to the split whose last piece starts first, as in the tokenizers themselves.  A
character that no piece covers costs one token per UTF-8 byte.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
#: How far below the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a task remembers, and the longest of them.
REMEMBERED, LONGEST_REMEMBERED = 1 << 18, 64


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and log-probabilities of a sentencepiece model file.

    Merge models store ranks instead of probabilities; their pieces get Zipf's
    law by rank.  Control, unknown and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [k for k in range(model.get_piece_size())
             if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    scores = [model.get_score(k) for k in plain]
    if scores == [-float(k) for k in range(len(scores))]:
        total = math.log(sum(1 / (k + 1) for k in range(len(scores))))
        scores = [-math.log(k + 1) - total for k in range(len(scores))]
    return [(model.id_to_piece(k), score) for k, score in zip(plain, scores)]


class TokenCounter:
    """Counts the pieces of the best split of a text."""

    def __init__(self, pieces: Sequence[tuple[str, float]]) -> None:
        self.pieces = ahocorasick.Automaton()
        for piece, score in pieces:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        #: Words can be counted on their own if no piece runs from a word into a blank.
        self.by_word = not any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece, _ in pieces)
        self.remembered = lru_cache(REMEMBERED)(self.best_split)

    def best_split(self, text: str) -> int:
        """Number of pieces of the best split of a text whose blanks are marked."""
        scores, counts = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        done = 0  # all ends up to here are final

        def close(upto: int) -> None:
            nonlocal done
            while done < upto:
                done += 1
                char = text[done - 1]
                if char not in self.single and scores[done - 1] + self.unknown > scores[done]:
                    scores[done] = scores[done - 1] + self.unknown
                    counts[done] = counts[done - 1] + len(char.encode())

        for last, (length, score) in self.pieces.iter(text):  # the longest piece of an end comes first
            close(last)
            total = scores[last + 1 - length] + score
            if total > scores[last + 1]:
                scores[last + 1], counts[last + 1] = total, counts[last + 1 - length] + 1
        close(len(text))
        return counts[-1]

    def count(self, text: str) -> int:
        """Number of tokens of a text, with one blank put before it."""
        if not text:
            return 0
        if not self.by_word:
            return self.best_split(BLANK + text.replace(" ", BLANK))
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = re.findall(f"{BLANK}+[^{BLANK}]*", BLANK + text.replace(" ", BLANK))
        else:
            words = [BLANK + word for word in text.split(" ")]
        if len(max(words, key=len)) <= LONGEST_REMEMBERED:
            return sum(map(self.remembered, words))
        return sum((self.remembered if len(word) <= LONGEST_REMEMBERED else self.best_split)(word)
                   for word in words)


def _count(batches: Iterator[pd.DataFrame], pieces: Sequence[tuple[str, float]]) -> Iterator[pd.DataFrame]:
    counter = TokenCounter(pieces)
    for batch in batches:
        texts = [text or "" for text in batch["text"]]
        yield pd.DataFrame({"id": batch["id"], "n_chars": [len(text) for text in texts],
                            "n_tokens": [counter.count(text) for text in texts]})


def count_tokens(docs: DataFrame, pieces: Sequence[tuple[str, float]], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Characters and tokens of each text, one row per input row; 0 for a null text.

    The vocabulary goes to every task; its size does not depend on the corpus.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(partial(_count, pieces=pieces), f"id {kind}, n_chars long, n_tokens long")
            .withColumnRenamed("id", id_col))
