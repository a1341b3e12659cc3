"""Token counts against the tokenizers library, ties included."""

import os
import random

from tokenizers import Tokenizer, models, pre_tokenizers

from marmot.llm.token_counts import BLANK, TokenCounter, count_tokens, read_pieces

SCHEMA = "doc_id long, text string, n_tokens string, id long"


def unigram(pieces):
    """The same vocabulary in the tokenizers library; bytes stand for unknown characters."""
    low = min(score for _, score in pieces)
    spare = [("<unk>", low)] + [(f"<0x{k:02X}>", low) for k in range(256)]
    tokenizer = Tokenizer(models.Unigram(spare + list(pieces), 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(BLANK, "always", False)
    return tokenizer


def test_ties_and_unknown_characters():
    draw = random.Random(6)
    for trial in range(40):
        names = {"".join(draw.choices(f"{BLANK}abcé", k=draw.randint(1, 4))) for _ in range(25)}
        pieces = [(name, -float(draw.randint(1, 3))) for name in sorted(names)]
        counter, exact = TokenCounter(pieces), unigram(pieces)
        for _ in range(60):
            text = "".join(draw.choices("abcé zñ🎉", [9, 9, 9, 4, 5, 1, 1, 1], k=draw.randint(1, 30)))
            marked = BLANK + text.replace(" ", BLANK)
            want = len(exact.model.tokenize(marked))
            assert counter.count(text) == want, (trial, text)


def test_whole_texts_with_a_public_vocabulary(spark):
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    exact = unigram(pieces)
    texts = [None, "", " ", "  two  blanks ", "The harbour was quiet.\n\tTwo boats, Müller & Söhne 1984!", "x" * 5000,
             "nets and crews " * 20_000, "日本語 🎉"]
    found = count_tokens(spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA), pieces)
    for row in found.collect():
        text = texts[row.doc_id] or ""
        want = len(exact.model.tokenize(BLANK + text.replace(" ", BLANK))) if text else 0
        assert (row.n_chars, row.n_tokens) == (len(text), want)
    assert count_tokens(spark.createDataFrame([], SCHEMA), pieces).collect() == []
