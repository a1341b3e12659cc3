import pytest

from marmot.operators import words


def test_words_split_on_blanks_and_commas(spark):
    lines = spark.createDataFrame([("d", 1, "  Hello,,world. hello\tworld."), ("d", 2, "")],
                                  "doc_name string, line_no long, line string")
    got = {(r.word, r.n) for r in words.word_count(lines).collect()}
    assert got == {("Hello", 1), ("world.", 2), ("hello", 1)}
