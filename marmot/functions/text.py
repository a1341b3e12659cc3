"""Column expressions for cleaning and tokenising text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators of the word-count jobs: space, tab, newline, carriage
# return, form feed and comma.  A word is a maximal run of anything else.
WORD_PATTERN = r"[^ \t\n\r\f,]+"

# Search terms: maximal runs of Unicode letters or digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def words(col: Column | str) -> Column:
    """Array of the words of a line, split on blanks and commas, no empty words."""
    return F.regexp_extract_all(_c(col), F.lit(WORD_PATTERN), 0)


def terms(col: Column | str) -> Column:
    """Array of the lower-cased letter/digit runs of a string (may repeat)."""
    return F.transform(F.regexp_extract_all(_c(col), F.lit(TERM_PATTERN), 0), F.lower)


def trim_blanks(col: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs, keeping everything inside."""
    return F.regexp_replace(_c(col), r"^[ \t]+|[ \t]+$", "")


def blank_to_null(col: Column | str) -> Column:
    """NULL for an empty string, the value otherwise."""
    c = _c(col)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
