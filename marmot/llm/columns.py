"""Column expressions over whole texts, evaluated by Spark itself."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    none = F.array().cast("array<string>")
    return F.when(bare == "", none).otherwise(F.split(bare, "[ \\t-\\r]+"))
