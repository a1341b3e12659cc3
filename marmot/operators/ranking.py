"""Global positions in a sort order without a one-partition window.

``row_number()`` over a window with no partitioning pulls every row into a
single task.  Here the rows are range-partitioned by the sort, each row gets
its offset inside its partition, and a table with one row per partition
(bounded by the partition count, so broadcasting it is safe) supplies each
partition's starting offset.  The sorted, numbered rows are written to the
shared folder first so that both uses see the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marmot.session import fresh_path
from marmot.sources.materialize import materialize

_LOW_BITS = 33


def positions(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """df with a 1-based position column in the given order (ties in row order)."""
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    numbered = materialize(numbered, fresh_path(df.sparkSession, "positions"))
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return (numbered.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(name, (F.col("_offset") + local + 1).cast("int"))
            .drop("_mid", "_part", "_offset"))
