"""Lists of bounded length, for keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chunked_lists(rows: DataFrame, key: str, item: str, size: int) -> DataFrame:
    """(key, chunk, n, items): each row's item in one sorted list of at most ``size``.

    A key's rows are dealt by a hash of their item to as many parts as full
    lists would need, and ranked within their part only, so no task sees all
    rows of a busy key.  Only keys with more than one part need their number of
    parts looked up; there are fewer of them than rows / ``size``, so they are
    broadcast and a busy key's rows never meet in one task.  Chunk numbers are
    unique per key but may have gaps.
    Rows with a null key are left out.
    """
    busy = (rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / size).alias("_parts"))
            .where(F.col("_parts") > 1))
    dealt = (rows.select(key, item).where(F.col(key).isNotNull()).join(F.broadcast(busy), key, "left")
             .withColumn("_parts", F.coalesce("_parts", F.lit(1).cast("long")))
             .withColumn("_part", F.pmod(F.xxhash64(item), F.col("_parts"))))
    rank = F.row_number().over(Window.partitionBy(key, "_part").orderBy(item)) - 1
    return (dealt.withColumn("_turn", F.floor(rank / size))
            .groupBy(key, "_part", "_turn")
            .agg(F.first("_parts").alias("_parts"), F.sort_array(F.collect_list(item)).alias("items"))
            .select(key, (F.col("_part") + F.col("_turn") * F.col("_parts")).alias("chunk"),
                    F.size("items").cast("bigint").alias("n"), "items"))
