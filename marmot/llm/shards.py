"""Balanced shards from a consistent-hash ring with bounded loads.

Every shard owns many points on a ring, and a key belongs to the first point
at or after its hash.  No shard may hold more than its even share of the rows:
keys that find their shard full continue clockwise to the next point whose
shard has room.  The rows of a point are cut into parts by a hash of the whole
row, so that a key with very many rows is not ranked in one task.  Rows are only
counted per part; the counts (a fixed number) decide which ranks go where.
"""

from __future__ import annotations

from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: Points on the ring for each shard.
POINTS = 128
#: Parts that the rows of each point are cut into.
PARTS = 32


def ring_points(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """(position, shard) of all points in clockwise order; positions are signed 64-bit."""
    return sorted((xxh3_64_intdigest(f"{shard}/{k}") - 2**63, shard)
                  for shard in range(shards) for k in range(points))


def place_counts(counts: list[int], owners: list[int],
                 shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each part go: (part, first rank, count, shard, first slot).

    `counts` and `owners` hold the rows and the own shard of all parts, clockwise.
    Shards end up with equal counts, or one more for the first few.  A key stays
    with its own shard while that has room; the rest walk on clockwise.
    """
    total = sum(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, moves, waiting = [0] * shards, [], []

    def place(part: int, rank: int, count: int, shard: int) -> int:
        taken = min(count, room[shard] - used[shard])
        if taken:
            moves.append((part, rank, taken, shard, used[shard]))
            used[shard] += taken
        return taken

    left = [count - place(part, 0, count, owners[part]) for part, count in enumerate(counts)]
    for part in [*range(len(counts)), *range(len(counts))]:  # keys may pass the ring's start
        if left[part]:
            waiting.append([part, counts[part] - left[part], left[part]])
            left[part] = 0
        while waiting and used[owners[part]] < room[owners[part]]:
            origin, rank, count = waiting.pop(0)
            taken = place(origin, rank, count, owners[part])
            if taken < count:
                waiting.insert(0, [origin, rank + taken, count - taken])
    return moves


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id", shard: str = "shard",
                  slot: str = "slot", points: int = POINTS) -> DataFrame:
    """Add the shard of every row and its slot in the shard, from 0 without gaps.

    Counts of shards differ by at most one.  All other columns stay; old columns
    named like `shard` and `slot` are replaced.  Repeated keys are neighbours on
    the ring and get slots of their own.  Rows without a key are spread by their
    other columns.
    """
    ring = ring_points(shards, points)
    positions = np.array([position for position, _ in ring])

    @F.pandas_udf("int")
    def next_point(spots: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(positions, spots.to_numpy()) % len(positions), dtype="int32")

    old = [F.col(f"`{name}`") for name in rows.columns if name not in (shard, slot)]
    spot = F.when(F.col(key).isNotNull(), F.xxhash64(F.lit(1), key)).otherwise(F.xxhash64(*old))
    located = rows.select(F.struct(*old).alias("row"), F.col(key).alias("key"), spot.alias("spot"),
                          F.xxhash64(F.lit(2), *old).alias("mark")) \
        .withColumn("part", next_point("spot") * PARTS + F.pmod("mark", F.lit(PARTS)).cast("int"))
    counted = {r["part"]: r["count"] for r in located.groupBy("part").count().collect()}
    owners = [owner for _, owner in ring for _ in range(PARTS)]
    moves = place_counts([counted.get(k, 0) for k in range(len(owners))], owners, shards)
    places = rows.sparkSession.createDataFrame(
        moves, "part int, first long, count long, shard int, slot long")
    rank = F.row_number().over(Window.partitionBy("part").orderBy("spot", "key", "mark")) - 1
    ranked = located.withColumn("rank", rank)
    inside = ((ranked["part"] == places["part"]) & (ranked["rank"] >= places["first"])
              & (ranked["rank"] < places["first"] + places["count"]))
    # At most two places for each part of a point and one for each shard.
    return ranked.join(F.broadcast(places), inside).select(
        "row.*", places["shard"].alias(shard),
        (places["slot"] + ranked["rank"] - places["first"]).alias(slot))


def spread_slots(dealt: DataFrame, shards: int, total: int, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Rows dealt by `assign_shards` with new slots, in which neighbours on the ring lie far apart.

    Each shard's slots are stepped through by about 0.6 of its size, so copies of a
    row, which are neighbours, are spread over their shard.  Slots stay gapless.
    """
    def new_slot(size: int) -> Column:
        step = next((k for k in range(int(0.618 * size), size) if gcd(k, size) == 1), 1)
        return F.pmod(F.col(slot) * step, F.lit(max(size, 1)))

    larger = F.col(shard) < total % shards
    return dealt.withColumn(slot, F.when(larger, new_slot(total // shards + 1)).otherwise(new_slot(total // shards)))


def document_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of every document, with its size and the checksum of its text.

    The size is the text's UTF-8 length plus 1, so a null text has size 1.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"))
    return assign_shards(sized, shards).withColumn("grown_shard", F.lit(None).cast("int")) \
        .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
