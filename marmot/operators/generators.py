"""Reproducible, parallel generators of test tables.

Every value is a pure function of (row id, seed, field): a 64-bit hash
reduced into the wanted range.  Rows therefore come out the same for any
number of partitions or workers, and a different seed gives different
values.  Generation starts from ``spark.range``, so it runs on all executors
and nothing passes through the driver.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def draw(seed: int, field: str, *keys: Column) -> Column:
    """A non-negative 63-bit pseudo-random integer for (keys, seed, field)."""
    h = F.xxhash64(*keys, F.lit(seed), F.lit(field))
    return F.pmod(h, F.lit(2 ** 62))


def uniform_int(seed: int, field: str, lo: int, hi: int, *keys: Column) -> Column:
    """Uniform integer in lo..hi inclusive."""
    return (F.lit(lo) + F.pmod(draw(seed, field, *keys), F.lit(hi - lo + 1))).cast("long")


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 arrays (wrapping arithmetic)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _stream_key(seed: int, field: str) -> int:
    digest = hashlib.blake2b(f"{seed}:{field}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little")


def with_letters(df: DataFrame, out: str, key: str, length: str, max_len: int, seed: int,
                 field: str) -> DataFrame:
    """Append column ``out``: ``length`` (at most ``max_len``) random letters a-z.

    Letter i of the row with key k is SplitMix64(SplitMix64(k xor K) + i)
    mod 26, with K derived from (seed, field): a pure function of the key, so
    the text does not depend on partitioning.  Built-in string expressions
    need one hash, one character and one concatenation per letter, which is
    slow to compile and to run for 100-letter values; here NumPy fills a whole
    Arrow batch at once and the strings are assembled from its buffers.
    """
    stream = np.uint64(_stream_key(seed, field))
    offsets = np.arange(max_len, dtype=np.uint64)
    positions = np.arange(max_len)
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.StringType())])

    def per_batch(batches):
        for batch in batches:
            keys = batch.column(key).to_numpy(zero_copy_only=False).astype(np.int64)
            lens = batch.column(length).to_numpy(zero_copy_only=False).astype(np.int64)
            with np.errstate(over="ignore"):
                grid = _mix(_mix(keys.view(np.uint64) ^ stream)[:, None] + offsets[None, :])
            codes = (grid % np.uint64(26) + np.uint64(97)).astype(np.uint8)
            data = codes[positions[None, :] < lens[:, None]]
            ends = np.zeros(len(lens) + 1, dtype=np.int32)
            np.cumsum(lens, out=ends[1:])
            text = pa.StringArray.from_buffers(len(lens), pa.py_buffer(ends),
                                               pa.py_buffer(data.tobytes()))
            yield batch.append_column(out, text)

    return df.mapInArrow(per_batch, schema)


def _ids(spark: SparkSession, start: int, end: int, partitions: int | None) -> DataFrame:
    if partitions:
        return spark.range(start, end, numPartitions=partitions)
    return spark.range(start, end)


def _conform(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    """Cast the generated columns to the names and types of a stand-in schema."""
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def gen_customers(spark: SparkSession, n: int, seed: int, schema: T.StructType | None = None,
                  partitions: int | None = None) -> DataFrame:
    """Customers 1..n: two capitalised words (11-20 letters), age, country, salary."""
    cid = F.col("id")
    base = _ids(spark, 1, n + 1, partitions).select(
        cid.alias("cid"),
        uniform_int(seed, "name_len", 11, 20, cid).cast("int").alias("_total"),
        uniform_int(seed, "age", 10, 70, cid).cast("int").alias("age"),
        uniform_int(seed, "country", 1, 10, cid).cast("int").alias("country_code"),
        (uniform_int(seed, "salary", 10_000, 1_000_000, cid).cast("decimal(12,0)") / 100)
        .cast("decimal(10,2)").alias("salary"))
    raw = with_letters(base, "_raw", "cid", "_total", 20, seed, "name")
    first_len = (F.lit(1) + F.pmod(draw(seed, "first_len", F.col("cid")),
                                   F.col("_total") - 1)).cast("int")
    name = F.concat_ws(" ", F.initcap(F.col("_raw").substr(F.lit(1), first_len)),
                       F.initcap(F.col("_raw").substr(first_len + 1, F.col("_total") - first_len)))
    df = raw.select("cid", name.alias("name"), "age", "country_code", "salary")
    return _conform(df, schema)


def _multiplier(total: int, customers: int, seed: int) -> int:
    """A step coprime to ``total`` that is not a multiple of ``customers``.

    Positions times the step have to fit a 64-bit integer.
    """
    a = (seed * 2_654_435_761 + 1_000_003) % max(min(total, 2**62 // max(total, 1)), 1)
    while total > 1 and (math.gcd(a, total) != 1 or a % customers == 0):
        a = (a + 1) % total
    return max(a, 1)


def gen_transactions(spark: SparkSession, customers: int, per_customer: int, seed: int,
                     schema: T.StructType | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Transactions 1..customers*per_customer, each customer exactly per_customer times.

    Position p = (a * (tid - 1) + b) mod N is a permutation of 0..N-1 for a
    coprime to N, and cid = p mod customers + 1 then takes every value the
    same number of times; consecutive tids never share a cid.
    """
    total_rows = customers * per_customer
    a = _multiplier(total_rows, customers, seed)
    b = (seed * 40_503) % max(total_rows, 1)
    tid = F.col("id")
    pos = F.pmod((tid - 1) * F.lit(a) + F.lit(b), F.lit(total_rows))
    cents = uniform_int(seed, "total", 1_000, 100_000, tid)
    base = _ids(spark, 1, total_rows + 1, partitions).select(
        tid.alias("tid"), (F.pmod(pos, F.lit(customers)) + 1).alias("cid"),
        (cents.cast("decimal(14,0)") / 100).cast("decimal(12,2)").alias("total"),
        uniform_int(seed, "items", 1, 10, tid).cast("int").alias("num_items"),
        uniform_int(seed, "desc_len", 20, 50, tid).cast("int").alias("_len"))
    df = with_letters(base, "description", "tid", "_len", 50, seed, "description").drop("_len")
    return _conform(df, schema)


def gen_points(spark: SparkSession, n: int, extent: int, seed: int,
               schema: T.StructType | None = None, partitions: int | None = None) -> DataFrame:
    """Points 1..n with x and y uniform in 1..extent."""
    pid = F.col("id")
    df = _ids(spark, 1, n + 1, partitions).select(
        pid.alias("pid"), uniform_int(seed, "x", 1, extent, pid).cast("int").alias("x"),
        uniform_int(seed, "y", 1, extent, pid).cast("int").alias("y"))
    return _conform(df, schema)


def gen_rects(spark: SparkSession, n: int, extent: int, max_w: int, max_h: int, seed: int,
              schema: T.StructType | None = None, partitions: int | None = None) -> DataFrame:
    """Rectangles r0..r{n-1}: corner in 1..extent, w in 1..max_w, h in 1..max_h."""
    i = F.col("id")
    df = _ids(spark, 0, n, partitions).select(
        F.concat(F.lit("r"), i.cast("string")).alias("rect_id"),
        uniform_int(seed, "x", 1, extent, i).cast("int").alias("x"),
        uniform_int(seed, "y", 1, extent, i).cast("int").alias("y"),
        uniform_int(seed, "w", 1, max_w, i).cast("int").alias("w"),
        uniform_int(seed, "h", 1, max_h, i).cast("int").alias("h"))
    return _conform(df, schema)


def gen_brace_records(spark: SparkSession, n: int, files: int, seed: int,
                      schema: T.StructType | None = None,
                      partitions: int | None = None) -> DataFrame:
    """Customer records 1..n as brace text lines spread round-robin over files.

    Record r goes to file (r - 1) mod files as its ((r - 1) div files)-th
    record; each record is six lines.
    """
    rid = F.col("id")
    gender = F.when(uniform_int(seed, "gender", 0, 1, rid) == 0, F.lit("male")).otherwise(
        F.lit("female"))
    base = _ids(spark, 1, n + 1, partitions).select(
        rid.alias("rid"), gender.alias("gender"), F.lit(100).alias("_len"),
        uniform_int(seed, "salary", 100, 1000, rid).alias("salary"))
    texts = with_letters(with_letters(base, "name", "rid", "_len", 100, seed, "name"),
                         "address", "rid", "_len", 100, seed, "address")
    r = F.col("rid")
    body = F.array(
        F.concat(F.lit("{ Customer ID: "), r.cast("string"), F.lit(",")),
        F.concat(F.lit("  Name: "), F.col("name"), F.lit(",")),
        F.concat(F.lit("  Address: "), F.col("address"), F.lit(",")),
        F.concat(F.lit("  Salary: "), F.col("salary").cast("string"), F.lit(",")),
        F.concat(F.lit("  Gender: "), F.col("gender")),
        F.lit("},"),
    )
    per_file = F.floor((r - 1) / F.lit(files))
    df = (texts
          .select(F.format_string("part-%05d.txt", F.pmod(r - 1, F.lit(files))).alias("file_name"),
                  per_file.alias("_k"), F.posexplode(body).alias("_j", "line"))
          .select("file_name", (F.col("_k") * 6 + F.col("_j") + 1).cast("long").alias("line_no"),
                  "line"))
    return _conform(df, schema)
