"""Fingerprints of documents that can be compared for likeness.

The triplets of bytes within a short sliding window are hashed and counted in
buckets.  For each bucket the fingerprint notes in which quartile of all
buckets its count lies, and next to that the text's length on a logarithmic
scale.  Small edits move few buckets across a quartile, so the number of
quartile steps between two fingerprints, divided by the most there can be,
measures how unlike the texts are.

Fingerprints have a fixed size, equal texts have equal ones, and null counts
as the empty text.

:func:`with_next` pairs each document with the next one by id.  It deals the
documents into ranges of ids, and copies the first document of each range into
the range before, so no task needs more than its range.  Documents without an
id come last, in the order of their text's hash.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowkit.session import ship_package
from flowkit.tables import load

BUCKETS = 256
LENGTH_STEPS = 24  # most that a difference in length can add to the score
# Offsets of the second and third byte of the triplets that start at each byte.
TRIPLETS = ((1, 2), (1, 3), (2, 4))
MIX = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)  # odd multipliers that spread a triplet over the buckets


def fingerprint(data: bytes) -> str:
    """Hexadecimal fingerprint of a text in UTF-8."""
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    one, two, three = (raw * np.uint32(m) for m in MIX)
    counts = np.zeros(BUCKETS, np.int64)
    for salt, (second, third) in enumerate(TRIPLETS):
        n = len(raw) - third
        if n > 0:
            mixed = one[:n] + two[second:second + n]
            mixed += three[third:third + n]
            mixed += np.uint32(salt * 0x5BD1E995 % (1 << 32))
            counts += np.bincount(mixed >> np.uint32(24), minlength=BUCKETS)
    ordered = np.sort(counts)
    codes = np.searchsorted(ordered[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]], counts, side="left")
    packed = codes.reshape(-1, 4) @ np.array([64, 16, 4, 1])
    length = min(255, round(np.log2(len(data) + 1) * 8))
    return bytes([length, *packed.astype(np.uint8)]).hex()


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """1 minus the bounded difference score, for rows of unpacked fingerprints."""
    steps = np.abs(left[:, 1:] - right[:, 1:]).sum(1)
    length = np.minimum(np.abs(left[:, 0] - right[:, 0]), LENGTH_STEPS)
    return 1 - (steps + length) / (3 * BUCKETS + LENGTH_STEPS)


def unpack(prints: pa.Array) -> np.ndarray:
    """One row per fingerprint: the length code, then the quartile of each bucket."""
    raw = np.frombuffer(bytes.fromhex("".join(prints.to_pylist())), np.uint8).reshape(len(prints), -1)
    quarters = (raw[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8)) & 3
    return np.concatenate([raw[:, :1], quarters.reshape(len(prints), BUCKETS)], axis=1).astype(np.int16)


def fingerprint_of(text: Column) -> Column:
    """The fingerprint of each text of a column."""

    def digest(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint((t.as_py() or "").encode()) for t in texts), pa.string())

    return F.arrow_udf(digest, "string")(text)


def likeness_of(left: Column, right: Column) -> Column:
    """How alike two columns of fingerprints are, from 0 to 1."""

    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(likeness(unpack(a), unpack(b)), pa.float64()) if len(a) else pa.array([], pa.float64())

    return F.arrow_udf(compare, "double")(left, right)


def range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, looking at few of them per row."""
    step = math.isqrt(len(bounds)) + 1
    every = F.array(*map(F.lit, bounds)).cast("array<long>")
    coarse = F.array(*map(F.lit, bounds[step - 1::step])).cast("array<long>")
    skipped = F.size(F.filter(coarse, lambda b: b <= value)) * step
    return skipped + F.size(F.filter(F.slice(every, skipped + 1, F.lit(step)), lambda b: b <= value))


def with_next(docs: DataFrame, ranges: int, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``id``, ``row`` and ``next``: each document and the one after it by id, as whole rows.

    The last document is followed by the first; a single document follows itself.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash"), F.struct("*").alias("row"))
    bounds = rows.select(F.percentile_approx("id", [k / ranges for k in range(1, ranges)], 100 * ranges)).first()[0]
    bounds = sorted(set(bounds or []))
    # documents without an id are spread over further ranges by the hash of their text
    spread = F.when(F.col("id").isNull(), F.col("hash"))
    after = len(bounds) + 1 + F.floor((spread / float(1 << 63) + 1) / 2 * ranges)
    place = F.when(F.col("id").isNull(), after).otherwise(range_of(F.col("id"), bounds))
    dealt = rows.withColumns({"spread": spread, "range": place.cast("int")})
    # one row per range: its first document, which the range before needs too
    firsts = sorted(tuple(r) for r in dealt.groupBy("range").agg(F.min("id"), F.min("spread")).collect())
    before = [(id_, hash_, firsts[k - 1][0]) for k, (_, id_, hash_) in enumerate(firsts)]
    first = F.broadcast(docs.sparkSession.createDataFrame(before, "first_id long, first_spread long, before int"))
    dealt = dealt.join(first, F.col("id").eqNullSafe(F.col("first_id"))
                       & F.col("spread").eqNullSafe(F.col("first_spread")), "left")
    both = dealt.withColumn("at", F.explode(F.array_compact(F.array(
        F.struct(F.col("range"), F.lit(False).alias("guest")),
        F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("range"), F.lit(True).alias("guest")))))))
    order = Window.partitionBy("at.range").orderBy("at.guest", F.col("id").asc_nulls_last(), "hash")
    return both.withColumn("next", F.lead("row").over(order)).where(~F.col("at.guest")).select("id", "row", "next")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness.

    The edit replaces the last half of a document by the start of the next
    one, which shows how the likeness falls as texts part.
    """
    ship_package(spark)
    docs = load(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("fingerprint", fingerprint_of(F.col("text")))
    text = F.col("row.text")
    half = F.floor(F.length(text) / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), F.length(text) - half),
                      F.substring(F.col("next.text"), F.lit(1), half))
    pairs = with_next(docs, int(spark.conf.get("spark.sql.shuffle.partitions"))).select(
        F.col("id").alias("doc_id"), F.length(text).cast("long").alias("n_chars"), edited.alias("edited"),
        "row.fingerprint", F.col("next.fingerprint").alias("next_fingerprint"))
    prints = pairs.select("*", F.sha2("edited", 256).alias("edited_sha256"),
                          fingerprint_of(F.col("edited")).alias("edited_fingerprint"))
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness_of(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness_of(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
