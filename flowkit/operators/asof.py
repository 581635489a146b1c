"""Joins on time: the next event at or after each row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_event(rows: DataFrame, key: str, at: str, events: DataFrame, name: str, slot_seconds: int = 60) -> DataFrame:
    """Add column ``name``: the earliest event of the same ``key`` at or after the row's ``at``.

    ``events`` has two columns, a key and a time.  A key's rows and events are split into slots of
    ``slot_seconds``, so a busy key is spread over many tasks.  Within a slot one sorted pass finds the
    next event.  Where a slot has none left, the first event of the key's later slots counts; these come
    from a table with one row per key and slot.  Rows without key or time, or without a later event, get null.
    """
    slot = F.floor(F.unix_micros("_at") / F.lit(slot_seconds * 1_000_000))
    key_col, at_col = events.columns
    found = events.where(F.col(key_col).isNotNull() & F.col(at_col).isNotNull()).select(
        F.col(key_col).alias("_key"), F.col(at_col).alias("_at"), F.col(at_col).alias("_event"))
    asked = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct("*").alias("_row"))
    both = asked.unionByName(found, allowMissingColumns=True).withColumn("_slot", slot)

    firsts = both.groupBy("_key", "_slot").agg(F.min("_event").alias("_first"))
    later = Window.partitionBy("_key").orderBy(F.desc("_slot")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select(F.col("_key").alias("_k"), F.col("_slot").alias("_s"), F.min("_first").over(later).alias("_later"))

    # Latest first, so the running minimum is the nearest event ahead; rows at the same time see each other.
    ahead = Window.partitionBy("_key", "_slot").orderBy(F.desc("_at")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = both.withColumn("_next", F.min("_event").over(ahead)).where(F.col("_row").isNotNull())
    joined = within.join(firsts, (F.col("_key") == F.col("_k")) & (F.col("_slot") == F.col("_s")), "left")
    return joined.select("_row.*", F.coalesce("_next", "_later").alias(name))
