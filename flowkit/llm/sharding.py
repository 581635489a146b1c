"""Shards of near-equal size through fixed virtual slots.

Every record hashes to one of a few thousand slots, and that never changes.
Which shard holds a slot is written in a small map.  The map is edited when
sizes drift or shards are added: whole slots move, as few as needed, and each
edit is stored as a new version, so older layouts stay readable.

The map and the bytes per slot have one row per slot, so they fit any driver
and any task, however large the corpus.  The rows of a shard are numbered
from 0: rows are ranked within their slot, and the slot's first number comes
from the counts of the slots before it.  No task ever sorts a whole shard.

Edge cases: rows without an id hash by their text; null texts have size 1;
repeated rows share a slot.  A record larger than a fair shard leaves its
shard too large.  An empty table gives an empty result and an even map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowkit.session import scratch_path
from flowkit.tables import load, stored

SLOTS = 4096
SHARDS = 16


def with_slot(docs: DataFrame, id_col: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, a hash of the id (of the text where the id is null)."""
    key = F.coalesce(F.xxhash64(F.nullif(F.col(id_col), F.lit(None))), F.lit(0))
    key = F.when(F.col(id_col).isNull(), F.xxhash64(F.col(text))).otherwise(key)
    return docs.withColumn("virtual_slot", F.pmod(key, F.lit(slots)).cast("int"))


def even_map(slots: int = SLOTS, shards: int = SHARDS) -> list[int]:
    """The first map: slots dealt to shards in turn."""
    return [slot % shards for slot in range(slots)]


def rebalance(slot_map: list[int], slot_bytes: dict[int, int], shards: int) -> list[int]:
    """Move slots from the fullest to the emptiest shard while that brings the two closer.

    Each move takes the slot that comes nearest to evening the two out.
    """
    new = list(slot_map)
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, shard in enumerate(new):
        if slot_bytes.get(slot):
            held[shard][slot] = slot_bytes[slot]
    load_of = [sum(h.values()) for h in held]
    while True:
        top, low = load_of.index(max(load_of)), load_of.index(min(load_of))
        gap = load_of[top] - load_of[low]
        slot = min(held[top], key=lambda s: (abs(gap - 2 * held[top][s]), s), default=None)
        if slot is None or held[top][slot] >= gap:
            return new
        size = held[low][slot] = held[top].pop(slot)
        load_of[top], load_of[low], new[slot] = load_of[top] - size, load_of[low] + size, low


def save_map(spark: SparkSession, folder: str, version: int, slot_map: list[int]) -> None:
    """Store a version of the map; an existing version is never overwritten."""
    rows = spark.createDataFrame(list(enumerate(slot_map)), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")


def place(sized: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's number within its shard, to rows with a ``virtual_slot``."""
    counts = sized.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(counts, "virtual_slot", "left").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order))
    # one row per virtual slot, so the broadcast does not grow with the corpus
    return sized.withColumn("_rank", rank).join(F.broadcast(starts), "virtual_slot").withColumn(
        "slot", F.col("start") + F.col("_rank") - 1).drop("_rank", "start")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document and its number there, with shards of near-equal bytes."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    sized = stored(with_slot(docs).select(
        "doc_id", "virtual_slot", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32")), "slot-sizes")
    slot_bytes = {r["virtual_slot"]: r["b"] for r in
                  sized.groupBy("virtual_slot").agg(F.sum("size").alias("b")).collect()}
    folder = scratch_path(spark, "slot-map")
    save_map(spark, folder, 0, even_map())
    save_map(spark, folder, 1, rebalance(even_map(), slot_bytes, SHARDS))
    placed = place(sized, read_map(spark, folder, 1), ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         "virtual_slot")
