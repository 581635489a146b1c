"""Remove passages that an earlier document already holds.

A passage is a window of 13 words.  A word goes if some window over it also
starts in a document with a smaller id, so the first document keeps its text and
later ones lose what they repeat.

Comparing every document with an index of all others would not scale, so the
corpus is cut by content.  The smallest hash among the five-word groups of a
window is its anchor; equal windows have equal anchors wherever they stand.
Neighbouring windows mostly share their anchor and form a piece of some twenty
words.

1. Anchors are sorted, and pieces whose anchor occurs once are done: nothing
   repeats them.
2. The other pieces meet by anchor.  Each task puts its distinct pieces into an
   FM-index and streams them against it: a backward search steps from window to
   window and yields the smallest id that holds each one.
3. The ranges found are cut out of the texts.

Many copies of one piece cost nothing but their sorting: all but the first are
repeats in full, and only the first enters the index.

Documents without an id count as last and never make another lose text.  Null
texts have no words.  Repeated rows have equal ids, so neither is earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.llm.fm_index import FmIndex, minimum_between, row_minimum
from flowkit.llm.words import WORD, word_hashes
from flowkit.session import ship_package
from flowkit.tables import load

WINDOW = 13
GROUP = 5  # words hashed together for an anchor
LONGEST = 32  # most windows in a piece
INDEXED = 500_000  # words after which a task starts a new index, at the next anchor
NO_ID = (1 << 63) - 1


def pieces(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and anchor of each piece of a text, from the hashes of its words."""
    if len(hashes) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    h = hashes.view(np.uint64)
    groups = np.zeros(len(h) - GROUP + 1, np.uint64)
    for k in range(GROUP):
        groups = (groups ^ h[k:len(h) - GROUP + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        groups ^= groups >> np.uint64(29)
    least, width = groups, 1
    while 2 * width <= WINDOW - GROUP + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = WINDOW - GROUP + 1 - width
    anchors = np.minimum(least[:len(least) - rest], least[rest:])
    new = np.append(True, anchors[1:] != anchors[:-1])
    run = np.flatnonzero(new)
    within = np.arange(len(anchors)) - run[np.cumsum(new) - 1]
    starts = np.flatnonzero(within % LONGEST == 0)
    return starts, anchors[starts].view(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [pieces(row.values.to_numpy(zero_copy_only=False)) for row in batch["hashes"]]
        sizes = [len(starts) for starts, _ in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([a for _, a in found])), pa.array(np.repeat(batch["id"].to_numpy(), sizes)),
             pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sizes]))], ["anchor", "id", "piece"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of sorted batches whose anchor equals that of the row before or after."""
    held: pa.RecordBatch | None = None  # the last row so far, which still waits for the next
    before = None
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        anchor = batch["anchor"].to_numpy()
        if not len(anchor):
            continue
        like_next = np.append(anchor[1:] == anchor[:-1], False)
        like_last = np.append(before is not None and before == anchor[0], like_next[:-1])
        yield batch.slice(0, len(anchor) - 1).filter(pa.array((like_next | like_last)[:-1]))
        held, before = batch.slice(len(anchor) - 1), anchor[-2] if len(anchor) > 1 else before
    if held is not None and before is not None and before == held["anchor"][0].as_py():
        yield held


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the pieces asked for, with the place of their first window."""
    for batch in batches:
        out: dict[str, list] = {"anchor": [], "id": [], "text_hash": [], "start": [], "words": []}
        for own, text_hash, text, hashes, wanted in zip(*(batch[c] for c in (
                "id", "text_hash", "text", "hashes", "pieces"))):
            starts, anchors = pieces(hashes.values.to_numpy(zero_copy_only=False))
            words = WORD.findall(text.as_py() or "")
            ends = np.append(starts[1:], max(len(words) - WINDOW + 1, 0)) + WINDOW - 1
            own, text_hash = own.as_py(), text_hash.as_py()
            for k in wanted.as_py():
                if k < len(starts):  # rows that share an id share their lists
                    out["anchor"].append(anchors[k])
                    out["id"].append(own)
                    out["text_hash"].append(text_hash)
                    out["start"].append(starts[k])
                    out["words"].append(" ".join(words[starts[k]:ends[k]]))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), kinds)], list(out))


def earliest(texts: list[str], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of the texts: its text, its place there, and the smallest id whose text holds it.

    The texts go into an FM-index.  All of them are then read from their end, one
    word further in each step; a window's rows come from those of the window
    after it, without that window's last word.
    """
    numbers: dict[str, int] = {}
    words = [[numbers.setdefault(w, len(numbers) + 1) for w in t.split(" ")] for t in texts]
    sizes = np.array([len(w) for w in words])
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int(sizes.sum()) + len(sizes), np.int64)
    text[np.arange(len(text))[np.isin(np.arange(len(text)), starts + sizes, invert=True)]] = np.concatenate(words)
    index = FmIndex(text, WINDOW)
    least = row_minimum(np.repeat(ids, sizes + 1)[index.order])
    out = []
    active = np.arange(len(texts))
    low = high = np.zeros(len(texts), np.int64)
    for step in range(int(sizes.max())):
        going = sizes[active] > step
        active, low, high = active[going], low[going], high[going]
        place = sizes[active] - 1 - step
        number = text[starts[active] + place]
        if step == 0:
            low, high = index.first[number], index.first[number + 1]
        else:
            if step >= WINDOW:
                low, high = index.shorten(low)
            low, high = index.extend(low, high, number)
        if step >= WINDOW - 1:
            out.append((active, place, minimum_between(least, low, high)))
    return tuple(np.concatenate(x) for x in zip(*out))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of words to remove, from pieces sorted by anchor, words and id."""
    firsts: list[tuple] = []  # the first row of each distinct piece since the last search
    waiting = 0
    last_anchor = last_words = None

    def ranges(ids, text_hashes, starts, ends) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(text_hashes, pa.int64()), pa.array(starts, pa.int32()),
             pa.array(ends, pa.int32())], ["id", "text_hash", "start", "end"])

    def searched() -> pa.RecordBatch:
        ids, text_hashes, starts, words = zip(*firsts)
        ids, text_hashes, starts = np.array(ids), np.array(text_hashes), np.array(starts)
        piece, place, least = earliest(list(words), ids)
        old = least < ids[piece]
        piece, place = piece[old], place[old]
        return ranges(ids[piece], text_hashes[piece], starts[piece] + place, starts[piece] + place + WINDOW)

    for batch in batches:
        again: tuple[list, ...] = ([], [], [], [])
        for anchor, own, text_hash, start, words in zip(*(batch[c].to_pylist() for c in (
                "anchor", "id", "text_hash", "start", "words"))):
            if anchor != last_anchor and waiting >= INDEXED:
                yield searched()
                firsts, waiting = [], 0
            if anchor == last_anchor and words == last_words:
                if own > firsts[-1][0]:  # repeats an earlier document from end to end
                    for column, value in zip(again, (own, text_hash, start, start + words.count(" ") + 1)):
                        column.append(value)
                    continue
            firsts.append((own, text_hash, start, words))
            waiting += words.count(" ") + 2
            last_anchor, last_words = anchor, words
        yield ranges(*again)
    if firsts:
        yield searched()


def _without(texts: pa.Array, text_hashes: pa.Array, found: pa.Array) -> pa.Array:
    rows = []
    for text, text_hash, ranges in zip(texts, text_hashes, found):
        words = WORD.findall(text.as_py() or "")
        gone = np.zeros(len(words) + 1, np.int32)
        for r in ranges.as_py() or ():
            if r["text_hash"] == text_hash.as_py():
                gone[r["start"]] += 1
                gone[r["end"]] -= 1
        keep = np.cumsum(gone)[:-1] == 0
        left = words if keep.all() else [w for w, k in zip(words, keep) if k]
        rows.append({"n_words": len(words), "n_removed": len(words) - len(left), "kept": " ".join(left)})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by spaces."""
    spark = docs.sparkSession
    ship_package(spark)
    base = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    # Both joins below take the same columns of it, so Spark shuffles the texts once.
    texts = base.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "id")
    anchors = base.select("id", word_hashes(F.col("text")).alias("hashes")).mapInArrow(
        _anchors, "anchor long, id long, piece int")
    shared = anchors.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _repeated, "anchor long, id long, piece int")
    wanted = shared.groupBy("id").agg(F.collect_set("piece").alias("pieces"))
    cut = texts.join(wanted, "id").select("id", "text_hash", "text", word_hashes(F.col("text")).alias("hashes"), "pieces")
    rows = cut.mapInArrow(_cut_out, "anchor long, id long, text_hash long, start int, words string")
    found = rows.repartition("anchor").sortWithinPartitions("anchor", "words", "id").mapInArrow(
        _search, "id long, text_hash long, start int, end int")
    ranges = found.groupBy("id").agg(F.collect_list(F.struct("text_hash", "start", "end")).alias("ranges"))
    cleaned = F.arrow_udf(_without, "struct<n_words:long,n_removed:long,kept:string>")
    return texts.join(ranges, "id", "left").select(
        F.nullif(F.col("id"), F.lit(NO_ID)).alias(id_col), cleaned("text", "text_hash", "ranges").alias("out")).select(id_col, "out.*")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many of them repeat an earlier document, and a digest of the rest."""
    left = without_repeats(load(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
