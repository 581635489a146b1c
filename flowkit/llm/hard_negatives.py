"""Hard negatives: vectors of another label that score almost as high as a vector of the same label.

A score is the exact inner product of two integer vectors.  The anchors are
searched for in blocks of bounded size.  Each block is cut into clusters of
anchors that point in similar directions.  Every task sorts its vectors once
for each cluster, by the highest score that any member could give them, and
each member walks down that shared list until the rest cannot score enough.

Rows take no part if their id, label or vector is null or a component is null,
NaN or infinite.  Rows that share an id are never each other's partner, and equal
repeats count once.  Between vectors of different lengths the shorter one counts as
filled up with zeros.  Tables without anchors or partners give no rows, and other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowkit.llm.clusters import usable
from flowkit.session import ship_package
from flowkit.tables import stored

BLOCK = 20_000
MEMBERS = 64
STEP = 2_048
EXACT = 2.0 ** 53
NEVER = -(2 ** 62)
FOUND = "slot long, id long, score long"


def whole_numbers(column: pa.Array, scale: int, width: int | None = None) -> np.ndarray:
    """floor(scale * x) of each vector as a row, filled with zeros up to the longest one or to ``width``.

    The numbers are held as doubles, in which products and sums up to 2^53 are exact.
    """
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(sizes.max(initial=0), width or 0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(
        column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products between the rows of ``a`` and ``b`` as exact integers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < EXACT:
        return (a @ b.T).astype(np.int64)
    exact = a.astype(object) @ b.astype(object).T
    return exact.astype(np.int64)


def places(slot: np.ndarray) -> np.ndarray:
    """The place of each row among the rows of its slot, from 0; slots are sorted."""
    return np.arange(len(slot)) - np.searchsorted(slot, slot)


def best(slot: np.ndarray, ids: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Places of each slot's ``most`` highest scores, ties by smaller id, each id once."""
    order = np.lexsort((ids, -score, slot))
    slot, ids, score = slot[order], ids[order], score[order]
    new = np.r_[True, (slot[1:] != slot[:-1]) | (ids[1:] != ids[:-1]) | (score[1:] != score[:-1])][:len(slot)]
    order, slot = order[new], slot[new]
    return order[places(slot) < most]


class Search:
    """The best partners of a block of anchors.

    Each anchor has one or more slots.  A slot takes scores from ``low`` to
    ``high`` and keeps the best ``most`` of them; ``low`` rises as it fills.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
                 same: bool, most: int):
        self.ids, self.labels, self.vectors, self.low, self.high = ids, labels, vectors, low, high
        self.same, self.most = same, most
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.units = vectors / np.maximum(self.lengths, 1)[:, None]
        self.clusters = self._clusters()
        self.found = np.zeros((3, 0), np.int64)

    def _clusters(self) -> list[tuple[np.ndarray, np.ndarray, float]]:
        """Members of each cluster, its direction, and the widest angle between the two.

        Anchors are sorted by the sides of random planes they lie on and cut into
        runs, so near-equal vectors share a cluster and none grows beyond its size.
        """
        planes = np.random.default_rng(0).standard_normal((self.vectors.shape[1], 16))
        code = (self.units @ planes > 0) @ (1 << np.arange(16))
        out = []
        for members in np.array_split(np.argsort(code, kind="stable"), -(-len(code) // MEMBERS)):
            centre = self.units[members].sum(axis=0)
            centre /= max(np.linalg.norm(centre), 1e-9)
            out.append((members, centre, np.arccos(np.clip(self.units[members] @ centre, -1, 1)).max()))
        return out

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Let every anchor look for partners among more vectors."""
        lengths = np.linalg.norm(vectors, axis=1)
        units = vectors / np.maximum(lengths, 1e-9)[:, None]
        for members, centre, spread in self.clusters:
            angle = np.arccos(np.clip(units @ centre, -1, 1))
            bound = lengths * np.cos(np.maximum(angle - spread, 0)) + 1e-6 * (1 + lengths)
            order = np.argsort(-bound)
            for start in range(0, len(order), STEP):
                # The highest bound still ahead; a negative one grows when the anchor is short.
                ahead = np.maximum(bound[order[start]], 0) * self.lengths[members]
                members = members[ahead >= self.low[members].min(axis=1)]
                if not len(members):
                    break
                self._compare(members, order[start:start + STEP], ids, labels, vectors)

    def _compare(self, members: np.ndarray, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray,
                 vectors: np.ndarray) -> None:
        score = products(self.vectors[members], vectors[rows])
        fits = (self.labels[members, None] == labels[rows]) == self.same
        fits &= self.ids[members, None] != ids[rows]
        new = [self.found]
        slots = self.low.shape[1]
        for place in range(slots):
            anchor, other = np.nonzero(fits & (score >= self.low[members, place, None])
                                       & (score <= self.high[members, place, None]))
            new.append(np.stack([members[anchor] * slots + place, ids[rows[other]], score[anchor, other]]))
        if sum(part.shape[1] for part in new[1:]):
            found = np.concatenate(new, axis=1)
            self.found = found[:, best(*found, self.most)]
            last = places(self.found[0]) == self.most - 1
            full = self.found[0][last]
            self.low.flat[full] = np.maximum(self.low.flat[full], self.found[2][last])


def search(vectors: DataFrame, start: Search, scale: int) -> np.ndarray:
    """Slot, id and score of the best partners of ``start``'s anchors among all vectors.

    The anchors first look among themselves, so every task starts with limits
    that few vectors reach and returns little.
    """
    start.add(start.ids, start.labels, start.vectors)
    start.found = start.found[:, :0]
    spark, most = vectors.sparkSession, start.most
    shared = spark.sparkContext.broadcast(start)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = copy(shared.value)
        mine.low = mine.low.copy()
        for batch in batches:
            rows = whole_numbers(batch["embedding"], scale, mine.vectors.shape[1])
            if rows.shape[1] > mine.vectors.shape[1]:
                rows = rows[:, :mine.vectors.shape[1]]
            mine.add(batch["vec_id"].to_numpy(), batch["label"].to_numpy(), rows)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in mine.found], ["slot", "id", "score"])

    found = vectors.mapInArrow(walk, FOUND)
    ranked = found.groupBy("slot").agg(F.slice(F.array_sort(F.collect_set(F.struct(
        (-F.col("score")).alias("below"), "id"))), 1, most).alias("best"))
    rows = ranked.select("slot", F.inline("best")).toArrow()
    shared.destroy()
    out = np.stack([rows["slot"].to_numpy(), rows["id"].to_numpy(), -rows["below"].to_numpy()])
    return out[:, np.lexsort((out[1], -out[2], out[0]))]


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, share: int = 80,
                   scale: int = 256, block: int = BLOCK) -> DataFrame:
    """Mine hard negatives for every row of ``vectors`` whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  An anchor's positives are its ``positives``
    best rows of the same label.  Each gets up to ``negatives`` rows of other labels, best first, whose score
    is at most the positive's and at least ``share`` percent of it.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
    anchors = stored(vectors.where(F.col("vec_id") % every == 0).distinct(), "anchors")
    blocks = -(-anchors.count() // block)
    columns = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
               "negative_score long")
    out = spark.createDataFrame([], columns)
    for number in range(blocks):
        rows = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        if not rows.num_rows:
            continue
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        points = whole_numbers(rows["embedding"].combine_chunks(), scale)
        low = np.full((len(ids), 1), NEVER)
        near = search(vectors, Search(ids, labels, points, low, -low, True, positives), scale)
        # Scores are compared as 100 * negative >= share * positive in whole numbers.
        place = places(near[0])
        high = np.full((len(ids), positives), NEVER)
        high[near[0], place] = near[2]
        low = np.where(high > 0, -(-np.maximum(high, 0) * share // 100), np.where(high == 0, 0, -NEVER))
        hard = search(vectors, Search(ids, labels, points, low, high, False, negatives), scale)
        positive = np.zeros((len(ids), positives), np.int64)
        positive[near[0], place] = near[1]
        table = pa.table([ids[hard[0] // positives], positive.flat[hard[0]],
                          (places(hard[0]) + 1).astype(np.int32), hard[1], high.flat[hard[0]], hard[2]],
                         names=[field.split()[0] for field in columns.split(", ")])
        out = out.union(stored(spark.createDataFrame(table), "negatives"))
    return out
