"""Join documents whose word sequences nearly agree.

A document is the set of its shingles, runs of a few words.  Two documents link
when the Jaccard similarity of their sets reaches a threshold, and linked
documents form a component.

One minus the similarity is a metric, but nearly all documents are at the
largest distance from each other, so pivots drawn from the whole corpus would
divide nothing.  The join therefore narrows the space first:

1. Documents with equal sets become one point.
2. Every set gets a sketch of 64 minima under random hashes.  Sets that share a
   pair of minima meet, and those whose sketches agree in half of their places
   fall into one family.  Two sets at the threshold miss each other with a
   chance below one in a million.
3. Large families are divided by pivots: a set belongs to the region of its
   nearest pivot, and also to earlier regions whose pivot is at most twice the
   link distance further.  By the triangle inequality each link then lies within
   some region.  Regions that are still large are divided again.
4. Within a region the similarities are counted exactly on the whole sets.
   Distances to a pivot rule out pairs there too.

Documents without words have no shingles and link with nothing.  Repeated rows
have equal sets.  Rows without an id take part; a component of such rows only has
no id.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.llm.words import word_hashes
from flowkit.operators.groups import components
from flowkit.session import ship_package
from flowkit.tables import load, stored

MINIMA = 64
PAIRS = 16  # pairs of minima under which sets meet
ALIKE = 32  # places in which the sketches of a family's neighbours agree
ABSORBED = 60  # agreeing places from which a sketch stands for another
REGION = 2000  # sets in a region before it is divided
PIVOTS = 4
DIVISIONS = 3
FACTORS = np.random.default_rng(7).integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted, distinct hashes of the runs of ``width`` words; a shorter text is one run."""
    if not len(hashes):
        return np.empty(0, np.uint64)
    h = hashes.view(np.uint64)
    width = min(width, len(h))
    out = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        out = mixed(out ^ h[k:len(h) - width + 1 + k])
    return np.unique(out)


def minima(own: np.ndarray) -> np.ndarray:
    least = np.full(MINIMA, ~np.uint64(0))
    for at in range(0, len(own), 4096):
        least = np.minimum(least, (own[None, at:at + 4096] * FACTORS[:, None]).min(1))
    return least


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, sketches, keys = [], [], [], []
            for row in batch["hashes"]:
                own = shingles(row.values.to_numpy(zero_copy_only=False), width)
                sizes.append(len(own))
                nodes.append(int((mixed(own).sum(dtype=np.uint64) ^ np.uint64(len(own))).view(np.int64)))
                least = minima(own)
                sketches.append((least & np.uint64(0xFFFF)).astype(np.uint16).tobytes() if len(own) else None)
                pairs = mixed(mixed(least[0:2 * PAIRS:2] + np.arange(PAIRS, dtype=np.uint64)) ^ least[1:2 * PAIRS:2])
                keys.append(pairs.view(np.int64) if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(sketches, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "text_hash", "n_shingles", "node", "sketch", "keys"])
    return run


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with equal ``key`` from sorted batches; a table may hold several whole runs."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))  # where the run that may go on starts
        if held and (last or held[-1][key][0].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _runs(table: pa.Table, key: str) -> Iterator[tuple[int, int]]:
    """Start and end of each run of at least two rows."""
    keys = table[key].to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    long = np.flatnonzero(np.diff(edges) > 1)
    return zip(edges[long].tolist(), edges[long + 1].tolist())


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    both = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the sets of a cell whose sketches agree, each to the rest of its family once.

    A set whose sketch is nearly that of an earlier one is not compared again:
    what links with it also comes near the earlier one.
    """
    for table in _groups(batches, "key"):
        nodes = table["node"].to_numpy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, MINIMA)
        pairs = []
        for start, end in _runs(table, "key"):
            waiting, part = np.arange(start, end), np.arange(end)  # part: what links so far connect
            while len(waiting) > 1:
                first, waiting = waiting[0], waiting[1:]
                agree = (sketches[waiting] == sketches[first]).sum(1)
                near = waiting[(agree >= ALIKE) & (part[waiting] != part[first])]
                others, at = np.unique(part[near], return_index=True)
                pairs += [(int(nodes[first]), int(n)) for n in nodes[near[at]]]
                part[start:end][np.isin(part[start:end], others)] = part[first]
                waiting = waiting[agree < ABSORBED]
        yield _links(pairs)


def linked(sets: list[np.ndarray], least: Fraction) -> list[tuple[int, int]]:
    """Links that connect what similarities of at least ``least`` connect, as pairs of places in ``sets``.

    Sets are compared with those not yet reached, leaving out sizes too
    different and distances to the first set that differ by more than a link.
    """
    sizes = np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(int(tokens.max()) + 1, np.int32)

    def common(one: int, others: np.ndarray) -> np.ndarray:
        own = tokens[starts[one]:starts[one] + sizes[one]]
        marked[own] = 1
        counts = sizes[others]
        ends = np.cumsum(counts)
        at = np.arange(ends[-1]) + np.repeat(starts[others] - ends + counts, counts)
        found = np.add.reduceat(marked[tokens[at]], ends - counts)
        marked[own] = 0
        return found

    every = np.arange(len(sets))
    shared = common(0, every)
    away = 1 - shared / (sizes + sizes[0] - shared)
    reach = 1 - float(least) + 1e-9
    out, left = [], np.ones(len(sets), bool)
    for seed in range(len(sets)):
        queue = [seed] if left[seed] else []
        left[seed] = False
        while queue:
            one = queue.pop()
            near = np.flatnonzero(left & (np.abs(away - away[one]) <= reach)
                                  & (least.denominator * np.minimum(sizes, sizes[one])
                                     >= least.numerator * np.maximum(sizes, sizes[one])))
            if len(near):
                both = common(one, near)
                hit = near[least.denominator * both >= least.numerator * (sizes[near] + sizes[one] - both)]
                left[hit] = False
                out += [(one, int(h)) for h in hit]
                queue += hit.tolist()
    return out


def _region_links(least: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "region"):
            nodes, values = table["node"].to_numpy(), table["shingles"].combine_chunks()
            pairs = []
            for start, end in _runs(table, "region"):
                sets = [values[k].values.to_numpy(zero_copy_only=False) for k in range(start, end)]
                pairs += [(int(nodes[start + a]), int(nodes[start + b])) for a, b in linked(sets, least)]
            yield _links(pairs)
    return run


def _sets(width: int):
    def shingle(hashes: pa.Array) -> pa.Array:
        return pa.array([shingles(row.values.to_numpy(zero_copy_only=False), width).view(np.int64) for row in hashes],
                        pa.list_(pa.int64()))
    return F.arrow_udf(shingle, "array<long>")


def divided(points: DataFrame, least: Fraction, region: int = REGION) -> DataFrame:
    """Divide regions of more than ``region`` sets (columns ``region``, ``node``, ``shingles``).

    A set joins the region of its nearest pivot and those of earlier pivots within
    twice the link distance more, so any two linked sets share one.  Where pivots
    lie too close together to divide a region, its sets are dealt into blocks and
    every two blocks meet instead.
    """
    reach = F.lit(2 * (1 - float(least)) + 1e-9)
    for _ in range(DIVISIONS):
        sizes = points.groupBy("region").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > region)
        if sizes.isEmpty():
            break
        pivots = points.join(sizes, "region").groupBy("region", "size").agg(F.array(*[
            F.min_by("shingles", F.xxhash64("node", F.lit(k))) for k in range(PIVOTS)]).alias("pivots"))
        away = F.transform("pivots", lambda p: 1 - F.size(F.array_intersect(p, "shingles")) / F.size(
            F.array_union(p, "shingles")))
        placed = points.join(pivots, "region", "left").withColumn("away", away)
        home = F.array_position("away", F.array_min("away")) - 1
        near = F.filter(F.transform("away", lambda d, k: F.when(
            (k <= home) & (d <= F.array_min("away") + reach), F.xxhash64("region", k))), lambda r: r.isNotNull())
        placed = stored(placed.select("region", "node", "shingles", "size", near.alias("near")), "regions")
        parts = placed.where("size is not null").select("region", "size", F.explode("near").alias("part"))
        useful = parts.groupBy("region", "size", "part").count().groupBy("region", "size").agg(
            (F.max("count") * 4 <= F.col("size") * 3).alias("useful")).drop("size")
        blocks = F.ceil(F.col("size") * 2 / region).cast("int")
        own = F.pmod(F.xxhash64("node"), blocks).cast("int")
        meetings = F.transform(F.array_remove(F.sequence(F.lit(0), blocks - 1), own),
                               lambda other: F.xxhash64("region", F.least(own, other), F.greatest(own, other)))
        target = F.when(F.col("size").isNull(), F.array("region")).when(F.col("useful"), F.col("near")).otherwise(meetings)
        points = stored(placed.join(useful, "region", "left").select(
            F.explode(target).alias("region"), "node", "shingles"), "regions")
    return points


def near_copies(docs: DataFrame, width: int = 5, least: Fraction = Fraction(8, 10), id_col: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Columns ``id_col``, ``text_hash``, ``n_shingles`` and ``component_id``, one row per row of ``docs``.

    ``component_id`` is the smallest id that links of a similarity of at least
    ``least`` reach.  Letters A to Z count as lower case.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
                       F.translate(text, UPPER, LOWER).alias("text"))
    sketched = stored(rows.select("id", "text_hash", word_hashes(F.col("text")).alias("hashes")).mapInArrow(
        _sketch(width), "id long, text_hash long, n_shingles long, node long, sketch binary, keys array<long>"),
        "sketches")
    own = F.struct(F.col("id").isNull(), "id", "text_hash")
    nodes = sketched.where("n_shingles > 0").groupBy("node").agg(
        F.min("id").alias("least_id"), F.min(own).alias("own"), F.min_by(F.struct("sketch", "keys"), own).alias("s"))
    cells = nodes.select("node", "s.sketch", F.explode("s.keys").alias("key"))
    families = components(cells.repartition("key").sortWithinPartitions("key").mapInArrow(_families, "a long, b long"))

    members = nodes.join(families, "node").select("node", F.col("root").alias("region"), F.col("own.id").alias("own_id"),
                                                  F.col("own.text_hash").alias("own_hash"))
    found = rows.join(members, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash")))
    points = stored(found.dropDuplicates(["node"]).select(
        "region", "node", _sets(width)(word_hashes(F.col("text"))).alias("shingles")), "regions")
    links = divided(points, least).repartition("region").sortWithinPartitions("region").mapInArrow(
        _region_links(least), "a long, b long")

    joined = nodes.select("node", "least_id").join(components(links), "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    smallest = joined.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labels = joined.join(smallest, "root").select("node", "component_id")
    return sketched.join(labels, (sketched["node"] == labels["node"]) & (F.col("n_shingles") > 0), "left").select(
        F.col("id").alias(id_col), "text_hash", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every document under four-word shingles and a similarity of 0.85."""
    docs = load(spark, tables_dir, "documents")
    return near_copies(docs, width=4, least=Fraction(85, 100)).select("doc_id", "n_shingles", "component_id")
