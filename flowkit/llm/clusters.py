"""Clusters of vectors around centroids, with every assignment exact.

Components become integers, so distances, sums and ties do not depend on
rounding or on how Spark splits the table.  In each round the centroids are
arranged in a vantage-point tree that every task gets.  A vector looks at the
most promising part of the tree first and leaves out parts that are certain
to hold no centroid as near as the best one found.

Vectors that are null, have another number of components, or hold a null, a
NaN or an infinity take no part.  Repeated rows each count.  A table without
usable vectors gives no rows; one with fewer vectors than clusters gives as
many clusters as vectors.  Other columns of the table are ignored.  A component
beyond 2.9 million is refused, because its squared distances would not fit a long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.session import ship_package
from flowkit.tables import load, stored

LEAF = 2
LARGEST = 1.9e8


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole, F.lit(False))


def scaled(column: pa.Array, scale: int) -> np.ndarray:
    """One row of integers, floor(scale * x), for each of a column's vectors of equal length."""
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if flat.size and np.abs(flat).max() > LARGEST:
        raise ValueError("a component is too large for exact distances")
    return flat.astype(np.int64).reshape(len(column), -1 if len(column) else 0)


@dataclass
class Node:
    """Centroids that are compared directly, and child nodes with their distances from the first of these."""

    centroids: list[int]
    children: list[tuple[int, float, float]]


class VantageTree:
    """Finds the nearest centroid of each vector; of equally near ones the smallest number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.nodes: list[Node] = []
        self._grow(np.arange(len(centroids)))

    def _grow(self, members: np.ndarray) -> int:
        """Add the subtree of ``members`` and return its place among the nodes."""
        place = len(self.nodes)
        if len(members) <= LEAF:
            self.nodes.append(Node(members.tolist(), []))
            return place
        vantage, rest = members[0], members[1:]
        node = Node([int(vantage)], [])
        self.nodes.append(node)
        far = np.sqrt(self._distances(self.centroids[rest], vantage))
        order = np.argsort(far, kind="stable")
        for part in np.array_split(order, 2):
            if len(part):
                node.children.append((self._grow(rest[part]), far[part].min(), far[part].max()))
        return place

    def _distances(self, vectors: np.ndarray, centroid: int) -> np.ndarray:
        return np.square(vectors - self.centroids[centroid]).sum(axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The centroid of each vector and the squared distance to it.

        ``bounds`` holds, for each vector, the least distance that a centroid
        below each waiting node can have.  Every vector takes its own best node
        next, and stops when that bound exceeds its best distance.  The bound is
        lowered by more than its rounding error, and equality goes on, so ties
        are always seen.
        """
        rows = np.arange(len(vectors))
        bounds = np.full((len(vectors), len(self.nodes)), np.inf)
        bounds[:, 0] = 0
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        cluster = np.full(len(vectors), len(self.centroids))
        while len(rows):
            node_of = bounds[rows].argmin(axis=1)
            bound_of = bounds[rows, node_of]
            going = np.isfinite(bound_of) & (bound_of <= np.sqrt(best[rows]))
            rows, node_of, bound_of = rows[going], node_of[going], bound_of[going]
            for place in np.unique(node_of):
                here, least = rows[node_of == place], bound_of[node_of == place]
                bounds[here, place] = np.inf
                node = self.nodes[place]
                for number in node.centroids:
                    distance = self._distances(vectors[here], number)
                    nearer = (distance < best[here]) | (distance == best[here]) & (number < cluster[here])
                    best[here[nearer]], cluster[here[nearer]] = distance[nearer], number
                if node.children:
                    away = np.sqrt(distance)
                    for child, low, high in node.children:
                        gap = np.maximum(low - away, away - high) - 1e-9 * (1 + away + high)
                        bounds[here, child] = np.maximum(least, gap)
        return cluster, best


def first_centroids(vectors: DataFrame, clusters: int, seed: int, scale: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "embedding").select("embedding").limit(clusters).toArrow()
    return scaled(rows["embedding"].combine_chunks(), scale)


def moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """The centroids after one round: each becomes the floored mean of its vectors, if it has any."""
    size, width = centroids.shape
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(size, np.int64), np.zeros((size, width), np.int64)
        for batch in batches:
            points = scaled(batch["embedding"], scale)
            cluster, _ = tree.value.nearest(points)
            count += np.bincount(cluster, minlength=size)
            np.add.at(total, cluster, points)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
            ["cluster", "count", "total"])

    parts = vectors.select("embedding").mapInArrow(sums, "cluster long, count long, total array<long>")
    means = parts.groupBy("cluster").agg(F.sum("count"), *[F.sum(F.col("total")[i]) for i in range(width)]).collect()
    tree.destroy()
    out = centroids.copy()
    for cluster, count, *total in means:
        out[cluster] = [value // count for value in total]
    return out


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64,
                    seed: int = 1) -> DataFrame:
    """Assign the vectors of ``vectors`` (``vec_id``, ``embedding``) to ``clusters`` centroids.

    Returns ``vec_id``, its ``cluster``, the squared ``distance`` to the centroid, the summed distances of
    the cluster (``cluster_inertia``) and of all (``inertia``), and the ``centroid`` itself.  Distances
    are between vectors of floor(scale * component).
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.where((F.size("embedding") == width) & usable(F.col("embedding"))).select("vec_id", "embedding")
    centroids = first_centroids(vectors, clusters, seed, scale)
    columns = "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).join(
            spark.createDataFrame([], columns), "cluster").select(
            "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
    for _ in range(rounds):
        centroids = moved(vectors, centroids, scale)
    tree = spark.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = tree.value.nearest(scaled(batch["embedding"], scale))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    assigned = stored(vectors.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "clusters")
    tree.destroy()
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in sorted(inertia)]
    return assigned.join(F.broadcast(spark.createDataFrame(rows, columns)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every usable vector of ``embeddings`` with its cluster and a hash of the cluster's centroid."""
    found = cluster_vectors(load(spark, root, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
