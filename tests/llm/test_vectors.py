"""Vector clusters and hard negatives against brute force, with ties, odd rows and hot labels."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from flowkit.llm import hard_negatives as mining
from flowkit.llm.clusters import VantageTree, cluster_vectors
from flowkit.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, cluster int, rank int"


def table(spark, vectors, labels=None, extra=()):
    rows = [(i, [float(x) for x in v], int(labels[i]) if labels is not None else 0, 7, 7) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + list(extra), SCHEMA)


def odd_rows(width: int) -> list[tuple]:
    good = [0.5] * width
    return [(1000, None, 1, None, None), (1100, good[1:] + [None], 1, None, None), (1200, good[1:] + [math.nan], 1, 1, 1),
            (1300, good[1:] + [math.inf], 1, None, None), (1400, [], None, None, None)]


def test_tree_finds_the_nearest_of_any_centroids():
    rng = np.random.default_rng(3)
    for size, spread in ((1, 5), (2, 3), (16, 2), (40, 2), (40, 100)):
        centroids, points = rng.integers(-spread, spread, (size, 4)), rng.integers(-spread, spread, (500, 4))
        distance = np.square(points[:, None] - centroids).sum(axis=2)
        cluster, best = VantageTree(centroids).nearest(points)
        assert (cluster == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


@pytest.mark.parametrize("values", [3, 1000])
def test_clusters_equal_brute_force(spark, values):
    """With few different values most vectors are equally far from several centroids."""
    rng = np.random.default_rng(5)
    vectors = (rng.integers(-values, values, (400, 8)) / 64).astype(np.float32)
    got = {r.vec_id: r for r in cluster_vectors(table(spark, vectors, extra=odd_rows(8)), 6, 3, 8, 64).collect()}
    points = np.floor(vectors.astype(float) * 64).astype(int)
    first = sorted(range(400), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:6]
    centroids = points[first]
    for _ in range(3):
        nearest = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
        centroids = np.array([points[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any()
                              else centroids[k] for k in range(6)])
    distance = np.square(points[:, None] - centroids).sum(axis=2)
    nearest, least = distance.argmin(axis=1), distance.min(axis=1)
    assert len(got) == 400
    for i, row in got.items():
        assert (row.cluster, row.distance, row.centroid) == (nearest[i], least[i], centroids[nearest[i]].tolist())
        assert (row.cluster_inertia, row.inertia) == (least[nearest == nearest[i]].sum(), least.sum())


def test_clusters_of_few_or_no_vectors(spark):
    assert cluster_vectors(table(spark, [], extra=odd_rows(8)), width=8).count() == 0
    same = cluster_vectors(table(spark, [[1.0] * 8] * 3), width=8).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in same] == [(0, 0, 0)] * 3


def brute_force(vectors, labels, every, share=80, scale=256):
    points = np.floor(np.asarray(vectors, dtype=np.float32).astype(float) * scale).astype(int)
    out = []
    for a in range(0, len(points), every):
        score = points @ points[a]
        order = sorted((i for i in range(len(points)) if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            hard = [i for i in order if labels[i] != labels[a]
                    and share * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            out += [(a, p, rank + 1, i, score[p], score[i]) for rank, i in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("kind", ["spread", "clustered", "ties"])
def test_hard_negatives_equal_brute_force(spark, kind, monkeypatch):
    monkeypatch.setattr(mining, "MEMBERS", 4)
    monkeypatch.setattr(mining, "STEP", 16)
    rng = np.random.default_rng(7)
    vectors = {"spread": lambda: rng.standard_normal((600, 6)),
               "clustered": lambda: rng.standard_normal((5, 6))[rng.integers(0, 5, 600)] + rng.normal(0, .05, (600, 6)),
               "ties": lambda: rng.integers(-1, 2, (600, 6)) / 2}[kind]().astype(np.float32)
    labels = np.where(rng.random(600) < .4, 0, rng.integers(0, 4, 600))
    got = hard_negatives(table(spark, vectors, labels, odd_rows(6)), every=20, block=12)
    assert sorted(map(tuple, got.collect())) == brute_force(vectors, labels, 20)


def test_shared_lists_end_early():
    """With tight clusters of anchors most of the list is never compared."""
    rng = np.random.default_rng(1)
    centre = np.eye(8)[:2] * 1000
    vectors = np.floor(np.concatenate([centre[i % 2] + rng.normal(0, 5, (1, 8)) for i in range(20_000)]))
    ids, labels = np.arange(20_000), np.zeros(20_000, np.int64)
    low = np.full((4, 1), mining.NEVER)
    search = mining.Search(ids[:8:2], labels[:8:2], vectors[:8:2], low, -low, True, 5)
    compared = []
    inner = search._compare
    search._compare = lambda members, rows, *rest: (compared.append(len(rows)), inner(members, rows, *rest))
    search.add(ids, labels, vectors)
    assert sum(compared) < 15_000


def test_vectors_of_other_lengths_repeats_and_none(spark):
    rows = [(0, [1.0, 1.0], 1, 0, 0)] * 2 + [(1, [1.0], 1, 0, 0), (2, [.9, 0.0, 5.0], 2, 0, 0), (2, [.9, 0.0, 5.0], 2, 0, 0)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert hard_negatives(spark.createDataFrame(odd_rows(2), SCHEMA)).count() == 0
