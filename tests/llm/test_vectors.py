"""Centroid clusters and hard negatives against brute force on whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import centroids, hard_negatives
from marketlake.llm.centroids import cluster_vectors
from marketlake.llm.hard_negatives import mine_negatives

VECTORS = "vec_id long, embedding array<double>, label int, cluster string, score string"


def made_vectors(n, width, seed):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, width))
    return [(i, [float(x) for x in centres[i % 6] + rng.standard_normal(width) * 0.4], i % 3, "x", "y") for i in range(n)]


def whole(vector, scale):
    return [math.floor(scale * x) for x in vector]


def lloyd(rows, k, rounds, seed):
    """The same clusters with Python's own numbers."""
    points = {i: whole(v, 1024) for i, v, *_ in rows}
    order = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centres = [points[i] for i in order[:k]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), j) for j, c in enumerate(centres))

    for _ in range(rounds):
        groups = [[] for _ in centres]
        for p in points.values():
            groups[nearest(p)[1]].append(p)
        centres = [[sum(column) // len(g) for column in zip(*g, strict=True)] if g else c for g, c in zip(groups, centres, strict=True)]
    return {i: nearest(p) for i, p in points.items()}, centres


@pytest.mark.parametrize("rounds", [1, 6])
def test_clusters_match_brute_force(spark, monkeypatch, rounds):
    monkeypatch.setattr(centroids, "COLUMNS", 5)
    monkeypatch.setattr(centroids, "CHUNK_ROWS", 16)
    rows = made_vectors(150, 12, 1)
    odd = [(900, None, 1), (901, [1.0] * 11, 1), (902, [None] * 12, 1), (903, [float("nan")] * 12, 1), (904, [1e300] * 12, 1)]
    table = spark.createDataFrame([*rows, *((*r, "x", "y") for r in odd)], VECTORS).repartition(5)
    got = {r["vec_id"]: r for r in cluster_vectors(table, 5, rounds, 12, seed="s").collect()}
    expected, centres = lloyd(rows, 5, rounds, "s")
    assert {i: (r["distance"], r["cluster"]) for i, r in got.items()} == expected
    for r in got.values():
        assert r["cluster_inertia"] == sum(d for d, c in expected.values() if c == r["cluster"])
        assert r["inertia"] == sum(d for d, _ in expected.values())
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()


def test_clusters_of_few_repeated_and_no_rows(spark):
    rows = [(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = cluster_vectors(table, 8, 3, 2).collect()
    assert sorted((r["vec_id"] or 0, r["cluster"], r["distance"]) for r in got) == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert cluster_vectors(table.where("vec_id = 5"), 8, 3, 2).count() == 0


def brute_negatives(rows, anchors, positives, negatives):
    points = {i: (label, whole(v, 256)) for i, v, label, *_ in rows}
    found = []
    for a in anchors:
        label, v = points[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i) for i, (_, w) in points.items() if i != a)
        near = [(-s, i) for s, i in scored if points[i][0] == label][:positives]
        for score, p in near:
            far = [(-s, i) for s, i in scored if points[i][0] != label and 30 * score <= -100 * s <= 90 * score][:negatives]
            found += [(a, p, rank, i, score, s) for rank, (s, i) in enumerate(far, 1)]
    return sorted(found)


@pytest.mark.parametrize("bucket", [7, 4096])
def test_negatives_match_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 10)
    rows = made_vectors(240, 6, 2)
    rows += [(i + 1000, v, (label + 1) % 3, "x", "y") for i, v, label, *_ in rows[:60]]  # ties
    rows += [(2000, [0.0] * 6, 0, "x", "y"), (2010, [100.0] * 6, 1, "x", "y")]
    odd = [(3000, None, 1), (3010, [None] * 6, 1), (3020, [float("inf")] * 6, 1), (3030, rows[0][1], None), (None, rows[0][1], 0)]
    table = spark.createDataFrame([*rows, *((*r, "x", "y") for r in odd), rows[3]], VECTORS)
    got = mine_negatives(table, F.col("vec_id") % 10 == 0, positives=4, negatives=6).collect()
    expected = brute_negatives(rows, [r[0] for r in rows if r[0] % 10 == 0], 4, 6)
    assert sorted(tuple(r) for r in got) == expected and len(expected) > 300


def test_no_anchors_and_no_rows(spark):
    table = spark.createDataFrame(made_vectors(20, 4, 3), VECTORS)
    assert mine_negatives(table, F.lit(False)).count() == 0
    assert mine_negatives(table.where("vec_id < 0"), F.col("vec_id") % 10 == 0).count() == 0
