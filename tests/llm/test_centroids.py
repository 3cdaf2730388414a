"""Clusters of integer vectors against a plain loop over all vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from ledgerlens.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, v int"


def _plain(rows, k, rounds, dimensions, seed):
    kept = []
    for vec_id, vector, *_ in rows:
        if vector is not None and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((vec_id, [math.floor(1024 * float(np.float32(x))) for x in vector]))
    first = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in first[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[near(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(vec_id, *near(v)) for vec_id, v in kept]
    per_cluster = [sum(d for _, d, c in found if c == n) for n in range(len(centroids))]
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, c, d, per_cluster[c], sum(per_cluster), hashes[c]) for i, d, c in found}


def test_same_clusters_as_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(i % 5, 1.5) for _ in range(6)], "clash", 1) for i in range(300)]
    odd = [None, [], [1.0] * 5, [1.0] * 7, [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows += [(300 + i, v, None, None) for i, v in enumerate(odd)]
    # Equal vectors, and one far away.
    rows += [(400 + i, [0.5] * 6, None, None) for i in range(60)] + [(500, [-900.0] * 6, None, None)]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), k=4, rounds=6, dimensions=6)
    assert {tuple(r) for r in got.collect()} == _plain(rows, 4, 6, 6, "3")
    assert got.count() == 361


def test_few_vectors_and_repeated_rows(spark):
    rows = [(1, [0.0, 1.0], "x", 1), (1, [0.0, 1.0], "x", 1), (None, [3.0, 3.0], "x", 1)]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=8, rounds=2, dimensions=2).collect()
    assert sorted((r["vec_id"] or 0, r["distance"]) for r in got) == [(0, 0), (1, 0), (1, 0)]
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
