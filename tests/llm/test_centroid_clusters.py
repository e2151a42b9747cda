"""Centroid clustering against plain loops over exact integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from storeledger.llm.centroid_clusters import OrchardSearch, centroid_clusters, with_inertia


def plain_clusters(rows: list[tuple], clusters: int, rounds: int, dimensions: int) -> tuple[dict, list]:
    kept = {
        i: [math.floor(64 * x) for x in v]
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v)
    }
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for v in kept.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return {i: nearest(v) for i, v in kept.items()}, centroids


@pytest.fixture(scope="module")
def vectors(spark):
    rng = random.Random(2)
    centres = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in centres[i % 5]]) for i in range(400)]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in rows]
    odd = [None, [], [1.0] * 5, [1.0] * 7, [0.1, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, [3e38] * 6]
    # Copies of one vector make ties between equal centroids.
    rows += [(500 + i, v) for i, v in enumerate(odd)] + [(600 + i, [0.5] * 6) for i in range(60)]
    return rows, spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, cluster string")


@pytest.mark.parametrize("clusters", [1, 9, 40])
def test_clusters_equal_plain_loops(vectors, clusters):
    rows, table = vectors
    expected, centroids = plain_clusters(rows, clusters, 3, 6)
    assignment, found = centroid_clusters(table, clusters=clusters, rounds=3, dimensions=6)
    assert found.tolist() == centroids
    result = with_inertia(assignment, found).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in result} == expected
    for r in result:
        assert r.inertia == sum(d for d, _ in expected.values())
        assert r.cluster_inertia == sum(d for d, c in expected.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_search_equals_all_comparisons():
    rng = np.random.default_rng(4)
    centroids, points = rng.integers(-6, 6, (50, 3)), rng.integers(-8, 8, (3000, 3))
    apart = ((points[:, None] - centroids[None]) ** 2).sum(-1)
    nearest, distance = OrchardSearch(centroids)(points)
    assert (nearest == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, None)], "vec_id bigint, embedding array<float>")
    assignment, centroids = centroid_clusters(table)
    assert with_inertia(assignment, centroids).collect() == [] and len(centroids) == 0
