"""Clusters against the same rounds in plain Python."""

from __future__ import annotations

import hashlib
import math
import random

from lexalign.llm.integer_clusters import cluster_vectors


def plain_clusters(rows: list[tuple], count: int = 16, rounds: int = 3) -> list[tuple]:
    whole = [(k, [math.floor(64 * x) for x in v]) for k, v in rows]
    first = sorted(whole, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:count]]

    def best(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members: dict[int, list] = {}
        for _, v in whole:
            members.setdefault(best(v)[1], []).append(v)
        centroids = [[sum(c) // len(members[k]) for c in zip(*members[k], strict=True)] if k in members else c for k, c in enumerate(centroids)]
    found = [(key, *best(v)) for key, v in whole]
    total = sum(d for _, d, _ in found)
    return sorted((str(key), k, d, sum(e for _, e, j in found if j == k), total, centroids[k]) for key, d, k in found)


def test_clusters_equal_plain_rounds(spark):
    pick = random.Random(1)
    centres = [[pick.gauss(0, 0.3) for _ in range(64)] for _ in range(9)]
    rows = [(k, [c + pick.gauss(0, 0.05) for c in centres[k % 9]]) for k in range(200)]
    rows += [(7, rows[7][1]), (300, rows[3][1]), (None, rows[5][1])]
    odd = [(400, None), (401, []), (402, [0.1] * 63), (403, [None] * 64), (404, [math.nan] * 64), (405, [math.inf] + [0.0] * 63)]
    found = cluster_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id", "embedding").collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == plain_clusters(rows)


def test_fewer_vectors_than_clusters(spark):
    few = spark.createDataFrame([(1, [0.5] * 64), (2, [0.5] * 64)], "vec_id long, embedding array<float>")
    assert [tuple(r)[2:5] for r in cluster_vectors(few, "vec_id", "embedding").collect()] == [(0, 0, 0)] * 2
    assert cluster_vectors(few.limit(0), "vec_id", "embedding").collect() == []
