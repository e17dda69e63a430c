"""The pruned similarity joins against the cosines of all pairs."""

from __future__ import annotations

import random

import pytest
from lexalign.operators.similarity import threshold_join, top_join


def unit_vectors(count: int, seed: int, near: list[dict] | None = None) -> list[dict]:
    """Vectors over 60 terms, frequent ones more often; some are close to one of ``near``."""
    pick, out = random.Random(seed), []
    for k in range(count):
        vector = {pick.choice(range(pick.randint(1, 60))): pick.random() + 0.1 for _ in range(pick.randint(1, 12))}
        if near and k % 2:
            vector = dict(pick.choice(near)) | {pick.randrange(60): 0.2 * pick.random()}
        length = sum(w * w for w in vector.values()) ** 0.5
        out.append({t: w / length for t, w in vector.items()})
    return out


@pytest.fixture(scope="module")
def sides(spark):
    left = unit_vectors(40, 1)
    right = unit_vectors(200, 2, left)
    df = {t: sum(t in v for v in left + right) for t in range(60)}

    def table(vectors, key):
        rows = [(0, k, str(t), df[t], w) for k, v in enumerate(vectors) for t, w in v.items()]
        return spark.createDataFrame(rows, f"part int, {key} long, term string, df long, weight double")

    scores = {(i, j): sum(w * b.get(t, 0.0) for t, w in a.items()) for i, a in enumerate(left) for j, b in enumerate(right)}
    return table(left, "l"), table(right, "r"), scores


def found(pairs) -> dict:
    rows = pairs.collect()
    out = {(r["l"], r["r"]): round(r["cosine_score"], 9) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.7, 0.9])
def test_threshold_join_keeps_every_pair(sides, threshold):
    left, right, scores = sides
    wanted = {k: round(s, 9) for k, s in scores.items() if s >= threshold - 1e-9}
    assert wanted
    assert found(threshold_join(left, right, ["part"], "l", "r", threshold)) == wanted
    assert found(threshold_join(left, right, ["part"], "l", "r", threshold, "df", "df")) == wanted


@pytest.mark.parametrize("top", [1, 5, 150])
def test_top_join_equals_the_sorted_scores(sides, top):
    left, right, scores = sides
    wanted = set()
    for i in range(40):
        ranked = sorted((-round(s, 9), j) for (a, j), s in scores.items() if a == i and s > 0)[:top]
        wanted |= {(i, j, k + 1) for k, (_, j) in enumerate(ranked)}
    assert {(r["l"], r["r"], r["position"]) for r in top_join(left, right, ["part"], "l", "r", top).collect()} == wanted
