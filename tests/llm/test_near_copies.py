from __future__ import annotations

import itertools
import random

import pytest

from lexalign.llm import near_copies as nc
from tests.llm.rows import ODD, documents, prose


def shingle_set(text: str | None, size: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def expected(rows: list[tuple], size: int) -> list[tuple]:
    """Groups by comparing every two texts."""
    sets, group = [shingle_set(text, size) for _, text in rows], list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = group[a], group[b]
            group = [new if g == old else g for g in group]
    out = []
    for k, (doc, _) in enumerate(rows):
        ids = [d for (d, _), g in zip(rows, group, strict=True) if g == group[k] and d is not None]
        out.append((doc, len(sets[k]), min(ids, default=None)))
    return sorted(out, key=str)


def edited(text: str, changes: int, seed: int) -> str:
    pick, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, size):
    base = [prose(k, 120) for k in range(12)]
    rows = [(100 + k, text) for k, text in enumerate(base)]
    rows += [(200 + k, edited(base[k % 6], k % 9, k)) for k in range(90)]
    rows += [(10, base[0].upper()), (11, base[1]), *ODD]
    found = nc.near_copies(documents(spark, rows), size).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == expected(rows, size)


def test_clusters_compared_in_parts_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(nc, "PART", 20)
    base = prose(1, 150)
    rows = [(k, edited(base, k % 14, k)) for k in range(150)]
    found = nc.near_copies(documents(spark, rows), 2).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == expected(rows, 2)


def test_no_pair_is_lost_in_nodes_that_stay_large(spark, monkeypatch):
    monkeypatch.setattr(nc, "LEAF", 1)
    rows = [(k, f"{prose(k // 2, 100)}{' more' * (k % 2)}") for k in range(60)]
    found = nc.near_copies(documents(spark, rows), 2).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == expected(rows, 2)


def test_texts_that_share_a_frame_are_compared_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(nc, "PART", 20)
    largest, links = [], nc._links

    def measured(members, percent):
        largest.append(members.groupBy("cluster", "part").count().agg({"count": "max"}).first()[0])
        return links(members, percent)

    monkeypatch.setattr(nc, "_links", measured)
    frame = prose(1, 300)
    rows = [(k, f"{frame} {prose(100 + k - k % 10 // 9, 50, 'own')}{' more' * (k % 10 // 9)}") for k in range(200)]
    found = nc.near_copies(documents(spark, rows), 2).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == expected(rows, 2)
    assert len(largest) == 2 and max(largest) <= 80


def test_one_row_of_each_group_stays(spark):
    base = prose(3, 100)
    rows = [(7, base), (7, base), (8, base + " more"), (9, prose(4, 100)), (1, None), (2, "")]
    docs = documents(spark, rows)
    kept = nc.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 7, 9]
    assert nc.without_near_copies(docs.limit(0)).count() == 0


def test_no_near_copy_stays_from_nodes_that_stay_large(spark, monkeypatch):
    monkeypatch.setattr(nc, "LEAF", 1)
    rows = [(k, f"{prose(k // 2, 100)}{' more' * (k % 2)}") for k in range(60)]
    assert sorted(r.doc_id for r in nc.without_near_copies(documents(spark, rows)).collect()) == list(range(0, 60, 2))
