"""Connected components on small graphs built here, against a plain Python union-find."""

from __future__ import annotations

import random

import pytest

from lexalign.operators.graph import connected_components


def components_by_union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


GRAPHS = {
    # A long chain, whose diameter is far above the number of rounds the method needs.
    "chain": (list(range(300)), [(i, i + 1) for i in range(299)]),
    # Odd rows: repeated edges, self-loops, reversed edges and isolated nodes.
    "odd": ([1, 2, 3, 4, 5, 9, 10], [(2, 1), (1, 2), (2, 2), (3, 2), (5, 4), (4, 5)]),
    "random": (list(range(200)), None),
}
_rng = random.Random(7)
GRAPHS["random"] = (list(range(200)), [(_rng.randrange(200), _rng.randrange(200)) for _ in range(150)])


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_components_match_union_find(spark, name):
    nodes, edges = GRAPHS[name]
    node_df = spark.createDataFrame([(n,) for n in nodes], "id bigint")
    edge_df = spark.createDataFrame(edges or [(0, 0)], "src bigint, dst bigint")
    got = {r.id: r.component for r in connected_components(node_df, edge_df).collect()}
    assert got == components_by_union_find(nodes, edges or [(0, 0)])
