"""Connected components of an edge table by alternating large-star and small-star rounds.

Each round is a few joins and ``groupBy`` aggregations (Kiveris, Lattanzi, Mirrokni, Rastogi
and Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC 2014).  A large-star
step links every neighbour larger than a node to the least node of its neighbourhood; a
small-star step links a node and its smaller neighbours to the least of them.  The edges
converge to one star per component, centred on its least node, in a number of rounds that
grows with the logarithm of the node count rather than with the graph's diameter, so a long
chain of near-duplicates converges as fast as a clique.  Edges are checkpointed every round
so the lineage stays one round deep.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexalign.session import reliable_checkpoint

EDGES_PER_PARTITION = 50_000


def _large_star(edges: DataFrame) -> DataFrame:
    """``(v, m(u))`` for every neighbour ``v > u`` of every node ``u``; m = least of N(u) and u."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("_m"))
    return (
        both.join(least, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node ``u`` and its smaller neighbours all linked to the least of them."""
    oriented = edges.select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    ).where(F.col("u") != F.col("v"))
    least = oriented.groupBy("u").agg(F.min("v").alias("_m"))
    spokes = (
        oriented.join(least, "u")
        .where(F.col("v") != F.col("_m"))
        .select(F.col("v").alias("src"), F.col("_m").alias("dst"))
    )
    return spokes.unionByName(least.select(F.col("u").alias("src"), F.col("_m").alias("dst"))).distinct()


def _signature(edges: DataFrame) -> tuple[int, int | None, int | None]:
    """Equal for equal edge sets; different ones agree with a chance of about 2**-128."""
    row = edges.agg(
        F.count("*"), F.bit_xor(F.xxhash64("src", "dst")), F.bit_xor(F.xxhash64("dst", "src", F.lit(1)))
    ).first()
    return tuple(row)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes`` (``id``) and undirected ``edges`` (``src``, ``dst``) to ``id, component``.

    ``component`` is the least ``id`` of the node's component.  Every edge end must be a node.
    """
    current = reliable_checkpoint(
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    seen = _signature(current)
    while True:
        # The edge count hardly grows, so the last one tells how many partitions the next edges fill.
        partitions = 1 + seen[0] // EDGES_PER_PARTITION
        current = reliable_checkpoint(_small_star(_large_star(current)).coalesce(partitions))
        before, seen = seen, _signature(current)
        if seen == before:
            break
    # At convergence every non-centre node has one edge, to its component's least node.
    return (
        nodes.select("id")
        .distinct()
        .join(current.withColumnRenamed("src", "id"), "id", "left")
        .select("id", F.coalesce(F.col("dst"), F.col("id")).alias("component"))
    )


def least_linked(x: np.ndarray, y: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` things the least one reachable by the links ``x``-``y``."""
    group = np.arange(count)
    while True:
        new = group.copy()
        least = np.minimum(group[x], group[y])
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        new = new[new]
        if (new == group).all():
            return group
        group = new
