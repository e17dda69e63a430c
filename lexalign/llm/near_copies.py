"""Near-duplicate texts by a chosen-path set similarity join.

A text is its set of word shingles; two texts link when the sets' Jaccard similarity reaches a
threshold.  Minwise tokens stand for a set.  In each of several independent trees a node picks one
or two token positions and hands its texts down by their tokens there, so that similar texts stay
together with a known chance while others part.  Small nodes are compared exhaustively by their
tokens, which gives clusters of candidates.  Within clusters, links are decided on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexalign.llm.grouping import runs
from lexalign.llm.words import GOLDEN, WordHashes, mix, utf8, windows
from lexalign.operators.graph import connected_components, least_linked
from lexalign.session import reliable_checkpoint

TOKENS = 128
# With a similarity of 0.8 a pair stays together to the first leaves of a tree with a chance of 0.52,
# so ten trees miss one pair in 1,600.  Pairs of a larger group have more than one way to meet.
TREES = 10
FIRST_DEPTH, MORE_DEPTH, LAST_DEPTH = 5, 2, 7
LEAF = 128
# Estimates from 128 tokens stray by 0.035; candidates may fall short of the threshold by four times that.
MARGIN = 0.14
# A cluster above this size is compared in parts; some of its texts go to every part.
PART = 256
SHARED = 16
# Texts outside the main group of a cluster are compared block by block.  Every block more is a copy
# more of each of them, so blocks of large clusters hold more texts, up to so many bytes of shingles.
BLOCKS = 32
BLOCK_BYTES = 8 << 20


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles, sorted; a text of fewer words is one shingle, one without words has none."""
    return np.unique(windows(words, min(size, len(words)))) if len(words) else np.empty(0, np.uint64)


def minwise(shingle_set: np.ndarray) -> np.ndarray:
    """``TOKENS`` tokens; two sets agree in one with a chance equal to their similarity."""
    factors = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)
    least = np.full(TOKENS, np.iinfo(np.uint64).max)
    for k in range(0, len(shingle_set), 4096):
        least = np.minimum(least, (factors[:, None] * shingle_set[k : k + 4096]).min(axis=1))
    return (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)


def _digest(shingle_set: np.ndarray) -> bytes:
    return hashlib.blake2b(shingle_set.tobytes(), digest_size=16).digest()


def _sketch(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        sets = [shingles(hashes.of(text), size) for text in batch["content"]]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_shingles": [len(s) for s in sets],
            "name": [_digest(s) if len(s) else None for s in sets],
            "tokens": [minwise(s).tobytes() if len(s) else None for s in sets],
        })


def _descend(nodes: np.ndarray, rows: np.ndarray, tokens: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes that texts reach ``levels`` further down, with the texts' rows.

    A node has one branch, and one in four has two: 1.25 on average, the inverse of 0.8.
    """
    for _ in range(levels):
        below, who = [], []
        for branch in (0, 1):
            salted = mix((nodes ^ np.uint64(branch + 1)) * GOLDEN)
            going = np.flatnonzero(salted & np.uint64(3) == 0) if branch else np.arange(len(nodes))
            place = (salted[going] >> np.uint64(8)) % np.uint64(TOKENS)
            token = tokens[rows[going], place.astype(int)].astype(np.uint64)
            below.append(mix(salted[going] ^ (token + np.uint64(1)) * GOLDEN))
            who.append(rows[going])
        nodes, rows = np.concatenate(below), np.concatenate(who)
    return nodes, rows


def _tokens(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(-1, TOKENS)


def _plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        tokens, every = _tokens(batch["tokens"]), np.arange(len(batch))
        for tree in range(TREES):
            roots = np.full(len(batch), mix(np.array([tree + 1], np.uint64))[0])
            nodes, rows = _descend(roots, every, tokens, FIRST_DEPTH)
            yield pd.DataFrame({"node": nodes.view(np.int64), "no": batch["no"].to_numpy()[rows]})


def _grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        nodes, rows = _descend(batch["node"].to_numpy().view(np.uint64), np.arange(len(batch)), _tokens(batch["tokens"]), MORE_DEPTH)
        yield pd.DataFrame({"node": nodes.view(np.int64), "no": batch["no"].to_numpy()[rows]})


def _leaves(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node, no`` of texts that meet in small nodes, and links ``src, dst`` of those in nodes that never got small.

    Such a node is mostly one group of near copies.  All its texts are linked to one of them, so that
    they share a cluster and are compared there on their full sets.
    """
    sketches, depth, leaves = classes.select("no", "tokens"), FIRST_DEPTH, None
    reached = sketches.mapInPandas(_plant, "node long, no long")
    while True:
        reached = reliable_checkpoint(reached)
        sizes = reliable_checkpoint(reached.groupBy("node").agg(F.count("*").alias("n"), F.min("no").alias("least")).where("n > 1"))
        met = reached.join(sizes, "node")
        small, large = met.where(F.col("n") <= LEAF).select("node", "no"), met.where(F.col("n") > LEAF)
        leaves = small if leaves is None else leaves.unionByName(small)
        if depth >= LAST_DEPTH or sizes.where(F.col("n") > LEAF).isEmpty():
            return leaves, large.where("no != least").select(F.col("no").alias("src"), F.col("least").alias("dst"))
        reached = large.join(sketches, "no").select("node", "no", "tokens").mapInPandas(_grow, "node long, no long")
        depth += MORE_DEPTH


def _alike(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """Links that hold together the texts of a leaf whose tokens agree often enough."""
    out: list[pd.DataFrame] = []
    for group in runs(batches, ["node"]):
        if len(group) < 2:
            continue
        group = group.sort_values("no")  # leaves that share texts then mostly link them to the same one
        tokens = _tokens(group["tokens"])
        agree = (tokens[:, None] == tokens).sum(axis=2) >= least * TOKENS
        x, y = np.nonzero(np.triu(agree, 1))
        if len(x):
            no, to = group["no"].to_numpy(), least_linked(x, y, len(group))
            linked = np.flatnonzero(to != np.arange(len(to)))
            out.append(pd.DataFrame({"src": no[linked], "dst": no[to[linked]]}))
        if len(out) >= 1000:
            yield pd.concat(out)
            out = []
    if out:
        yield pd.concat(out)


def _near(sets: list[np.ndarray], side: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs that are similar enough; ``sets`` are in order of size.

    With texts on both sides only pairs across are looked for.  A text and one of at least its size
    have so much in common that the larger one holds some of any ``probes`` shingles of the smaller
    one.  The rarest are tried, so texts that only share a frame are never compared.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    names, every, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(every, kind="stable")]
    ends = np.cumsum(counts)
    probes = sizes + (-2 * percent * sizes) // (100 + percent) + 1
    across, mark, x, y = side.any() and not side.all(), np.zeros(len(names), np.int64), [], []
    for k in range(len(sets) - 1):
        own = every[starts[k] : starts[k + 1]]
        rare = own[np.argpartition(counts[own], probes[k] - 1)[: probes[k]]]
        rare = rare[counts[rare] > 1]
        if not len(rare):
            continue
        met = np.zeros(len(sets), bool)
        for name in rare:
            met[holders[ends[name] - counts[name] : ends[name]]] = True
        met[: k + 1] = False
        others = np.flatnonzero(met & (side != side[k]) if across else met)
        if not len(others):
            continue
        firsts = np.cumsum(sizes[others]) - sizes[others]
        places = np.repeat(starts[others] - firsts, sizes[others]) + np.arange(sizes[others].sum())
        mark[own] = 1
        common = np.add.reduceat(mark[every[places]], firsts)
        mark[own] = 0
        near = others[100 * common >= percent * (sizes[k] + sizes[others] - common)]
        x.append(np.full(len(near), k))
        y.append(near)
    none = [np.empty(0, np.int64)]
    return np.concatenate(x or none), np.concatenate(y or none)


def _confirm(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Links that hold together the texts of a part whose full sets are similar enough."""
    out: list[pd.DataFrame] = []
    for group in runs(batches, ["cluster", "part"]):
        if len(group) < 2:
            continue
        group = group.iloc[np.argsort(group["shingles"].map(len).to_numpy(), kind="stable")]
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        x, y = _near(sets, group["side"].to_numpy(bool), percent)
        no, to = group["no"].to_numpy(), least_linked(x, y, len(group))
        linked = np.flatnonzero(no != no[to])
        out.append(pd.DataFrame({"src": no[linked], "dst": no[to[linked]]}))
        if len(out) >= 1000:
            yield pd.concat(out)
            out = []
    if out:
        yield pd.concat(out)


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``wanted`` (``doc_id, name, no, cluster, n``) with the ``shingles`` of the named sets.

    A ``doc_id`` may stand for several texts; only the one with the right set is taken.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(hashes.of(text), size) for text in batch["content"]]
            right = [_digest(s) == name for s, name in zip(sets, batch["name"], strict=True)]
            yield batch[["no", "cluster", "n"]].assign(shingles=[s.tobytes() for s in sets])[right]

    texts = docs.select("doc_id", utf8("text").alias("content"))
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"])
    joined = texts.join(wanted, same).select("no", "cluster", "n", "name", "content")
    return joined.mapInPandas(build, "no long, cluster long, n long, shingles binary")


def _links(members: DataFrame, percent: int) -> DataFrame:
    grouped = members.select("cluster", "part", "no", "side", "shingles").repartition("cluster", "part").sortWithinPartitions("cluster", "part")
    return grouped.mapInPandas(lambda batches: _confirm(batches, percent), "src long, dst long")


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, group, least`` of every row; no group without words."""
    rows = reliable_checkpoint(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), utf8("text").alias("content"))
        .mapInPandas(lambda batches: _sketch(batches, shingle_words), "doc_id long, text_hash long, n_shingles long, name binary, tokens binary")
    )
    classes = reliable_checkpoint(
        rows.where("name is not null").groupBy("name").agg(F.min("doc_id").alias("doc_id"), F.first("tokens").alias("tokens"))
        .withColumn("no", F.monotonically_increasing_id())
    )
    clusters = reliable_checkpoint(_clusters(classes, percent / 100 - MARGIN))
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"))
    wanted = classes.select("no", "name", "doc_id").join(clusters.join(sizes, "cluster"), "no")
    sets = reliable_checkpoint(_full_sets(docs, wanted, shingle_words))
    groups = _linked_groups(sets, percent)
    named = classes.select("no", "name", "doc_id").join(groups, "no", "left").withColumn("group", F.coalesce("group", "no"))
    components = named.groupBy("group").agg(F.min("doc_id").alias("least"))
    return rows.drop("tokens").join(named.join(components, "group").select("name", "group", "least"), "name", "left").drop("name")


def _clusters(classes: DataFrame, least: float) -> DataFrame:
    """``no, cluster`` of texts whose tokens agree with another's in a share of ``least``, or that stay together in a large node."""
    leaves, links = _leaves(classes)
    met = leaves.join(classes.select("no", "tokens"), "no").repartition("node").sortWithinPartitions("node")
    alike = reliable_checkpoint(met.mapInPandas(lambda batches: _alike(batches, least), "src long, dst long").unionByName(links).distinct())
    return connected_components(alike.select(F.explode(F.array("src", "dst")).alias("id")), alike).toDF("no", "cluster")


def _linked_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``no, group`` of the texts of all clusters, by links between full sets."""
    members = sets.select(F.col("no").alias("id"))
    parts = F.ceil(F.col("n") / PART)
    every_part = F.sequence(F.lit(0), parts - 1)
    own_part = F.pmod(F.xxhash64("no"), parts)
    shared = F.pmod(F.xxhash64("no", F.lit(1)), F.col("n")) < SHARED
    first = sets.withColumns({"part": F.explode(F.when(shared, every_part).otherwise(F.array(own_part))), "side": F.lit(True)})
    links = reliable_checkpoint(_links(first, percent))
    groups = connected_components(members, links).toDF("no", "group")
    large = sets.where(F.col("n") > PART)
    if large.isEmpty():
        return groups
    more = reliable_checkpoint(_links(_block_pairs(large, groups), percent))
    return connected_components(members, links.unionByName(more)).toDF("no", "group")


def _block_pairs(large: DataFrame, groups: DataFrame) -> DataFrame:
    """``large`` with ``part`` and ``side``: what is outside a cluster's main group meets all of the cluster.

    The texts outside and those of the main group are cut into blocks.  A part is a block of texts
    outside with itself or with one other block, so its size is bounded and no pair meets twice.
    """
    placed = reliable_checkpoint(large.select("no", "cluster", F.length("shingles").alias("bytes")).join(groups, "no"))
    main = placed.groupBy("cluster", "group").agg(F.count("*").alias("m")).groupBy("cluster").agg(F.max_by("group", "m").alias("main"))
    placed = placed.join(main, "cluster").withColumn("outside", F.col("group") != F.col("main"))

    def blocks(these: Column) -> Column:
        few = F.least(F.ceil(F.count_if(these) / PART), F.lit(BLOCKS))
        return F.greatest(few, F.ceil(F.sum(F.when(these, F.col("bytes")).otherwise(0)) / BLOCK_BYTES))

    cut = placed.groupBy("cluster").agg(blocks(F.col("outside")).alias("q"), blocks(~F.col("outside")).alias("p")).where("q > 0")
    own = F.when(F.col("outside"), F.pmod(F.xxhash64("no"), F.col("q"))).otherwise(F.col("q") + F.pmod(F.xxhash64("no"), F.col("p")))
    last = F.when(F.col("outside"), F.col("q") + F.col("p")).otherwise(F.col("q")) - 1
    blocked = placed.join(cut, "cluster").select("no", own.alias("own"), last.alias("last"), (F.col("q") + F.col("p")).alias("every"))
    met = large.join(blocked, "no").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    return met.withColumns({
        "part": F.least("own", "other") * F.col("every") + F.greatest("own", "other"),
        "side": F.col("own") <= F.col("other"),
    })


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``doc_id, text``.

    Texts link when their common shingles are at least ``percent`` hundredths of all their
    shingles.  ``component_id`` is the least ``doc_id`` reachable by links.  A text that is null or
    has no words links with nothing, not even with another such text.  Texts with equal sets are
    compared once.  Repeated rows each keep a row; a null ``doc_id`` is never a component's name
    unless it has no other.
    """
    return (
        _grouped(docs, shingle_words, percent)
        .select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the least id.

    Of repeated rows one stays.  Texts without words are in no group and all stay.  Columns may have any
    names.
    """
    rows = reliable_checkpoint(_grouped(docs, shingle_words, percent).where("group is not null"))
    alike = rows.groupBy("group", "doc_id", "text_hash").agg(F.count("*").alias("n"))
    first = alike.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "n")).alias("first"))
    marked = alike.join(first, "group").withColumn(
        "stays", F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_hash") == F.col("text_hash"))
    )
    texts = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))

    def same(other: DataFrame) -> Column:
        return texts["doc_id"].eqNullSafe(other["doc_id"]) & (texts["text_hash"] == other["text_hash"])

    gone = marked.where("not stays or n > 1")
    repeated = marked.where("stays and n > 1")
    once = texts.join(gone, same(gone), "left_anti")
    return once.unionByName(texts.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text_hash"])).select("row.*")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents, by shingles of two words."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=2)
