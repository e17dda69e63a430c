"""Benchmark decontamination by greedy string tiling.

A benchmark item and a document share tiles: runs of the same words in both, none overlapping.
Tiles are taken longest first, so a passage whose sentences were put in another order is still
covered.  Candidates come from Karp-Rabin hashes of every ``min_tile`` words; neighbouring hits on
one diagonal join to the longest runs.  An item counts as leaked when tiles cover enough of it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexalign.llm.words import WordHashes, utf8, windows

MIN_TILE = 5
MIN_COVERAGE = 0.8
# Words of benchmark text that one pass over the documents looks for.
BLOCK_WORDS = 2_000_000


class Seeds(NamedTuple):
    """Windows of a block of items, in order of their hashes."""

    hashes: np.ndarray
    first: np.ndarray  # of each hash in item and position; one entry more than hashes
    item: np.ndarray
    position: np.ndarray
    sizes: np.ndarray
    ids: list


def seeds_of(items: list[tuple[int, np.ndarray]], min_tile: int) -> Seeds:
    hashes = [windows(words, min_tile) for _, words in items]
    counts = [len(h) for h in hashes]
    item = np.repeat(np.arange(len(items)), counts)
    position = np.concatenate([np.arange(n) for n in counts])
    every = np.concatenate(hashes)
    order = np.argsort(every, kind="stable")
    unique, first = np.unique(every[order], return_index=True)
    return Seeds(unique, np.append(first, len(every)), item[order], position[order], np.array([len(w) for _, w in items]), [i for i, _ in items])


def _tiled(runs: list[tuple[int, int, int]], size: int, min_tile: int) -> int:
    """Words of an item under tiles; ``runs`` are (length, start in item, start in document)."""
    queue = [(-n, i, j) for n, i, j in runs]
    heapq.heapify(queue)
    marked, taken = np.zeros(size, bool), []
    while queue and not marked.all():
        n, i, j = heapq.heappop(queue)
        free = ~marked[i : i - n]
        for a, b in taken:
            free[max(0, a - j) : max(0, b - j)] = False
        edges = np.flatnonzero(np.diff(np.concatenate([[0], free, [0]])))
        if len(edges) == 2 and edges[1] - edges[0] == -n:
            marked[i : i - n] = True
            taken.append((j, j - n))
            continue
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if b - a >= min_tile:
                heapq.heappush(queue, (a - b, i + a, j + a))
    return int(marked.sum())


def overlaps(words: np.ndarray, seeds: Seeds, min_tile: int, min_coverage: float) -> list[tuple[int, int]]:
    """Items that tiles of the document cover well enough, with the number of covered words."""
    own = windows(words, min_tile)
    at = np.searchsorted(seeds.hashes, own)
    at[at == len(seeds.hashes)] = 0
    where = np.flatnonzero(seeds.hashes[at] == own)
    if not len(where):
        return []
    first, last = seeds.first[at[where]], seeds.first[at[where] + 1]
    counts = last - first
    entry = np.repeat(first - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
    item, i, j = seeds.item[entry], seeds.position[entry], np.repeat(where, counts)
    order = np.lexsort((i, j - i, item))
    item, i, j = item[order], i[order], j[order]
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(item) != 0) | (np.diff(j - i) != 0) | (np.diff(i) != 1)]))
    lengths = np.diff(np.append(starts, len(item))) + min_tile - 1
    item, i, j = item[starts], i[starts], j[starts]
    bounds = np.flatnonzero(np.concatenate([[True], np.diff(item) != 0, [True]]))
    found = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        size = int(seeds.sizes[item[a]])
        needed = min_coverage * size
        if lengths[a:b].sum() < needed:
            continue
        covered = _tiled(list(zip(lengths[a:b].tolist(), i[a:b].tolist(), j[a:b].tolist(), strict=True)), size, min_tile)
        if covered >= needed:
            found.append((int(item[a]), covered))
    return found


def blocks(benchmark: DataFrame, min_tile: int, block_words: int) -> Iterator[Seeds]:
    """Seeds of the benchmark's items, ``block_words`` words at a time."""
    hashes, items, total = WordHashes(), [], 0
    for row in benchmark.select("item_id", utf8("text").alias("text")).toLocalIterator():
        words = hashes.of(bytes(row["text"]))
        if len(words) < min_tile:
            continue
        items.append((row["item_id"], words))
        total += len(words)
        if total >= block_words:
            yield seeds_of(items, min_tile)
            items, total = [], 0
    if items:
        yield seeds_of(items, min_tile)


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile: int = MIN_TILE,
    min_coverage: float = MIN_COVERAGE,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``doc_id, item_id, covered_words, coverage`` for every document that holds an item.

    The benchmark is the query set: each block of it is sent to the tasks and compared with all
    documents.  Items shorter than ``min_tile`` words, null or empty ones included, are never
    found.  Repeated documents and repeated items each give their own rows.
    """
    texts = docs.select("doc_id", utf8("text").alias("content"))
    schema = "doc_id long, item_id long, covered_words long, coverage double"
    found = docs.sparkSession.createDataFrame([], schema)
    for seeds in blocks(benchmark, min_tile, block_words):

        def scan(batches: Iterator[pd.DataFrame], seeds: Seeds = seeds) -> Iterator[pd.DataFrame]:
            hashes = WordHashes()
            for batch in batches:
                rows = [
                    (doc, seeds.ids[k], n, n / int(seeds.sizes[k]))
                    for doc, text in zip(batch["doc_id"].astype(object), batch["content"], strict=True)
                    for k, n in overlaps(hashes.of(text), seeds, min_tile, min_coverage)
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "covered_words", "coverage"])

        found = found.unionByName(texts.mapInPandas(scan, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item.

    Texts are told apart by their hash, so ids may be null or stand for several texts.  Columns may have
    any names; repeated rows and null texts stay.
    """
    text_hash = F.xxhash64("text")
    found = leaked_items(docs.select(text_hash.alias("doc_id"), "text"), benchmark)
    leaks = found.select(F.col("doc_id").alias("text_hash")).distinct()
    return docs.select(F.struct("*").alias("row"), text_hash.alias("text_hash")).join(leaks, "text_hash", "left_anti").select("row.*")


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and its coverage."""
    read = spark.read.parquet
    return leaked_items(read(f"{data_dir}/documents.parquet"), read(f"{data_dir}/benchmark.parquet"))
