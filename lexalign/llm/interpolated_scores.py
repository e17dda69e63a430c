"""Language-model scores by deleted interpolation.

The probability of a word after another one mixes three estimates: how often the word follows that
context, how often it occurs at all, and an even share for every known word.  The mixture weights
depend on how frequent the context is; expectation-maximisation learns them on counts from which
the occurrence in question is left out.

Counts of words and of pairs are too many for one machine and would be too many rows to join word
by word.  So each task packs its documents into a batch with its distinct words and pairs, asks for
their totals in blocks of hashes, and gets them back in the order it asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexalign.llm.grouping import runs
from lexalign.llm.language_mixture import is_held_out
from lexalign.llm.words import GOLDEN, WordHashes, mix, utf8
from lexalign.session import reliable_checkpoint

# The end of a text: a token of its own, and the context of the next text's first word.
END = np.uint64(1)
BATCH_TOKENS = 3_000_000
# Tokens of a batch whose counts are held at a time, besides the rest of the last document.
PART_TOKENS = 200_000
# Tokens of the corpus for each block of hashes, and the fewest blocks.
BLOCK_TOKENS = 4_000_000
LEAST_BLOCKS = 64
# Bytes by which hashes are told apart inside a block.  Five leave a chance of 4e-6 for a pair to be
# counted with another one; words are counted exactly.
WORD_BYTES, PAIR_BYTES = 8, 5
# To learn mixture weights, estimates are put in classes of a quarter of a power of two.
STEPS, CLASSES = 4, 256
EM_ROUNDS = 60
SMOOTHING = 0.1


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def _unpack(data: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype)


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    ids: list[int | None] = []
    held: list[bool] = []
    texts: list[np.ndarray] = []

    def batch_row() -> pd.DataFrame:
        sizes = np.array([len(t) for t in texts], np.uint32)
        words, at, counts = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order))
        tokens = place[at]
        learned = tokens[np.repeat(~np.array(held), sizes)]
        return pd.DataFrame({
            "ids": [ids], "held": [np.array(held).tobytes()], "sizes": [sizes.tobytes()], "words": [words[order].tobytes()],
            "own": [_pack(np.bincount(learned, minlength=len(words)).astype(np.uint32))], "tokens": [_pack(tokens)],
            "n_tokens": [len(tokens)], "n_learned": [len(learned)],
        })

    total = 0
    for batch in batches:
        for doc, out, text in zip(batch["doc_id"].astype("Int64"), batch["held_out"], batch["content"], strict=True):
            ids.append(None if doc is pd.NA else int(doc))
            held.append(out)
            texts.append(np.append(hashes.of(text), END))
            total += len(texts[-1])
            if total >= BATCH_TOKENS:
                yield batch_row()
                ids, held, texts, total = [], [], [], 0
    if texts:
        yield batch_row()


class Pairs(NamedTuple):
    """Distinct pairs of a batch in order of their hashes, and where each token's pair stands."""

    hashes: np.ndarray
    learned: np.ndarray
    place: np.ndarray


def _pairs(row: NamedTuple, tokens: np.ndarray) -> Pairs:
    words, sizes = np.frombuffer(row.words, np.uint64), np.frombuffer(row.sizes, np.uint32)
    contexts = np.roll(tokens, 1)  # every text ends in END, which is also the first word's context
    hashes, place = np.unique(mix(words[contexts] * GOLDEN + words[tokens]), return_inverse=True)
    place = place.astype(np.uint32)
    learned = np.repeat(~np.frombuffer(row.held, bool), sizes)
    return Pairs(hashes, np.bincount(place[learned], minlength=len(hashes)).astype(np.uint32), place)


def _blocks(hashes: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each hash; blocks follow each other in order of hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)


def _ask(batches: Iterator[pd.DataFrame], blocks: int, pairs: bool) -> Iterator[pd.DataFrame]:
    """A batch's distinct words or pairs with their counts, one row for each block."""
    for batch in batches:
        for row in batch.itertuples():
            if pairs:
                found = _pairs(row, _unpack(row.tokens, np.uint32))
                hashes, counts, width = found.hashes, found.learned, PAIR_BYTES
            else:
                hashes = np.frombuffer(row.words, np.uint64)
                order = np.argsort(hashes)
                hashes, counts, width = hashes[order], _unpack(row.own, np.uint32)[order], WORD_BYTES
            block = _blocks(hashes, blocks)
            starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
            ends = np.append(starts[1:], len(block))
            low = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :width])
            yield pd.DataFrame({
                "block": block[starts].astype("int64"), "batch": row.batch,
                "hashes": [low[a:b].tobytes() for a, b in zip(starts, ends, strict=True)],
                "counts": [_pack(counts[a:b].astype(np.uint32)) for a, b in zip(starts, ends, strict=True)],
            })


def _answer(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """The totals of what each batch asked for, and once for each block its number of words seen."""
    for group in runs(batches, ["block"]):
        parts = [np.frombuffer(h, np.uint8).reshape(-1, width) for h in group["hashes"]]
        sizes = np.array([len(p) for p in parts])
        every = np.zeros((sizes.sum(), 8), np.uint8)
        every[:, :width] = np.concatenate(parts)
        _, at = np.unique(every.view(np.uint64)[:, 0], return_inverse=True)
        totals = np.bincount(at, np.concatenate([_unpack(c, np.uint32) for c in group["counts"]])).astype(np.uint64)
        distinct = np.zeros(len(group), np.int64)
        distinct[0] = np.count_nonzero(totals)
        answers = np.split(totals[at], np.cumsum(sizes)[:-1])
        yield pd.DataFrame({"batch": group["batch"].to_numpy(), "block": group["block"].to_numpy(), "totals": [_pack(a) for a in answers], "distinct": distinct})


def _totals(packed: DataFrame, blocks: int, pairs: bool) -> DataFrame:
    asked = packed.mapInPandas(lambda b: _ask(b, blocks, pairs), "block long, batch long, hashes binary, counts binary")
    width = PAIR_BYTES if pairs else WORD_BYTES
    return reliable_checkpoint(
        asked.repartition("block").sortWithinPartitions("block")
        .mapInPandas(lambda b: _answer(b, width), "batch long, block long, totals binary, distinct long")
    )


class Counts(NamedTuple):
    """Some documents of a batch, and for each of their tokens the counts of itself, its context and their pair."""

    documents: slice
    word: np.ndarray
    context: np.ndarray
    pair: np.ndarray


def _counts(row: NamedTuple) -> Iterator[Counts]:
    """The counts of a batch, a few documents at a time, so that only one part is held in full."""
    tokens, words, sizes = _unpack(row.tokens, np.uint32), np.frombuffer(row.words, np.uint64), np.frombuffer(row.sizes, np.uint32)
    place = _pairs(row, tokens).place
    seen = np.empty(len(words))
    seen[np.argsort(words)] = np.concatenate([_unpack(t["totals"], np.uint64) for t in row.word_totals])
    pairs = np.concatenate([_unpack(t["totals"], np.uint64) for t in row.pair_totals])
    ends = np.cumsum(sizes, dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // PART_TOKENS)) + 1
    for first, last in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
        start, end = ends[first] - sizes[first], ends[last - 1]
        part = tokens[start:end]
        yield Counts(slice(first, last), seen[part], seen[np.roll(part, 1)], pairs[place[start:end]].astype(float))


def _frequency(contexts: np.ndarray) -> np.ndarray:
    """The bucket of a context: 0 if it is new, else one more than the logarithm of its count."""
    return np.frexp(contexts)[1]


def _class(estimate: np.ndarray) -> np.ndarray:
    """0 for 0, else a class of nearly equal estimates."""
    with np.errstate(divide="ignore"):
        return np.where(estimate > 0, np.clip(CLASSES - 1 + np.rint(STEPS * np.log2(estimate)), 1, CLASSES - 1), 0).astype(np.int64)


def _observe(batches: Iterator[pd.DataFrame], total: int) -> Iterator[pd.DataFrame]:
    """How often learned tokens have which estimates, each token left out of its own counts."""
    for batch in batches:
        for row in batch.itertuples():
            held, sizes = np.frombuffer(row.held, bool), np.frombuffer(row.sizes, np.uint32)
            for documents, *counts in _counts(row):
                learned = np.repeat(~held[documents], sizes[documents])
                word, context, pair = (np.maximum(c[learned] - 1, 0) for c in counts)
                follows, occurs = _class(pair / np.maximum(context, 1)), _class(word / max(1, total - 1))
                cells, n = np.unique((_frequency(context) * CLASSES + follows) * CLASSES + occurs, return_counts=True)
                yield pd.DataFrame({"cell": cells.astype("int64"), "n": n})


def learn_weights(cells: np.ndarray, n: np.ndarray, even: float) -> np.ndarray:
    """Weights of the three estimates for each bucket of contexts, by expectation-maximisation."""
    bucket, follows, occurs = cells // CLASSES**2, cells // CLASSES % CLASSES, cells % CLASSES
    estimate = np.stack([np.where(k > 0, 2.0 ** ((k - CLASSES + 1) / STEPS), 0) for k in (follows, occurs)] + [np.full(len(cells), even)], axis=1)
    weights = np.full((1100, 3), 1 / 3)
    for _ in range(EM_ROUNDS):
        parts = weights[bucket] * estimate
        parts *= (n / parts.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, parts[:, k], len(weights)) for k in range(3)], axis=1) + 1e-3
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _score(batches: Iterator[pd.DataFrame], total: int, distinct: int, weights: np.ndarray) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            ids, held = pd.array(row.ids, "Int64"), np.frombuffer(row.held, bool)
            for documents, word, context, pair in _counts(row):
                sizes = np.frombuffer(row.sizes, np.uint32)[documents].astype("int64")
                starts = np.cumsum(sizes) - sizes
                base = np.log10((word + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
                mixed = weights[_frequency(context)]
                chance = mixed[:, 0] * pair / np.maximum(context, 1) + mixed[:, 1] * word / max(1, total) + mixed[:, 2] / (distinct + 1)
                yield pd.DataFrame({
                    "doc_id": ids[documents], "held_out": held[documents], "n_tokens": sizes,
                    "n_known": np.add.reduceat((word > 0).astype("int64"), starts), "train_tokens": total,
                    "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(chance), starts),
                })


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of ``text`` for every row of ``doc_id, held_out, text``.

    Counts come from all rows that are not ``held_out``.  ``n_known`` tokens of ``n_tokens`` occur in
    them, ``train_tokens`` is their number, ``base_score`` the score by smoothed word counts alone.
    A null text counts as empty and consists of its end.  Every row is kept, repeated ones too.
    """
    schema = "ids array<long>, held binary, sizes binary, words binary, own binary, tokens binary, n_tokens long, n_learned long"
    packed = reliable_checkpoint(
        docs.select("doc_id", "held_out", utf8("text").alias("content")).mapInPandas(_encode, schema)
        .withColumn("batch", F.monotonically_increasing_id())
    )
    tokens, total = (x or 0 for x in packed.agg(F.sum("n_tokens"), F.sum("n_learned")).first())
    blocks = max(LEAST_BLOCKS, tokens // BLOCK_TOKENS)
    words, pairs = _totals(packed, blocks, pairs=False), _totals(packed, blocks, pairs=True)
    distinct = words.agg(F.sum("distinct")).first()[0] or 0

    def joined(some: DataFrame) -> DataFrame:
        for answers, name in ((words, "word_totals"), (pairs, "pair_totals")):
            own = answers.groupBy("batch").agg(F.array_sort(F.collect_list(F.struct("block", "totals"))).alias(name))
            some = some.join(own, "batch")
        return some.drop("own")

    seen = joined(packed).mapInPandas(lambda b: _observe(b, total), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    weights = learn_weights(seen["cell"].to_numpy("int64"), seen["n"].to_numpy(float), 1 / (distinct + 1))
    out = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return joined(packed).mapInPandas(lambda b: _score(b, total, distinct, weights), out)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs.select("doc_id", is_held_out(10).alias("held_out"), "text"))
