"""Dot products of many sparse rows, block by block.

Joining rows on their terms writes one row for every term that a pair shares, which is far more than
the pairs that score well.  Here a task holds a block of rows together with the vectors they are
compared with, adds the products up in memory and gives back only the pairs that score enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from lexalign.operators.similarity import SCORE_SLACK
from lexalign.operators.tfidf import term_blocks

# Sums held at once: so many rows of a block are scored together.
CELLS = 1 << 21


def products(
    rows: tuple[np.ndarray, np.ndarray, np.ndarray], n_rows: int, holders: tuple[np.ndarray, np.ndarray, np.ndarray], n_others: int, least: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, other vector and score of every pair that scores ``least`` or more.

    ``rows`` are row, term and weight, in order of the row.  ``holders`` are how many of the other
    vectors hold each term, and the numbers and weights of these vectors, term after term.
    """
    step = max(1, CELLS // max(1, n_others))
    for first in range(0, n_rows, step):
        score = added_products(rows, holders, first, step, n_others)
        found = np.flatnonzero((score > 0) & (score >= least))
        yield first + found // n_others, found % n_others, score[found]


def added_products(
    rows: tuple[np.ndarray, np.ndarray, np.ndarray], holders: tuple[np.ndarray, np.ndarray, np.ndarray], first: int, step: int, n_others: int, cells: int = 0
) -> np.ndarray:
    """Scores of ``step`` rows from ``first`` with each of the others, row after row, at least ``cells`` of them."""
    (row, term, weight), (counts, other, other_weight) = rows, holders
    part = slice(*np.searchsorted(row, [first, first + step]))
    n, starts = counts[term[part]], (np.cumsum(counts) - counts)[term[part]]
    at = np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())
    cell = np.repeat((row[part] - first) * n_others, n) + other[at]
    return np.bincount(cell, np.repeat(weight[part], n) * other_weight[at], cells)


def flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """The row of every element of a list column, and the elements."""
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).combine_chunks()


def found_pairs(found: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    none = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    return tuple(np.concatenate(parts) for parts in zip(none, *found, strict=True))


def unit_vectors(index: pa.Table, texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place of the term in ``index`` and weight, for lists of ``terms`` of ``texts``, repeats kept.

    ``index`` has ``term`` and ``idf``; other terms do not count.
    """
    row, terms = flat(texts["terms"])
    term = pc.fill_null(pc.index_in(terms, value_set=index["term"].combine_chunks()), -1).to_numpy()
    row, term = row[term >= 0], term[term >= 0]
    places, tf = np.unique(row * len(index) + term, return_counts=True)
    row, term = np.divmod(places, max(1, len(index)))
    weight = tf * index["idf"].to_numpy()[term]
    return row, term, weight / np.sqrt(np.bincount(row, weight * weight))[row]


def score_texts(index: pa.Table, texts: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``texts``, keys and cosines of the pairs of a text and an indexed vector at ``least``.

    ``index`` has a row for each ``term`` that counts: its ``idf`` and the vectors that hold it, as a
    list ``held`` of ``key`` and ``weight``, or of ``key`` and ``tf`` if it has all terms of these
    vectors.  ``texts`` have a list of ``terms``, repeats kept.
    """
    row, term, weight = unit_vectors(index, texts)
    holder, held = flat(index["held"])
    keys, other = np.unique(held.field("key").to_numpy(), return_inverse=True)
    if held.type.get_field_index("tf") < 0:
        held_weight = held.field("weight").to_numpy()
    else:
        held_weight = held.field("tf").to_numpy() * index["idf"].to_numpy()[holder]
        held_weight = held_weight / np.sqrt(np.bincount(other, held_weight * held_weight))[other]
    holders = np.bincount(holder, minlength=len(index)), other, held_weight
    text, key, score = found_pairs(products((row, term, weight), len(texts), holders, len(keys), least))
    return text, keys[key], score


def text_blocks(texts: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``batch_id, block, key, terms`` of lowercased texts in one batch, about ``size`` to a block."""
    blocks = texts.count() // size + 1
    return term_blocks(texts.withColumn("batch_id", F.lit(0).cast("long")), F.pmod(F.xxhash64(key), F.lit(blocks)), key, text)


def text_join(blocks: DataFrame, idf: DataFrame, vectors: DataFrame, vector_key: str, text_key: str, threshold: float) -> DataFrame:
    """``batch_id, vector_key, text_key, cosine_score`` of every vector and text of a batch at ``threshold``.

    ``blocks``: batch_id, block, text_key, terms.  ``idf``: batch_id, term, idf; a text's other terms do
    not count.  ``vectors``: batch_id, vector_key (a long), term, weight, of unit length.  Each block
    gets the vectors' weights for its own terms only.
    """
    held = vectors.groupBy("batch_id", "term").agg(F.collect_list(F.struct(F.col(vector_key).alias("key"), "weight")).alias("held"))
    index = (
        block_terms(blocks)
        .join(idf.select("batch_id", "term", "idf").hint("merge"), ["batch_id", "term"])
        .join(held.hint("merge"), ["batch_id", "term"], "left")
        .select("batch_id", "block", "term", "idf", "held")
    )
    return score_blocks(index, blocks, vector_key, text_key, threshold)


def block_terms(blocks: DataFrame) -> DataFrame:
    return blocks.select("batch_id", "block", F.explode(F.array_distinct("terms")).alias("term")).distinct()


def counted_text_join(
    blocks: DataFrame, idf: DataFrame, counts: DataFrame, counts_idf: DataFrame, vector_key: str, text_key: str, threshold: float, wanted: DataFrame | None = None
) -> DataFrame:
    """As ``text_join``, for vectors that hold the same terms in every batch but weigh them by its ``idf``.

    ``counts``: vector_key (a long), term, tf.  ``counts_idf``: batch_id, term, idf of all their terms in
    every batch; ``idf`` has the other terms.  Each block gets the counts and weighs them itself, so
    weights that differ from batch to batch are never written.  With ``wanted`` (``vector_key,
    text_key``) other pairs are left out.
    """
    if wanted is not None:
        blocks = blocks.join(wanted.groupBy(text_key).agg(F.collect_set(vector_key).alias("wanted")).hint("merge"), text_key)
    held = counts.groupBy("term").agg(F.collect_list(F.struct(F.col(vector_key).alias("key"), "tf")).alias("held"))
    spots = blocks.select("batch_id", "block").distinct()
    own = counts_idf.join(spots, "batch_id").join(held.hint("merge"), "term").select("batch_id", "block", "term", "idf", "held")
    others = block_terms(blocks).join(idf.select("batch_id", "term", "idf").hint("merge"), ["batch_id", "term"])
    index = own.unionByName(others.withColumn("held", F.lit(None).cast(own.schema["held"].dataType)))
    return score_blocks(index, blocks, vector_key, text_key, threshold)


def score_blocks(index: DataFrame, blocks: DataFrame, vector_key: str, text_key: str, threshold: float) -> DataFrame:
    """Pairs at ``threshold`` of the texts of each block and the vectors of its ``index``: batch_id, block, term, idf, held.

    A text may have a list ``wanted`` of the only vectors to compare it with.
    """
    texts = blocks.where(F.size("terms") > 0).select(F.col("batch_id").alias("in_batch"), F.col("block").alias("in_block"), F.col(text_key).alias("text"), "terms", *[c for c in blocks.columns if c == "wanted"])
    names, least = ["batch_id", vector_key, text_key, "cosine_score"], threshold - SCORE_SLACK

    def score(index: pa.Table, texts: pa.Table) -> pa.Table:
        place, vector, cosine = score_texts(index, texts, least) if len(texts) else found_pairs(iter(()))
        if "wanted" in texts.column_names:
            of, asked = flat(texts["wanted"])
            keys, at = np.unique(np.concatenate([vector, asked.to_numpy()]), return_inverse=True)
            here = np.isin(place * len(keys) + at[: len(place)], of * len(keys) + at[len(place) :])
            place, vector, cosine = place[here], vector[here], cosine[here]
        return pa.table([texts["in_batch"].take(place), vector, texts["text"].take(place), cosine], names)

    kinds = [LongType(), LongType(), blocks.schema[text_key].dataType, DoubleType()]
    schema = StructType([StructField(*field) for field in zip(names, kinds, strict=True)])
    found = index.groupBy("batch_id", "block").cogroup(texts.groupBy("in_batch", "in_block"))
    return found.applyInArrow(score, schema)
