"""Language identification for texts that may mix languages.

Every language has a distribution over letter trigrams, learned from labelled documents.  A
document is a mixture of those distributions: expectation-maximisation estimates the share of
each language, and the set of languages is the one with the best likelihood after a penalty of
half the logarithm of the trigram count for each language.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
CELLS = 1 << 16
SMOOTHING = 0.1
ROUNDS = 12


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> np.ndarray:
    """Cells of the text's letter trigrams; everything between words counts as one space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64)
    keep = letter | np.concatenate([[False], letter[:-1]])
    codes = np.concatenate([[32], np.where(letter, codes, 32)[keep], [32]]).astype(np.uint64)
    cells = (codes[:-2] * np.uint64(31) + codes[1:-1]) * np.uint64(1031) + codes[2:]
    return ((cells * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def train(labelled: DataFrame, max_documents: int = 5_000) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log probabilities, from ``text`` and ``lang``.

    At most about ``max_documents`` documents of each language are read, chosen by a hash of the
    text.  The model has ``CELLS`` numbers for each language, so it fits in memory at any scale.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Copies of a text are chosen or left together, so shares come from the number of distinct texts.
    counted = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.01).alias("texts"))
    counts = {r["lang"]: r["texts"] for r in counted.collect()}
    languages = sorted(counts)
    if not languages:
        return [], np.empty((CELLS, 0), np.float32)
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, min(1.0, max_documents / counts[lang])).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                own = table.setdefault(lang, np.zeros(CELLS, np.int64))
                own += np.bincount(trigrams(text), minlength=CELLS)
        for lang, own in table.items():
            cells = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "cell": cells, "n": own[cells]})

    found = (
        chosen.select("text", "lang").distinct().mapInPandas(count, "lang string, cell long, n long")
        .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    )
    table = np.full((CELLS, len(languages)), SMOOTHING)
    np.add.at(table, (found["cell"].to_numpy(int), found["lang"].map(languages.index).to_numpy(int)), found["n"].to_numpy(float))
    return languages, np.log(table / table.sum(axis=0)).astype(np.float32)


def _fit(likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages (rows) in one document, and the log likelihood."""
    width, count = likelihood.shape
    shares = np.full(width, 1 / width, np.float32)
    for _ in range(ROUNDS):
        shares *= likelihood @ (1 / (shares @ likelihood)) / count
    return shares, float(np.log(shares @ likelihood).sum(dtype=float))


def mixture(cells: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Language shares of a document given as at least one trigram cell.

    One language is kept without further fits when even the full mixture, whose likelihood no
    smaller set can exceed, would not pay for a second one.
    """
    logs = np.ascontiguousarray(model[cells].T)
    single = logs.sum(axis=1, dtype=float)
    width = len(single)
    penalty = 0.5 * np.log(len(cells))
    best, score = np.eye(width)[single.argmax()], single.max() - penalty
    if width < 2:
        return best
    top = logs.max(axis=0)
    likelihood, base = np.exp(logs - top), top.sum(dtype=float)
    shares, value = _fit(likelihood)
    if value + base - 2 * penalty <= score:
        return best
    order = np.argsort(-shares, kind="stable")
    for k in range(2, width + 1):
        fit, value = _fit(likelihood[order[:k]])
        if value + base - k * penalty > score:
            score, best = value + base - k * penalty, np.zeros(width)
            best[order[:k]] = fit
    return best


def identify(docs: DataFrame, languages: list[str], model: np.ndarray, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred``, ``score`` and ``lang_shares``.

    ``score`` is the share of the main language.  A text that is null or has no letter, and
    every text when nothing was learned, gets ``und``, 0 and no shares.  Equal shares go to the
    language first in order.
    """
    renamed = docs.select(F.struct(*keep).alias("row"), F.col("text").alias("content"))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pred, score, shares = [], [], []
            for text in batch["content"]:
                cells = trigrams(text)
                own = mixture(cells, model) if languages and len(cells) else np.zeros(0)
                pred.append(languages[own.argmax()] if len(own) else UNDETERMINED)
                score.append(min(1.0, float(own.max(initial=0))))
                shares.append({languages[k]: float(own[k]) for k in np.flatnonzero(own > 0)})
            yield pd.DataFrame({"row": batch["row"], "lang_pred": pred, "score": score, "lang_shares": shares})

    row_type = renamed.schema["row"].dataType.simpleString()
    out = renamed.mapInPandas(predict, f"row {row_type}, lang_pred string, score double, lang_shares map<string,double>")
    return out.select("row.*", "lang_pred", "score", "lang_shares")


def with_a_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those that have no language: no text, or no letter in it.

    A document whose ``lang`` is null gets its main language; other labels stay.  Where no document is
    labelled nothing can be told, and all stay as they are.
    """
    languages, model = train(docs)
    if not languages:
        return docs
    rows = docs.select(F.struct("*").alias("whole_row"), "text")
    return identify(rows, languages, model, ["whole_row"]).where(F.col("lang_pred") != UNDETERMINED).select(
        *(F.coalesce(F.col("whole_row").getField(c), "lang_pred").alias(c) if c == "lang" else F.col("whole_row").getField(c).alias(c) for c in docs.columns)
    )


def is_held_out(folds: int) -> Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    languages, model = train(docs.where(~is_held_out(5)))
    docs = docs.select("doc_id", is_held_out(5).alias("held_out"), "text")
    return identify(docs, languages, model, ["doc_id", "held_out"])
