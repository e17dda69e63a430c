"""The phrase matcher: labelled phrases found in report sentences by batch TF-IDF cosine.

Reports are split into sentences and numbered in report order.  Consecutive runs of
``batch_size`` sentences form batches; each batch corpus (its sentences plus every phrase) gets
its own IDF, so the batch size is part of the result.  Every (phrase, sentence) pair of a batch
whose cosine reaches the threshold is a match; it is returned with the phrase's label, the
sentence, up to ``num_surrounding`` neighbouring sentences each side and the sentence's 1-based
``rank`` in its batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexalign.operators.products import counted_text_join
from lexalign.operators.sentences import (
    assign_batches,
    require_columns,
    segment_reports,
    with_neighbours,
)
from lexalign.operators.tfidf import TfidfFit, fit_tfidf, phrase_term_idf, sentence_blocks
from lexalign.session import reliable_checkpoint

MATCH_COLUMNS = [
    "label_tec",
    "original_phrase",
    "before",
    "matching_report_sentence",
    "after",
    "report_id",
    "rank",
    "cosine_score",
]
KEY_COLUMNS = ["phrase_row", "sentence_ord", "batch_id", "export_pos"]


def prepare_phrases(
    phrases: DataFrame,
    order_col: str = "phrase_row",
    label_col: str = "label_tec",
    text_col: str = "sentence",
) -> DataFrame:
    """Phrases ready for matching: ``phrase_row, label_tec, sentence``.

    Null phrases are dropped; the rest are lowercased but neither trimmed nor split.  Repeated
    phrases stay separate rows.
    """
    require_columns(phrases, [label_col, text_col], "phrases")
    return phrases.where(F.col(text_col).isNotNull()).select(
        F.col(order_col).cast("bigint").alias("phrase_row"),
        F.col(label_col).alias("label_tec"),
        F.lower(F.col(text_col)).alias("sentence"),
    )


@dataclass
class MatchRun:
    """Intermediate tables of one run, for jobs that report on more than the matches."""

    sentences: DataFrame
    phrases: DataFrame
    fit: TfidfFit
    batch_size: int | None


def prepare_run(
    reports: DataFrame,
    phrases: DataFrame,
    *,
    report_order: str = "export_pos",
    report_id: str = "report_oid",
    text: str = "text",
    phrase_order: str = "phrase_row",
    label: str = "label_tec",
    phrase_text: str = "sentence",
    batch_size: int | None = 5000,
    numbered: DataFrame | None = None,
    segmenter: Callable[[str], list[str]] | None = None,
) -> MatchRun:
    """Validate the inputs, number the sentences and fit TF-IDF per batch.

    ``numbered`` may pass sentences already produced by ``segment_reports`` for these
    reports, so that several runs over one collection number it once.
    """
    require_columns(reports, [report_id, text], "reports")
    require_columns(phrases, [label, phrase_text], "phrases")
    if batch_size is not None and batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    if numbered is None:
        numbered = segment_reports(reports, report_order, report_id, text, segmenter)
    sentences = assign_batches(numbered, batch_size)
    prepared = prepare_phrases(phrases, phrase_order, label, phrase_text)
    fit = fit_tfidf(sentences.select("batch_id", "sentence_ord", "sentence"), prepared)
    return MatchRun(sentences, prepared, fit, batch_size)


def score_pairs(run: MatchRun, threshold: float) -> DataFrame:
    """``batch_id, phrase_row, sentence_ord, cosine_score`` of every pair at the threshold."""
    # The pairs are few beside the work of finding them, and most jobs read them more than once.
    return reliable_checkpoint(scored_pairs(run, threshold))


def scored_pairs(run: MatchRun, threshold: float, wanted: DataFrame | None = None) -> DataFrame:
    """As ``score_pairs``, but not stored; at a threshold of 0, every pair that shares a term.

    ``wanted`` (``phrase_row, sentence_ord``) leaves only these pairs.
    """
    fit, blocks = run.fit, run.fit.sentence_blocks
    if wanted is not None:
        # Texts are filtered before they become lists of terms, which take more room when they are moved.
        blocks = sentence_blocks(run.sentences.join(wanted, "sentence_ord", "left_semi"))
    others = fit.term_stats.where("pdf = 0")
    return counted_text_join(blocks, others, fit.phrase_terms, phrase_term_idf(fit), "phrase_row", "sentence_ord", threshold, wanted)


def label_pairs(run: MatchRun, pairs: DataFrame) -> DataFrame:
    """Attach label, phrase, sentence, report id, rank and keys to scored pairs."""
    return _labelled(run, pairs.select("phrase_row", "sentence_ord", "cosine_score").join(run.sentences, "sentence_ord"))


def _labelled(run: MatchRun, found: DataFrame) -> DataFrame:
    labels = run.phrases.select("phrase_row", "label_tec", F.col("sentence").alias("original_phrase"))
    return found.withColumnRenamed("sentence", "matching_report_sentence").join(labels, "phrase_row")


def assemble_matches(
    run: MatchRun,
    pairs: DataFrame,
    num_surrounding: int,
    context_scope: str,
    with_keys: bool,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``label_pairs`` with the sentences around each match; columns ``keep`` of ``pairs`` stay."""
    scope = context_scope
    if scope == "batch" and run.batch_size is None:
        scope = "corpus"
    found = with_neighbours(pairs.select("phrase_row", "sentence_ord", "cosine_score", *keep), run.sentences, num_surrounding, scope)
    cols = MATCH_COLUMNS + (KEY_COLUMNS if with_keys else [])
    return _labelled(run, found).select(*cols, *keep)


def match_phrases(
    reports: DataFrame,
    phrases: DataFrame,
    *,
    report_order: str = "export_pos",
    report_id: str = "report_oid",
    text: str = "text",
    phrase_order: str = "phrase_row",
    label: str = "label_tec",
    phrase_text: str = "sentence",
    similarity_threshold: float = 0.7,
    num_surrounding: int = 2,
    batch_size: int | None = 5000,
    context_scope: str = "batch",
    with_keys: bool = False,
    segmenter: Callable[[str], list[str]] | None = None,
) -> DataFrame:
    """Find every (phrase, sentence) pair whose batch TF-IDF cosine reaches the threshold.

    ``reports`` needs ``report_id`` and ``text`` columns and a unique ``report_order`` column
    that fixes the reading order.  ``phrases`` needs ``label`` and ``phrase_text`` and a unique
    ``phrase_order``.  ``batch_size=None`` fits one IDF over all sentences.  ``context_scope``
    is ``'batch'`` (neighbours from the same batch, crossing report edges), ``'report'`` (same
    report row only) or ``'corpus'`` (whole sequence).  ``with_keys`` adds ``phrase_row``,
    ``sentence_ord``, ``batch_id`` and ``export_pos``.

    ``segmenter`` replaces the built-in sentence rule for reports: a function from one lowercased,
    stripped text to its sentences, such as a trained model.

    Returns ``label_tec, original_phrase, before, matching_report_sentence, after, report_id,
    rank, cosine_score``.  Rows carry no order; sort by ``batch_id, phrase_row, rank`` to
    write them in batch, phrase, position order.
    """
    if num_surrounding < 0:
        raise ValueError("num_surrounding must be at least 0")
    if similarity_threshold <= 0:
        raise ValueError(
            "similarity_threshold must be above 0; at 0 every pair matches, which "
            "the dense score job reports"
        )
    run = prepare_run(
        reports,
        phrases,
        report_order=report_order,
        report_id=report_id,
        text=text,
        phrase_order=phrase_order,
        label=label,
        phrase_text=phrase_text,
        batch_size=batch_size,
        segmenter=segmenter,
    )
    pairs = score_pairs(run, similarity_threshold)
    return assemble_matches(run, pairs, num_surrounding, context_scope, with_keys)
