"""Phrase-matching jobs and the reports built on their matches.

The matcher runs with threshold 0.7, batches of 5000 sentences and two sentences of context
unless a job says otherwise.
"""

from __future__ import annotations

import re
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexalign.functions.text import WHITESPACE
from lexalign.operators.hyperplanes import hyperplane_join
from lexalign.operators.matching import (
    MATCH_COLUMNS,
    MatchRun,
    assemble_matches,
    label_pairs,
    match_phrases,
    prepare_phrases,
    prepare_run,
    score_pairs,
    scored_pairs,
)
from lexalign.operators.ordinal import with_row_ordinal
from lexalign.operators.sentences import segment_reports
from lexalign.operators.similarity import SCORE_SLACK, top_join
from lexalign.session import reliable_checkpoint
from lexalign.sources import tables

THRESHOLD = 0.7
BATCH_SIZE = 5000
CONTEXT_WIDTH = 2
KEYED_COLUMNS = MATCH_COLUMNS + ["phrase_row", "sentence_ord", "batch_id", "export_pos"]


def batched_run(spark: SparkSession, data_dir: str, batch_size: int | None = BATCH_SIZE) -> MatchRun:
    return prepare_run(
        tables.reports(spark, data_dir), tables.phrases(spark, data_dir), batch_size=batch_size
    )


def keyed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    run = batched_run(spark, data_dir)
    return assemble_matches(run, score_pairs(run, THRESHOLD), CONTEXT_WIDTH, "batch", True)


def labelled_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batched matches without the sentences around them, for jobs that only count."""
    run = batched_run(spark, data_dir)
    return label_pairs(run, score_pairs(run, THRESHOLD))


def match_phrases_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sentences whose batch TF-IDF cosine with a labelled phrase reaches 0.7."""
    return keyed_matches(spark, data_dir).select(*MATCH_COLUMNS)


def match_phrases_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batched match with phrase, sentence, batch and report-row keys."""
    return keyed_matches(spark, data_dir).select(*KEYED_COLUMNS)


def sentences_by_punctuation(text: str) -> list[str]:
    """Pieces that end after '.', '!' or '?' before white space, or at a line feed, stripped."""
    return [piece.strip(WHITESPACE) for piece in re.split(rf"(?<=[.!?])(?=[{WHITESPACE}])|\n", text)]


def match_phrases_caller_splitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batched match on sentences from a caller's splitter, here one that trusts punctuation."""
    return match_phrases(
        tables.reports(spark, data_dir), tables.phrases(spark, data_dir), with_keys=True, segmenter=sentences_by_punctuation
    ).select(*KEYED_COLUMNS)


def match_phrases_corpus_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match with one IDF over all sentences and phrases; context crosses every edge."""
    run = batched_run(spark, data_dir, batch_size=None)
    return assemble_matches(run, score_pairs(run, THRESHOLD), CONTEXT_WIDTH, "corpus", True).select(
        *KEYED_COLUMNS
    )


def similarity_join_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase-sentence pairs with cosine >= 0.7 under one corpus-wide IDF."""
    run = batched_run(spark, data_dir, batch_size=None)
    return score_pairs(run, THRESHOLD).select("phrase_row", "sentence_ord", "cosine_score")


def approx_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus-IDF join at 0.7 by random hyperplanes: exact scores, and at least 95% of the pairs."""
    fit = batched_run(spark, data_dir, batch_size=None).fit
    phrases = reliable_checkpoint(fit.phrase_weights.select("phrase_row", "term", "weight"))
    sentences = reliable_checkpoint(fit.sentence_weights.select("sentence_ord", "term", "weight"))
    return hyperplane_join(phrases, sentences, [], "phrase_row", "sentence_ord", THRESHOLD)


def match_phrases_report_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batched match with context taken only from the sentence's own report row."""
    run = batched_run(spark, data_dir)
    return assemble_matches(run, score_pairs(run, THRESHOLD), CONTEXT_WIDTH, "report", True).select(
        *KEYED_COLUMNS
    )


def match_phrases_by_phrase_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batched match run separately per phrase set, each with its own corpus and IDF."""
    reports = tables.reports(spark, data_dir)
    phrases = tables.phrases(spark, data_dir)
    numbered = segment_reports(reports)
    # The phrase sets are a handful of labels; each gets its own distributed run.
    sets = sorted(r[0] for r in phrases.select("phrase_set").distinct().collect() if r[0] is not None)
    # Without any set there are the same columns, but no rows.
    runs = {
        name: prepare_run(reports, phrases.where(F.col("phrase_set") == F.lit(name)), batch_size=BATCH_SIZE, numbered=numbered)
        for name in sets or [None]
    }
    found = [scored_pairs(run, THRESHOLD).withColumn("phrase_set", F.lit(name).cast("string")) for name, run in runs.items()]
    # The sentences are the same for all sets, so they are looked up once for the pairs of all.
    every = replace(next(iter(runs.values())), phrases=prepare_phrases(phrases))
    pairs = reliable_checkpoint(reduce(DataFrame.unionByName, found))
    return assemble_matches(every, pairs, CONTEXT_WIDTH, "batch", True, ["phrase_set"]).select(
        *MATCH_COLUMNS, "phrase_set", "phrase_row", "sentence_ord"
    )


def order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batched matches numbered in write order: batch, then phrase, then rank."""
    run = batched_run(spark, data_dir)
    # Numbered before any text is attached; in a batch, ranks follow the order of the sentences.
    numbered = with_row_ordinal(score_pairs(run, THRESHOLD), ["batch_id", "phrase_row", "sentence_ord"], "_ord")
    pairs = numbered.withColumn("out_pos", F.col("_ord") + 1)
    return assemble_matches(run, pairs, CONTEXT_WIDTH, "batch", False, ["out_pos"]).select("out_pos", *MATCH_COLUMNS)


def matches_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, sentences and reports reached by each technique label."""
    m = labelled_matches(spark, data_dir)
    return m.groupBy("label_tec").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_matches"),
        F.countDistinct("sentence_ord").cast("bigint").alias("n_sentences"),
        F.countDistinct("report_id").cast("bigint").alias("n_reports"),
        F.max("cosine_score").alias("max_score"),
    )


def report_technique_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's technique labels with match counts and best score."""
    m = labelled_matches(spark, data_dir)
    return m.groupBy("report_id", "label_tec").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_matches"),
        F.countDistinct("sentence_ord").cast("bigint").alias("n_sentences"),
        F.max("cosine_score").alias("max_score"),
    )


def best_label_per_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-scoring phrase and label of every matched sentence.

    Scores within 1e-9 of the best count as tied; the smallest phrase row wins.
    """
    m = labelled_matches(spark, data_dir)
    per_sentence = Window.partitionBy("sentence_ord")
    tied = m.withColumn("_best", F.max("cosine_score").over(per_sentence)).withColumn(
        "_labels", F.size(F.collect_set("label_tec").over(per_sentence))
    ).where(F.col("cosine_score") >= F.col("_best") - F.lit(SCORE_SLACK))
    return tied.groupBy("sentence_ord").agg(
        F.min(F.struct("phrase_row", "label_tec", "cosine_score", "report_id", "_labels")).alias(
            "_w"
        )
    ).select(
        "sentence_ord",
        F.col("_w.report_id").alias("report_id"),
        F.col("_w.phrase_row").alias("best_phrase_row"),
        F.col("_w.label_tec").alias("best_label"),
        F.col("_w.cosine_score").alias("best_score"),
        F.col("_w._labels").cast("bigint").alias("n_labels"),
    )


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of reports in which two technique labels are both matched."""
    m = labelled_matches(spark, data_dir)
    labels = m.where(F.col("label_tec").isNotNull()).select("report_id", "label_tec").distinct()
    a = labels.select("report_id", F.col("label_tec").alias("label_a"))
    b = labels.select("report_id", F.col("label_tec").alias("label_b"))
    return (
        a.join(b, "report_id")
        .where(F.col("label_a") < F.col("label_b"))
        .groupBy("label_a", "label_b")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_reports"))
    )


def publisher_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per publisher and label; one publisher holds a large share of the rows."""
    m = labelled_matches(spark, data_dir)
    pubs = tables.reports(spark, data_dir).select("export_pos", "publisher")
    return (
        m.join(pubs, "export_pos")
        .groupBy("publisher", "label_tec")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_matches"),
            F.countDistinct("report_id").cast("bigint").alias("n_reports"),
        )
    )


def unmatched_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled phrases that match no report sentence."""
    m = labelled_matches(spark, data_dir).select("phrase_row").distinct()
    p = tables.phrases(spark, data_dir).where(F.col("sentence").isNotNull())
    return p.join(m, "phrase_row", "left_anti").select("phrase_row", "label_tec", "sentence")


SWEEP = [0.5, 0.6, 0.7, 0.8, 0.9, 1.0]


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, sentences and labels at thresholds 0.5 to 1.0, to choose a threshold."""
    run = batched_run(spark, data_dir)
    pairs = score_pairs(run, min(SWEEP))
    labels = run.phrases.select("phrase_row", "label_tec")
    levels = F.array(*[F.lit(t) for t in SWEEP])
    hits = pairs.join(labels, "phrase_row").select(
        "sentence_ord",
        "label_tec",
        F.explode(
            F.filter(levels, lambda t: F.col("cosine_score") >= t - F.lit(SCORE_SLACK))
        ).alias("threshold"),
    )
    counts = hits.groupBy("threshold").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_matches"),
        F.countDistinct("sentence_ord").cast("bigint").alias("n_sentences"),
        F.countDistinct("label_tec").cast("bigint").alias("n_labels"),
    )
    grid = spark.createDataFrame([(t,) for t in SWEEP], "threshold double")
    return grid.join(counts, "threshold", "left").select(
        "threshold",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_matches", "n_sentences", "n_labels")],
    )


def match_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of all non-zero batch cosine scores in bins of 0.05."""
    scores = scored_pairs(batched_run(spark, data_dir), 0.0).where(F.col("cosine_score") > 1e-12)
    s = F.col("cosine_score")
    bin_start = F.when(s >= F.lit(1.0 - SCORE_SLACK), F.lit(1.0)).otherwise(
        F.floor((s + F.lit(SCORE_SLACK)) * 20) / 20.0
    )
    return scores.groupBy(bin_start.alias("bin_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pairs")
    )


def top_sentences_per_phrase(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """For each phrase, the five sentences with the highest batch score (a top-k report)."""
    run = batched_run(spark, data_dir)
    phrases = reliable_checkpoint(run.fit.phrase_weights.select("batch_id", "phrase_row", "term", "df", "weight"))
    sentences = reliable_checkpoint(run.fit.sentence_weights.where("pdf > 0").select("batch_id", "sentence_ord", "term", "weight"))
    ranked = top_join(phrases, sentences, ["batch_id"], "phrase_row", "sentence_ord", top)
    return ranked.join(run.sentences.select("sentence_ord", "report_id"), "sentence_ord").select(
        "phrase_row",
        F.col("position").cast("bigint").alias("position"),
        "sentence_ord",
        "report_id",
        "cosine_score",
    )


def batch_size_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose match at 0.7 differs between per-batch IDF and one corpus-wide IDF."""
    reports = tables.reports(spark, data_dir)
    phrases = tables.phrases(spark, data_dir)
    numbered = segment_reports(reports)
    batched = prepare_run(reports, phrases, batch_size=BATCH_SIZE, numbered=numbered)
    corpus = prepare_run(reports, phrases, batch_size=None, numbered=numbered)
    either = (
        score_pairs(batched, THRESHOLD)
        .select("phrase_row", "sentence_ord")
        .unionByName(score_pairs(corpus, THRESHOLD).select("phrase_row", "sentence_ord"))
        .distinct()
    )
    b = scored_pairs(batched, 0.0, either).select("phrase_row", "sentence_ord", F.col("cosine_score").alias("score_batched"))
    c = scored_pairs(corpus, 0.0, either).select("phrase_row", "sentence_ord", F.col("cosine_score").alias("score_corpus"))
    cut = F.lit(THRESHOLD - SCORE_SLACK)
    both = (
        either.join(b, ["phrase_row", "sentence_ord"], "left")
        .join(c, ["phrase_row", "sentence_ord"], "left")
        .select(
            "phrase_row",
            "sentence_ord",
            F.coalesce("score_batched", F.lit(0.0)).alias("score_batched"),
            F.coalesce("score_corpus", F.lit(0.0)).alias("score_corpus"),
        )
        .withColumn("matched_batched", F.col("score_batched") >= cut)
    )
    return both.where(F.col("matched_batched") != (F.col("score_corpus") >= cut))


def technique_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batched matches per technique label and publication year of the matched report row.

    Shows which techniques rise or fall over time.  ``year`` is null for reports without a
    publication time.  Only the two columns needed are read from the report table.
    """
    matches = labelled_matches(spark, data_dir).select("label_tec", "export_pos")
    years = tables.reports(spark, data_dir).select(
        "export_pos", F.year("published_at").cast("bigint").alias("year")
    )
    return (
        matches.join(years, "export_pos")
        .groupBy("label_tec", "year")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_matches"),
            F.countDistinct("export_pos").cast("bigint").alias("n_reports"),
        )
    )
