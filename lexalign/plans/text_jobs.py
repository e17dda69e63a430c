"""Jobs that prepare and profile the text the matcher works on.

Each job takes a Spark session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexalign.functions.text import by_few_texts, count_terms, normalize_text, segment_text, word_tokens
from lexalign.operators.matching import prepare_phrases
from lexalign.operators.sentences import assign_batches, segment_reports, surrounding_in_batch
from lexalign.operators.tfidf import term_counts
from lexalign.sources import tables

BATCH_SIZE = 5000
CONTEXT_WIDTH = 2


def report_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_reports(tables.reports(spark, data_dir))


def normalize_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text as the matcher sees it before splitting: lowercased and stripped."""
    r = tables.reports(spark, data_dir)
    return r.where(F.col("text").isNotNull()).select(
        "export_pos", "report_oid", normalize_text("text").alias("text_norm")
    )


def sentence_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report split into sentences, numbered over the collection in reading order."""
    return report_sentences(spark, data_dir).select(
        "sentence_ord", "export_pos", "position", "report_id", "sentence"
    )


def sentence_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of 5000 consecutive sentences and each sentence's rank in its batch."""
    return assign_batches(report_sentences(spark, data_dir), BATCH_SIZE).select(
        "sentence_ord", "batch_id", "rank", "report_id"
    )


def surrounding_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to two sentences of context each side of every sentence, within its batch."""
    s = assign_batches(report_sentences(spark, data_dir), BATCH_SIZE)
    return surrounding_in_batch(s, CONTEXT_WIDTH)


def word_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and punctuation tokens of every sentence, one row per token."""
    s = report_sentences(spark, data_dir)
    return s.select(
        "sentence_ord", F.posexplode(word_tokens("sentence")).alias("token_pos", "token")
    ).select("sentence_ord", F.col("token_pos").cast("bigint").alias("token_pos"), "token")


def report_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters, sentences and terms of every report row, to size the text workload."""
    r = tables.reports(spark, data_dir)
    return r.select(
        "export_pos",
        "publisher",
        F.char_length("text").cast("bigint").alias("n_chars"),
        F.coalesce(F.size(segment_text("text")), F.lit(0)).cast("bigint").alias("n_sentences"),
        count_terms(F.lower("text")).alias("n_terms"),
    )


def lowercase_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled phrases ready for matching: lowercased, nulls dropped, repeats kept."""
    return prepare_phrases(tables.phrases(spark, data_dir))


def vocabulary_top_terms(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The terms held by the most sentences (a top-k report), with their total counts."""
    tf = term_counts(report_sentences(spark, data_dir), ["sentence_ord"], "sentence")
    ranked = (
        tf.groupBy("term")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("df"),
            F.sum("tf").cast("bigint").alias("total_tf"),
        )
        .orderBy(F.col("df").desc(), F.col("term"))
        .limit(top)
    )
    w = Window.orderBy(F.col("df").desc(), F.col("term"))
    return ranked.select(
        F.row_number().over(w).cast("bigint").alias("position"), "term", "df", "total_tf"
    )


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the matching workload per batch: sentences, report rows, termless sentences."""
    s = assign_batches(report_sentences(spark, data_dir), BATCH_SIZE)
    n_phrases = prepare_phrases(tables.phrases(spark, data_dir)).count()
    return s.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sentences"),
        F.countDistinct("export_pos").cast("bigint").alias("n_report_rows"),
        F.sum(F.when(count_terms("sentence") == 0, 1).otherwise(0))
        .cast("bigint")
        .alias("n_without_terms"),
    ).withColumn("n_corpus", F.col("n_sentences") + F.lit(n_phrases))


def segment_with_splitter(
    reports: DataFrame, splitter, text_col: str = "text", id_col: str = "report_oid"
) -> DataFrame:
    """Split report text into sentences with a caller's function ``str -> list[str]``.

    The function runs on Arrow batches in a pandas UDF; null text gives no sentence.  Use it
    when a trained segmenter must replace the built-in rule.
    """
    apply_splitter = by_few_texts(lambda text: list(splitter(text)))
    return reports.where(F.col(text_col).isNotNull()).select(
        "export_pos",
        F.col(id_col).alias("report_id"),
        F.posexplode(apply_splitter(F.col(text_col))).alias("position", "sentence"),
    ).select(
        "export_pos", "report_id", F.col("position").cast("bigint").alias("position"), "sentence"
    )


def segment_with_custom_splitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text split by a caller-supplied function, here one sentence per line."""

    # Defined here so that it travels to the workers by value.
    def by_line(text: str) -> list[str]:
        return [line.strip().lower() for line in text.splitlines() if line.strip()]

    return segment_with_splitter(tables.reports(spark, data_dir), by_line)
