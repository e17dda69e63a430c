"""Sketch-based estimates and label prediction.

Distinct terms are estimated with HyperLogLog++ and length quantiles with Spark's approximate
percentile; both aggregate partially on every executor, so a dominant publisher costs no more
than its share of the rows.  Labels are predicted by a model trained on the labelled phrases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexalign.functions.text import WHITESPACE, count_terms, extract_terms, segment_text
from lexalign.operators.labels import predict_labels, train_labeller
from lexalign.operators.sentences import segment_reports
from lexalign.sources import tables

# Relative standard deviation of the distinct-term sketch; 1% keeps the 5% bound at well
# above 95% confidence.
DISTINCT_RSD = 0.01
QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000


def approx_distinct_terms_per_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct terms per publisher (about 1% error), with exact row counts."""
    r = tables.reports(spark, data_dir)
    terms = r.select(
        "publisher", F.posexplode_outer(extract_terms(F.lower("text"))).alias("_pos", "term")
    )
    # Each row yields position 0 once, or one null position when it has no terms, so rows are
    # counted from the exploded stream without a distinct count over it.
    first_of_row = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return terms.groupBy("publisher").agg(
        F.sum(F.when(first_of_row, 1).otherwise(0)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("term", DISTINCT_RSD).cast("bigint").alias("distinct_terms_est"),
    )


def approx_sentence_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile sentence length in terms, per publisher."""
    r = tables.reports(spark, data_dir)
    lengths = r.select("publisher", F.explode(segment_text("text")).alias("sentence")).select(
        "publisher", count_terms("sentence").alias("n_terms")
    )
    q = F.percentile_approx("n_terms", QUANTILES, QUANTILE_ACCURACY)
    return lengths.groupBy("publisher").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sentences"), q.alias("_q")
    ).select(
        "publisher",
        "n_sentences",
        *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def clean_label(col) -> F.Column:
    return F.upper(F.btrim(col, F.lit(WHITESPACE)))


def labelled_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """``phrase_row, split, label, text`` of the phrases that have both a label and a text."""
    return tables.phrases(spark, data_dir).where(
        F.col("label_tec").isNotNull() & F.col("sentence").isNotNull()
    ).select("phrase_row", "split", clean_label("label_tec").alias("label"), F.col("sentence").alias("text"))


def phrase_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label of every held-out phrase, by a model of the training phrases alone."""
    phrases = labelled_phrases(spark, data_dir)
    model = train_labeller(phrases.where("split = 'train'"))
    return predict_labels(model, phrases.where("split = 'test'")).select("phrase_row", "predicted_label")


def sentence_label_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """A technique label for every report sentence, by a model of the training phrases.

    ``probability`` says how sure the model is; no sentence is left without a label.
    """
    model = train_labeller(labelled_phrases(spark, data_dir).where("split = 'train'"))
    sentences = segment_reports(tables.reports(spark, data_dir)).select("sentence_ord", "report_id", "sentence")
    return predict_labels(model, sentences, "sentence").drop("sentence")
