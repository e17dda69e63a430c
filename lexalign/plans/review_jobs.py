"""Jobs that review phrase matches: how right and how stable they are, who they come from and where they stand."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexalign.functions.text import WHITESPACE, segment_text, sentence_places
from lexalign.operators.calibration import least_trusted_scores
from lexalign.operators.matching import MatchRun, label_pairs, prepare_run, score_pairs, scored_pairs
from lexalign.operators.ordinal import with_row_ordinal
from lexalign.operators.similarity import SCORE_SLACK, shared_term_scores
from lexalign.operators.tfidf import fit_single_corpus, fit_tfidf
from lexalign.plans.estimate_jobs import clean_label, labelled_phrases
from lexalign.plans.match_jobs import BATCH_SIZE, SWEEP, THRESHOLD, labelled_matches
from lexalign.session import reliable_checkpoint
from lexalign.sources import tables


def match_quality_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of every label at thresholds 0.5 to 1.0.

    Training phrases are looked for in held-out phrases, whose labels are known.
    """
    phrases = labelled_phrases(spark, data_dir).where("split in ('train', 'test')").withColumn("text", F.lower("text"))
    sought = phrases.where("split = 'train'").select("phrase_row", "label", F.col("text").alias("sentence"))
    held_out = phrases.where("split = 'test'").select(
        F.lit(0).cast("bigint").alias("batch_id"), F.col("phrase_row").alias("sentence_ord"), F.col("label").alias("true_label"), F.col("text").alias("sentence")
    )
    run = MatchRun(held_out, sought, fit_tfidf(held_out, sought), None)
    best = (
        score_pairs(run, min(SWEEP))
        .join(sought.select("phrase_row", "label"), "phrase_row")
        .groupBy("sentence_ord", "label")
        .agg(F.max("cosine_score").alias("score"))
    )
    levels = F.array(*[F.lit(t) for t in SWEEP])
    reached = F.filter(levels, lambda t: F.col("score") >= t - F.lit(SCORE_SLACK))
    given = (
        best.join(held_out.select("sentence_ord", "true_label"), "sentence_ord")
        .select("label", "true_label", F.explode(reached).alias("threshold"))
        .groupBy("threshold", "label")
        .agg(F.count("*").alias("n_given"), F.count_if(F.col("label") == F.col("true_label")).alias("n_correct"))
    )
    labels = phrases.groupBy("label").agg(F.count_if(F.col("split") == "test").alias("n_true"))
    return (
        labels.withColumn("threshold", F.explode(levels))
        .join(given, ["threshold", "label"], "left")
        .na.fill(0, ["n_given", "n_correct"])
        .select(
            "threshold",
            F.col("label").alias("label_tec"),
            "n_true",
            "n_given",
            "n_correct",
            F.try_divide("n_correct", "n_given").alias("precision"),
            F.try_divide("n_correct", "n_true").alias("recall"),
        )
    )


def calibrate_label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each label the score from which a match is right four times in five, beside the single 0.7.

    Thresholds are learned among training phrases and tried out on held-out ones.
    """
    phrases = labelled_phrases(spark, data_dir).where("split in ('train', 'test')").withColumn("text", F.lower("text"))
    phrases = reliable_checkpoint(phrases.select("phrase_row", "split", "label", "text"))
    weights = reliable_checkpoint(fit_single_corpus(phrases, ["phrase_row"], "text").withColumn("part", F.lit(0)))
    known = phrases.where("split = 'train'").select(F.col("phrase_row").alias("known_row"), F.col("label").alias("given"))
    known_weights = weights.withColumnRenamed("phrase_row", "known_row").join(known, "known_row", "left_semi")
    best = reliable_checkpoint(
        shared_term_scores(weights, known_weights, ["part"], "phrase_row", "known_row")
        .where("phrase_row != known_row")
        .join(known, "known_row")
        .groupBy("phrase_row", "given")
        .agg(F.round(F.max("cosine_score"), 6).alias("score"))
        .where("score > 0")
        .join(phrases.select("phrase_row", "split", "label"), "phrase_row")
    )
    right = (F.col("label") == F.col("given")).cast("int")
    learned = least_trusted_scores(best.where("split = 'train'").select(F.col("given").alias("label"), "score", right.alias("right")))
    tried = best.where("split = 'test'").join(learned.withColumnRenamed("label", "given"), "given", "left")
    trusted, fixed = F.col("score") >= F.col("threshold") - SCORE_SLACK, F.col("score") >= THRESHOLD - SCORE_SLACK
    counts = tried.groupBy(F.col("given").alias("label")).agg(
        F.count_if(trusted).alias("n_given"),
        F.count_if(trusted & (right == 1)).alias("n_correct"),
        F.count_if(fixed).alias("n_given_fixed"),
        F.count_if(fixed & (right == 1)).alias("n_correct_fixed"),
    )
    labels = phrases.groupBy("label").agg(F.count_if(F.col("split") == "test").alias("n_true"))
    return (
        labels.join(learned, "label", "left")
        .join(counts, "label", "left")
        .na.fill(0, ["n_given", "n_correct", "n_given_fixed", "n_correct_fixed"])
        .select(
            F.col("label").alias("label_tec"), "threshold", "n_true", "n_given", "n_correct", F.try_divide("n_correct", "n_given").alias("precision"),
            "n_given_fixed", "n_correct_fixed", F.try_divide("n_correct_fixed", "n_given_fixed").alias("precision_fixed"),
        )
    )


def publisher_technique_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publisher's share of the reports that match a technique; shows labels driven by one source."""
    publishers = tables.reports(spark, data_dir).select(
        "export_pos", F.lower(F.btrim("publisher", F.lit(WHITESPACE))).alias("publisher")
    )
    found = reliable_checkpoint(
        labelled_matches(spark, data_dir)
        .where("label_tec is not null")
        .select("export_pos", "report_id", clean_label("label_tec").alias("label_tec"))
        .distinct()
        .join(publishers, "export_pos")
    )
    reports = F.countDistinct("report_id")
    return (
        found.groupBy("label_tec", "publisher")
        .agg(reports.alias("n_reports"))
        .join(found.groupBy("label_tec").agg(reports.alias("label_reports")), "label_tec")
        .select("label_tec", "publisher", "n_reports", "label_reports", (F.col("n_reports") / F.col("label_reports")).alias("share"))
    )


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for export_pos, text, lengths, wanted in zip(batch["export_pos"], batch["text"], batch["lengths"], batch["wanted"], strict=True):
            places = pd.DataFrame(sentence_places(text, lengths), columns=["start_char", "end_char"])
            places["original_sentence"] = [text[a:b] for a, b in places.itertuples(index=False)]
            yield places.assign(export_pos=export_pos, position=range(len(places))).iloc[np.sort(wanted)]


def locate_matches_in_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each matched sentence stands in its report as stored, in its original wording.

    Places count characters from 0 and the end is exclusive.
    """
    matched = reliable_checkpoint(
        labelled_matches(spark, data_dir)
        .groupBy("sentence_ord", "export_pos", "position", "report_id")
        .agg(F.array_sort(F.collect_set("label_tec")).alias("labels"))
    )
    places = (
        tables.reports(spark, data_dir)
        .select("export_pos", "text")
        .join(matched.groupBy("export_pos").agg(F.collect_set("position").alias("wanted")), "export_pos")
        .select("export_pos", "text", F.transform(segment_text("text"), F.char_length).alias("lengths"), "wanted")
        .mapInPandas(_places, "export_pos long, position long, start_char long, end_char long, original_sentence string")
    )
    return matched.join(places, ["export_pos", "position"]).select(
        "sentence_ord", "export_pos", "report_id", "start_char", "end_char", "original_sentence", "labels"
    )


def _score_missing(run: MatchRun, places: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
    """The ``pairs`` (``phrase_row, export_pos, position``) whose column ``name`` is null, with their cosine in a run there."""
    key = ["phrase_row", "sentence_ord"]
    asked = reliable_checkpoint(pairs.where(F.col(name).isNull()).drop(name).join(places, ["export_pos", "position"]))
    scores = scored_pairs(run, 0.0, asked.select(*key)).select(*key, F.col("cosine_score").alias(name))
    return asked.join(scores, key).select(*pairs.columns)


def match_stability_across_runs(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Matches when reports are read in export order and by publication time, pair by pair.

    The order decides which sentences share a batch, and so the weights of their terms.
    """
    reports, phrases = tables.reports(spark, data_dir), tables.phrases(spark, data_dir)
    dated = reports.select("export_pos", "published_at", F.col("published_at").isNull().alias("undated"))
    order = reliable_checkpoint(
        with_row_ordinal(dated, ["undated", "published_at", "export_pos"], "read_pos").select("export_pos", "read_pos")
    )
    exported = prepare_run(reports, phrases, batch_size=batch_size)
    published = prepare_run(reports.join(order, "export_pos"), phrases, report_order="read_pos", batch_size=batch_size)
    place = ["export_pos", "position", "sentence_ord"]
    exported_places = exported.sentences.select(*place)
    published_places = published.sentences.withColumnRenamed("export_pos", "read_pos").join(order, "read_pos").select(*place)
    runs = {"score_export": (exported, exported_places), "score_published": (published, published_places)}

    key = ["phrase_row", "export_pos", "position"]
    found = [
        score_pairs(run, THRESHOLD).join(places, "sentence_ord").select(*key, F.col("cosine_score").alias(name))
        for name, (run, places) in runs.items()
    ]
    # Most pairs match in both runs and have both scores here; only the others are scored again.
    pairs = reliable_checkpoint(
        found[0].unionByName(found[1], allowMissingColumns=True).groupBy(*key).agg(*[F.max(name).alias(name) for name in runs])
    )
    whole = pairs.where(" and ".join(f"{name} is not null" for name in runs))
    for name, (run, places) in runs.items():
        whole = whole.unionByName(_score_missing(run, places, pairs, name))
    cut = F.lit(THRESHOLD - SCORE_SLACK)
    return (
        whole.join(phrases.select("phrase_row", "label_tec"), "phrase_row")
        .join(reports.select("export_pos", F.col("report_oid").alias("report_id")), "export_pos")
        .select(
            *key,
            "label_tec",
            "report_id",
            "score_export",
            "score_published",
            (F.col("score_export") >= cut).alias("matched_export"),
            (F.col("score_published") >= cut).alias("matched_published"),
        )
    )


def evidence_passages(spark: SparkSession, data_dir: str, width: int = 2) -> DataFrame:
    """Matches that lie close together in a report, joined into passages with the sentences around them."""
    run = prepare_run(tables.reports(spark, data_dir), tables.phrases(spark, data_dir), batch_size=BATCH_SIZE)
    found = reliable_checkpoint(label_pairs(run, score_pairs(run, THRESHOLD)).select("export_pos", "position", "report_id", "label_tec", "cosine_score"))
    in_order = Window.partitionBy("export_pos").orderBy("position")
    apart = F.col("position") - F.lag("position").over(in_order) > 2 * width + 1
    passage = F.sum(F.when(apart, 1).otherwise(0)).over(in_order.rangeBetween(Window.unboundedPreceding, 0))
    in_report = F.array_sort(F.collect_list(F.struct("position", "sentence")))
    texts = run.sentences.groupBy("export_pos").agg(in_report.alias("texts"))
    passages = (
        found.withColumn("passage", passage)
        .groupBy("export_pos", "passage")
        .agg(
            F.greatest(F.min("position") - width, F.lit(0)).alias("first_position"),
            (F.max("position") + width).alias("end"),
            F.first("report_id").alias("report_id"),
            F.count("*").alias("n_matches"),
            F.countDistinct("position").alias("n_sentences"),
            F.array_sort(F.collect_set(clean_label("label_tec"))).alias("labels"),
            F.max("cosine_score").alias("max_score"),
        )
        .join(texts, "export_pos")
        .withColumn("last_position", F.least("end", F.size("texts") - 1))
    )
    inside = F.slice("texts", F.col("first_position") + 1, F.col("last_position") - F.col("first_position") + 1)
    return passages.withColumn("passage", F.array_join(F.transform(inside, lambda p: p["sentence"]), " ")).select(
        "export_pos", "first_position", "last_position", "report_id", "passage", "n_matches", "n_sentences", "labels", "max_score"
    )
