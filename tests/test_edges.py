"""Edges of the matcher, files, change feed and label models, on rows made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from lexalign.operators.labels import predict_labels, train_labeller
from lexalign.operators.matching import match_phrases
from lexalign.plans import estimate_jobs
from lexalign.streaming import change_feed as cf


@pytest.fixture(scope="module")
def reports(spark):
    rows = [(0, "a", "Alpha beta gamma. Delta epsilon; zeta eta. Theta iota"), (1, "b", "Kappa lambda. Alpha beta gamma"), (2, "c", None)]
    return spark.createDataFrame(rows, "export_pos long, report_oid string, text string")


@pytest.fixture(scope="module")
def phrases(spark):
    return spark.createDataFrame([(0, "T1", "Alpha beta gamma"), (1, "T2", "zeta eta")], "phrase_row long, label_tec string, sentence string")


def test_caller_decides_sentences(reports, phrases):
    def ranks(**options):
        found = match_phrases(reports, phrases, with_keys=True, **options).collect()
        return sorted((r.phrase_row, r.sentence_ord, r.matching_report_sentence) for r in found)

    assert ranks(segmenter=lambda text: text.replace(";", ".").split(". ")) == [
        (0, 0, "alpha beta gamma"), (0, 5, "alpha beta gamma"), (1, 2, "zeta eta"),
    ]
    assert (0, 4, "alpha beta gamma") in ranks()


def test_wrong_arguments_are_refused_before_any_job(reports, phrases):
    with pytest.raises(ValueError, match="text"):
        match_phrases(reports.drop("text"), phrases)
    with pytest.raises(ValueError, match="label_tec"):
        match_phrases(reports, phrases.drop("label_tec"))
    with pytest.raises(ValueError, match="batch_size"):
        match_phrases(reports, phrases, batch_size=0)
    with pytest.raises(ValueError, match="num_surrounding"):
        match_phrases(reports, phrases, num_surrounding=-1)


def test_watermark_drops_late_events_only(spark, tmp_path):
    start = datetime(2026, 6, 1, 10, 0)
    slices = [[(1, 0), (2, 30), (2, 30)], [(3, 400)], [(4, 5), (5, 395), (6, 410)]]  # event 4 is far behind
    for k, events in enumerate(slices):
        rows = [(i, "update", start + timedelta(minutes=m)) for i, m in events]
        part = spark.createDataFrame(rows, "change_id long, op string, event_time timestamp")
        part.write.parquet(str(tmp_path / f"in/{k}"))
        cf.run_to_end(cf.start_watermarked_hourly_counts(spark, str(tmp_path / "in/*"), str(tmp_path / "state"), str(tmp_path / "out")))
    counts = cf.read_watermarked_hourly_counts(spark, str(tmp_path / "out")).orderBy("window_start").collect()
    assert [(r.window_start.replace(tzinfo=None).minute, r.n_events) for r in counts] == [(0, 2), (0, 3)]


def test_labels_come_from_training_rows_alone(spark, small):
    rows = estimate_jobs.labelled_phrases(spark, small)
    model = train_labeller(rows.where("split = 'train'"))
    test = rows.where("split = 'test'")
    one = test.agg(F.min("phrase_row")).first()[0]
    changed = test.withColumn("text", F.when(F.col("phrase_row") == one, "something else").otherwise(F.col("text")))
    before, after = ({r.phrase_row: r.predicted_label for r in predict_labels(model, t).collect()} for t in (test, changed))
    assert {k: v for k, v in before.items() if k != one} == {k: v for k, v in after.items() if k != one}
    assert train_labeller(rows.limit(0)) is None
    assert predict_labels(None, test.limit(3)).where("predicted_label is null").count() == 3


def test_every_sentence_gets_a_label(spark, small):
    found = estimate_jobs.sentence_label_prediction(spark, small)
    assert found.count() > 0 and found.where("predicted_label is null").count() == 0
