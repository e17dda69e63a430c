"""Sketch estimates within their error bounds, label prediction quality and file identity."""

from __future__ import annotations

import hashlib
import math

import pytest
import regex

from lexalign.plans import estimate_jobs, text_jobs
from lexalign.sources import tables

TERM = regex.compile(r"[\p{L}\p{N}_]{2,}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_terms_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = tables.reports(spark, data_dir).select("publisher", "text").collect()
    n_rows: dict = {}
    terms: dict = {}
    for r in rows:
        n_rows[r.publisher] = n_rows.get(r.publisher, 0) + 1
        terms.setdefault(r.publisher, set()).update(TERM.findall((r.text or "").lower()))
    got = {r.publisher: r for r in estimate_jobs.approx_distinct_terms_per_publisher(spark, data_dir).collect()}
    assert set(got) == set(n_rows)
    for pub, r in got.items():
        assert r.n_rows == n_rows[pub]
        true = len(terms[pub])
        assert abs(r.distinct_terms_est - true) <= max(0.05 * true, 0), (pub, r.distinct_terms_est, true)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_length_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    sentences = text_jobs.sentence_segmentation(spark, data_dir)
    reports = tables.reports(spark, data_dir).select("export_pos", "publisher")
    lengths: dict = {}
    for r in sentences.join(reports, "export_pos").select("publisher", "sentence").collect():
        lengths.setdefault(r.publisher, []).append(len(TERM.findall(r.sentence)))
    got = estimate_jobs.approx_sentence_length_quantiles(spark, data_dir).collect()
    assert {r.publisher for r in got} == set(lengths)
    for r in got:
        values = sorted(lengths[r.publisher])
        n = len(values)
        assert r.n_sentences == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (r.publisher, q, est)
            closest = min(abs(k - target) for k in ranks)
            assert closest <= 0.01 * n + 1e-9, (r.publisher, q, est, target)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_classifier_predicts_held_out_labels(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"

    def clean(label):
        return label.strip().upper() if label is not None else None

    phrases = tables.phrases(spark, data_dir).collect()
    train_labels = {clean(p.label_tec) for p in phrases if p.split == "train" and p.label_tec is not None and p.sentence is not None}
    truth = {
        p.phrase_row: clean(p.label_tec)
        for p in phrases
        if p.split == "test" and p.label_tec is not None and p.sentence is not None
    }
    got = {r.phrase_row: r.predicted_label for r in estimate_jobs.phrase_label_classifier(spark, data_dir).collect()}
    assert set(got) == set(truth)
    assert all(label in train_labels for label in got.values())
    scored = [row for row, label in truth.items() if label in train_labels]
    right = sum(got[row] == truth[row] for row in scored)
    assert right >= 0.75 * len(scored)
