"""Block-wise dot products against the cosines of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from math import log, sqrt

import numpy as np
import pytest

from lexalign.operators import products as module
from lexalign.operators.matching import prepare_run, scored_pairs

WORDS = ["alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa", "theta"]


def test_products_of_small_steps_equal_the_matrix_product(monkeypatch):
    monkeypatch.setattr(module, "CELLS", 10)
    pick = np.random.default_rng(1)
    left, right = (pick.random((n, 6)) * (pick.random((n, 6)) < 0.4) for n in (23, 4))
    row, term = np.nonzero(left)
    held, other = np.nonzero(right.T)
    holders = np.bincount(held, minlength=6), other, right.T[held, other]
    a, b, score = module.found_pairs(module.products((row, term, left[row, term]), 23, holders, 4, 0.2))
    wanted = left @ right.T
    assert sorted(zip(a, b, strict=True)) == [tuple(p) for p in np.argwhere(wanted >= 0.2)]
    assert np.allclose(score, wanted[a, b])


@pytest.mark.parametrize("threshold", [0.0, 0.7])
def test_pairs_are_added_up_in_blocks_and_complete(spark, threshold):
    pick = random.Random(3)
    texts = [" ".join(pick.choices(WORDS, k=pick.randint(1, 6))) for _ in range(40)]
    phrases = [" ".join(pick.choices(WORDS, k=3)) for _ in range(12)]
    reports = spark.createDataFrame([(i, str(i), t) for i, t in enumerate(texts)], "export_pos long, report_oid string, text string")
    labelled = spark.createDataFrame([(i, "T1", p) for i, p in enumerate(phrases)], "phrase_row long, label_tec string, sentence string")
    run = prepare_run(reports, labelled, batch_size=15)
    pairs = scored_pairs(run, threshold)
    assert "FlatMapCoGroupsInArrow" in pairs._jdf.queryExecution().toString()

    wanted = {}
    for start in range(0, 40, 15):
        corpus = [Counter(t.split()) for t in texts[start : start + 15] + phrases]
        df = Counter(w for row in corpus for w in row)
        idf = {w: log((1 + len(corpus)) / (1 + n)) + 1 for w, n in df.items()}
        rows = [{w: n * idf[w] / sqrt(sum((m * idf[v]) ** 2 for v, m in row.items())) for w, n in row.items()} for row in corpus]
        for i, sentence in enumerate(rows[: -len(phrases)]):
            for j, phrase in enumerate(rows[-len(phrases) :]):
                score = sum(w * phrase.get(t, 0) for t, w in sentence.items())
                if score > 0 and score >= threshold - 1e-9:
                    wanted[j, start + i] = round(score, 9)
    assert {(r["phrase_row"], r["sentence_ord"]): round(r["cosine_score"], 9) for r in pairs.collect()} == wanted

    some = set(list(wanted)[::3])
    asked = spark.createDataFrame([*some, (99, 0)], "phrase_row long, sentence_ord long")
    assert {(r["phrase_row"], r["sentence_ord"]) for r in scored_pairs(run, threshold, asked).collect()} == some


def test_texts_are_moved_once_and_weights_never(spark):
    reports = spark.createDataFrame([(i, str(i), f"{w} gamma") for i, w in enumerate(WORDS)], "export_pos long, report_oid string, text string")
    labelled = spark.createDataFrame([(0, "T1", "alpha gamma")], "phrase_row long, label_tec string, sentence string")
    pairs = scored_pairs(prepare_run(reports, labelled, batch_size=3), 0.7)
    assert [r["sentence_ord"] for r in pairs.collect()] == [0]
    plan = pairs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    assert len([step for step in plan if "AS content#" in step]) == 1
    assert not any("Window" in step for step in plan)
