"""Thresholds per label against a plain fit, and the whole job against plain Python."""

from __future__ import annotations

import collections
import itertools
import math
import random
import re

import pytest

from lexalign.functions.text import WHITESPACE
from lexalign.operators.calibration import rising_fit
from lexalign.plans.review_jobs import calibrate_label_thresholds
from lexalign.sources import tables


def plain_fit(ys: list[float], counts: list[float]) -> list[float]:
    """The known min-max form: the greatest over starts of the least over ends of the mean between."""
    def mean(a, b):
        return sum(ys[a : b + 1]) / sum(counts[a : b + 1])

    return [max(min(mean(a, b) for b in range(k, len(ys))) for a in range(k + 1)) for k in range(len(ys))]


def test_fit_equals_the_min_max_form():
    pick = random.Random(1)
    for _ in range(50):
        counts = [float(pick.randint(1, 4)) for _ in range(pick.randint(1, 12))]
        sums = [float(pick.randint(0, int(c))) for c in counts]
        assert rising_fit(sums, counts) == pytest.approx(plain_fit(sums, counts))


def test_thresholds_equal_plain_python(spark, small):
    rows = [r for r in tables.phrases(spark, small).collect() if r.sentence is not None and r.label_tec is not None and r.split in ("train", "test")]
    rows = rows[::12]
    label = {r.phrase_row: r.label_tec.strip(WHITESPACE).upper() for r in rows}
    terms = {r.phrase_row: collections.Counter(re.findall(r"\w{2,}", r.sentence.lower())) for r in rows}
    df = collections.Counter(t for c in terms.values() for t in c)
    units = {}
    for row, counts in terms.items():
        v = {t: k * (math.log((1 + len(rows)) / (1 + df[t])) + 1) for t, k in counts.items()}
        length = math.sqrt(sum(w * w for w in v.values()))
        units[row] = {t: w / length for t, w in v.items()}
    best: dict[tuple, float] = {}
    train = [r.phrase_row for r in rows if r.split == "train"]
    for row, other in itertools.product(units, train):
        score = round(sum(w * units[other].get(t, 0.0) for t, w in units[row].items()), 6)
        if row != other and score > 0:
            best[row, label[other]] = max(best.get((row, label[other]), 0.0), score)
    wanted = {}
    for name in set(label.values()):
        points = collections.defaultdict(list)
        for row in train:
            if (row, name) in best:
                points[best[row, name]].append(float(label[row] == name))
        xs = sorted(points)
        fit = plain_fit([sum(points[x]) for x in xs], [len(points[x]) for x in xs])
        threshold = next((x for x, p in zip(xs, fit, strict=True) if p >= 0.8 - 1e-9), None)
        given = [label[r.phrase_row] == name for r in rows if r.split == "test" and threshold is not None and best.get((r.phrase_row, name), 0.0) >= threshold - 1e-9]
        wanted[name] = (threshold, len(given), sum(given))
    table = f"{small}-quarter"
    phrases = tables.phrases(spark, small).where(f"phrase_row in ({', '.join(str(r.phrase_row) for r in rows)})")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "phrases", lambda *_: phrases)
        found = calibrate_label_thresholds(spark, table).collect()
    assert {r.label_tec: (r.threshold, r.n_given, r.n_correct) for r in found} == wanted
