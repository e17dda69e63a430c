"""Passages, copied sentences, indicator periods and related reports against plain rules."""

from __future__ import annotations

import collections
import math
import re

import pytest
from pyspark.sql import functions as F

from lexalign.functions.text import WHITESPACE
from lexalign.operators.changes import merge_changes
from lexalign.operators.indicators import indicator_index
from lexalign.plans import indicator_jobs, match_jobs, review_jobs, text_jobs
from lexalign.sources import tables


@pytest.fixture(scope="module")
def sentences(spark, small):
    out = collections.defaultdict(dict)
    for r in text_jobs.sentence_segmentation(spark, small).collect():
        out[r.export_pos][r.position] = r.sentence
    return out


def test_passages_hold_every_match_once(spark, small, sentences):
    first = {}
    for r in match_jobs.keyed_matches(spark, small).join(match_jobs.batched_run(spark, small).sentences.select("sentence_ord", "position"), "sentence_ord").collect():
        first.setdefault(r.export_pos, []).append((r.position, (r.label_tec or "").strip(WHITESPACE).upper(), r.cosine_score))
    wanted = set()
    for pos, found in first.items():
        covered = sorted({p for at, _, _ in found for p in range(at - 2, at + 3) if p in sentences[pos]})
        starts = [p for p in covered if p - 1 not in covered]
        for start in starts:
            end = next(p for p in range(start, start + len(covered) + 1) if p + 1 not in covered)
            inside = [m for m in found if start <= m[0] <= end]
            wanted.add((
                pos, start, end, " ".join(sentences[pos][p] for p in range(start, end + 1)), len(inside), len({m[0] for m in inside}),
                tuple(sorted({m[1] for m in inside} - {""})), round(max(m[2] for m in inside), 9),
            ))
    got = review_jobs.evidence_passages(spark, small).collect()
    assert {(r.export_pos, r.first_position, r.last_position, r.passage, r.n_matches, r.n_sentences, tuple(r.labels), round(r.max_score, 9)) for r in got} == wanted
    assert len(got) == len(wanted) > 10


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periods_hold_what_reports_list(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    reports, changes = tables.reports(spark, data_dir), tables.changes(spark, data_dir)
    history = indicator_jobs.indicator_history(spark, data_dir).cache()
    assert history.where("listed_from >= listed_until").isEmpty()
    for moment in ("2026-05-01", "2026-06-08 12:00:00", "2026-06-20", "2027-01-01"):
        at = F.to_timestamp(F.lit(moment))
        now = history.where((F.col("listed_from").isNull() | (F.col("listed_from") <= at)) & (F.col("listed_until").isNull() | (F.col("listed_until") > at)))
        listed = indicator_index(merge_changes(reports, changes, as_of=at).withColumn("export_pos", F.lit(0)))
        columns = ["report_oid", "kind", "value"]
        assert sorted(now.select(columns).collect()) == sorted(listed.select(columns).collect())
