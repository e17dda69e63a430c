"""Reviews of matches and indicator mentions, against plain Python over the same tables."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from lexalign.functions.text import WHITESPACE, sentence_places
from lexalign.operators.matching import match_phrases
from lexalign.plans import indicator_jobs, match_jobs, review_jobs
from lexalign.sources import tables

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def unit_vectors(texts: list[str]) -> list[dict[str, float]]:
    counts = [Counter(re.findall(r"\w{2,}", t.lower())) for t in texts]
    df = Counter(term for c in counts for term in c)
    out = []
    for c in counts:
        v = {x: n * (math.log((1 + len(texts)) / (1 + df[x])) + 1) for x, n in c.items()}
        length = math.sqrt(sum(w * w for w in v.values())) or 1.0
        out.append({x: w / length for x, w in v.items()})
    return out


@FOLDERS
def test_quality_per_label_equals_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = [
        (r.split, r.label_tec.strip(WHITESPACE).upper(), r.sentence)
        for r in tables.phrases(spark, data_dir).collect()
        if r.label_tec is not None and r.sentence is not None and r.split in ("train", "test")
    ]
    vectors = unit_vectors([text for *_, text in rows])
    train = [(label, v) for (split, label, _), v in zip(rows, vectors) if split == "train"]
    test = [(label, v) for (split, label, _), v in zip(rows, vectors) if split == "test"]
    n_true, given, correct = Counter(label for label, _ in test), Counter(), Counter()
    for label, v in test:
        best: dict[str, float] = defaultdict(float)
        for other, w in train:
            best[other] = max(best[other], sum(x * w.get(term, 0.0) for term, x in v.items()))
        for t in match_jobs.SWEEP:
            for other in (o for o, s in best.items() if s >= t - 1e-9):
                given[t, other] += 1
                correct[t, other] += other == label
    want = {
        (t, label): (n_true[label], given[t, label], correct[t, label])
        for t in match_jobs.SWEEP
        for label in {label for _, label, _ in rows}
    }
    got = review_jobs.match_quality_by_label(spark, data_dir).collect()
    assert {(r.threshold, r.label_tec): (r.n_true, r.n_given, r.n_correct) for r in got} == want
    assert all(r.precision == (r.n_correct / r.n_given if r.n_given else None) for r in got)
    assert all(r.recall == (r.n_correct / r.n_true if r.n_true else None) for r in got)


@FOLDERS
def test_places_shares_and_stability_agree_with_the_matches(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    reports = tables.reports(spark, data_dir)
    stored = {r.export_pos: r for r in reports.select("export_pos", "text", "publisher", "published_at").collect()}
    matches = match_jobs.match_phrases_with_keys(spark, data_dir).collect()

    sentence = {m.sentence_ord: m.matching_report_sentence for m in matches}
    places = review_jobs.locate_matches_in_reports(spark, data_dir).collect()
    assert sorted(p.sentence_ord for p in places) == sorted(sentence)
    last: dict[int, int] = {}
    for p in sorted(places, key=lambda p: p.sentence_ord):
        assert stored[p.export_pos].text[p.start_char : p.end_char] == p.original_sentence
        assert p.original_sentence.lower() == sentence[p.sentence_ord]
        assert p.start_char >= last.get(p.export_pos, 0)
        assert p.labels == sorted({m.label_tec for m in matches if m.sentence_ord == p.sentence_ord} - {None})
        last[p.export_pos] = p.end_char

    by_publisher, by_label = defaultdict(set), defaultdict(set)
    for m in matches:
        if m.label_tec is not None:
            label, publisher = m.label_tec.strip(WHITESPACE).upper(), stored[m.export_pos].publisher
            by_label[label].add(m.report_id)
            by_publisher[label, None if publisher is None else publisher.strip(WHITESPACE).lower()].add(m.report_id)
    shares = review_jobs.publisher_technique_share(spark, data_dir).collect()
    assert {(s.label_tec, s.publisher): (s.n_reports, s.label_reports) for s in shares} == {
        k: (len(v), len(by_label[k[0]])) for k, v in by_publisher.items()
    }

    # Small batches, so that the order matters.
    read = sorted(stored, key=lambda p: (stored[p].published_at is None, stored[p].published_at or 0, p))
    order = spark.createDataFrame(list(enumerate(read)), "read_pos long, export_pos long")
    want = {}
    for flag, rows, column in [("export", reports, "export_pos"), ("published", reports.join(order, "export_pos"), "read_pos")]:
        found = match_phrases(rows, tables.phrases(spark, data_dir), report_order=column, batch_size=100, with_keys=True).collect()
        back = read if flag == "published" else None
        want[flag] = Counter((m.phrase_row, back[m.export_pos] if back else m.export_pos, round(m.cosine_score, 7)) for m in found)
    both = review_jobs.match_stability_across_runs(spark, data_dir, batch_size=100).collect()
    assert want["export"] == Counter((r.phrase_row, r.export_pos, round(r.score_export, 7)) for r in both if r.matched_export)
    assert want["published"] == Counter((r.phrase_row, r.export_pos, round(r.score_published, 7)) for r in both if r.matched_published)
    assert all(r.matched_export or r.matched_published for r in both)


def test_places_count_a_character_that_lowercases_to_two_once():
    text = "  İzmir fell.  It İs so. "
    lengths = [len(s.lower()) for s in ("İzmir fell.", "It İs so.")]
    assert [text[a:b] for a, b in sentence_places(text, lengths)] == ["İzmir fell.", "It İs so."]


@FOLDERS
def test_indicator_mentions_equal_a_plain_search(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    listed = {(r.report_oid, r.kind, r.value) for r in indicator_jobs.report_indicator_index(spark, data_dir).collect()}
    kinds = defaultdict(set)
    for _, kind, value in listed:
        kinds[value].add(kind)
    want = Counter()
    for r in tables.reports(spark, data_dir).where("text is not null").collect():
        for run in re.findall(r"[a-zA-Z0-9.:_-]+", r.text.lower().replace("[.]", ".")):
            word = run.strip(".:_-")
            for value in {word, re.sub(r":[0-9]+$", "", word)}:
                for kind in kinds.get(value, ()):
                    want[r.report_oid, kind, value] += 1
    got = indicator_jobs.known_indicators_in_text(spark, data_dir).collect()
    assert {(r.report_oid, r.kind, r.value): (r.n_mentions, r.listed) for r in got} == {k: (n, k in listed) for k, n in want.items()}
    assert len(got) == len(want)
