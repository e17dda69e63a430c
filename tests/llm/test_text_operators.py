"""Language, benchmark, scoring and mixing operators against plain models and planted cases."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexalign.llm import benchmark_overlap as bo
from lexalign.llm import interpolated_scores as sc
from lexalign.llm import language_mixture as lm
from lexalign.llm import source_mix as sm
from tests.llm.rows import ODD, documents, prose


@pytest.fixture(scope="module")
def two_languages(spark):
    rows = [(k, prose(k, 60, "the and ing "), "s", "en") for k in range(30)]
    return rows + [(100 + k, prose(k, 60, "ünd döch sch "), "s", "de") for k in range(30)]


def test_languages_and_their_shares(spark, two_languages):
    languages, model = lm.train(documents(spark, two_languages))
    mixed = prose(900, 60, "the and ing ") + " " + prose(901, 60, "ünd döch sch ")
    asked = documents(spark, [(1, prose(77, 40, "the and ing ")), (2, mixed), (3, None), (4, "12 %% 34"), (5, "")])
    found = {r.doc_id: r for r in lm.identify(asked, languages, model, ["doc_id"]).collect()}
    assert found[1].lang_pred == "en" and found[1].score == 1
    assert set(found[2].lang_shares) == {"en", "de"} and found[2].score < 0.8
    assert [found[k].lang_pred for k in (3, 4, 5)] == ["und"] * 3 and found[3].score == 0


def test_held_out_accuracy_on_documents(spark, small):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    held = [r for r in lm.document_languages(spark, small).collect() if r.held_out]
    assert held and sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.95 * len(held)


def test_only_documents_without_language_go(spark, two_languages):
    docs = documents(spark, [*two_languages, (500, None), (501, "123")]).withColumns({"score": F.lit(1), "lang_pred": F.lit("x")})
    kept = lm.with_a_language(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in two_languages)
    assert lm.with_a_language(docs.limit(0)).count() == 0


def test_reordered_benchmark_items_are_found(spark):
    item = prose(5, 40).split()
    halves = " ".join(item[20:]) + " between " + " ".join(item[:20])
    docs = documents(spark, [
        (1, f"{prose(6, 50)} {' '.join(item).upper()} {prose(7, 50)}"), (2, halves), (3, " ".join(item[:20])),
        (4, prose(8, 500)), (5, " ".join(item[:20] * 3)), *[(k, t) for k, t in ODD if k != 5],
    ])
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "too short"), (12, prose(9, 30))], "item_id long, text string")
    for block_words in (10, 10_000):
        found = bo.leaked_items(docs, benchmark, block_words=block_words).collect()
        assert sorted((r.doc_id, r.item_id, r.covered_words) for r in found) == [(1, 9, 40), (2, 9, 40)]
    assert bo.without_leaks(docs, benchmark).count() == docs.count() - 2
    assert bo.leaked_items(docs, benchmark.limit(0)).count() == 0


def test_scores_against_plain_counts(spark):
    rows = [(k, prose(k % 40, 50)) for k in range(60)] + ODD
    docs = documents(spark, rows).select("doc_id", "text", (F.coalesce("doc_id", F.lit(1)) % 5 == 0).alias("held_out"))
    found = sc.score_texts(docs).collect()
    tokens = [((doc, (doc if doc is not None else 1) % 5 == 0), [*(text or "").lower().split(), None]) for doc, text in rows]
    counts = Counter(t for (_, held), words in tokens if not held for t in words)
    total = sum(counts.values())

    def base(words: list) -> float:
        return sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)

    wanted = sorted((str(doc), held, len(words), sum(w in counts for w in words), round(base(words), 4)) for (doc, held), words in tokens)
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == wanted
    assert {r.train_tokens for r in found} == {total}
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    assert sc.score_texts(docs.limit(0)).count() == 0


def test_targets_share_everything_and_stop_at_the_cap():
    plan = sm.targets([("b", 100), ("a", 10), (None, 100), ("c", 0)])
    assert [p[0] for p in plan] == ["a", "b", "c", None]
    target = {name: t for name, _, t in plan}
    assert target["a"] == 30 and target["c"] == 0
    assert math.isclose(sum(target.values()), 210) and math.isclose(target["b"] / target[None], 2 / 5)


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(k, prose(k, 1 + k * 7 % 90), [None, "a", "b", "c"][k % 4]) for k in range(800)] + [(None, None, "a"), (5, "", "b")]
    docs = documents(spark, rows)
    found = sm.mix(docs, ["doc_id", "source"]).collect()
    assert len(found) == len(rows)
    assert sorted(map(str, found)) == sorted(map(str, sm.mix(docs.repartition(5), ["doc_id", "source"]).collect()))
    for source in (None, "a", "b", "c"):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 0.01 * own[0].target
        assert max(r.copies for r in own) <= 3
    taken = sm.take_mix(docs)
    assert taken.columns == docs.columns and taken.count() == sum(r.copies for r in found)
    assert sm.take_mix(docs.limit(0)).count() == 0
