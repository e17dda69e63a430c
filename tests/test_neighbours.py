"""Sentences looked up with the text around them, and how often texts are moved for it."""

from __future__ import annotations

from lexalign.operators.sentences import RUN, assign_batches, with_neighbours

SCHEMA = "sentence_ord long, export_pos long, sentence string"


def test_neighbours_across_runs_batches_and_reports(spark):
    rows = [(n, n // 7, f"s{n}") for n in range(2 * RUN + 5) if n != 9]
    sentences, width = assign_batches(spark.createDataFrame(rows, SCHEMA), 10), 2
    found = spark.createDataFrame([(n, k) for n, _, _ in rows for k in range(1 + n % 2)], "sentence_ord long, phrase_row long")
    for scope, part in {"batch": lambda r: r[0] // 10, "report": lambda r: r[1], "corpus": lambda r: 0}.items():
        got = with_neighbours(found, sentences, width, scope).select("sentence_ord", "phrase_row", "sentence", "before", "after").collect()
        expected = []
        for r in rows:
            near = [o for o in rows if abs(o[0] - r[0]) <= width and part(o) == part(r)]
            before, after = (" ".join(o[2] for o in near if (o[0] - r[0]) * sign > 0) for sign in (-1, 1))
            expected += [(r[0], k, r[2], before, after) for k in range(1 + r[0] % 2)]
        assert sorted(map(tuple, got)) == sorted(expected)


def test_texts_are_moved_once(spark):
    sentences = assign_batches(spark.createDataFrame([(0, 0, "one"), (1, 0, "two")], SCHEMA), 10)
    plan = with_neighbours(sentences.select("sentence_ord"), sentences, 2, "batch")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1
    assert "Exchange hashpartitioning(sentence_ord" not in plan
