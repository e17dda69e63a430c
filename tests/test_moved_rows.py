"""What is moved between tasks: report texts are never broadcast, and no columns that nobody reads."""

from __future__ import annotations

import pandas as pd

from lexalign.operators import sentences
from lexalign.operators.matching import match_phrases
from lexalign.plans import match_jobs, review_jobs
from lexalign.streaming import change_feed


def test_report_texts_are_numbered_without_broadcasting_them(spark, monkeypatch):
    monkeypatch.setattr(sentences, "reliable_checkpoint", lambda df: df)
    reports = spark.createDataFrame([(1, "b", "Two words. Three more words."), (0, "a", "One.")], "export_pos long, report_oid string, text string")
    numbered = sentences.segment_reports(reports)
    assert "ShuffledHashJoin [export_pos" in numbered._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["sentence_ord"], r["sentence"]) for r in numbered.collect()) == [(0, "one."), (1, "two words."), (2, "three more words.")]


def test_stream_match_moves_only_the_columns_it_reads(spark, monkeypatch, tmp_path):
    schema, seen = spark.createDataFrame([], change_feed.CHANGE_SCHEMA).schema, []
    spark.createDataFrame([(None,) * len(schema)], schema).write.parquet(f"{tmp_path}/changes")
    monkeypatch.setattr(change_feed, "match_batch", lambda phrases, out: lambda batch, number: seen.append((batch.count(), sorted(batch.columns))))
    change_feed.run_to_end(change_feed.start_matching(spark, f"{tmp_path}/changes", None, f"{tmp_path}/checkpoint", f"{tmp_path}/out"))
    assert seen == [(1, ["change_id", "event_time", "op", "report_oid", "text"])]


def test_matches_are_numbered_without_their_texts(spark, small, monkeypatch):
    seen, number = [], match_jobs.with_row_ordinal
    monkeypatch.setattr(match_jobs, "with_row_ordinal", lambda df, *rest: seen.append(df.columns) or number(df, *rest))
    match_jobs.order_matches(spark, small)
    assert seen == [["batch_id", "phrase_row", "sentence_ord", "cosine_score"]]


def test_matches_of_all_phrase_sets_get_their_texts_together(spark, small, monkeypatch):
    calls, assemble = [], match_jobs.assemble_matches
    monkeypatch.setattr(match_jobs, "assemble_matches", lambda *args: calls.append(1) or assemble(*args))
    match_jobs.match_phrases_by_phrase_set(spark, small)
    assert calls == [1]


def test_passages_are_cut_from_their_reports(spark, small):
    plan = review_jobs.evidence_passages(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "first_position" in line]


def test_only_matched_sentences_are_located():
    batch = pd.DataFrame({"export_pos": [4], "text": ["One. Two. Three."], "lengths": [[4, 4, 6]], "wanted": [[2, 0]]})
    found = pd.concat(review_jobs._places(iter([batch])))
    assert found[["position", "original_sentence"]].values.tolist() == [[0, "One."], [2, "Three."]]


def test_stability_scores_again_only_what_a_run_did_not_match(spark, small, monkeypatch):
    found, again = [], []
    find, score = review_jobs.score_pairs, review_jobs.scored_pairs

    def keys(pairs):
        return {tuple(r) for r in pairs.select("phrase_row", "sentence_ord").collect()}

    def finding(run, threshold):
        pairs = find(run, threshold)
        found.append(keys(pairs))
        return pairs

    monkeypatch.setattr(review_jobs, "score_pairs", finding)
    monkeypatch.setattr(review_jobs, "scored_pairs", lambda run, least, wanted: again.append(keys(wanted)) or score(run, least, wanted))
    both = review_jobs.match_stability_across_runs(spark, small, batch_size=100).collect()
    assert [len(pairs) for pairs in again] == [sum(not r.matched_export for r in both), sum(not r.matched_published for r in both)]
    assert all(again) and not any(a & b for a, b in zip(found, again, strict=True))


def test_stability_of_rows_with_nulls_and_repeats(spark, tmp_path):
    texts = ["The loader drops files. It drops them.", None, "", "The loader drops files.", "Users read mail. The loader drops mail.", "Files."]
    reports = spark.createDataFrame(
        [(i, "a" if i < 4 else None, text, None if i % 2 else f"2020-01-0{9 - i} 00:00:00") for i, text in enumerate(texts)],
        "export_pos long, report_oid string, text string, published_at string",
    ).selectExpr("export_pos", "report_oid", "text", "cast(published_at as timestamp) published_at")
    sentences = ["the loader drops files", "the loader drops files", None, "", "loader drops mail"]
    phrases = spark.createDataFrame([(i, "T1" if i else None, s) for i, s in enumerate(sentences)], "phrase_row long, label_tec string, sentence string")
    reports.write.parquet(f"{tmp_path}/threat_reports.parquet")
    phrases.write.parquet(f"{tmp_path}/attack_phrases.parquet")
    both = review_jobs.match_stability_across_runs(spark, str(tmp_path), batch_size=2).collect()
    read = [4, 2, 0, 1, 3, 5]
    order = spark.createDataFrame([(pos, i) for i, pos in enumerate(read)], "export_pos long, read_pos long")
    exported = match_phrases(reports, phrases, batch_size=2, with_keys=True).collect()
    published = match_phrases(reports.join(order, "export_pos"), phrases, report_order="read_pos", batch_size=2, with_keys=True).collect()
    want = sorted((m.phrase_row, m.export_pos, round(m.cosine_score, 7)) for m in exported)
    assert want and want == sorted((r.phrase_row, r.export_pos, round(r.score_export, 7)) for r in both if r.matched_export)
    want = sorted((m.phrase_row, read[m.export_pos], round(m.cosine_score, 7)) for m in published)
    assert want == sorted((r.phrase_row, r.export_pos, round(r.score_published, 7)) for r in both if r.matched_published)
    assert {(r.report_id, r.label_tec) for r in both if r.export_pos == 4} <= {(None, None), (None, "T1")}
