"""Small examples worked out by hand: matches, sentences, tokens and report files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexalign.functions.text import extract_terms, split_sentences, word_tokens
from lexalign.operators.matching import match_phrases
from lexalign.operators.tfidf import fit_single_corpus

S = [
    "the actor used powershell to download the payload.",
    "persistence was gained via registry run keys.",
    "logs were cleared.",
    "spearphishing emails were sent!",
    "x y z!",
    "the actor used powershell.",
]
REPORTS = [
    (0, "r1", "The actor used PowerShell to download the payload. Persistence was gained via registry run keys. Logs were cleared."),
    (1, "r2", None),
    (2, "r3", "  Spearphishing emails were sent! X y z! The actor used PowerShell."),
]
PHRASES = [
    (0, "T1059", "The actor used PowerShell to download a payload."),
    (1, "T1547", "Persistence was gained via registry run keys."),
    (2, "T1566", "Spearphishing emails"),
    (3, "T1070", "Quantum teapot"),
]
# label, sentence, rank in its batch, sentences before and after, score
IN_ONE_BATCH = [
    ("T1059", 0, 1, [], [1, 2], 0.959158),
    ("T1059", 5, 6, [3, 4], [], 0.710695),
    ("T1547", 1, 2, [0], [2, 3], 1.0),
    ("T1566", 3, 4, [1, 2], [4, 5], 0.675446),
]
IN_BATCHES_OF_FOUR = [
    ("T1059", 0, 1, [], [1, 2], 0.956183),
    ("T1547", 1, 2, [0], [2, 3], 1.0),
    ("T1566", 3, 4, [1, 2], [], 0.672388),
    ("T1059", 5, 2, [4], [], 0.687554),
]


@pytest.mark.parametrize("size, pairs, threshold", [(5000, IN_ONE_BATCH, 0.6), (5000, IN_ONE_BATCH, 1.0), (4, IN_BATCHES_OF_FOUR, 0.6)])
def test_matches(spark, size, pairs, threshold):
    reports = spark.createDataFrame(REPORTS, "export_pos long, report_oid string, text string")
    phrases = spark.createDataFrame(PHRASES, "phrase_row long, label_tec string, sentence string")
    found = match_phrases(reports, phrases, similarity_threshold=threshold, batch_size=size).collect()
    got = {(r.label_tec, r.matching_report_sentence, int(r["rank"]), r.before, r.after, round(r.cosine_score, 6)) for r in found}
    assert got == {
        (label, S[at], rank, " ".join(S[k] for k in before), " ".join(S[k] for k in after), score)
        for label, at, rank, before, after, score in pairs
        if score >= threshold
    }


def test_unit_weights(spark):
    docs = spark.createDataFrame([(0, "aa bb"), (1, "aa"), (2, "aa cc cc")], "row long, text string")
    got = {(r.row, r.term): round(r.weight, 6) for r in fit_single_corpus(docs, ["row"], "text").collect()}
    assert got == {(0, "aa"): 0.508542, (0, "bb"): 0.861037, (1, "aa"): 1.0, (2, "aa"): 0.283217, (2, "cc"): 0.959056}


@pytest.mark.parametrize("split, text, pieces", [
    (split_sentences, "the actor ran cmd.exe. it left! really? yes", ["the actor ran cmd.exe.", "it left!", "really?", "yes"]),
    (split_sentences, "tools, e.g. mimikatz, were used. done.", ["tools, e.g. mimikatz, were used.", "done."]),
    (split_sentences, 'he said "stop." then left... and came back. step 1. run it. j. doe wrote it',
     ['he said "stop."', "then left... and came back.", "step 1. run it.", "j. doe wrote it"]),
    (split_sentences, "line one\nline two. end", ["line one\nline two.", "end"]),
    (word_tokens, "it didn't run cmd.exe (10.0.0.1), cve-2021-44228... ok.",
     ["it", "didn't", "run", "cmd.exe", "(", "10.0.0.1", ")", ",", "cve-2021-44228", "...", "ok", "."]),
    (extract_terms, "café a ab_c x² 10.0.0.1 don't cve-2021-44228 日本語 straße",
     ["café", "ab_c", "x²", "10", "don", "cve", "2021", "44228", "日本語", "straße"]),
])
def test_pieces_of_text(spark, split, text, pieces):
    assert spark.range(1).select(split(F.lit(text))).first()[0] == pieces
