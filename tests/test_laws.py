"""Jobs without a SQL statement of their result, checked by brute force or by their laws."""

from __future__ import annotations

import pytest

from lexalign.plans import match_jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approximate_join_returns_exact_pairs_and_most_of_them(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {
        (r.phrase_row, r.sentence_ord): r.cosine_score
        for r in match_jobs.similarity_join_corpus(spark, data_dir).collect()
    }
    approx = match_jobs.approx_similarity_join(spark, data_dir).collect()
    for r in approx:
        key = (r.phrase_row, r.sentence_ord)
        assert key in exact
        assert abs(exact[key] - r.cosine_score) <= 1e-9
    assert len({(r.phrase_row, r.sentence_ord) for r in approx}) == len(approx)
    assert len(approx) >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_raising_the_threshold_gives_a_subset(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    sweep = {r.threshold: r.n_matches for r in match_jobs.threshold_sweep(spark, data_dir).collect()}
    levels = sorted(sweep)
    assert all(sweep[a] >= sweep[b] for a, b in zip(levels, levels[1:]))
