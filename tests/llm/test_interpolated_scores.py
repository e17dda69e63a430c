from __future__ import annotations

import collections
import math

import numpy as np
import pytest

from lexalign.llm import interpolated_scores as scores
from lexalign.llm.interpolated_scores import score_texts
from tests.llm.rows import prose


@pytest.fixture(scope="module")
def rows():
    return [(k, k % 10 == 0, prose(k % 7 if k % 3 else k, 5 + k % 40)) for k in range(400)] + [(400, False, None), (401, True, "new words"), (402, False, "")]


def test_scores_do_not_depend_on_how_the_table_is_cut(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, held_out boolean, text string")
    whole, cut = ({r.doc_id: r.score for r in score_texts(docs.repartition(n, "doc_id")).collect()} for n in (1, 60))
    assert len(whole) == len(rows) and cut == pytest.approx(whole, rel=1e-9)


def test_scores_equal_a_plain_model(spark, rows):
    """The same mixture from dictionaries of counts."""
    texts = {k: (held, ["", *(text or "").split(), ""]) for k, held, text in rows}
    word = collections.Counter(w for held, t in texts.values() if not held for w in t[1:])
    pair = collections.Counter(p for held, t in texts.values() if not held for p in zip(t, t[1:], strict=False))
    total, even = sum(word.values()), 1 / (len(word) + 1)
    cells = collections.Counter()
    for held, t in texts.values():
        for a, b in zip(t, t[1:], strict=False) if not held else ():
            context, follows = word[a] - 1, (pair[a, b] - 1) / max(word[a] - 1, 1)
            estimates = scores._class(np.array([follows, (word[b] - 1) / (total - 1)]))
            cells[(math.frexp(context)[1] * scores.CLASSES + int(estimates[0])) * scores.CLASSES + int(estimates[1])] += 1
    weights = scores.learn_weights(np.array(list(cells)), np.array(list(cells.values()), float), even)

    def score(t):
        mixed = ((weights[math.frexp(word[a])[1]], a, b) for a, b in zip(t, t[1:], strict=False))
        return sum(math.log10(w[0] * pair[a, b] / max(word[a], 1) + w[1] * word[b] / total + w[2] * even) for w, a, b in mixed)

    found = score_texts(spark.createDataFrame(rows, "doc_id long, held_out boolean, text string")).collect()
    assert {r.doc_id: r.score for r in found} == pytest.approx({k: score(t) for k, (_, t) in texts.items()}, rel=1e-6)
    assert {(r.train_tokens, r.n_tokens) for r in found if r.doc_id == 401} == {(total, 3)}
