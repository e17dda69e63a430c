"""Near words, forms and roots against a comparison of all pairs of words."""

from __future__ import annotations

import random

from lexalign.llm.spelling_groups import document_words, spelling_groups, word_counts


def near(a: str, b: str) -> bool:
    """One character inserted, deleted or replaced, tried out at every place."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def by_pairs(counts: dict[str, int], lead: int = 2) -> set[tuple]:
    form, rows = {}, set()
    others = {w: [o for o in counts if near(w, o)] for w in counts}
    for word, n in counts.items():
        best = min(others[word], key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= lead * n else None
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(others[word]), counts.get(form[word])))
    return rows


def test_words_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(3)
    # Made-up words over few letters, so that many are near, with runs of equal letters and ties.
    counts = {"".join(pick.choice("abß") for _ in range(pick.randint(3, 7))): pick.choice([3, 4, 6, 8, 12, 30, 70]) for _ in range(400)}
    counts |= {"x" * 3000: 5, "x" * 3001: 20, "straße": 9, "strasse": 9, "\U0001f600abcd": 3, "\U0001f601abcd": 3}
    found = spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n long"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(counts) and set(rows) == by_pairs(counts)
    assert any(r[1] and r[2] != r[1] for r in rows)


def test_no_words(spark):
    assert spelling_groups(spark.createDataFrame([], "word string, n long")).collect() == []


def test_counted_words(spark):
    rows = [(1, "Größe GRÖßE größe, größe!"), (1, None), (None, "x1y22 Alpha alpha-ALPHA"), (2, ""), (3, "abcd " * 9)]
    words = document_words(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in word_counts(words).collect()} == {("alpha", 3), ("größe", 3)}
    assert {tuple(r) for r in word_counts(words, 1, 1).collect()} == {
        ("größe", 3), ("grÖße", 1), ("x", 1), ("y", 1), ("alpha", 3), ("abcd", 9),
    }
