"""Page text, vector links and quoted replies against plain models and made-up cases."""

from __future__ import annotations

import numpy as np

from lexalign.llm.labelled_pages import example_pages
from lexalign.llm.page_text import Model, extract_main_text, parse
from lexalign.llm.quoted_replies import thread_replies
from lexalign.llm.vector_links import link_vectors


def test_blocks_of_unseen_labelled_pages():
    model, wrong, total = Model(example_pages()), 0, 0
    for page in example_pages(100, seed=5):
        nodes = parse(page)
        for node, chance in zip(nodes, model.marginals(nodes), strict=True):
            if node.texts:
                wrong, total = wrong + ((chance > 0.5) != bool(node.label)), total + 1
    assert wrong <= 0.03 * total


def test_main_text_of_pages(spark):
    page = (
        "<!DOCTYPE html><title>T</title><script>var a='</p>';</script><nav><ul><li><a href=/>Home</a></ul></nav><div class=ad>Buy</div>"
        "<article><h1>A &amp;  B</h1><p><b>One\n two.<br><p>Three</p><div class='comments'><p>Nice text, thanks.</p></div></article><footer>&copy; x</footer>"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<" * 2000), (5, "<p" * 2000)], "page_id long, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages, ["page_id"], Model(example_pages())).collect()}
    assert found[1] == ("A & B\nOne two.\nThree", 20)
    assert found[2] == found[3] == ("", 0) and len(found) == 5


def test_links_equal_those_of_all_pairs(spark):
    pick = np.random.default_rng(1)
    base = pick.normal(size=(40, 16))
    points = np.concatenate([base, base[:20] + 0.15 * pick.normal(size=(20, 16)), base[:10] * 2])
    rows = [(k, [float(x) for x in p], k % 2 if k < 40 else (k - 40) % 20 % 2) for k, p in enumerate(points)]
    rows += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, rows[0][1], None), (104, [None] * 16, 0), (3, rows[3][1], 1)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93).collect()
    usable = [r for r in rows if r[0] not in (100, 101, 102, 103, 104)]
    units = np.array([r[1] for r in usable])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in usable])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    group = np.array([r[0] for r in usable])
    for _ in group:
        group = np.minimum(group, np.where(near, group, 10**6).min(axis=1))
    wanted = [(r[0], int(n), int(g)) for r, n, g in zip(usable, near.sum(axis=1), group, strict=True)]
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == sorted(wanted + [(k, 0, k) for k in range(100, 105)])


def test_replies_follow_what_they_quote(spark):
    rows = [
        (1, 0, "First line.\nSecond  line!"), (1, 1, "> second line\nI agree"), (1, 2, ">> Second line\n> I agree\n\nWhy?"),
        (1, 3, "> first LINE\nOther branch"), (1, 4, "> never said\nNew thread"), (2, 0, "> First line.\nElsewhere"), (1, None, "> I agree"), (1, 5, None),
    ]
    found = thread_replies(spark.createDataFrame(rows, "conv long, turn long, text string"), ["conv"], "turn").collect()
    got = {(r.conv, r.turn): (r.text, r.reply_to, r.thread, r.depth) for r in found}
    assert got[1, 1] == ("I agree", 0, 0, 1) and got[1, 2] == ("Why?", 1, 0, 2) and got[1, 3] == ("Other branch", 0, 0, 1)
    assert got[1, 4] == ("New thread", None, 4, 0) and got[2, 0] == ("Elsewhere", None, 0, 0)
    assert got[1, None] == ("", None, None, 0) and got[1, 5] == ("", None, 5, 0) and len(found) == len(rows)
