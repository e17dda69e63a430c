"""Dropped lines against the same rule in plain Python."""

from __future__ import annotations

import random
import string

from lexalign.llm.repeated_lines import drop_repeated_lines

SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_rule(rows: list[tuple], min_chars: int = 40, min_documents: int = 5) -> list[tuple]:
    holders: dict[str, set] = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(line.strip(SPACES).translate(LOWER), set()).add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")

        def stays(line, doc=doc):
            key = line.strip(SPACES).translate(LOWER)
            docs = holders[key]
            return len(key) < min_chars or len(docs) < min_documents or doc == max(d for d in docs if d is not None)

        kept = [line for line in lines if stays(line)]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_lines_equal_the_plain_rule(spark):
    pick = random.Random(2)
    shared = ["Cookies help us to deliver our services, more here.", "ÄRGER mit Übergröße und ÉTÉ ist ein langer Satz hier", "x" * 39, "y" * 40, "z" * 5000]
    rows = []
    for doc in range(60):
        lines = [pick.choice(["", "short", f"a line of its own that only document {doc} has", *shared]) for _ in range(pick.randint(0, 12))]
        rows.append((doc, "\n".join(pick.choice([" ", "\t", ""]) + pick.choice([line, line.translate(LOWER)]) + pick.choice(["\r", " ", ""]) for line in lines)))
    rows += [(3, rows[3][1]), (3, shared[0]), (None, shared[0] + "\n\n"), (70, None), (71, ""), (72, "\n"), (73, shared[3] + "\n" + shared[3])]
    table = spark.createDataFrame([(d, t, "kept", 1) for d, t in rows], "doc_id long, text string, line string, drops int")
    found = drop_repeated_lines(table).select("row.doc_id", "kept", "n_lines", "n_dropped", "row.line").collect()
    assert sorted((tuple(r)[:4] for r in found), key=repr) == plain_rule(rows)
    assert {r.line for r in found} == {"kept"} and drop_repeated_lines(table.limit(0)).collect() == []
