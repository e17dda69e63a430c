"""Documents made up for the tests."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, stem: str = "word") -> str:
    pick = random.Random(seed)
    return " ".join(f"{stem}{pick.randrange(5000)}" for _ in range(words))


def documents(spark, rows: list[tuple], extra: str = ""):
    """Rows of ``(doc_id, text)``, ``(doc_id, text, source)`` or ``(doc_id, text, source, lang)``."""
    full = []
    for row in rows:
        doc, text, source, lang = (*row, None, None)[:4]
        full.append((doc, text, lang, source, len(text) if text else None))
    return spark.createDataFrame(full, DOCS)


ODD = [(None, "a b c d e f"), (1, None), (2, ""), (3, " \t\n"), (4, "one"), (4, "one"), (5, "x" * 50_000), (6, "y " * 30_000)]
