from __future__ import annotations

import random

from lexalign.llm.personal_data import find_personal_data
from tests.llm.rows import documents, prose


def filled(layout: str, seed: int) -> str:
    pick = random.Random(seed)
    return "".join(str(pick.randrange(2, 10)) if c == "#" else c for c in layout)


def test_national_phone_numbers_are_found_where_they_are_common(spark):
    # All numbers are made up for the test.
    national = ["(###) 555-0###", "tel 020 7946 0###", "###-555-0###", "phone: 01632 960###"]
    others = ["2023-0#-1#", "1#.0#.2021", "1#.0.#####.####", "#.###.###"]
    layouts = [*national, *others, "+1 (###) 555-0###"]
    rows = [(k, f"{prose(k, 5, 'w')} on {filled(layouts[k % 9], k)} {prose(k + 1, 5, 'w')}") for k in range(900)]
    found = {r.doc_id: [s.kind for s in r.found] for r in find_personal_data(documents(spark, rows), ["doc_id"]).collect()}
    hits = [sum("loose_number" in found[k] for k in range(place, 900, 9)) for place in range(8)]
    assert min(hits[:4]) >= 95, hits
    assert max(hits[4:]) <= 5, hits
    assert all(found[k] == ["phone"] for k in range(8, 900, 9))
