"""Pages written by hand for the test, one layout each, give exactly their article."""

from __future__ import annotations

import time

import pytest

from lexalign.llm.labelled_pages import example_pages
from lexalign.llm.page_text import Model, parse

HEAD, FIRST = "Ferry line reopens", "The ferry between the two islands runs again after a winter of repairs."
SECOND = "Tickets cost the same as last year, and bicycles travel free of charge on weekdays, the company said on Monday."
BODY = f"<h1>{HEAD}</h1><p>{FIRST}</p><p>{SECOND}</p>"
MENU = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li><li><a href='/mail'>Contact</a></li></ul></nav>"
FOOTER = "<footer><p>© 2024 Island Post. All rights reserved.</p></footer>"
LAYOUTS = {
    "article": f"{MENU}<article>{BODY}</article>{FOOTER}",
    "main": f"{MENU}<main>{BODY}</main>{FOOTER}",
    "div": f"{MENU}<div class='content'>{BODY}</div>{FOOTER}",
    "nested": f"<div class='page'>{MENU}<div class='wrapper'><article class='post'>{BODY}</article><aside><h3>More</h3><p>Other stories</p></aside></div></div>{FOOTER}",
    "bare": f"{MENU}{BODY}{FOOTER}",
    "bare alone": BODY,
    "bare with notice": f"<div class='cookie'>We use cookies.</div>{MENU}{BODY}<div class='comments'><p>Great news, see you there!</p></div>{FOOTER}",
    "open tags": f"{MENU}<article><h1>{HEAD}<p>{FIRST}<p>{SECOND}</article>{FOOTER}".replace(f"{HEAD}<p>", f"{HEAD}</h1><p>"),
    "advert inside": f"<article><h1>{HEAD}</h1><p>{FIRST}</p><div class='ad'>Buy boots now</div><p>{SECOND}</p></article>{FOOTER}",
    "form after": f"{MENU}<section>{BODY}</section><form><label>Your mail</label><button>Send</button></form>{FOOTER}",
}


@pytest.fixture(scope="module")
def model():
    return Model(example_pages())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layout_gives_its_article(model, layout):
    page = f"<html><head><title>{HEAD}</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert model.main_text(page) == f"{HEAD}\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize("paragraphs", [1, 3, 10])
def test_paragraphs_without_heading_or_wrapper(model, paragraphs):
    texts = [f"{FIRST} {k}." for k in range(paragraphs)]
    assert model.main_text(f"<body>{MENU}{''.join(f'<p>{t}</p>' for t in texts)}{FOOTER}</body>") == "\n".join(texts)


def test_deep_pages_take_linear_time():
    start = time.time()
    assert len(parse("<div>" * 100_000 + "<li>x</li>" * 1000 + "</b></div>" * 50_000)) == 101_001
    assert time.time() - start < 10
