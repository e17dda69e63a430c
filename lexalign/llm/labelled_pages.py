"""Labelled example pages: usual layouts of articles with all that stands around them.

The attribute ``LABEL`` says whether an element, with all below it, is main text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

LABEL = "data-main"
ARTICLES = ["article", "main", "section", "div.content", "div.post", "div.entry", "div.article", "div.story", "div.text", "div.body"]
LISTS = ["nav", "div.menu", "div.nav", "div.navigation", "ul.breadcrumb", "div.related", "div.share", "div.social", "div.tags", "div.pagination", "div.links"]
ASIDES = ["aside", "div.sidebar", "div.widget", "header", "div.header", "div.banner", "footer", "div.footer", "div.copyright", "div.author"]
NOTICES = [
    "div.ad", "div.ads", "div.advert", "div.advertisement", "aside.sponsored", "div.promo", "div.cookie", "div.consent",
    "div.notice", "div.alert", "div.newsletter", "div.subscribe", "div.popup", "div.modal", "p.ad", "p.notice", "section.ad",
]
REMARKS = ["div.comments", "section.comments", "div.comment", "ol.comments", "div.responses", "div.discussion", "div.replies", "section.replies"]


def _element(kind: str, inner: str, label: int | None = None) -> str:
    tag, _, name = kind.partition(".")
    given = "" if label is None else f' {LABEL}="{label}"'
    return f"<{tag}{f' class="{name}"' if name else ''}{given}>{inner}</{tag}>"


def example_pages(count: int = 400, seed: int = 1) -> Iterator[str]:
    """Pages with random layouts; their words carry no meaning, only their number does."""
    pick = random.Random(seed)

    def words(most: int) -> str:
        return " ".join("word" for _ in range(pick.randint(1, most))) + pick.choice(["", ".", ".", "."])

    def around() -> str:
        shape = pick.randrange(5)
        if shape == 0:
            items = "".join(f"<li><a>{words(3)}</a></li>" for _ in range(pick.randint(2, 8)))
            return _element(pick.choice(LISTS), f"<ul>{items}</ul>", 0)
        if shape == 1:
            return _element(pick.choice(ASIDES), pick.choice(["", f"<h1>{words(4)}</h1>", f"<h2>{words(4)}</h2>", f"<h3>{words(4)}</h3>"]) + pick.choice([words(12), f"<p>{words(30)}</p>"]), 0)
        if shape == 2:
            return _element(pick.choice(NOTICES), pick.choice([words(40), f"<p>{words(40)}</p>"]), 0)
        if shape == 3:
            return _element("form", f"<label>{words(3)}</label><select><option>{words(2)}</option></select><button>{words(2)}</button>", 0)
        remarks = "".join(pick.choice([f"<p>{words(60)}</p>", f'<div class="comment"><p>{words(60)}</p></div>', f"<li>{words(60)}</li>"]) for _ in range(pick.randint(1, 5)))
        return _element(pick.choice(REMARKS), f"<h3>{words(3)}</h3>" + remarks, 0)

    def passage() -> str:
        shape = pick.randrange(14)
        if shape == 0:
            return f"<h2>{words(8)}</h2>"
        if shape == 1:
            return "<ul>" + "".join(f"<li>{words(20)}</li>" for _ in range(pick.randint(2, 6))) + "</ul>"
        if shape == 2:
            return f"<blockquote><p>{words(40)}</p></blockquote>"
        if shape == 3:
            return f"<table><tr><th>{words(3)}</th><td>{words(5)}</td></tr></table>"
        if shape == 4:
            return f"<figure><figcaption>{words(12)}</figcaption></figure>"
        if shape == 5:
            return f"<div>{words(80)}</div>"
        if shape == 6:
            return f"<pre>{words(30)}</pre>"
        return f"<p>{words(pick.choice([3, 30, 120]))}</p>"

    for _ in range(count):
        heading = [f"<h1>{words(12)}</h1>"] if pick.random() < 0.8 else []
        inner = [*heading, *(passage() for _ in range(pick.randint(1, 12)))]
        for _ in range(pick.choice([0, 0, 1, 2])):
            inner.insert(pick.randint(1, len(inner)), around())
        bare = pick.random() < 0.25
        if bare:  # parts of the article without an element around them
            article = "".join(part if LABEL in part else re.sub("^<[a-z0-9]+", rf'\g<0> {LABEL}="1"', part) for part in inner)
        else:
            article = _element(pick.choice(ARTICLES), "".join(inner), 1)
        if pick.random() < 0.3:
            article = _element(pick.choice(["main", "div", "div.container", "div.wrapper", "div.page"]), article + "".join(around() for _ in range(pick.randint(0, 2))))
        before, after = ("".join(around() for _ in range(pick.randint(1, 4))) for _ in range(2))
        yield f"<html><head></head><body>{before}{article}{after}</body></html>"
