"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that is content or not.  Its tag, class names and own text
speak for either, and a child tends to be what its parent is: nearly always in a footer, less often in
the body, which may hold an article's paragraphs without an element around them.  Sum-product messages up and down the
tree give each node's probability; text of the blocks that are more likely content is kept.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lexalign.llm.labelled_pages import LABEL, example_pages

# A comment, an element whose content is no text of the page, a tag, or a declaration.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|template|noscript|textarea|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:\"[^\"]*+\"|'[^']*+'|[^\"'>])*+|[^>]*+)>"
    r"|<[!?/][^>]*+>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
GIVEN = re.compile(rf'{LABEL}="([01])"')
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select summary table tbody td tfoot th"
    " thead tr ul".split()
)
EMPTY = frozenset(["hr"])
# An element that a new one of these kinds ends, and the elements that shield it.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "body": ({"head"}, set()),
}
SMOOTHING = 0.5


@dataclass
class Node:
    tag: str
    names: str
    parent: int
    label: int | None = None
    texts: list[tuple[int, str]] = field(default_factory=list)
    linked: int = 0


def parse(page: str) -> list[Node]:
    """Block elements of a page, parents first, with the text directly in them in pieces.

    Tags that were left open end where HTML ends them; white space counts as one space and
    character references are decoded.
    """
    nodes, open_, words = [Node("page", "", -1)], [0], []
    # How many elements of each kind are open, so that deep pages are not searched for what they lack.
    still_open: Counter[str] = Counter()
    place, in_link, at = 0, False, 0

    def close_text() -> None:
        nonlocal place
        text = " ".join(html.unescape("".join(words)).split()) if words else ""
        words.clear()
        if text:
            nodes[open_[-1]].texts.append((place, text))
            place += 1

    def say(text: str) -> None:
        words.append(text)
        if in_link:
            nodes[open_[-1]].linked += len(text.strip())

    def leave(depth: int) -> None:
        still_open.subtract(nodes[k].tag for k in open_[depth:])
        del open_[depth:]

    for mark in MARKUP.finditer(page, 0, page.rfind(">") + 1):
        if mark.start() > at:
            say(page[at : mark.start()])
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if tag == "a":
            in_link = not mark["end"]
        elif tag == "br":
            say(" ")
        if tag not in BLOCKS:
            continue
        close_text()
        if mark["end"]:
            if still_open[tag]:
                depth = len(open_) - 1
                while nodes[open_[depth]].tag != tag:
                    depth -= 1
                leave(depth)
            continue
        if nodes[open_[-1]].tag == "p":
            leave(-1)
        ended, shields = ENDS.get(tag, ((), ()))
        if any(still_open[t] for t in ended):
            depth = len(open_) - 1
            while depth and nodes[open_[depth]].tag not in ended and nodes[open_[depth]].tag not in shields:
                depth -= 1
            if depth and nodes[open_[depth]].tag in ended:
                leave(depth)
        names = " ".join("".join(n) for n in NAMES.findall(mark["rest"]))
        given = GIVEN.search(mark["rest"])
        above = nodes[open_[-1]].label
        nodes.append(Node(tag, names, open_[-1], int(given[1]) if given else above))
        if tag not in EMPTY:
            open_.append(len(nodes) - 1)
            still_open[tag] += 1
    say(page[at:])
    close_text()
    return nodes


def features(node: Node) -> list[str]:
    found = [f"tag {node.tag}", *{f"name {n}" for n in re.findall("[a-z]+", node.names.lower())}]
    size = sum(len(t) for _, t in node.texts)
    if size:
        found += [f"size {min(4, int(math.log(size, 6)))}", f"linked {min(4, 5 * node.linked // size)}"]
        found.append(f"ends {node.texts[-1][1][-1] in '.!?:;'}")
    return found


class Model:
    """Potentials of features and of parents with their children, as probabilities of two states."""

    def __init__(self, labelled: Iterable[str]) -> None:
        seen: list[Counter] = [Counter(), Counter()]
        states, pairs = Counter(), Counter()
        for page in labelled:
            nodes = parse(page)
            for node in nodes:
                state = node.label or 0
                states[state] += 1
                seen[state].update(features(node))
                if node.parent >= 0:
                    parent = nodes[node.parent]
                    for kind in self._kinds(parent):
                        pairs[kind, parent.label or 0, state] += 1
        self.speaks = {
            f: tuple((seen[s][f] + SMOOTHING) / (states[s] + 2 * SMOOTHING) for s in (0, 1)) for f in seen[0].keys() | seen[1].keys()
        }
        # For each kind of parent the chances of a child's state given the parent's.
        self.follows = {}
        for kind in {k for k, _, _ in pairs} | {""}:
            rows = [[pairs[kind, a, b] + SMOOTHING for b in (0, 1)] for a in (0, 1)]
            self.follows[kind] = tuple(n / sum(row) for row in rows for n in row)

    @staticmethod
    def _kinds(parent: Node) -> tuple[str, str, str]:
        """From the most special to the one that fits every element."""
        return f"{parent.tag} {parent.names.lower()}", parent.tag, ""

    def _ties(self, parent: Node) -> tuple[float, ...]:
        return next(self.follows[k] for k in self._kinds(parent) if k in self.follows)

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of being content, by one pass up the tree and one down."""
        own = []
        for node in nodes:
            no = yes = 1.0
            for f in features(node):
                a, b = self.speaks.get(f, (1.0, 1.0))
                no, yes = no * a, yes * b
                no, yes = no / (no + yes), yes / (no + yes)
            own.append([no, yes])
        up: list[tuple[float, float]] = [(1.0, 1.0)] * len(nodes)
        for k in range(len(nodes) - 1, 0, -1):
            no, yes = own[k]
            nn, ny, yn, yy = self._ties(nodes[nodes[k].parent])
            a, b = nn * no + ny * yes, yn * no + yy * yes
            up[k] = a, b = a / (a + b), b / (a + b)
            above = own[nodes[k].parent]
            above[0] *= a
            above[1] *= b
            total = above[0] + above[1]
            above[0], above[1] = above[0] / total, above[1] / total
        out = [own[0][1]]
        for k in range(1, len(nodes)):
            p = out[nodes[k].parent]
            nn, ny, yn, yy = self._ties(nodes[nodes[k].parent])
            a, b = (1 - p) / up[k][0], p / up[k][1]
            no, yes = own[k][0] * (a * nn + b * yn), own[k][1] * (a * ny + b * yy)
            out.append(yes / (no + yes))
        return out

    def main_text(self, page: str | None) -> str:
        nodes = parse(page or "")
        kept = [t for node, p in zip(nodes, self.marginals(nodes), strict=True) if p > 0.5 for t in node.texts]
        return "\n".join(text for _, text in sorted(kept))


def extract_main_text(pages: DataFrame, keep: list[str], model: Model) -> DataFrame:
    """The columns ``keep`` with ``text``, the main text of ``html``, and its length ``n_chars``.

    A null or empty page, and one without content, gets an empty text.  Every row is kept.
    """
    wanted = pages.select(*keep, "html")
    kept = wanted.select(*keep).schema

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [model.main_text(page) for page in batch["html"]]
            yield batch[keep].assign(text=texts, n_chars=[len(t) for t in texts])

    return wanted.mapInPandas(extract, kept.add("text", "string").add("n_chars", "long"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, by a model trained on the labelled example pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages, ["page_id", "url"], Model(example_pages()))
