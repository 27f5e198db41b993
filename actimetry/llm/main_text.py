"""Extracting the main text of web pages.

A page becomes a tree of block elements with its text blocks as leaves. Boosted
trees judge every node from its text, links, place, neighbours and the names in
its attributes: does it hold main text? The answers are then made to agree:
of all ways to choose nodes in which a chosen node has a chosen parent, and a
chosen element holds a chosen block, the likeliest is taken. Nothing below a
rejected menu is kept, and no single odd block rejects an article.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actimetry.llm import boosting
from actimetry.llm.page_layouts import MARK, compose
from actimetry.llm.text import carried

TRAINING_PAGES = 500

#: Elements that start a block, in groups that count as alike.
GROUPS = {
    tag: number
    for number, tags in enumerate(
        (
            "p pre blockquote", "h1 h2 h3 h4 h5 h6", "div section body html center", "article main", "nav menu", "header", "footer",
            "aside", "form fieldset label", "ul ol li dl dt dd", "table tbody thead tfoot tr td th caption", "figure figcaption details summary address hr",
        )
    )
    for tag in tags.split()
}
#: Comments, elements whose content is no text, declarations and tags. Of these
#: elements, some hold all up to their end tag; the others, if the next tag of
#: their kind doesn't end them, end at the next block tag.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*/>"
    r"|<(script|style|title|textarea|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(noscript|template|svg|select|button|object)\b[^>]*>"
    r"(?:[^<]*+(?:<(?!/?\2\b)[^<]*+)*+</\2\s*>|.*?(?=</?(?:\2|" + "|".join(GROUPS) + r")\b|\Z))"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: An element that starts ends an open one of these tags.
ENDS = {"li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p")}
CONTENT = frozenset("article content main post body entry story text blog".split())
ASIDE = frozenset(
    "nav navbar navigation menu sidebar side aside ad ads advert advertisement banner promo sponsor sponsored footer header top cookie cookies "
    "consent notice alert popup modal newsletter subscribe share social related recommended widget breadcrumb breadcrumbs pagination login "
    "signup search form copyright legal toolbar banner contentinfo complementary".split()
)
#: Shares of a page's text from which an element wraps the page, without and with a headline inside.
MOST, MUCH = 0.75, 0.4
TALK = frozenset("comment comments disqus reply replies respond discussion reviews".split())


@dataclass
class Page:
    """The nodes of a page in page order; a parent comes before its children. Leaves have a text."""

    parent: list[int] = field(default_factory=lambda: [-1])
    tag: list[str] = field(default_factory=lambda: ["html"])
    names: list[str] = field(default_factory=lambda: [""])
    text: list[str | None] = field(default_factory=lambda: [None])
    linked: list[int] = field(default_factory=lambda: [0])

    def add(self, parent: int, tag: str, names: str = "", text: str | None = None, linked: int = 0) -> int:
        for values, value in zip((self.parent, self.tag, self.names, self.text, self.linked), (parent, tag, names, text, linked), strict=True):
            values.append(value)
        return len(self.parent) - 1


def parse(html: str) -> Page:
    """The block elements and text blocks of ``html``; inline tags are dropped and broken markup is taken as it comes."""
    page, stack, held, linked, in_link, at, in_head = Page(), [0], [], 0, False, 0, False

    def close_block() -> None:
        nonlocal held, linked
        text = "".join(held)
        if text and not text.isspace():
            page.add(stack[-1], page.tag[stack[-1]], text=text, linked=linked)
        held, linked = [], 0

    for token in TOKEN.finditer(html):
        # Text and blocks end a head without an end tag.
        in_head = in_head and (token.start() == at or html[at : token.start()].isspace())
        if token.start() > at and not in_head:
            held.append(html[at : token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        if not token[4]:
            continue
        tag, ends = token[4].lower(), token[3] == "/"
        if tag == "head":
            in_head = not ends
        elif tag in GROUPS and tag != "html":
            in_head = False
        if tag == "a":
            in_link = not ends
        elif tag == "br":
            held.append("\n")
        elif tag in GROUPS:
            close_block()
            if ends:
                for place in range(len(stack) - 1, 0, -1):
                    if page.tag[stack[place]] == tag:
                        del stack[place:]
                        break
            else:
                while len(stack) > 1 and page.tag[stack[-1]] in ENDS.get(tag, ("p",)):
                    stack.pop()
                names = " ".join(a or b or c for a, b, c in NAMES.findall(token[5])).lower() if token[5] else ""
                if tag != "hr":
                    stack.append(page.add(stack[-1], tag, names))
    if at < len(html):
        held.append(html[at:])
    close_block()
    return page


def _wrappers(page: Page, plain: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Elements around most of the page, by their text outside links (``plain``).

    Their tag or names, such as a form or ``has-sidebar``, describe the page and not the
    text inside. With a headline or an article inside, a smaller part is enough.
    """
    count = len(page.parent)
    titled = np.array([t in ("h1", "article", "main") for t in page.tag])
    for node in range(count - 1, 0, -1):
        titled[page.parent[node]] |= titled[node]
    share = plain / max(plain[0], 1)
    element = np.array([t is None for t in page.text]) & (group != GROUPS["article"])
    return element & ((share > MOST) | titled & (share > MUCH))


def features(page: Page) -> np.ndarray:
    """One row for each node: its text, links and markup, its place, its neighbours, and the names on it and above it."""
    count = len(page.parent)
    size = np.array([len(t) if t else 0 for t in page.text], dtype=np.float64)
    marks = np.array([t.count(". ") + t.count(", ") if t else 0 for t in page.text], dtype=np.float64)
    links, below = np.array(page.linked, dtype=np.float64), np.zeros(count)
    parent, own_size = page.parent, size.copy()
    before = np.cumsum(own_size) - own_size
    for node in range(count - 1, 0, -1):
        up = parent[node]
        size[up] += size[node]
        marks[up] += marks[node]
        links[up] += links[node]
        below[up] += below[node] + 1
    up = np.maximum(np.array(parent), 0)
    children = np.bincount(up[1:], minlength=count)
    group = np.array([GROUPS[t] for t in page.tag])
    alike_key = up * (max(GROUPS.values()) + 1) + group
    _, where, alike = np.unique(alike_key, return_inverse=True, return_counts=True)
    beside = (size[up] - size) / np.maximum(children[up] - 1, 1)
    wraps = _wrappers(page, size - links, group)
    group = np.where(wraps, GROUPS["div"], group)
    own, above = np.zeros((count, 3)), np.zeros((count, 7))
    depth = np.zeros(count)
    for node in range(1, count):
        if page.names[node]:
            words = set(re.findall("[a-z]+", page.names[node]))
            aside = not wraps[node]
            own[node] = len(words & CONTENT) > 0, aside and len(words & ASIDE) > 0, aside and len(words & TALK) > 0
        above[node] = above[parent[node]]
        above[node, :3] += own[node]
        # Articles, menus, headers and footers, and sidebars and forms around the node or being it.
        kind = group[node]
        if page.text[node] is None and 3 <= kind <= 8:
            above[node, 3 if kind == 3 else 4 if kind == 4 else 5 if kind <= 6 else 6] += 1
        depth[node] = depth[parent[node]] + 1
    total = max(own_size.sum(), 1)
    leaf = np.array([t is not None for t in page.text])
    return np.column_stack(
        [
            np.log1p(size), links / np.maximum(size, 1), np.log1p(size / (below + 1)), marks * 100 / (size + 100), before / total,
            np.log1p(alike[where]), np.log1p(beside), np.minimum(children, 10), depth, leaf, group, own, above,
        ]
    )


def decode(parent: list[int], odds: np.ndarray, leaf: list[bool]) -> np.ndarray:
    """The likeliest choice in which chosen nodes have chosen parents and chosen elements hold a chosen child."""
    count = len(parent)
    gain, best_child = odds.astype(np.float64).copy(), np.full(count, -np.inf)
    added = np.zeros(count)
    for node in range(count - 1, -1, -1):
        if not leaf[node]:
            # With no child worth choosing, the element needs the least bad one.
            gain[node] += added[node] if added[node] > 0 else best_child[node]
        if node:
            added[parent[node]] += max(gain[node], 0)
            best_child[parent[node]] = max(best_child[parent[node]], gain[node])
    chosen = np.zeros(count, dtype=bool)
    chosen[0] = gain[0] > 0
    for node in range(1, count):
        up = parent[node]
        chosen[node] = chosen[up] and (gain[node] > 0 or added[up] <= 0 and gain[node] == best_child[up])
    return chosen


@lru_cache(maxsize=1)
def trained(pages: int = TRAINING_PAGES) -> boosting.BoostedTrees:
    """Boosted trees for "this node holds main text", fitted on ``pages`` composed pages."""
    rows, labels = [], []
    for seed in range(pages):
        page = parse(compose(seed))
        holds = np.array([t is not None and MARK in t for t in page.text])
        for node in range(len(holds) - 1, 0, -1):
            holds[page.parent[node]] |= holds[node]
        rows.append(features(page))
        labels.append(holds)
    return boosting.fit(np.concatenate(rows), np.concatenate(labels).astype(np.float64))


def extract(pages: list[str], model: boosting.BoostedTrees) -> list[str]:
    """The main text of each page: its blocks in page order, white space as single blanks."""
    parsed = [parse(html) for html in pages]
    if not parsed:
        return []
    odds = model.log_odds(np.concatenate([features(page) for page in parsed]))
    texts, first = [], 0
    for page in parsed:
        count = len(page.parent)
        chosen = decode(page.parent, odds[first : first + count], [t is not None for t in page.text])
        blocks = (" ".join(unescape(page.text[n]).split()) for n in np.flatnonzero(chosen) if page.text[n] is not None)
        texts.append(" ".join(b for b in blocks if b))
        first += count
    return texts


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Adds ``text`` (the main text) and ``n_chars`` (its code points) to every page.

    NULL and empty pages, and pages without main text, have an empty text.
    Added columns replace columns of the same name.
    """
    packed = pages.select(carried(pages, "text", "n_chars"), F.col(html).alias("html"))
    shared = pages.sparkSession.sparkContext.broadcast(trained())

    @F.pandas_udf("string")
    def main_text(batch: pd.Series) -> pd.Series:
        texts = [html or "" for html in batch]
        # A few pages at a time bound the memory for their nodes.
        return pd.Series([t for first in range(0, len(texts), 200) for t in extract(texts[first : first + 200], shared.value)], dtype=object)

    return packed.withColumn("text", main_text("html")).select(
        "row.*", "text", F.length("text").cast("long").alias("n_chars")
    )
