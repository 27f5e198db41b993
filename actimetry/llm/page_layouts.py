"""Composed web pages whose main text is known, to learn extraction from.

The pages are invented: made-up words in the layouts that sites commonly use.
Every text block of the main text starts with :data:`MARK`.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MARK = "\x02"

SYLLABLES = [a + b for a in ("", *"dfglmnprst") for b in ("a", "e", "is", "on", "er", "ion")]
#: Made-up words of one to three syllables; some end a clause or a sentence.
WORDS = np.array(
    SYLLABLES * 8
    + [a + b + end for a in SYLLABLES for b in SYLLABLES[::7] for end in ("", "", "", "", ",", ".")]
    + [a + b + c for a in SYLLABLES[::5] for b in SYLLABLES[::7] for c in SYLLABLES[::9]]
)

ARTICLES = (
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="content">{}</div>',
    '<div class="post"><div class="entry-content">{}</div></div>', '<div id="main"><div class="article-body">{}</div></div>',
    '<section class="story">{}</section>', '<div id="content" class="post-body">{}</div>', '<article class="post">{}</article>',
    '<div class="page"><div>{}</div></div>', "<div>{}</div>", '<table><tr><td class="main">{}</td></tr></table>',
)
MENUS = (
    "<nav>{}</nav>", '<div class="menu">{}</div>', '<div id="navbar">{}</div>', '<ul class="breadcrumb">{}</ul>', '<div class="top-nav">{}</div>',
    '<div class="share social">{}</div>', '<div class="related">{}</div>', '<div class="pagination">{}</div>',
)
NOTES = (
    '<div class="ad">{}</div>', '<div class="ads banner">{}</div>', '<div class="advert"><p>{}</p></div>', '<div class="sponsored">{}</div>',
    '<div class="promo-box"><p>{}</p></div>', '<div class="cookie-notice"><p>{}</p></div>', '<div id="consent">{}</div>',
    '<div class="notice"><p>{}</p></div>', '<div class="newsletter subscribe"><p>{}</p></div>', '<div role="alert">{}</div>',
)
SIDES = (
    "<aside><p>{}</p></aside>", '<div class="sidebar"><p>{}</p></div>', '<div id="side"><div class="widget"><p>{}</p></div></div>',
    "<aside><h3>{}</h3></aside>",
)
FORMS = (
    '<form action="/s"><label>{}</label><input name="q"></form>', '<div class="login"><form><p>{}</p><input></form></div>',
    '<form class="search">{}<button>Go</button></form>',
)
COMMENTS = (
    '<section class="comments">{}</section>', '<div id="comments">{}</div>', '<div class="reader-comments"><h3>Comments</h3>{}</div>',
    '<section id="discussion">{}</section>',
)
COMMENT = ('<div class="comment"><p>{}</p></div>', "<p>{}</p>", '<li class="reply">{}</li>')
HEADERS = ("<header><p>{}</p></header>", '<div id="header"><h2>{}</h2></div>', '<div class="site-header">{}</div>', "<header><h1>{}</h1></header>")
#: Around the whole page or its article; the names tell about the page, not about what is inside.
WRAPPERS = (
    "<div class=wrap>{}</div>", '<div class="has-sidebar">{}</div>', '<div class="content-sidebar-wrap">{}</div>', '<form action="/">{}</form>',
    '<div class="comments-open header-fixed">{}</div>', "<div><div>{}</div></div>",
)
FOOTERS = ("<footer>{}</footer>", '<div class="footer"><p>{}</p></div>', '<div id="footer">&copy; {}</div>', "<footer><p>{}</p></footer>")


def compose(seed: int) -> str:
    """One page; the same for the same ``seed``."""
    draw = np.random.default_rng(seed)

    def words(least: int, most: int) -> str:
        picked = WORDS[draw.integers(0, len(WORDS), int(draw.integers(least, most + 1)))]
        return " ".join(picked).capitalize() + "."

    def one(choices: tuple[str, ...], inside: str) -> str:
        return str(draw.choice(choices)).format(inside)

    def links(least: int, most: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(int(draw.integers(least, most + 1)))) + "</ul>"

    def paragraph() -> str:
        text = MARK + words(*[(1, 1), (1, 4), (5, 30), (30, 120)][int(draw.choice(4, p=[0.15, 0.15, 0.35, 0.35]))])
        return str(draw.choice(["<p>{}</p>"] * 12 + ["<p><b>{}<br><p>", "<blockquote>{}</blockquote>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<div>{}</div>", "<pre>{}</pre>"])).format(text)

    def maybe(chance: float, part: Callable[[], str]) -> str:
        return part() if draw.random() < chance else ""

    note = lambda: one(NOTES, words(3, 40))
    body = [f"<h1>{MARK}{words(2, 10)}</h1>" if draw.random() < 0.8 else ""]
    for _ in range(int(draw.choice([2, 5, 10, 20, 50]) * draw.uniform(0.5, 1.5))):
        body += [paragraph(), maybe(0.05, note)]
    talk = lambda: one(COMMENTS, "".join(one(COMMENT, words(3, 60)) for _ in range(int(draw.integers(1, 6)))))
    side = lambda: one(SIDES, words(3, 40)) if draw.random() < 0.5 else one(("<aside>{}</aside>", '<div class="sidebar">{}</div>'), links(2, 8))
    parts = [
        maybe(0.5, lambda: one(HEADERS, words(2, 15))), maybe(0.9, lambda: one(MENUS, links(3, 9))), maybe(0.5, note),
        maybe(0.2, lambda: one(FORMS, words(1, 12))), maybe(0.3, side),
        one(ARTICLES if draw.random() < 0.7 else WRAPPERS, "".join(body) + maybe(0.1, lambda: one(MENUS, links(2, 5)))),
        maybe(0.3, side), maybe(0.4, talk), maybe(0.3, note), maybe(0.2, lambda: one(MENUS, links(3, 9))),
        maybe(0.1, lambda: one(FORMS, words(1, 12))), maybe(0.9, lambda: one(FOOTERS, words(3, 30))),
    ]
    inside = "".join(parts)
    if draw.random() < 0.4:
        inside = one(WRAPPERS, inside)
    return f"<html><head><title>{words(2, 8)}</title></head><body>{inside}</body></html>"
