"""Made-up pages with known main text, to train the block labeller on.

Layouts vary in their elements, class names and order; some are tables.  Parts
around the article have telling markup or telling words, or both.  All other
words are common or invented ones, so they tell nothing.
"""

from __future__ import annotations

import numpy as np

from fxstrength.llm.page_phrases import COMMON, KINDS

MAIN = chr(0xE000)  # begins every block of main text

MENUS = ["nav", "div class=menu", "div class=navbar", "ul class=nav", "div id=navigation", "div class=breadcrumb", "div role=navigation", "header", "div class=header"]
SIDES = ["aside", "div class=sidebar", "div id=sidebar", "div class=related", "div class=widget", "section class=recommended", "div class=share", "div class=tags"]
ADVERTS = ["div class=ad", "div class=ads", "div class=advert", "div class=advertisement", "div class=sponsored", "div class=promo", "aside class=ad", "div class=banner"]
NOTICES = ["div class=cookie", "div id=cookie-notice", "div class=notice", "div class=consent", "div class=alert", "div class=popup", "div class=modal", "div class=paywall"]
FORMS = ["form", "form class=search", "div class=newsletter", "div class=subscribe", "form id=login", "div class=signup"]
REPLIES = ["section id=comments", "div class=comments", "ol class=commentlist", "div id=disqus", "section class=comments", "div class=responses", "div class=replies"]
FOOTERS = ["footer", "div class=footer", "div id=footer", "div class=copyright", "div class=legal"]
PLAIN = ["div", "div", "p", "section", "div class=row", "div class=box", "div class=block"]
ARTICLES = ["article", "main", "div class=content", "div class=post", "div class=entry-content", "div id=article", "div class=story", "section class=body", "div class=text", "div", "div role=main"]


SAYS = {id(kinds): name for kinds, name in (
    (MENUS, "menu"), (SIDES, "side"), (ADVERTS, "advert"), (NOTICES, "notice"), (FORMS, "form"), (REPLIES, "reply"), (FOOTERS, "footer"))}
TELLING = [word for languages in KINDS.values() for phrases in languages for phrase in phrases for word in phrase.split()]


def _text(rng, low: int, high: int) -> str:
    """Common and invented words; now and then one that other parts of pages like to use."""
    n = int(np.exp(rng.uniform(np.log(low), np.log(high))))
    letters = rng.integers(97, 123, 8 * n).astype(np.uint8).tobytes().decode()
    common, telling, chance = rng.integers(len(COMMON), size=n), rng.integers(len(TELLING), size=n), rng.random(n)
    words = [COMMON[common[i]] if chance[i] < 0.4 else TELLING[telling[i]] if chance[i] > 0.96 else letters[8 * i:8 * i + rng.integers(1, 9)] for i in range(n)]
    return " ".join(words).capitalize() + rng.choice([".", "", "?", "."])


def _says(rng, kind: str, most: int = 3) -> str:
    """Phrases of one kind and language, at times with other words around them."""
    phrases = KINDS[kind][rng.choice(4, p=[0.4, 0.2, 0.2, 0.2])]
    said = [phrases[i] for i in rng.permutation(len(phrases))[:rng.integers(1, most + 1)]]
    if rng.random() < 0.4:
        said.insert(rng.integers(len(said) + 1), _text(rng, 1, 25 if kind == "reply" else 8))
    return rng.choice([". ", " ", "! ", " - "]).join(said) + rng.choice([".", "", "", "!"])


def _wrap(element: str, inside: str) -> str:
    name, _, attribute = element.partition(" ")
    key, _, value = attribute.partition("=")
    return f"<{name}" + (f' {key}="{value}"' if key else "") + f">{inside}</{name}>"


def _links(rng) -> str:
    items = [f'<a href="/{i}">{_text(rng, 1, 4)}</a>' for i in range(rng.integers(2, 9))]
    return _wrap("ul", "".join(_wrap("li", x) for x in items)) if rng.random() < 0.7 else " ".join(items)


def _aside(rng, kinds: list[str]) -> str:
    """A part that is not main text: links, short or long text, or fields."""
    says = SAYS[id(kinds)]
    if rng.random() < 0.35:  # only its words tell what it is
        parts = [_says(rng, says) for _ in range(rng.integers(2, 6) if kinds is REPLIES else rng.integers(1, 3))]
        if kinds is MENUS or kinds is SIDES and rng.random() < 0.7:
            parts = [f'<a href="/{i}">{_says(rng, says, 1)}</a>' for i in range(rng.integers(2, 8))]
        inner = rng.choice(["div", "p", "li", "span"])
        return _wrap(rng.choice(PLAIN), "".join(_wrap(inner, part) for part in parts)) if len(parts) > 1 else _wrap(rng.choice(PLAIN), parts[0])
    text = lambda low, high: _says(rng, says) if rng.random() < 0.4 else _text(rng, low, high)
    kind = rng.choice(kinds)
    inside = {
        0: lambda: _links(rng), 1: lambda: text(2, 40),
        2: lambda: "".join(_wrap("p", text(3, 80)) for _ in range(rng.integers(1, 4))),
        3: lambda: _wrap("h3", text(1, 5)) + _links(rng),
    }[int(rng.integers(4))]()
    if kinds is FORMS:
        inside = f"<label>{text(1, 4)}</label><input name=q>" + _wrap("p", text(2, 15))
    if kinds is REPLIES:
        inside = _wrap("h3", text(1, 4)) + "".join(
            _wrap(rng.choice(["div class=comment", "li", "article class=comment", "div"]), _wrap("p", text(3, 80))) for _ in range(rng.integers(1, 7)))
    return _wrap(kind, inside)


def _article(rng) -> str:
    paragraph = lambda: rng.choice(["<p>", "<p>", "<p><b>"]) + MAIN + _text(rng, 2, 250) + rng.choice(["</p>", "</p>", "<br>"])
    element = rng.choice(ARTICLES if rng.random() < 0.6 else [kind for kind in PLAIN if kind != "p"])
    parts = [_wrap("h1", MAIN + _text(rng, 2, 14))] if rng.random() < 0.65 else []
    for _ in range(rng.integers(1, 14)):
        choice = rng.random()
        if choice < 0.06:
            parts.append(_wrap("h2", MAIN + _text(rng, 1, 8)))
        elif choice < 0.10:
            parts.append(_wrap("ul", "".join(_wrap("li", MAIN + _text(rng, 2, 25)) for _ in range(rng.integers(2, 6)))))
        elif choice < 0.13:
            parts.append(_wrap("blockquote", paragraph()))
        elif choice < 0.18:
            parts.append(_aside(rng, [ADVERTS, SIDES, FORMS, NOTICES][rng.integers(4)]))
        elif choice < 0.21:
            parts.append(_wrap("table", "".join(_wrap("tr", "".join(_wrap("td", MAIN + _text(rng, 1, 4)) for _ in range(3))) for _ in range(3))))
        elif choice < 0.28 and element not in PLAIN:  # such as a line on the article's licence
            parts.append(_wrap("p", MAIN + _says(rng, "footer")))
        else:
            parts.append(paragraph())
    article = _wrap(element, "".join(parts))
    return _wrap(rng.choice(["div", "main", "div class=container", "div id=page"]), article) if rng.random() < 0.4 else article


def _in_table(rng, before: list[str], article: str, after: list[str]) -> str:
    """The parts in cells around the article's: some above and below, some beside it."""
    row = lambda *cells: _wrap("tr", "".join(_wrap("td", cell) for cell in cells))
    above, left = before[::2], before[1::2]
    right, below = after[::2], after[1::2]
    return _wrap("table", "".join([*map(row, above), row(*left, article, *right), *map(row, below)]))


def made_up_page(rng) -> str:
    """One page; its main blocks begin with ``MAIN``."""
    before = [_aside(rng, kinds) for kinds, share in ((MENUS, 0.75), (NOTICES, 0.35), (ADVERTS, 0.5), (FORMS, 0.2), (SIDES, 0.2)) if rng.random() < share]
    after = [_aside(rng, kinds) for kinds, share in ((ADVERTS, 0.2), (SIDES, 0.4), (REPLIES, 0.4), (FORMS, 0.2), (NOTICES, 0.2), (FOOTERS, 0.75)) if rng.random() < share]
    article = _article(rng) if rng.random() < 0.97 else ""
    body = _in_table(rng, before, article, after) if rng.random() < 0.2 else "".join([*before, article, *after])
    return f"<html><body>{body}</body></html>"
