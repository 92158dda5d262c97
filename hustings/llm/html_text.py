"""Main text of web pages by scoring the page's element tree.

Every paragraph earns points for its length and its commas and passes them up to
the elements around it, fewer the further away.  An element's points are
discounted by the share of its text that stands in links.  The main text is in the
innermost element around the best one and all others with text of their own, or in
the articles around these if they hold most of it; elements beside it that score
well belong to it too.  Lists of links stay where they are part of an article or
stand among an element's own paragraphs; beside these they are menus and go.  Page furniture
(menus, page headers, footers, side columns, forms, notices, adverts, reader comments)
is left out wherever it stands.  A name that only partly speaks of furniture does not
remove an element with prose in it.

Results for unusual input: null, empty or text-free pages give an empty text;
unclosed elements end with the element around them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column, functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|object|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Elements that hold other blocks.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "ul", "ol", "dl", "table", "tbody", "tr", "td",
              "th", "blockquote", "figure", "details", "center", "header", "footer", "nav", "aside", "form",
              "menu", "dialog", "fieldset"}
# Elements that begin a new block but hold no others.
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "hr", "figcaption", "caption",
          "summary", "address", "legend"}
# Points from which an element's own text counts as prose: two short paragraphs, or one of a hundred characters.
PROSE = 2
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "fieldset", "head", "button"}
# Words in class, id and role that mark furniture.
FURNITURE_WORDS = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|captcha|comments?|complementary|contentinfo|cookies?|consent|"
    r"disqus|footer|gdpr|masthead|menu\w*|modal|nav\w*|newsletter|notices?|overlay|pagination|popup|promo\w*|"
    r"related|replies|respond|share|sharing|sidebar\w*|social|sponsor\w*|subscribe|toolbar|widget")
# Words that say where or how an element is laid out, and nothing about what it holds.
LAYOUT_WORDS = re.compile(
    r"\d+|area|articles?|bar|block|body|bottom|box|buttons?|container|content|form|global|group|header|icons?|inline|inner|item|"
    r"js|large|left|links?|list|main|media|mobile|outer|page|panel|posts?|primary|region|right|row|secondary|section|signup|"
    r"site|slot|small|sticky|stories|thread|top|unit|wrap|wrapper|[a-z]")


@dataclass
class Element:
    """An element that holds blocks, with the points and text lengths below it."""

    tag: str
    parent: int
    furniture: bool = False
    doubtful: bool = False  # partly named like furniture, which it is unless it holds prose
    points: float = 0.0
    own: float = 0.0  # points of the blocks directly in it
    all_own: float = 0.0  # the same of it and all elements in it
    chars: int = 0
    linked: int = 0

    @property
    def score(self) -> float:
        return self.points * (1 - self.linked / max(1, self.chars))

    @property
    def is_link_list(self) -> bool:
        return self.linked > 0.5 * self.chars


@dataclass
class Page:
    """A page's elements, in page order and so after their parents, and its text blocks."""

    elements: list[Element] = field(default_factory=lambda: [Element("", -1)])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # element, text, characters in links

    def above(self, n: int) -> list[int]:
        """Element ``n`` and those around it, innermost first."""
        found = []
        while n >= 0:
            found.append(n)
            n = self.elements[n].parent
        return found

    def article(self, n: int) -> int | None:
        """The nearest article or main element around element ``n``."""
        return next((k for k in self.above(n) if self.elements[k].tag in ("article", "main")), None)


def _is_furniture(tag: str, rest: str, around: list[str]) -> tuple[bool, bool]:
    """Whether an element is furniture, and whether that is doubtful.

    A name like ``related-posts`` says so; one like ``related-work`` or ``share-price``
    may be that of a part of the text.
    """
    if tag in FURNITURE or tag == "header" and not {"article", "main"} & set(around):
        return True, False
    if tag in ("html", "body", "main", "article") or "=" not in rest:
        return False, False
    names = " ".join("".join(m) for m in _NAMES.findall(rest))
    doubtful = False
    for name in re.sub(r"([a-z])([A-Z])", r"\1-\2", names).lower().split():
        words = [w for w in re.split(r"[^a-z0-9]+", name) if w]
        other = [w for w in words if not FURNITURE_WORDS.fullmatch(w)]
        if len(other) < len(words):
            if all(map(LAYOUT_WORDS.fullmatch, other)):
                return True, False
            doubtful = True
    return False, doubtful


def parse(html: str) -> Page:
    """Elements and text blocks of ``html``."""
    page, open_ = Page(), [0]
    pieces: list[tuple[str, bool]] = []
    in_link, at, skipped = False, 0, ""

    def end_block() -> None:
        if pieces:
            text = " ".join(unescape("".join(t for t, _ in pieces)).split())
            if text and not page.elements[open_[-1]].furniture:
                linked = sum(len(t) for t, link in pieces if link)
                page.blocks.append((open_[-1], text, min(linked, len(text))))
            pieces.clear()

    for m in _MARKUP.finditer(html):
        if m.start() > at and not skipped:
            pieces.append((html[at:m.start()], in_link))
        at = m.end()
        tag = (m["tag"] or "").lower()
        if skipped:  # a block that is furniture by its name
            if m["end"] and tag == skipped or tag in CONTAINERS or not m["end"] and tag in BLOCKS:
                skipped = ""
            else:
                continue
        if tag == "a":
            in_link = not m["end"]
        elif tag == "br":
            pieces.append((" ", False))
        elif tag in CONTAINERS or tag in FURNITURE:
            end_block()
            in_link = False
            around = [page.elements[n].tag for n in open_]
            if not m["end"]:
                if not m["rest"].endswith("/"):
                    furniture, doubtful = _is_furniture(tag, m["rest"], around)
                    page.elements.append(Element(tag, open_[-1], page.elements[open_[-1]].furniture or furniture, doubtful))
                    open_.append(len(page.elements) - 1)
            elif tag in around:
                del open_[len(around) - 1 - around[::-1].index(tag):]
        elif tag in BLOCKS:
            end_block()
            if not m["end"] and _is_furniture(tag, m["rest"], [])[0]:
                skipped = tag
    if not skipped:
        pieces.append((html[at:], in_link))
    end_block()
    return page


def score(page: Page) -> None:
    """Pass the points and lengths of all text blocks to the elements around them."""
    for n, text, linked in page.blocks:
        points = 1 + text.count(",") + min(3, len(text) / 100)
        own = points * (1 - linked / len(text))
        page.elements[n].own += own
        for distance, k in enumerate(page.above(n)):
            element = page.elements[k]
            element.chars += len(text)
            element.linked += linked
            element.all_own += own
            element.points += points / (1, 2)[distance] if distance < 2 else points / (3 * distance)


def without_doubtful(page: Page) -> Page:
    """``page`` without the elements that have a name like furniture and no prose in them."""
    score(page)
    gone = {n for n, e in enumerate(page.elements) if e.doubtful and (e.all_own < PROSE or e.is_link_list)}
    return Page([Element(e.tag, e.parent) for e in page.elements],
                [block for block in page.blocks if gone.isdisjoint(page.above(block[0]))])


def main_text(html: str | None) -> str:
    """Blocks of the main text of ``html``, two line breaks between them."""
    page = parse(html or "")
    if any(e.doubtful for e in page.elements):
        page = without_doubtful(page)
    score(page)
    if not page.blocks:
        return ""
    best = max((n for n, e in enumerate(page.elements) if e.chars), key=lambda n: (page.elements[n].score, -n))
    enough = min(PROSE, 0.2 * max(e.own for e in page.elements))
    prose = {n: e.own for n, e in enumerate(page.elements) if e.own >= enough and e.own > 0 and not e.is_link_list}
    articles = {n: page.article(n) for n in prose if page.article(n) is not None}
    whole = sum(prose[n] for n in articles) > 0.5 * sum(prose.values())
    if whole:
        kept, around = set(articles.values()), set()
    else:
        # Elements are numbered in page order, so the innermost common one has the largest number.
        top = max(set(page.above(best)).intersection(*map(page.above, prose)))
        around = set(page.above(top)) - {top}
        kept = {top} | {n for n, e in enumerate(page.elements) if e.parent in around and n not in around
                        and e.score >= 0.2 * page.elements[top].score and e.score > 0}

    texts = {n for n in prose if page.elements[n].own >= 0.5 * page.elements[n].all_own
             and page.elements[n].tag not in ("", "html", "body")}

    def belongs(n: int, text: str, linked: int) -> bool:
        if n in around:  # loose text beside the main text
            return linked < 0.25 * len(text)
        above = page.above(n)
        if whole:
            return not kept.isdisjoint(above)
        if not texts.isdisjoint(above):
            return True
        for k in above:
            if k in kept:
                return True
            if page.elements[k].is_link_list:
                return False
        return False

    return "\n\n".join(text for n, text, linked in page.blocks if belongs(n, text, linked))


def extracted(html: str = "html") -> Column:
    """Column of the main text of each page in column ``html``."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(F.col(html))
