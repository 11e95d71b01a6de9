"""Extracts the main text of web pages by scoring the tree of elements.

Every block of text earns points for its length and its commas, less the share of it that stands in links. It passes
them to its ancestors, the nearer the more. The element with the most points holds the article; siblings that look like
parts of it are kept. Elements that say what they are (menus, forms, adverts, comments) take no part, however long they are.
Class names and ids can also tell what an element holds besides the article. So where nothing outside the elements named
like this looks like an article, one that is built like the wrapper of a whole page is kept despite its name.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

DEEPEST = 512  # elements nested deeper count as part of the one above, as in browsers

_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr "
    "math mi mn mo ms mtext mrow mfrac msqrt mroot msub msup msubsup munder mover munderover semantics annotation".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_DROPPED = set(
    "head nav footer aside form button select option dialog menu noscript iframe object canvas svg audio video".split()
)
_DROPPED_ROLES = set("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
_DROPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu\w*|nav\w*|breadcrumbs?|sidebar|side-bar|widget|"
    r"cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|comments?|disqus|respond|replies|related|share|"
    r"sharing|social|footer|masthead|site-header|pagination|pager|skip-link|login|signup)(?=$|[\s_-])",
    re.IGNORECASE,
)
_DISCUSSION = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|respond|replies)(?=$|[\s_-])", re.IGNORECASE)
_IMPRINT = re.compile(r"©|\bcopyright\b|\ball rights reserved\b", re.IGNORECASE)
#: Start tags that end an open element of the kinds given, up to the nearest element of the last column.
_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?>(?:[^'\">]++|\"[^\"]*+\"|'[^']*+')*+))(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _DROPPED or (tag == "header" and not in_article):
        return True
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if (
            name == "hidden"
            or (name == "aria-hidden" and value == "true")
            or (name == "role" and value in _DROPPED_ROLES)
            or (name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value))
        ):
            return True
    return False


def _named(tag: str, attributes: str) -> re.Pattern | None:
    """The pattern of boilerplate names that a class name or the id of an element matches, the one of discussions first."""
    if not attributes or tag in ("html", "body", "main"):
        return None
    names = " ".join(value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id"))
    if _DROPPED_NAMES.search(names):
        if _DISCUSSION.search(names):
            return _DISCUSSION
        if tag != "article":
            return _DROPPED_NAMES
    return None


class _Page:
    """The elements of a page that hold blocks, and its blocks of text in page order."""

    def __init__(self, html: str):
        self.tags, self.parents, self.dropped, self._names = ["#page"], [0], [False], [None]
        self.blocks: list[tuple[int, str, float]] = []  # element, text, share of it in links
        self._open, self._text, self._linked, self._links = [0], [], 0, 0
        done = 0
        for found in _MARKUP.finditer(html):
            self._add(html[done : found.start()])
            done = found.end()
            if tag := found[3] or found[6]:
                self._tag(tag.lower(), bool(found[2] or found[5]), found[4] or found[7] or "")
        self._add(html[done:])
        self._end_block()
        self._drop_by_name()

    def _drop_by_name(self) -> None:
        """Drop elements named like boilerplate, with all that they hold, but for wrappers of the article.

        As long as no block outside them looks like part of an article, the one most like a wrapper loses its name: it
        holds other such elements, a main heading or an article. Discussions come last, then those with less text.
        """
        while any(self._names):
            outermost, in_article, wrappers = [0], [False], set()
            for element in range(1, len(self.tags)):
                parent, is_article = self.parents[element], self.tags[element] in ("article", "main")
                outermost.append(outermost[parent] or (element if self._names[element] else 0))
                in_article.append(in_article[parent] or is_article)
                if outermost[element] != element and (self._names[element] or is_article or self.tags[element] == "h1"):
                    wrappers.add(outermost[element])
            held: defaultdict[int, float] = defaultdict(float)
            found = False
            for element, text, linked in self.blocks:
                held[outermost[element]] += len(text) * (1 - linked)
                sentence = len(text) >= 25 and linked < 0.25 and not _IMPRINT.search(text)
                found |= not outermost[element] and (in_article[element] or sentence)
            wrappers = {element for element in wrappers - {0} if held[element]}
            kept = {0}
            if wrappers and not found:
                wrapper = max(wrappers, key=lambda e: (self._names[e] is not _DISCUSSION, held[e], -e))
                self._names[wrapper] = None
                kept.add(wrapper)
            self.blocks = [block for block in self.blocks if outermost[block[0]] in kept]
            if len(kept) == 1:
                return

    def _add(self, text: str) -> None:
        if text and not self.dropped[self._open[-1]]:
            text = unescape(text)
            self._text.append(text)
            self._linked += len(text) if self._links else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append((self._open[-1], text, min(1.0, self._linked / len(text))))
        self._text, self._linked = [], 0

    def _close(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of `tags`, with all that it holds, unless one of `within` comes first."""
        for i in range(len(self._open) - 1, 0, -1):
            if self.tags[self._open[i]] in tags:
                del self._open[i:]
                return
            if self.tags[self._open[i]] in within:
                return

    def _tag(self, tag: str, closing: bool, attributes: str) -> None:
        if tag == "a":
            self._links = 0 if closing else 1
        if tag == "br":
            self._text.append(" ")
        if tag in _INLINE:
            return
        self._end_block()
        self._links = 0
        if closing:
            self._close({tag}, set() if tag in ("html", "body", "article", "main") else {"article", "main"} - {tag})
        elif tag not in _VOID and len(self._open) < DEEPEST:
            self._close({"p"}, {"article", "main", "div", "section", "table", "td", "th", "li", "button", "object"})
            if tag in _ENDS:
                self._close(*_ENDS[tag])
            parent = self._open[-1]
            in_article = any(self.tags[i] in ("article", "main") for i in self._open)
            self.tags.append(tag)
            self.parents.append(parent)
            self.dropped.append(self.dropped[parent] or _is_boilerplate(tag, attributes, in_article))
            self._names.append(_named(tag, attributes))
            self._open.append(len(self.tags) - 1)

    def ancestors(self, element: int) -> list[int]:
        """The elements that hold this one, nearest first, without the page itself."""
        found = []
        while element := self.parents[element]:
            found.append(element)
        return found


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in page order, one a line, each with single spaces between its words.

    Character references are decoded. A null or empty page, and one without text outside boilerplate, gives "".
    """
    page = _Page(html or "")
    if not page.blocks:
        return ""
    points: defaultdict[int, float] = defaultdict(float)
    containers = []
    for element, text, linked in page.blocks:
        earned = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked) * (1 if len(text) >= 25 else 0.1)
        is_container = page.tags[element] in ("div", "section", "article", "main", "body", "td", "#page")
        above = [element, *page.ancestors(element)] if is_container else page.ancestors(element) or [0]
        containers.append({element, *above})
        for distance, ancestor in enumerate(above, 1):
            points[ancestor] += earned / distance
    best = max(points, key=lambda element: (points[element], -element))
    kept = {best}
    marked = [i for i in [best, *page.ancestors(best)] if page.tags[i] in ("article", "main")]
    if marked:
        kept = {marked[-1]}
        kept |= {e for e in points if points[e] and page.tags[e] == "article" and page.parents[e] == page.parents[marked[-1]]}
    else:
        siblings = {e for e in points if e and page.parents[e] == page.parents[best]}
        parts = {e for e in siblings if points[e] >= max(2, 0.2 * points[best])}
        if len(parts | kept) > 1 and page.tags[page.parents[best]] not in ("#page", "html", "body"):
            parts = siblings
        kept |= parts | {e for e in siblings if page.tags[e] == page.tags[best] == "section"}
        kept |= {
            element
            for element, text, linked in page.blocks
            if page.parents[element] == page.parents[best] and (len(text) > 80 or page.tags[element][0] == "h") and linked < 0.25
        }
    return "\n".join(text for (_, text, _), holders in zip(page.blocks, containers, strict=True) if holders & kept)


def extract_text(html: Column) -> Column:
    """`main_text` of a column of pages."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return extracted(html)
