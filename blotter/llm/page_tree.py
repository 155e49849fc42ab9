"""HTML pages as trees of block elements with their text, and features of those elements."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np

# Elements without visible text of the page's own.
HIDDEN = {"head", "script", "style", "template", "textarea", "select", "iframe", "noscript", "svg", "title", "object"}
# Elements that run within a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# An opening element of the key closes an open one of the values, if no other block lies between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}, "body": {"head"}}

# Kinds of elements by their name, and by words in their class, id and role.
TAGS = {
    "main": {"article", "main"}, "menu": {"nav", "menu"}, "side": {"aside"}, "top": {"header"}, "bottom": {"footer"},
    "form": {"form", "fieldset", "button", "dialog"}, "heading": {"h1", "h2", "h3", "h4", "h5", "h6"},
    "text": {"p", "blockquote", "pre"}, "list": {"ul", "ol", "li", "dl", "dt", "dd"}, "table": {"table", "tr", "td", "th"},
}
ATTRIBUTES = {
    "main": r"article|content|entry|post|story|main|body|text",
    "menu": r"nav|menu|breadcrumb|tabs|pagination|pager|toc|skip",
    "side": r"side|widget|related|recommend|popular|trending|more|tags?$",
    "frame": r"foot|header|masthead|top|logo|copyright|legal|brand",
    "advert": r"^ads?$|advert|sponsor|promo|banner|teaser|outbrain|taboola",
    "notice": r"cookie|consent|notice|alert|popup|modal|gdpr|newsletter|subscri|signup|login|search|paywall",
    "comment": r"comment|disqus|repl(y|ies)|discuss|respon|review|feedback",
    "share": r"share|social|follow|author|byline|meta|print",
}
_WORDS = re.compile(r"[a-z]+")
_KINDS = [re.compile(p) for p in ATTRIBUTES.values()]
_TAG_KIND = {tag: i for i, tags in enumerate(TAGS.values()) for tag in tags}
_SPACE = re.compile(r"[ \t\n\r\f\v]+")


class Page(HTMLParser):
    """Block elements in page order, parents first, and the blocks of text between their tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.attributes, self.inner_tags = [-1], ["html"], [0], [0]
        self.link_sizes = [0]
        self.blocks: list[tuple[int, str]] = []
        self._open, self._line, self._links, self._hidden = [0], [], 0, []
        self.feed(html)
        self.close()
        self._break()

    def _break(self) -> None:
        text = _SPACE.sub(" ", "".join(self._line)).strip(" ")
        if text:
            self.blocks.append((self._open[-1], text))
        self._line = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body":
            self._hidden = []
        if tag in HIDDEN or self._hidden:
            if tag not in EMPTY:
                self._hidden.append(tag)
            return
        if tag in INLINE:
            self.inner_tags[self._open[-1]] += 1
            self._links += tag == "a"
            if tag == "br":
                self._line.append(" ")
            return
        self._break()
        self._links = 0
        if tag in ("html", "body"):
            return
        # A paragraph ends where another block starts.
        ends = CLOSES.get(tag, set()) | {"p"}
        if self.tags[self._open[-1]] in ends and len(self._open) > 1:
            self._open.pop()
        if tag in EMPTY:
            return
        words = _WORDS.findall(" ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower())
        self.parents.append(self._open[-1])
        self.tags.append(tag)
        self.attributes.append(sum(1 << i for i, kind in enumerate(_KINDS) if any(map(kind.search, words))))
        self.inner_tags.append(0)
        self.link_sizes.append(0)
        self._open.append(len(self.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            if tag in self._hidden:
                while self._hidden.pop() != tag:
                    pass
            return
        if tag in INLINE:
            self._links = max(0, self._links - (tag == "a"))
            return
        self._break()
        for depth in range(len(self._open) - 1, 0, -1):
            if self.tags[self._open[depth]] == tag:
                del self._open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._line.append(data)
            if self._links:
                self.link_sizes[self._open[-1]] += len(data)


def features(page: Page) -> np.ndarray:
    """One row per element: size, links and tags of its subtree, place among its siblings and
    in the page, its kind, and the kinds it lies in."""
    n = len(page.tags)
    parents = np.array(page.parents)
    own, marks, first = np.zeros(n), np.zeros(n), np.full(n, -1.0)
    at = 0
    for node, text in page.blocks:
        own[node] += len(text)
        marks[node] += text.count(",") + text.count(".")
        if first[node] < 0:
            first[node] = at
        at += len(text)
    size, links, tags, points = own.copy(), np.array(page.link_sizes, float), np.array(page.inner_tags, float) + 1, marks
    depth, siblings, order = np.zeros(n), np.zeros(n), np.zeros(n)
    kinds = [0] * n
    for i in range(1, n):
        p = page.parents[i]
        depth[i] = depth[p] + 1
        order[i] = siblings[p]
        siblings[p] += 1
        tag = _TAG_KIND.get(page.tags[i])
        kinds[i] = page.attributes[i] | (0 if tag is None else 1 << len(_KINDS) + tag)
    inside = kinds.copy()
    for i in range(1, n):
        inside[i] |= inside[page.parents[i]]
    for i in range(n - 1, 0, -1):
        p = page.parents[i]
        size[p] += size[i]
        links[p] += links[i]
        tags[p] += tags[i]
        points[p] += points[i]
        if first[i] >= 0 and (first[p] < 0 or first[i] < first[p]):
            first[p] = first[i]
    up = np.maximum(parents, 0)
    density = links / (size + 1)
    bits = np.arange(len(_KINDS) + len(TAGS))
    numbers = np.stack([depth, np.log1p(size), np.log1p(own), density, tags / (size + 1), points / (size + 1), siblings,
                        siblings[up], order / np.maximum(1, siblings[up]), size / (size[up] + 1), np.log1p(size[up]), density[up],
                        size / (at + 1), np.maximum(first, 0) / (at + 1)], 1)
    return np.concatenate([numbers, np.array(kinds)[:, None] >> bits & 1, np.array(inside)[:, None] >> bits & 1], 1)
