"""Labelled example pages: common page layouts filled with made-up words.

Main text carries MARK, a private-use character, so labels follow from the parsed page.
"""

from __future__ import annotations

import random

MARK = "\ue000"

# Class names that sites give to the parts of a page, by part.
NAMES = {
    "main": ["content", "article-body", "post", "entry-content", "story", "main-text", "", "page", "col-8", "c1"],
    "menu": ["nav", "menu", "navbar", "breadcrumbs", "main-menu", "pagination"],
    "side": ["sidebar", "widget", "related-posts", "popular", "more-stories", "recommended", "col-4"],
    "advert": ["ad", "ads", "advert", "sponsored", "promo-box", "banner"],
    "notice": ["cookie-notice", "newsletter", "alert", "consent", "subscribe", "popup", "paywall"],
    "comment": ["comments", "comment-list", "replies", "discussion", "reader-comments", "responses"],
    "frame": ["header", "footer", "site-footer", "masthead", "copyright", "top-bar"],
    "share": ["share", "social-links", "author-box", "follow-us"],
}


class _Writer:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def words(self, low: int, high: int, mark: str = "") -> str:
        text = []
        for _ in range(self.draw.randint(low, high)):
            text.append("".join(self.draw.choice("bcdfglmnprst") + self.draw.choice("aeiou") for _ in range(self.draw.randint(1, 4)))
                        + self.draw.choice(["", "", "", "", "", "", ",", "."]))
        return mark + " ".join(text).capitalize() + "."

    def element(self, tags: str, kind: str, inner: str) -> str:
        name = self.draw.choice(NAMES[kind])
        plain = self.draw.choice(tags.split())
        where = self.draw.choice(["class", "class", "class", "id"])
        bare = plain not in ("div", "section", "ul") and self.draw.random() < 0.5
        return f"<{plain}>{inner}</{plain}>" if bare or not name else f'<{plain} {where}="{name}">{inner}</{plain}>'

    def links(self, low: int, high: int) -> str:
        items = "".join(f'<li><a href="/x">{self.words(1, 5)}</a></li>' for _ in range(self.draw.randint(low, high)))
        return f"<ul>{items}</ul>"

    def part(self, kind: str) -> str:
        d = self.draw
        if kind == "menu":
            return self.element("nav nav div ul", kind, self.links(3, 12))
        if kind == "side":
            text = f"<p>{self.words(5, 60)}</p>" * d.randint(0, 2)
            return self.element("aside aside div section", kind, f"<h3>{self.words(1, 4)}</h3>{text}{self.links(2, 8)}")
        if kind == "comment":
            inner = "".join(self.element("div article li", kind, f"<b>{self.words(1, 2)}</b><p>{self.words(3, 60)}</p>")
                            for _ in range(d.randint(1, 6)))
            return self.element("section div div", kind, f"<h3>{self.words(1, 3)}</h3>{inner}")
        if kind == "notice":
            form = d.choice(["", f"<form><label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button></form>"])
            return self.element("div section", kind, f"<p>{self.words(4, 40)}</p>{form}")
        if kind == "frame":
            return self.element("footer header", kind, d.choice([self.words(2, 25), f"<p>{self.words(2, 25)}</p>{self.links(1, 6)}"]))
        return self.element("div div aside", kind, d.choice([self.words(2, 30), f"<p>{self.words(2, 30)}</p>", self.links(2, 5)]))

    def main(self) -> str:
        d = self.draw
        parts = [f"<h1>{self.words(2, 12, MARK)}</h1>"]
        for _ in range(d.choice([1, 2, 4, 8, 12, 20])):
            low, high = d.choice([(1, 3), (5, 30), (20, 120), (20, 120)])
            text = self.words(low, high, MARK)
            block = d.choices(["p", "h2", "blockquote", "li", "div", "open"], [12, 1, 1, 1, 1, 1])[0]
            if block == "li":
                items = "".join(f"<li>{self.words(2, 20, MARK)}</li>" for _ in range(d.randint(2, 5)))
                parts.append(f"<ul>{items}</ul>")
            else:
                parts.append(f"<p><b>{text}<br>" if block == "open" else f"<{block}>{text}</{block}>")
            if d.random() < 0.06:
                parts.append(self.part(d.choice(["advert", "share", "notice", "side"])))
        return self.element("article article main div div section", "main", "".join(parts))

    def page(self) -> str:
        d = self.draw
        before = [self.part(d.choice(["menu", "menu", "frame", "advert", "notice"])) for _ in range(d.randint(0, 4))]
        after = [self.part(d.choice(["frame", "side", "comment", "comment", "advert", "menu", "share"])) for _ in range(d.randint(0, 4))]
        main = "" if d.random() < 0.03 else self.main()
        body = "".join([*before, main, *after])
        for _ in range(d.choice([0, 0, 1, 2])):
            body = f'<div class="{d.choice(["wrap", "container", "page", "row", "site"])}">{body}</div>'
        return f"<html><head><title>{self.words(2, 8)}</title></head><body>{body}</body></html>"


def sample_pages(count: int, seed: int = 0) -> list[str]:
    """``count`` different pages, the same ones for the same seed."""
    writer = _Writer(seed)
    return [writer.page() for _ in range(count)]
