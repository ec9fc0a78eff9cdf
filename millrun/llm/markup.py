"""Text blocks of HTML pages, read leniently: unclosed elements, stray tags and cut-off pages are all accepted."""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)", re.S)
#: A form that holds one of these is wrapped around the page, as some web frameworks do.
LANDMARKS = re.compile(r"<(?:article|main|nav|header|footer|h1)\b", re.I)
QUOTE = re.compile("[\"'>]")
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# What these hold is not text; without an end tag, a script or style goes on to the end and the others are ignored.
HIDDEN = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
    "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "section", "select",
    "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# An element that starts ends these open ones of its own kind, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
HEADINGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}


@dataclass
class Block:
    """Text between two block boundaries.

    ``context`` is what the surrounding elements come to, ``depth`` their
    number, ``shared`` how many of them also hold the block before.
    """

    text: str
    linked: int  # characters inside links
    context: object
    depth: int
    shared: int


class _Page:
    """Places in a page, each found in time that adds up to a few passes over it."""

    def __init__(self, text: str):
        self.text, self.quoted, self.ended = text, True, {}
        self.landmarks = self.forms = None

    def tag_end(self, at: int) -> int:
        """Place of the ``>`` that ends the tag with attributes at ``at``, or -1.

        One inside quotes does not count, unless quotes do not match up; from
        then on they are ordinary characters.
        """
        start = at
        while self.quoted:
            found = QUOTE.search(self.text, at)
            if found and found[0] == ">":
                return found.start()
            at = self.text.find(found[0], found.end()) + 1 if found else 0
            self.quoted = at > 0
        return self.text.find(">", start)

    def after(self, tag: str, at: int) -> int | None:
        """Where the element's next end tag ends, if there is one."""
        if self.ended.get(tag, True):
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(self.text, at)
            self.ended[tag] = bool(end)
            return end.end() if end else None
        return None

    def wraps(self, at: int) -> bool:
        """Whether the form that starts at ``at`` holds more than a form."""
        if self.forms is None:
            self.forms = [m.start() for m in re.finditer("</form", self.text, re.I)] + [len(self.text)]
            self.landmarks = [m.start() for m in LANDMARKS.finditer(self.text)] + [len(self.text)]
        return self.landmarks[bisect(self.landmarks, at)] < self.forms[bisect(self.forms, at)] if at < len(self.text) else False


def blocks(page: str, fold=lambda context, tag, labels: None, start=None) -> list[Block]:
    """Non-empty text blocks in page order, character references decoded and white space runs made one space.

    ``fold(context, tag, labels)`` derives an element's context from that of
    the element around it, its name and its class, id and role values.
    """
    found: list[Block] = []
    stack = [("", start)]
    open_: Counter = Counter()
    parts: list[str] = []
    linked, link, low, at = 0, False, 1, 0
    places = _Page(page)

    def close():
        nonlocal linked, low
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            found.append(Block(text, linked, stack[-1][1], len(stack) - 1, low - 1))
            low = len(stack)
        parts.clear()
        linked = 0

    def leave(tags: set, within: set = frozenset()):
        nonlocal low
        if not any(open_[t] for t in tags):
            return
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in tags:
                open_.subtract(x[0] for x in stack[k:])
                del stack[k:]
                low = min(low, k)
                return
            if stack[k][0] in within:
                return

    while at < len(page):
        token = TOKEN.search(page, at)
        piece = page[at:token.start() if token else len(page)]
        if piece:
            parts.append(piece)
            linked += len(piece) * link
        if not token:
            break
        at = token.end()
        tag, attributes = (token[2] or "").lower(), ""
        if tag:
            end = places.tag_end(at)
            if end < 0:  # no tag ends any more
                parts.append(page[token.start():])
                break
            attributes, at = page[at:end], end + 1
        if tag in HIDDEN:
            if not token[1] and not attributes.endswith("/"):
                at = places.after(tag, at) or (len(page) if tag in ("script", "style") else at)
        elif tag == "a":
            link = not token[1]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCK:
            close()
            link = False
            if token[1]:
                leave({tag})
                continue
            leave(HEADINGS, BLOCK - HEADINGS)
            if tag in ENDS:
                leave(ENDS[tag], {"ul", "ol", "dl", "table", "select", "menu"})
            if tag not in VOID:
                labels = " ".join(x.strip("\"'") for x in LABELS.findall(attributes)).lower()
                role = "div" if tag == "form" and places.wraps(at) else tag
                stack.append((tag, fold(stack[-1][1], role, labels)))
                open_[tag] += 1
    close()
    return found
