"""HTML pages as sequences of text blocks, and invented pages to learn from."""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from dataclasses import dataclass

#: Elements whose content is never text to read: those that only their own end tag ends, and others.
RAW = "script|style|noscript|template|title|textarea|iframe"
HIDDEN = {"svg", "select", "button", "object"}
#: Elements that hold other blocks; the innermost others name the block itself.
CONTAINERS = set("html body div section article main nav header footer aside form ul ol dl table tr td th fieldset figure details blockquote ins center".split())
LEAVES = set("p h1 h2 h3 h4 h5 h6 li dt dd pre figcaption caption summary legend address hr option".split())

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>\"']*+)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)>",
    re.I | re.S,
)
_TAG = re.compile(rf"<(?!/?(?:{RAW})\b)(/?)([a-z][^\s/>\"']*+)(?:\"[^\"]*\"|'[^']*'|[^\"'>])*+>", re.I)
#: What decides where a tag ends: starts of tags and declarations, quotes and closing brackets.
_MARK = re.compile(rf"[<\"'>](?:(?<!<)|(?=[!?](?!--)|/?[a-z])(?!(?:{RAW})\b))", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_PART = re.compile(r"[a-z]+")


@dataclass(eq=False, slots=True)
class Element:
    """An element that holds blocks, with its names and the element around it."""

    tag: str
    names: tuple[str, ...]
    parent: Element | None


@dataclass(slots=True)
class Block:
    """Text between two borders, with the innermost element around it and its own names."""

    text: str
    inside: Element | None
    leaf: tuple[str, ...]
    linked: float


def _names(tag: str, rest: str) -> tuple[str, ...]:
    """The tag, and the words of its class, id and role with their first four letters."""
    found = [tag]
    for value in _NAMES.findall(rest) if "=" in rest else ():
        for part in _PART.findall(value.lower()):
            found += ["." + part, "." + part[:4] + "-"]
    return tuple(found)


def _escape_unfinished(page: str) -> str:
    """The page with ``&lt;`` for the start of every tag that never ends, which makes it text.

    Found in one pass from the end. Looking for the end of each such tag by itself would
    read the rest of the page every time.
    """
    marks = [(match.start(), match[0]) for match in _MARK.finditer(page)]
    last = page.rfind(">")
    ends, behind = False, {'"': False, "'": False}  # does a tag end that is open here, or behind the next such quote?
    unfinished = []
    for at, mark in reversed(marks):
        if mark == ">":
            ends = True
        elif mark != "<":
            ends, behind[mark] = behind[mark], ends
        elif at > last if page[at + 1] in "!?" else not ends:
            unfinished.append(at)
    if not unfinished:
        return page
    starts = [*reversed(unfinished), len(page)]
    return page[: starts[0]] + "".join("&lt;" + page[a + 1 : b] for a, b in zip(starts, starts[1:]))


def _hidden_end(page: str, tag: str, at: int) -> int:
    """Where a hidden element ends whose content starts at ``at``.

    That is behind its end tag. If its parent ends or another such element starts
    before, the end tag is missing, and the element ends at the first block border.
    """
    border, inside = None, Counter()
    for match in _TAG.finditer(page, at):
        end, name = match[1], match[2].lower()
        if name == tag:
            if end:
                return match.end()
            break
        if border is None and name != "option" and (name in CONTAINERS or name in LEAVES):
            border = match.start()
        if end and not inside[name]:
            break
        inside[name] += -1 if end else 1
    else:
        return len(page) if border is None else border
    return match.start() if border is None else border


def blocks(page: str) -> list[Block]:
    """All text blocks of a page in order, references decoded and white space made single.

    Tags that belong inside a line, such as links and line breaks, do not end a block.
    Elements left open or closed twice are tolerated; a tag that never ends is text.
    """
    page = _escape_unfinished(page)
    found: list[Block] = []
    inside: Element | None = None
    still_open: Counter[str] = Counter()
    leaf: tuple[str, ...] = ()
    pieces: list[str] = []
    in_link, linked, at = False, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append(Block(text, inside, leaf, min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    while match := _TOKEN.search(page, at):
        if match.start() > at:
            pieces.append(page[at : match.start()])
            linked += in_link * (match.start() - at)
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag in HIDDEN:
            if not match["end"] and not match["rest"].endswith("/"):
                at = _hidden_end(page, tag, at)
        elif tag == "a":
            in_link = not match["end"]
        elif tag == "br":
            pieces.append(" ")
        elif tag in LEAVES:
            end_block()
            leaf = () if match["end"] else _names(tag, match["rest"])
        elif tag in CONTAINERS:
            end_block()
            leaf, in_link = (), False
            if not match["end"]:
                inside = Element(tag, _names(tag, match["rest"]), inside)
                still_open[tag] += 1
            elif still_open[tag]:
                closed = ""
                while closed != tag:
                    closed, inside = inside.tag, inside.parent
                    still_open[closed] -= 1
    pieces.append(page[at:])
    end_block()
    return found


#: Elements that hold the text of invented pages, as tag and class.
TEXT = [
    ("article", ""), ("main", ""), ("div", "content"), ("div", "post-body"), ("div", "entry-content"), ("section", "article-text"), ("div", "story"),
    ("div", "main-content"), ("td", "text"), ("div", "article"), ("article", "post"), ("main", "page-main"),
    ("div", "post"), ("div", "body"), ("div", "main"), ("section", ""), ("div", ""), ("div", "blog-entry"), ("article", ""), ("article", ""),
]
#: Elements that hold everything else, by kind.
REST = {
    "menu": [("nav", ""), ("div", "menu"), ("ul", "navigation"), ("div", "navbar"), ("div", "breadcrumbs"), ("ul", "nav"), ("nav", "main-nav")],
    "top": [("header", ""), ("div", "header"), ("div", "site-header masthead"), ("div", "topbar"), ("header", "page-header")],
    "side": [("aside", ""), ("div", "sidebar"), ("div", "widget"), ("div", "related"), ("div", "share social"), ("aside", "recommended links")],
    "notice": [("div", "cookie-notice"), ("div", "notice"), ("div", "banner"), ("div", "alert"), ("div", "newsletter"), ("div", "consent popup"), ("section", "cookies")],
    "advert": [("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "sponsored"), ("ins", "adsbygoogle"), ("div", "promo"), ("aside", "advertisement")],
    "form": [("form", ""), ("form", "search"), ("div", "login-form"), ("form", "subscribe")],
    "comments": [("section", "comments"), ("div", "comment"), ("ol", "comment-list"), ("div", "reader-comments"), ("section", "responses"), ("div", "discussion")],
    "bottom": [("footer", ""), ("div", "footer"), ("div", "copyright"), ("div", "site-footer legal"), ("footer", "page-footer")],
}


def invented_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A made-up page, and for each of its blocks whether it belongs to the main text."""
    out: list[str] = []
    wanted: list[bool] = []
    word = lambda: "".join(rng.choice("aeioulnrstdmkp") for _ in range(rng.randint(1, 11)))

    def element(tag: str, name: str, fill) -> None:
        inner = rng.choice(["", "", "", "div", "div", "section"])
        out.append(f'<{tag} class="{name}">' if name and rng.random() < 0.9 else f'<{tag} id="{name}">' if name else f"<{tag}>")
        out.append(f"<{inner}>" * bool(inner))
        fill()
        out.append(f"</{inner}>" * bool(inner) + f"</{tag}>")

    def block(tag: str, words: int, main: bool, link: bool = False) -> None:
        text = " ".join(word() for _ in range(words)).capitalize() + rng.choice([".", ".", "", "?"])
        text = f'<a href="/{word()}">{text}</a>' if link else rng.choice(["{}", "{}", "{}", "<b>{}", "<em>{}</em>"]).format(text)
        out.append(f"<{tag}>{text}" + ("" if tag in ("p", "li") and rng.random() < 0.15 else f"</{tag}>") if tag else text)
        wanted.append(main)

    def other(kind: str) -> None:
        tag, name = rng.choice(REST[kind])

        def fill() -> None:
            if kind == "menu" or kind in ("side", "bottom", "top") and rng.random() < 0.4:
                listed = rng.random() < 0.6
                out.append("<ul>" * listed)
                for _ in range(rng.randint(1, 7)):
                    block("li", rng.randint(1, 3), False, link=rng.random() < 0.9)
                out.append("</ul>" * listed)
            elif rng.random() < 0.4:
                block("", rng.randint(1, 25), False)
            else:
                for _ in range(rng.randint(1, 4)):
                    block(rng.choice(["p", "p", "h3", "li", "h2"]), rng.randint(1, 40), False, link=rng.random() < 0.2)

        element(tag, name, fill)

    def text() -> None:
        if rng.random() < 0.8:
            block(rng.choice(["h1", "h1", "h2"]), rng.randint(1, 12), True)
        for _ in range(rng.choice([1, 2, 4, 8, 16, 30])):
            if rng.random() < 0.08:
                other(rng.choice(["advert", "side", "form", "notice", "menu"]))
            if rng.random() < 0.05:
                out.append("<ul>")
                for _ in range(rng.randint(1, 5)):
                    block("li", rng.randint(1, 20), True)
                out.append("</ul>")
            block(rng.choice(["p"] * 8 + ["li", "h2", "blockquote", "pre"]), rng.choice([1, 2, 5, 20, 60, 120]), True, link=rng.random() < 0.04)
        for kind in ("side", "advert", "form", "notice", "comments", "bottom"):
            if rng.random() < 0.12:
                other(kind)

    def page() -> None:
        for kind in ("notice", "top", "menu", "advert", "side"):
            if rng.random() < 0.5:
                other(kind)
        if rng.random() < 0.1:
            text()  # right in the page's body
        else:
            element(*rng.choice(TEXT), text)
        for kind in ("advert", "comments", "side", "form", "notice", "menu"):
            if rng.random() < 0.3:
                other(kind)
        if rng.random() < 0.8:
            other("bottom")

    if rng.random() < 0.4:
        element("div", rng.choice(["wrapper", "container", "page", "layout grid", "row", "site"]), page)
    else:
        page()
    return "<!DOCTYPE html><html><head><title>x</title></head><body>" + "".join(out) + "</body></html>", wanted
