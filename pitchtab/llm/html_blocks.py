"""Blocks of text of an HTML page, each with the path of layout elements that it stands in."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: A tag with its attributes, a comment, or another declaration; the end of the page ends them too.
#: Quotes count after an equals sign only.
_TAG = re.compile(
    r"""<(?:(?P<end>/)?(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))""", re.S
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s]+)))?""")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose content is text without markup.
RAW = {"script", "style", "textarea", "title", "iframe", "xmp", "noembed", "noframes"}
#: Elements that show no text of the page.
SILENT = RAW | {"head", "noscript", "template", "select", "datalist", "button", "svg", "math", "object", "audio", "video", "canvas"}
#: Elements that hold running text: each starts a new block, but they are no part of the layout.
FLOW = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption address details summary caption thead tbody tfoot tr td th hr".split())
LAYOUT = set("html body div section article main nav header footer aside form fieldset table center dialog menu search hgroup".split())
#: A start tag closes the elements named, if one is open inside the nearest of the others.
_IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
}

#: Elements, roles and words in class names or ids that mark what surrounds an article.
_ASIDE_TAGS = {"nav", "footer", "aside", "dialog", "menu", "search"}
_ASIDE_ROLES = {"navigation", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert"}
_ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice popup modal "
    "overlay comment comments disqus replies respond related recommended share sharing social newsletter subscribe subscription "
    "breadcrumb breadcrumbs pagination pager".split()
)
#: Marks that count for less: an article inside such an element is content all the same.
_FRAME_TAGS = {"header", "form"}
_FRAME_WORDS = set("header footer sidebar menu nav navbar navigation topbar toolbar masthead banner widget widgets".split())
#: Class names that begin so describe the page, or are part of an article.
_NOT_MARKS = {"has", "no", "with", "without", "is", "post", "entry", "article", "story", "content"}
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

CONTENT, FRAME, ASIDE = 0, 1, 2


class Block(NamedTuple):
    """``slot`` is a place in the page's layout. ``mark`` tells content from what surrounds it."""

    slot: int
    text: str
    mark: int
    in_article: bool


def _attributes(source: str) -> dict[str, str]:
    found = {}
    for name, double, single, bare in _ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), unescape(double or single or bare))
    return found


def _mark(tag: str, attributes: dict[str, str], in_article: bool) -> int:
    """What an element's name, role, class and id say about its content."""
    if tag in ("html", "body", "article", "main"):
        return CONTENT
    role = attributes.get("role", "").lower()
    if tag in _ASIDE_TAGS or role in _ASIDE_ROLES:
        return ASIDE
    mark = FRAME if tag in _FRAME_TAGS and not (tag == "header" and in_article) or role == "banner" else CONTENT
    for name in (attributes.get("class", "") + " " + attributes.get("id", "")).split():
        words = [w.lower() for w in _WORDS.findall(name)]
        if not words or words[0] in _NOT_MARKS and words[-1] not in ("comments", "share", "ad", "ads"):
            continue
        if not _ASIDE_WORDS.isdisjoint(words):
            return ASIDE
        if not _FRAME_WORDS.isdisjoint(words) and not (in_article and "header" in words):
            mark = FRAME
    return mark


def _hidden(attributes: dict[str, str]) -> bool:
    style = "".join(attributes.get("style", "").lower().split())
    return "hidden" in attributes or "display:none" in style or "visibility:hidden" in style


def _label(tag: str, attributes: dict[str, str]) -> str:
    """Element name and first class, without the numbers that differ from page to page."""
    first = attributes.get("class", "").split()[:1]
    return tag + "".join("." + re.sub(r"[0-9]+", "", c) for c in first)


class _Open(NamedTuple):
    tag: str
    slot: int
    silent: bool
    mark: int
    in_article: bool


def read_blocks(html: str | None) -> tuple[list[Block], list[tuple[int, str]]]:
    """Blocks of visible text in page order, and the slots of the layout: the slot around each, and its label.

    Layout elements with one label in the same place share a slot; slot 0 is the page. A block's
    white space runs are single spaces, and none is empty.
    Broken markup is read as browsers do where it matters: unclosed paragraphs, items and cells end where
    the next begins, stray end tags are ignored, and an unfinished tag at the end is dropped.
    """
    html = html or ""
    stack, blocks, parts = [_Open("", 0, False, CONTENT, False)], [], []
    slots = {(0, ""): 0}
    open_tags: dict[str, int] = {}
    at = 0

    def end_block():
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                top = stack[-1]
                blocks.append(Block(top.slot, text, top.mark, top.in_article))
            parts.clear()

    def close(depth: int):
        for element in stack[depth:]:
            open_tags[element.tag] -= 1
        del stack[depth:]

    def innermost(tags: set[str], walls: set[str]) -> int:
        """Depth of the innermost open element named, 0 if a wall or nothing stands before it."""
        if any(open_tags.get(t) for t in tags):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in tags:
                    return depth
                if stack[depth].tag in walls:
                    return 0
        return 0

    while True:
        found = _TAG.search(html, at)
        if not stack[-1].silent:
            parts.append(html[at : found.start()] if found else html[at:])
        if not found:
            break
        at = found.end()
        if not found["name"]:
            continue
        tag = found["name"].lower()
        is_block = tag in FLOW or tag in LAYOUT
        if is_block:
            end_block()
        elif tag == "br":
            parts.append(" ")
        if found["end"]:
            depth = innermost({tag}, set() if is_block else FLOW | LAYOUT)
            if depth:
                close(depth)
            continue
        if is_block and (depth := innermost({"p"}, LAYOUT | {"td", "th", "li", "dd", "button"})):
            close(depth)
        if tag in _IMPLIED and (depth := innermost(*_IMPLIED[tag])):
            close(depth)
        if tag in VOID:
            continue
        outer = stack[-1]
        attributes = _attributes(found["attributes"]) if found["attributes"] else {}
        is_article = tag in ("article", "main") or attributes.get("role") == "main" or attributes.get("itemprop") == "articleBody"
        mark = max(_mark(tag, attributes, outer.in_article), outer.mark if not (is_article and outer.mark == FRAME) else CONTENT)
        # A marked element inside a line of text takes its text out of the line.
        silent = outer.silent or tag in SILENT or not is_block and mark > outer.mark or bool(attributes) and _hidden(attributes)
        slot = slots.setdefault((outer.slot, _label(tag, attributes)), len(slots)) if tag in LAYOUT else outer.slot
        if tag in RAW:
            end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
            at = end.start() if end else len(html)
        open_tags[tag] = open_tags.get(tag, 0) + 1
        stack.append(_Open(tag, slot, silent, mark, outer.in_article or is_article))
    end_block()
    return blocks, list(slots)
