"""Parse HTML, including malformed markup, into a flat table of nodes in document order.

Nodes are block elements, inline elements that might be boilerplate, and the text runs between them. No text is
extracted from content that browsers do not render, such as scripts, styles, comments and hidden elements.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

# Tags grouped by their role on a page. All except the controls end a text block.
_TAGS = {
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl table thead tbody tfoot tr",
    "item": "li dt dd td th caption",
    "quote": "blockquote pre figure figcaption details summary",
    "box": "html body div section center hr",
    "article": "article",
    "main": "main",
    "header": "header",
    "furniture": "nav menu aside footer dialog address search",
    "form": "form fieldset legend",
    "control": "button label select option input",
}
# Keywords in ids, classes and ARIA roles, grouped by the page section they suggest.
_HINTS = {
    "content": "article body content entry main post story text prose",
    "header": "header masthead topbar head",
    "menu": "nav navbar navigation topnav menu menubar breadcrumb breadcrumbs pagination pager tags toolbar crumbs",
    "side": "sidebar side aside widget widgets complementary rail related recommended popular trending teaser more",
    "footer": "footer foot contentinfo copyright legal colophon bottom",
    "notice": "cookie cookies consent gdpr notice alert banner modal popup dialog overlay disclaimer paywall",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle adslot sponsor sponsored promo promotion",
    "action": "share sharing social subscribe newsletter signup login search",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus feedback",
}
# Generic words used in any page section. A hint next to an unrecognised word, as in "side-effects", is a loose match.
_LAYOUT_WORDS = "area bar block box container inner left list page right section site slot top wrap wrapper"
# Hints that rarely occur in prose and therefore never count as loose matches.
_STRONG_HINTS = "ads advertisement breadcrumb breadcrumbs comments disqus footer masthead nav navbar sidebar".split()
GROUPS = ("text", "inline", *_TAGS)
HINTS = (*_HINTS, "loose", "only_in_id")

_TAG_TO_GROUP = {
    tag: GROUPS.index(group) for group, tags in _TAGS.items() for tag in tags.split()
}
_HINT_BIT = {
    word: 1 << bit
    for bit, words in enumerate(_HINTS.values())
    for word in words.split()
}
_NAMING_WORDS = {*_HINT_BIT, *_LAYOUT_WORDS.split()}
_BLOCK_TAGS = {"br", *_TAG_TO_GROUP} - set(_TAGS["control"].split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = {"template", "svg", "object", "audio", "video", "canvas"}
# Open elements that each start tag implicitly closes. Any other block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": "p li",
    "dt": "p dt dd",
    "dd": "p dt dd",
    "td": "p td th",
    "th": "p td th",
    "tr": "p td th tr",
    "br": "",
}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)"""
    r"""|(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?![^<>]*+(?<=/)>).*?(?:</\1\s*>|\Z)"""
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"""|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Nodes(NamedTuple):
    """The nodes of a batch of pages, in pre-order. Node ``i``'s subtree is ``range(i, end[i])``; a root's parent is -1.

    ``group`` is an index into ``GROUPS`` and ``hints`` is a bitmask over ``HINTS``. Text nodes with the same ``block``
    form one line.
    """

    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    group: np.ndarray
    hints: np.ndarray
    block: np.ndarray
    link_chars: np.ndarray
    texts: list[str]


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return an element's hint bitmask and whether it is hidden."""
    hints = 0
    is_hidden = False
    is_loose = True
    is_only_in_id = True
    for attribute, value in _ATTRIBUTE.findall(attributes):
        if (attribute := attribute.lower()) in (
            "class",
            "id",
            "role",
            "itemprop",
            "aria-label",
        ):
            for name in value.split() if attribute == "class" else [value]:
                words = set(map(str.lower, _NAME_WORD.findall(name)))
                hints |= (name_hints := sum({_HINT_BIT.get(word, 0) for word in words}))
                is_loose &= name_hints <= 1 or (
                    words.isdisjoint(_STRONG_HINTS) and not words <= _NAMING_WORDS
                )
                is_only_in_id &= name_hints <= 1 or attribute == "id"
        elif (
            attribute == "hidden"
            or attribute == "style"
            and _HIDDEN_STYLE.search(value)
        ):
            is_hidden = True
    if hints > 1:
        hints |= is_loose << HINTS.index("loose") | is_only_in_id << HINTS.index(
            "only_in_id"
        )
    return hints, is_hidden


class _PageParser:
    """An HTML parser that accumulates the nodes of successive pages."""

    def __init__(self) -> None:
        self.rows, self.texts, self._block = [], [], 0
        self._run, self._link_chars = [], 0
        # Stack of open elements: (tag, node index, whether the element created that node, whether it is hidden).
        self._open, self._open_tags = [], Counter()

    def _add(self, group: int, hints: int = 0, text: str = "") -> int:
        parent = self._open[-1][1] if self._open else -1
        index = len(self.rows)
        depth = self.rows[parent][2] + 1 if self._open else 0
        self.rows.append(
            [
                parent,
                index + 1,
                depth,
                group,
                hints,
                self._block,
                self._link_chars if text else 0,
            ]
        )
        self.texts.append(text)
        return index

    def _end_run(self, ends_block: bool) -> None:
        if self._run:
            if (text := "".join(self._run)).strip():
                self._add(GROUPS.index("text"), text=text)
            if ends_block or not text.isspace():
                self._run, self._link_chars = [], 0
        self._block += ends_block

    def _close(self) -> str:
        tag, node, owns_node, _ = self._open[-1]
        if owns_node:
            self._end_run(tag in _BLOCK_TAGS)
            self.rows[node][1] = len(self.rows)
        self._open_tags[self._open.pop()[0]] -= 1
        return tag

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        while (
            is_block
            and (inner_tag := self._innermost_block())
            in _IMPLIED_END_TAGS.get(tag, "p").split()
        ):
            self._end(inner_tag)
        hints, is_hidden = _parse_attributes(attributes) if attributes else (0, False)
        is_node = tag in _TAG_TO_GROUP or hints > 1
        if is_node or is_block:
            self._end_run(is_block)
        node = (
            self._add(_TAG_TO_GROUP.get(tag, GROUPS.index("inline")), hints)
            if is_node
            else self._open[-1][1]
        )
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._open.append(
                (
                    tag,
                    node,
                    is_node,
                    is_hidden or tag in _NON_TEXT_TAGS or self._open[-1][3],
                )
            )
            self._open_tags[tag] += 1

    def _innermost_block(self) -> str:
        # Skip only a few unclosed inline tags; an unbounded search would be slow on adversarial pages.
        return next(
            (entry[0] for entry in self._open[:-9:-1] if entry[0] in _BLOCK_TAGS), ""
        )

    def _end(self, tag: str) -> None:
        if self._open_tags[tag] > 0:
            while self._close() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_run(True)

    def read(self, html: str) -> None:
        """Parse one page and append its nodes under a new root."""
        self._open.append(("html", self._add(GROUPS.index("box")), True, False))
        parts = iter([None] * _MARKUP.groups + _MARKUP.split(html))
        for _, slash, tag, attributes, text in zip(*[parts] * (_MARKUP.groups + 1)):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text and not self._open[-1][3]:
                self._run.append(
                    unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                    if "&" in text
                    else text
                )
                self._link_chars += (
                    len(self._run[-1].strip()) if self._open_tags["a"] else 0
                )
        while self._open:
            self._close()
        self._open_tags.clear()


def parse_pages(pages: Iterable[str]) -> Nodes:
    """Parse one or more pages into a node table. Every page gets a root node, even if it is empty."""
    parser = _PageParser()
    for html in pages:
        parser.read(html)
    return Nodes(*np.array(parser.rows).T.copy(), parser.texts)
