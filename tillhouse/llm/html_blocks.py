"""Parse HTML into text blocks, each linked to its position in the element tree.

The parser accepts any input and runs in linear time. As in a browser, a paragraph or list item is
implicitly closed by the next one, and unmatched end tags are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Inline elements. Custom elements (tags with a hyphen) are also treated as inline when inside a
# paragraph or heading. All other elements are block boundaries.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark math mfrac mi "
    "mn mo mrow msqrt msub msup mtext nobr picture q rp rt ruby s samp small source span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not page text and is skipped up to their end tag.
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noembed noframes noscript object script style svg template textarea title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to <p> and <head>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
    "p": HEADING_TAGS,
}
# Words in a class, id or role that indicate an ad or overlay, even on an inline element.
OVERLAY_AND_AD_NAMES = frozenset(
    "ad ads adsbygoogle adsense adslot advert advertisement advertising adverts consent cookie "
    "cookies gdpr promo sponsor sponsored".split()
)

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_NON_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in NON_TEXT_TAGS
}
# More digits than any valid code point, and possibly over Python's int conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
# A trailing slash on an unquoted attribute value is part of that value.
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
_RELEVANT_ATTRIBUTE_HINT = re.compile("class|hidden|id|role|style", re.IGNORECASE)
_NAME_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Modifiers such as "has-sidebar" or "tag-social" describe an element's context, not its purpose.
_MODIFIER = re.compile(r"\b(?:has|with|without|no|tag|category)[-_][\w-]+")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def extract_attribute_words(attributes: str) -> set[str]:
    """Return the lowercased words in a tag's class, id and role attributes."""
    values = _MODIFIER.sub("", " ".join(_NAME_ATTRIBUTE.findall(attributes)))
    return {part.lower() for part in _NAME_PART.findall(values)}


def is_hidden(attributes: str) -> bool:
    """Return whether a tag's attributes hide the element."""
    flags = _QUOTED.sub(" ", attributes).lower().replace("=", " ").split()
    return "hidden" in flags or bool(_HIDING_STYLE.search(attributes))


def _is_hidden_or_ad(attributes: str) -> bool:
    if not _RELEVANT_ATTRIBUTE_HINT.search(attributes):
        return False
    return is_hidden(attributes) or not OVERLAY_AND_AD_NAMES.isdisjoint(
        extract_attribute_words(attributes)
    )


class Element:
    """A block-level element spanning block indices `first` (inclusive) to `stop` (exclusive)."""

    def __init__(
        self, tag: str, attributes: str, parent: Element | None, first: int
    ) -> None:
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.first = self.stop = first


class Block(NamedTuple):
    """A run of text with its link density and innermost enclosing element."""

    text: str
    link_share: float
    element: Element


class Page:
    """A parsed HTML page, with its `blocks` and `elements` in document order."""

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("", "", None, 0)]
        self._current = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._linked = False, 0
        # Tag and nesting depth of the hidden, ad or overlay inline element being skipped.
        self._skipped_tag, self._skipped_depth = "", 0

        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            closing, tag, attributes = markup.groups("")
            tag = tag.lower()
            if tag in _NON_TEXT_END_PATTERNS:
                if not closing and not _SELF_CLOSING.search(attributes):
                    pos = _NON_TEXT_END_PATTERNS[tag].search(html, pos).end()
            elif tag == "br":
                self._add_text(" ")
            elif tag in INLINE_TAGS or ("-" in tag and self._is_within_a_line(tag)):
                self._inline(tag, bool(closing), attributes)
            elif tag:
                self._end(tag) if closing else self._start(tag, attributes)
        self._add_text(html[pos:])
        self._end_block()
        while self._current:
            self._leave()

    def _is_within_a_line(self, tag: str) -> bool:
        in_paragraph_or_heading = (
            self._current.tag == "p" or self._current.tag in HEADING_TAGS
        )
        return in_paragraph_or_heading and not self._open_tags[tag]

    def _inline(self, tag: str, closing: bool, attributes: str) -> None:
        if tag == "a":
            # Headings often link to themselves; don't count these anchors as navigation links.
            is_anchor = self._current.tag in HEADING_TAGS and "#" in attributes
            self._in_link = (
                not closing and "href" in attributes.lower() and not is_anchor
            )
        if self._skipped_depth:
            if tag == self._skipped_tag:
                self._skipped_depth += -1 if closing else 1
        elif _is_hidden_or_ad(attributes) and not (
            tag in VOID_TAGS or _SELF_CLOSING.search(attributes)
        ):
            self._skipped_tag, self._skipped_depth = tag, 1

    def _add_text(self, text: str) -> None:
        if text and not self._skipped_depth:
            if "&" in text:
                text = unescape(_OVERLONG_REFERENCE.sub("�", text))
            self._pieces.append(text)
            self._linked += len(text.strip()) if self._in_link else 0

    def _end_block(self) -> None:
        self._skipped_depth = 0
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, min(1, self._linked / len(text)), self._current)
                )
            self._pieces, self._linked = [], 0

    def _leave(self) -> str:
        element = self._current
        element.stop, self._current = len(self.blocks), element.parent
        self._open_tags[element.tag] -= 1
        return element.tag

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS and tag != "hr":
            return
        self._end_block()
        while self._current.tag in (
            "p",
            "head",
        ) or self._current.tag in IMPLIED_END_TAGS.get(tag, ()):
            self._leave()
        if tag != "hr":
            self._current = Element(tag, attributes, self._current, len(self.blocks))
            self.elements.append(self._current)
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._end_block()
            self._in_link = False
            while self._leave() != tag:
                pass
