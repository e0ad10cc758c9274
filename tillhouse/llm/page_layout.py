"""Page layout analysis: find each text block's container and flag boilerplate and body blocks.

A *container* (`holders`) is an element that has several blocks and is not just a grouping tag, or
that is marked as the body. *Boilerplate* (`framed`) is identified by markup or wording. The *body*
(`in_body`) is the region most likely to contain the article.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate, compress
from operator import not_

from tillhouse.llm.html_blocks import (
    HEADING_TAGS,
    OVERLAY_AND_AD_NAMES,
    Element,
    Page,
    is_hidden,
    extract_attribute_words,
)

ROOT_TAGS = frozenset(["", "html", "body"])
# Tags that only group text within their enclosing container.
GROUPING_TAGS = frozenset("blockquote dl figure ol table tbody thead tr ul".split())
# Tags that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog fieldset footer form header label menu nav search select".split()
)
# Words in a class, id or role attribute that commonly indicate boilerplate.
BOILERPLATE_NAMES = OVERLAY_AND_AD_NAMES | frozenset(
    "alert aside banner breadcrumb breadcrumbs comment commentlist comments complementary "
    "contentinfo copyright dialog disclaimer discussion disqus foot footer header legal login "
    "masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup "
    "recommended related replies reply respond search share sharing side sidebar signup social "
    "subscribe toolbar topbar trending widget".split()
)
# Tags, and words in a class, id or role attribute, that mark an article or its content area.
ARTICLE_NAMES = frozenset("article entry post story".split())
BODY_NAMES = ARTICLE_NAMES | {"content", "main"}

ADVERT_LABEL = re.compile(
    r"advertisement|sponsored(?: content)?|anzeige|publicité|publicidad", re.IGNORECASE
)
# A container with at most this many blocks is treated as one ad if it starts with an ad label.
ADVERT_BLOCKS = 3
# Headings that end the article; the rest of their container is boilerplate.
CLOSING_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments?|replies|responses|kommentare|commentaires|comentarios)"
    r"(?: \(\d+\))?:?|leave a (?:comment|reply)|related (?:articles|posts|stories)"
    r"|you (?:may|might) also like",
    re.IGNORECASE,
)
# Minimum non-link text directly after a title for it to count as an article title, not the site's.
LEAD_CHARACTERS = 200
# Score multipliers for containers that are marked as the body and that have a title, respectively.
MARKED_FACTOR, TITLED_FACTOR = 5, 3

_NON_BODY_TAGS = HEADING_TAGS | ROOT_TAGS | {"p"}


def _sum_over_element(prefix_sums: list[float], element: Element) -> float:
    return prefix_sums[element.stop] - prefix_sums[element.first]


class Layout:
    """Layout of a page. `holders`, `framed` and `in_body` each have one entry per block."""

    def __init__(self, page: Page) -> None:
        self._blocks, root = page.blocks, page.elements[0]
        self._prose = [
            len(block.text) * (1 - block.link_share) for block in page.blocks
        ]
        self._prose_before = [0, *accumulate(self._prose)]
        self._titles_before = [
            0,
            *accumulate(b.element.tag == "h1" for b in page.blocks),
        ]
        self._links_before = [0, *accumulate(b.link_share > 0.5 for b in page.blocks)]
        # Map each element to its nearest body-marked ancestor (or itself), and to its container.
        self._marked: dict[Element, Element | None] = {root: None}
        self._holder_of, boilerplate = {root: root}, set()
        for element in page.elements[1:]:
            parent = element.parent
            names = self._names(element)
            if parent in boilerplate or self._is_frame(element, names):
                boilerplate.add(element)
            is_marked = element.tag in BODY_NAMES or not BODY_NAMES.isdisjoint(names)
            is_marked &= element.tag not in _NON_BODY_TAGS
            self._marked[element] = element if is_marked else self._marked[parent]
            is_container = (
                element.stop - element.first > 1 and element.tag not in GROUPING_TAGS
            )
            self._holder_of[element] = (
                element if is_container or is_marked else self._holder_of[parent]
            )
        self.holders = [self._holder_of[block.element] for block in page.blocks]
        self.framed = [block.element in boilerplate for block in page.blocks]
        self._frame_by_wording()

        main_container = self._core(root)
        related_containers = self._beside(main_container)
        self.body_is_marked = bool(self._marked[main_container])
        body_start = main_container.first - self._follows_its_title(main_container)
        self.in_body = [
            body_start <= block_idx < main_container.stop
            or container in related_containers
            for block_idx, container in enumerate(self.holders)
        ]

    def _names(self, element: Element) -> set[str]:
        """Return an element's attribute words, ignoring heading slugs such as id="side-effects"."""
        names = (
            extract_attribute_words(element.attributes) if element.attributes else set()
        )
        is_section = element.tag == "section" or element.tag in HEADING_TAGS
        if is_section and self._marked[element.parent] and element.first < element.stop:
            text, _, first_element = self._blocks[element.first]
            if first_element.tag in HEADING_TAGS and names == set(
                re.findall("[a-z]+", text.lower())
            ):
                return names if names <= BOILERPLATE_NAMES else set()
        return names

    def _follows_its_title(self, container: Element) -> bool:
        if not container.first:
            return False
        prev_block, first_block = self._blocks[
            container.first - 1 : container.first + 1
        ]
        return (
            prev_block.element.tag == "h1"
            and first_block.element.tag not in HEADING_TAGS
        )

    def _has_title(self, element: Element) -> bool:
        return bool(_sum_over_element(self._titles_before, element))

    def _is_frame(self, element: Element, names: set[str]) -> bool:
        if element.tag in ROOT_TAGS or element.tag == "main":
            return False
        if element.attributes and is_hidden(element.attributes):
            return True
        markers = BOILERPLATE_NAMES & names | BOILERPLATE_TAGS & {element.tag}
        if markers == {"header"}:
            ancestor = self._marked[element.parent]
            is_article_header = ancestor and (
                ancestor.tag == "article" or self._has_title(element)
            )
            return not is_article_header and ARTICLE_NAMES.isdisjoint(names)
        if markers and (markers == {"form"} or self._has_title(element)):
            # Keep page wrappers, which contain most of the non-link text plus a title or menus.
            may_be_wrapper = self._has_title(element) or _sum_over_element(
                self._links_before, element
            )
            return (
                not may_be_wrapper
                or 2 * _sum_over_element(self._prose_before, element)
                < self._prose_before[-1]
            )
        return bool(markers)

    def _frame_by_wording(self) -> None:
        stop = 0
        for block_idx, (block, container) in enumerate(zip(self._blocks, self.holders)):
            if block.element.tag in HEADING_TAGS and CLOSING_HEADING.fullmatch(
                block.text
            ):
                stop = max(stop, container.stop if block.element.tag != "h1" else 0)
            elif ADVERT_LABEL.fullmatch(block.text):
                is_ad_unit = (
                    container.stop - container.first <= ADVERT_BLOCKS
                    and not self._has_title(container)
                )
                stop = max(
                    stop,
                    (
                        container.stop
                        if is_ad_unit and container.first == block_idx
                        else block_idx + 1
                    ),
                )
            self.framed[block_idx] |= block_idx < stop

    def _core(self, root: Element) -> Element:
        """Return the main content container, or its enclosing `article` element if it has one.

        Containers of titled articles rank first, then those with the most non-link text.
        """
        scores = Counter({root: 0.0})
        lead_lengths = Counter()
        lead_container = None
        annotated_blocks = zip(self._blocks, self.holders, self._prose)
        for block, container, text_length in compress(
            annotated_blocks, map(not_, self.framed)
        ):
            scores[container] += text_length
            if container is lead_container and block.link_share <= 0.5:
                lead_lengths[container] += text_length
            else:
                lead_container = container if block.element.tag == "h1" else None

        def rank_key(container: Element) -> tuple[bool, bool, float]:
            marked = self._marked[container]
            has_title = (
                self._has_title(marked or container) and container.tag not in ROOT_TAGS
            )
            return (
                has_title and bool(marked) and marked.tag == "article",
                lead_lengths[container] >= LEAD_CHARACTERS
                or (has_title and bool(marked)),
                scores[container]
                * MARKED_FACTOR ** bool(marked)
                * TITLED_FACTOR**has_title,
            )

        best_container = ancestor = max(scores, key=rank_key)
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        return ancestor or best_container

    def _beside(self, main_container: Element) -> set[Element]:
        """Return the article's other containers if the main one is only an untitled section."""
        parent = self._holder_of[main_container.parent or main_container]
        if self._has_title(main_container) or main_container.tag == "article":
            return set()
        siblings = {
            elem for elem in self.holders if self._holder_of.get(elem.parent) is parent
        }
        if not self._has_title(parent) or _sum_over_element(self._links_before, parent):
            # The parent is not an article, so only include siblings with the same tag and attributes.
            signature = (main_container.tag, main_container.attributes)
            matching_siblings = {
                elem for elem in siblings if (elem.tag, elem.attributes) == signature
            }
            return (
                matching_siblings
                if main_container.attributes or main_container.tag == "section"
                else set()
            )
        if self._marked[main_container] is main_container:
            return {parent, *filter(self._has_title, siblings)}
        return {parent, *siblings}
