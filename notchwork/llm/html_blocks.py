"""Parse an HTML page into text blocks and hash each element subtree that contains any of them."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate, compress
from typing import NamedTuple

import xxhash

# HTML element categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
RAW_TEXT_TAGS = frozenset("script style textarea title".split())
PROSE_TAGS = HEADING_TAGS | {"p", "pre", "code"}
# Maps a start tag to the open elements it implicitly closes and the elements that limit the search scope.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
COMMENT_WORDS = frozenset("comment comments discussion replies reply".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sharing sidebar social sponsor sponsored subscribe".split()
)
# Words that only describe a container's position or form, such as "posts" in "related-posts" (cf. "related-work").
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container form left links list main page panel posts primary reader "
    "right secondary section site slot stories thread top user widget wrap wrapper".split()
)
# A class that starts with one of these words describes the content or the layout, as in "has-sidebar".
MODIFIER_WORDS = frozenset("category has is no tag with without".split())
MAX_LINK_DENSITY = 0.5
# Text length multipliers for ranking article candidates: one for being marked up as main or article,
# and one for containing an h1.
MARKED_WEIGHT = 3
HEADLINE_WEIGHT = 4

_OUTSIDE, _IN_MAIN, _IN_ARTICLE = range(3)
# Confidence, based on markup, that an element is boilerplate.
_UNMARKED, _SUSPECT, _CERTAIN = range(3)
_OUTER_BOILERPLATE_WORDS = BOILERPLATE_WORDS | COMMENT_WORDS | {"header"}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Unterminated markup extends to the end of the page, as in a browser. No input is rescanned, so malformed pages
# parse in linear time, unlike with the standard library's parser.
_MARKUP = re.compile(
    r"""<(?P<closing>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<rest>(?: =\s*+"[^"]*+"? | =\s*+'[^']*+'? | [^>] )*+) >?
      | <!-- (?: -?> | .*?(?:-->|\Z) )
      | <[!?/] [^>]*+ >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,}")


class Subtree(NamedTuple):
    """An element that spans the blocks from ``first`` to ``last``, inclusive."""

    hash: int
    first: int
    last: int
    in_article: bool


class ParsedPage(NamedTuple):
    """A page's subtrees and its ``blocks`` in document order, with None for blocks the markup marks as boilerplate."""

    blocks: list[str | None]
    subtrees: list[Subtree]


def parse_page(html: str) -> ParsedPage:
    """Parse any string as HTML. Missing end tags are implied, unmatched ones are ignored, and nesting is unlimited.

    A subtree's hash covers its block-level tags and its text. Attributes are excluded because links and
    highlighted menu entries differ between pages that share a template.
    """
    parser, pos = _PageParser(), 0
    while markup := _MARKUP.search(html, pos):
        parser.text(html[pos : markup.start()])
        tag = (markup["tag"] or "").lower()
        pos = markup.end()
        if markup["closing"]:
            parser.end(tag)
        elif tag in RAW_TEXT_TAGS and not markup["rest"].endswith("/"):
            end_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, pos)
            pos = end_match.start() if end_match else len(html)
        elif tag:
            parser.start(
                tag,
                {
                    name.lower(): value.strip("\"'")
                    for name, value in _ATTRIBUTE.findall(markup["rest"])
                },
            )
            if markup["rest"].endswith("/") and tag != "a":
                parser.end(tag)
    parser.text(html[pos:])
    return parser.page()


@dataclass
class _Element:
    tag: str
    parent: _Element | None = None
    first_block: int = 0
    end_block: int = 0
    zone: int = _OUTSIDE
    silent: bool = False
    in_link: bool = False
    in_prose: bool = False
    suspicion: int = _UNMARKED
    holds_headline: bool = False
    parts: list[bytes] = field(default_factory=list)
    hash: int = 0


class _Block(NamedTuple):
    text: str
    element: _Element
    mostly_links: bool


class _PageParser:
    def __init__(self) -> None:
        root = _Element("")
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags: dict[str, list[int]] = defaultdict(list)
        self._elements: list[_Element] = []
        self._blocks: list[_Block] = []
        self._text: list[str] = []
        self._link_chars = 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("br", "hr") and not self._open[-1].silent:
            self._end_block()
        if tag in EMPTY_TAGS:
            return
        if tag in BLOCK_TAGS:
            self._close_implied(tag)
        enclosing = self._open[-1]
        level = _boilerplate_level(tag, attributes, enclosing)
        element = _Element(
            tag,
            parent=self._open_blocks[-1],
            zone=max(enclosing.zone, _get_zone(tag, attributes)),
            silent=enclosing.silent
            or _is_hidden(tag, attributes)
            or (level != _UNMARKED and tag not in BLOCK_TAGS),
            in_link=enclosing.in_link or (tag == "a" and "href" in attributes),
            in_prose=enclosing.in_prose or tag in PROSE_TAGS,
            suspicion=level,
        )
        if tag in BLOCK_TAGS and not element.silent:
            self._end_block()
            element.first_block = len(self._blocks)
            element.holds_headline = tag == "main" or (
                tag == "h1" and element.zone != _OUTSIDE
            )
            self._open_blocks.append(element)
            self._elements.append(element)
        self._open_tags[tag].append(len(self._open))
        self._open.append(element)

    def end(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._open_blocks[-1].tag in HEADING_TAGS:
            tag = self._open_blocks[-1].tag
        # An inline end tag does not close block elements that were opened inside it.
        while self._open_tags[tag] and (
            tag in BLOCK_TAGS or self._open[-1] is not self._open_blocks[-1]
        ):
            if self._pop().tag == tag:
                break

    def text(self, data: str) -> None:
        if data and not self._open[-1].silent:
            data = unescape(_OVERLONG_CHAR_REF.sub("&#xFFFD", data))
            self._text.append(data)
            if self._open[-1].in_link:
                self._link_chars += len(data.strip())

    def page(self) -> ParsedPage:
        while len(self._open) > 1:
            self._pop()
        self._end_block()
        article_mask = _ArticleSelector(self._blocks, self._elements).article()
        return ParsedPage(
            [
                block.text if keep else None
                for block, keep in zip(self._blocks, article_mask, strict=True)
            ],
            [
                Subtree(
                    element.hash,
                    element.first_block,
                    element.end_block - 1,
                    element.zone == _IN_ARTICLE,
                )
                for element in self._elements
                if element.end_block > element.first_block
            ],
        )

    def _close_implied(self, tag: str) -> None:
        if self._open_tags["p"] and not any(
            self._open_tags[name] for name in NON_TEXT_TAGS
        ):
            self.end("p")
        tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_tags[name] for name in tags_to_close):
            innermost_tag = max(
                [*tags_to_close, *scope_tags],
                key=lambda name: self._open_tags[name][-1:],
            )
            if innermost_tag in tags_to_close:
                self.end(innermost_tag)

    def _pop(self) -> _Element:
        element = self._open.pop()
        self._open_tags[element.tag].pop()
        if element is self._open_blocks[-1]:
            self._end_block()
            self._open_blocks.pop()
            digest = xxhash.xxh3_64_digest(
                b"\0".join([element.tag.encode(), *element.parts])
            )
            element.hash, element.end_block = int.from_bytes(digest, signed=True), len(
                self._blocks
            )
            element.parts.clear()
            element.parent.parts.append(digest)
            element.parent.holds_headline |= element.holds_headline
        return element

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            element = self._open_blocks[-1]
            element.parts.append(text.encode())
            self._blocks.append(
                _Block(text, element, self._link_chars > MAX_LINK_DENSITY * len(text))
            )
        self._text, self._link_chars = [], 0


class _ArticleSelector:
    """Select the blocks that make up a page's article. ``elements`` must be in document order, parents first."""

    def __init__(self, blocks: list[_Block], elements: list[_Element]):
        self._blocks, self._elements = blocks, elements
        self._kept = [
            block.element.zone == _IN_ARTICLE or not block.mostly_links
            for block in blocks
        ]

    def article(self) -> list[bool]:
        self._drop(
            element
            for element in self._elements
            if element.suspicion == _CERTAIN and not _wraps_main_content(element)
        )
        self._drop_suspects()
        for zone in (_IN_MAIN, _IN_ARTICLE):
            self._narrow_to(zone)
        return self._kept

    def _drop_suspects(self) -> None:
        """Drop suspected boilerplate elements.

        A class keyword alone is not enough to drop most of the page's text if there is no other article candidate.
        """
        suspects = [
            element for element in self._elements if element.suspicion == _SUSPECT
        ]
        if not suspects:
            return
        weights = self._weights(self._kept)
        non_suspect_mask = self._without(suspects)
        has_main_content = any(
            block.element.zone != _OUTSIDE
            for block in compress(self._blocks, non_suspect_mask)
        )
        weight_threshold = MARKED_WEIGHT * self._weights(non_suspect_mask).weight()

        def is_article_candidate(element: _Element) -> bool:
            is_dominant = (
                2 * weights.length(element) > weights.length()
                and weights.weight(element) > weight_threshold
            )
            return element.holds_headline or (is_dominant and not has_main_content)

        self._drop(element for element in suspects if not is_article_candidate(element))

    def _narrow_to(self, zone: int) -> None:
        """Keep the highest-weighted root element of ``zone``, or the text outside all roots if that weighs more."""
        zone_roots = [
            element
            for element in self._elements
            if element.zone == zone > element.parent.zone
        ]
        if not zone_roots:
            return
        weights = self._weights(self._kept)
        outside_mask = self._without(zone_roots)
        best_root = max(zone_roots, key=weights.weight)
        if (
            MARKED_WEIGHT * weights.weight(best_root)
            < self._weights(outside_mask).weight()
        ):
            self._kept = outside_mask
            return
        for i, block in enumerate(self._blocks):
            is_title = (
                outside_mask[i]
                and block.element.tag == "h1"
                and block.element.zone == _IN_MAIN
            )
            self._kept[i] &= (
                best_root.first_block <= i < best_root.end_block or is_title
            )

    def _drop(self, elements: Iterable[_Element]) -> None:
        self._kept = self._without(elements)

    def _without(self, elements: Iterable[_Element]) -> list[bool]:
        mask, last_end = list(self._kept), 0
        for element in elements:
            if element.end_block > last_end:
                mask[element.first_block : element.end_block] = [False] * (
                    element.end_block - element.first_block
                )
                last_end = element.end_block
        return mask

    def _weights(self, mask: list[bool]) -> _BlockWeights:
        flagged_blocks = list(zip(self._blocks, mask, strict=True))
        return _BlockWeights(
            list(
                accumulate(
                    (len(block.text) * keep for block, keep in flagged_blocks),
                    initial=0,
                )
            ),
            list(
                accumulate(
                    (
                        keep and block.element.tag == "h1"
                        for block, keep in flagged_blocks
                    ),
                    initial=0,
                )
            ),
        )


class _BlockWeights(NamedTuple):
    """Prefix sums over a page's blocks. Methods return the whole-page value when no element is given."""

    characters: list[int]
    headlines: list[int]

    def length(self, element: _Element | None = None) -> int:
        return _sum_within(self.characters, element)

    def weight(self, element: _Element | None = None) -> int:
        return self.length(element) * (
            HEADLINE_WEIGHT if _sum_within(self.headlines, element) else 1
        )


def _sum_within(prefix_sums: list[int], element: _Element | None) -> int:
    return (
        prefix_sums[element.end_block] - prefix_sums[element.first_block]
        if element
        else prefix_sums[-1]
    )


def _wraps_main_content(element: _Element) -> bool:
    """Return whether the element contains the main zone or the article's title, as an article's own header does."""
    return element.holds_headline and element.tag not in (
        "article",
        "aside",
        "footer",
        "nav",
    )


def _get_zone(tag: str, attributes: dict) -> int:
    if tag == "article" or attributes.get("role") == "article":
        return _IN_ARTICLE
    return _IN_MAIN if tag == "main" or attributes.get("role") == "main" else _OUTSIDE


def _is_hidden(tag: str, attributes: dict) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        tag in NON_TEXT_TAGS
        or "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _boilerplate_level(tag: str, attributes: dict, enclosing: _Element) -> int:
    # By HTML convention, reader comments are article elements nested inside the article.
    if attributes.get("role") in BOILERPLATE_ROLES or (
        tag == "article" and enclosing.zone == _IN_ARTICLE
    ):
        return _CERTAIN
    if tag in BOILERPLATE_TAGS:
        # Some frameworks wrap the whole page in a form.
        return _SUSPECT if tag == "form" else _CERTAIN
    if not attributes or (enclosing.in_prose and tag not in BLOCK_TAGS):
        return _UNMARKED
    # Heading and section ids are often slugs of the title, so an id counts only if it consists entirely of
    # boilerplate and layout words.
    names = [(name, False) for name in attributes.get("class", "").split()]
    names += [] if tag in HEADING_TAGS else [(attributes.get("id", ""), True)]
    # An article may have its own header and its own "discussion" section.
    may_be_in_article = (
        enclosing.zone != _OUTSIDE or tag in HEADING_TAGS or tag == "section"
    )
    keywords = BOILERPLATE_WORDS if may_be_in_article else _OUTER_BOILERPLATE_WORDS
    level = _UNMARKED
    for name, is_id in names:
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if not keywords.isdisjoint(words) and words[0] not in MODIFIER_WORDS:
            non_layout_words = set(words) - LAYOUT_WORDS
            if non_layout_words <= COMMENT_WORDS:
                return _CERTAIN
            if not is_id or non_layout_words <= keywords:
                level = _SUSPECT
    return level
