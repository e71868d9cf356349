"""Split an HTML page into text blocks, dropping elements that its markup identifies as boilerplate."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

# Void elements (no end tag), elements that start a new block, and elements that never contain article text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table td th tr ul""".split()
)
_NON_CONTENT_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe menu nav noscript object script select style svg template
    textarea title video""".split()
)
# Elements that are implicitly closed by a sibling with the same tag.
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
# Keywords in a role, class or id that indicate boilerplate, unless the name only describes a layout ("has-sidebar").
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies search share sidebar social sponsor sponsored subscribe widget""".split()
)
_LAYOUT_NAME_PATTERN = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Unclosed markup of any kind matches to the end of the page, so no input makes these patterns backtrack.
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/>=]++|=)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|[^\s>]*+))?"""
)
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !-- (?: -?> | .*? (?: --!?> | \Z ) )
      | (?P<raw> script|style|textarea|title ) [\s/>] .*? (?: </(?P=raw) (?=[\s/>]) [^>]*+ >? | \Z )
      | (?P<end> /? ) (?P<tag> [a-z][^\s/>]*+ ) (?P<attributes> (?: [\s/]++ | {_ATTRIBUTE_PATTERN.pattern} )* ) >?
      | [!?/] [^>]*+ >?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
# A decimal character reference outside the Unicode range, which may have too many digits to convert to an int.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{20,}")

# Page regions, in increasing order of confidence that a block is part of the article.
ELSEWHERE, IN_MAIN, IN_ARTICLE = range(3)


class Block(NamedTuple):
    """A block of ``text`` with a hash of its DOM ``path``, its page ``region`` and whether it is a title."""

    text: str
    path: int
    region: int
    is_title: bool


class _Element(NamedTuple):
    tag: str = ""
    path: int = 0
    region: int = ELSEWHERE
    is_furniture: bool = False
    # Forms and headers are also boilerplate, but some pages wrap their article in a form or its title in a header.
    wrapper: str = ""


def _extract_name_words(attributes: dict[str, str]) -> set[str]:
    names = " ".join(attributes.get(name, "") for name in ("role", "class", "id"))
    return {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_LAYOUT_NAME_PATTERN.sub("", names))
    }


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str]
) -> _Element:
    """Derive the state of a newly opened element from its tag, its attributes and its ``parent``."""
    _, path, region, is_boilerplate, wrapper = parent
    words = (
        _extract_name_words(attributes)
        if attributes and tag not in ("html", "body", "main")
        else ()
    )
    if tag in _BLOCK_TAGS:
        path = zlib.crc32(
            f"{tag}.{attributes.get('class')}".encode(errors="replace"), path
        )
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        region, wrapper = IN_ARTICLE, ""
    elif tag == "main" or attributes.get("role") == "main":
        region, wrapper = max(region, IN_MAIN), ""
    elif tag == "form":
        wrapper = "form"
    elif tag == "header" or "header" in words:
        wrapper = "header"
    if tag in ("h1", "h2") and wrapper == "header" and region != ELSEWHERE:
        wrapper = ""
    is_hidden = "hidden" in attributes or (
        "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
    is_boilerplate = (
        is_boilerplate
        or is_hidden
        or tag in _NON_CONTENT_TAGS
        or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    )
    return _Element(tag, path, region, is_boilerplate, wrapper)


class _BlockParser:
    """Tracks the stack of open elements and collects a page's text into ``blocks``."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked_chars = 0
        self._holder = self._open[0]

    def end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            container = self._holder
            is_menu = (
                self._linked_chars > 0.6 * len(text) and container.region != IN_ARTICLE
            )
            if text and not is_menu:
                self.blocks.append(
                    Block(
                        text,
                        container.path,
                        container.region,
                        is_title=self._open_tags["h1"] > 0,
                    )
                )
            self._parts, self._linked_chars = [], 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            if not self._open[-1].is_furniture:
                self.end_block()
            if tag != "br" and self._open_tags["p"]:
                self.close("p")
            if tag in _SIBLING_CLOSED_TAGS and self._open[-1].tag == tag:
                self.close(tag)
        if tag not in _VOID_TAGS and not (
            tag in _NON_CONTENT_TAGS and raw_attrs.endswith("/")
        ):
            attributes = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
            self._open.append(_create_child_element(self._open[-1], tag, attributes))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        target_depth = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > target_depth:
            closed = self._open.pop()
            if closed.tag in _BLOCK_TAGS and not closed.is_furniture:
                self.end_block()
            self._open_tags[closed.tag] -= 1

    def add_text(self, data: str) -> None:
        element = self._open[-1]
        if data and not (element.is_furniture or element.wrapper):
            self._parts.append(
                unescape(_OVERSIZED_CHARREF_PATTERN.sub("&#xFFFD", data))
            )
            self._holder = element
            if self._open_tags["a"]:
                self._linked_chars += len(data.strip())


def extract_content_blocks(html: str) -> list[Block]:
    """Return a page's candidate article blocks in document order.

    Uses the blocks inside ``<article>``, falling back to those inside ``<main>`` and then to all blocks. Boilerplate
    and hidden elements are dropped, as are link-dense blocks outside an article. Character references are decoded,
    whitespace is collapsed, and ``<br>`` ends a block. Unclosed and unmatched tags are tolerated.
    """
    parser, offset = _BlockParser(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        parser.add_text(html[offset : markup.start()])
        offset = markup.end()
        if markup["end"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(html[offset:])
    parser.end_block()
    best_region = max((block.region for block in parser.blocks), default=ELSEWHERE)
    return [block for block in parser.blocks if block.region == best_region]
