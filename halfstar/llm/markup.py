"""Parse HTML into blocks of visible text, each with metadata derived from its markup.

The parser tolerates malformed HTML: an end tag also closes any unclosed descendants, unmatched end
tags are ignored, and end tags are optional for paragraphs, list items and table cells.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Page zones, from least to most likely to contain the article. FURNITURE is boilerplate.
FURNITURE, PAGE, MAIN, ARTICLE = range(4)

# HTML tags, grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed head hr html img input link meta param source track wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre section ul".split()
)
QUOTING_TAGS = frozenset("blockquote figure".split())
INSET_TAGS = frozenset("caption figcaption pre td th".split())
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
HEADING_RANKS = {f"h{rank}": rank for rank in range(1, 7)}
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "p": BLOCK_TAGS,
}
IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Words in a class, id or role that indicate boilerplate or article content.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus foot footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply respond share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
# Boilerplate that varies per page. A section with such an id is boilerplate whatever its heading.
DYNAMIC_BOILERPLATE_WORDS = frozenset(
    "ad ads comment comments related replies sponsored".split()
)
# Standalone boilerplate labels, and headings that mark the element they start as boilerplate.
BOILERPLATE_LABEL = re.compile(
    r"(?i)(?:advertisement|sponsored(?: content)?|share this(?: \w+)?):?"
)
BOILERPLATE_HEADING = re.compile(
    r"(?i)(?:reader )?comments(?: \(\d+\))?|\d+ (?:comments?|responses?|repl(?:y|ies))"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)"
)
# The opening line of a user comment, and the closing link of a comment or teaser.
COMMENT_OPENING = re.compile(r"(?i).{1,60} (?:says|wrote|replied|commented):")
CLOSING_LINK = re.compile(r"(?i)(?:reply|read more|continue reading)\W*")
# CSS classes that mark adverts, the only boilerplate removed from the middle of a sentence.
ADVERT_CLASS = re.compile(
    r"(?i)(?<![a-z])(?:ads?|adsbygoogle|adsense|advert\w*|sponsored)(?!\S)"
)

_TOKEN = re.compile(
    r"""(?P<text>(?:[^<]++|<(?![a-z/!?]))++)
    | <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | (?P<gap>(?:<br\s*/?>\s*){2,}+)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
    | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|hidden|id|itemprop|role|style")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Names such as "has-sidebar" or "tag-cookies" do not describe the element's own role.
_INCIDENTAL_NAME = re.compile(r"(?:^|[-_])(?:category|has|no|tag|with)[-_]")
_LINK_TO_OTHER_PAGE = re.compile(r"""(?i)href\s*=\s*["']?+(?!#)""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

LINK_DENSITY_THRESHOLD = 0.7
# Site templates repeat attribute strings, so cache them, with limits on entry count and key length.
ATTRIBUTE_CACHE_SIZE = 4096
MAX_CACHED_ATTRIBUTE_LENGTH = 256


class Block(NamedTuple):
    """A text block, such as a paragraph, heading or table cell, with normalized whitespace.

    ``path`` is a hash of the enclosing tags and classes, excluding prose tags without a class.
    ``heading`` is the heading level, or 0. ``is_link`` marks high link density, except in a
    paragraph with a single link. ``is_inset`` marks a quotation, caption, code listing or cell.
    ``container`` identifies the enclosing article, or else the enclosing element, and ``depth`` is
    its depth. ``joint`` is the depth of the lowest common ancestor with the previous block.
    """

    text: str
    path: int
    zone: int
    heading: int
    is_link: bool
    is_inset: bool
    container: int
    depth: int
    joint: int


def read_blocks(html: str) -> list[Block]:
    """Return a page's non-empty text blocks in document order, with HTML entities decoded."""
    parser = _PageParser()
    for text, _, paragraph_break, closing, tag, attributes in _TOKEN.findall(html):
        if text:
            parser.add_text(text)
        elif paragraph_break:
            parser.end_block()
        elif closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    return parser.finish()


class _ParsedAttributes(NamedTuple):
    """An element's classes, class/role/itemprop words, id words and hidden flag."""

    classes: str = ""
    role_words: frozenset[str] = frozenset()
    id_words: frozenset[str] = frozenset()
    is_hidden: bool = False


_EMPTY_ATTRIBUTES = _ParsedAttributes()
_attribute_cache: dict[str, _ParsedAttributes] = {}


@dataclass(slots=True)
class _BlockElement:
    """A block-level element, with containers for its text (``outer``) and children (``inner``).

    ``in_post`` is true if the attributes of the element or an ancestor match ``ARTICLE_WORDS``.
    """

    tag: str = ""
    path: int = 0
    depth: int = 0
    zone: int = PAGE
    outer: tuple[int, int] = (0, 0)
    inner: tuple[int, int] = (0, 0)
    in_post: bool = False


@dataclass(slots=True)
class _Element:
    """An open element. ``is_suspect`` is true if its name or position suggests boilerplate.

    ``in_widget`` is the equivalent for inline elements, inherited within a block. ``anchor`` holds
    the words of an id that may just be a slug of the heading. ``is_bare`` means no attributes.
    """

    tag: str
    box: _BlockElement
    is_link: bool = False
    is_unread: bool = False
    first_block: int = 0
    is_bare: bool = True
    is_suspect: bool = False
    in_widget: bool = False
    anchor: frozenset[str] = frozenset()


class _PageParser:
    """Incremental parser that tracks a page's open elements and completed blocks."""

    def __init__(self):
        self._stack = [_Element("", _BlockElement())]
        self._open = Counter()
        self._blocks: list[Block] = []
        self._suspects: list[tuple[int, int]] = []
        self._announced: set[tuple[int, int]] = set()
        self._linked_headings: set[int] = set()
        self._texts: list[str] = []
        self._links: list[int] = []
        self._widgets: set[int] = set()
        self._joint = self._n_boxes = 0
        self._last_title = -1
        self._article_has_prose = False

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.is_unread:
            if element.in_widget:
                self._widgets.add(len(self._texts))
            self._texts.append(text := _decode_entities(text))
            if element.is_link:
                self._links.append(len(text.strip()))

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := _normalize_whitespace("".join(self._texts)):
            box = self._stack[-1].box
            has_enough_links = len(self._links) >= (2 if box.tag == "p" else 1)
            is_link = has_enough_links and sum(
                self._links
            ) >= LINK_DENSITY_THRESHOLD * len(text)
            is_inset = box.tag in INSET_TAGS or any(map(self._open.get, QUOTING_TAGS))
            if heading := HEADING_RANKS.get(box.tag, 0):
                self._last_title = len(self._blocks)
            if heading > 1 and BOILERPLATE_HEADING.fullmatch(text):
                self._announced.add((len(self._blocks), box.depth - 1))
            is_label = heading != 1 and BOILERPLATE_LABEL.fullmatch(text)
            is_widget = self._widgets and not (
                heading or is_inset or self._has_plain_words()
            )
            zone = FURNITURE if is_label or is_widget else box.zone
            if zone == ARTICLE and not heading and self._open["article"] == 1:
                self._article_has_prose = True
            block = Block(
                text,
                box.path,
                zone,
                heading,
                is_link,
                is_inset,
                *box.outer,
                self._joint,
            )
            self._blocks.append(block)
            self._joint = box.depth
        self._texts, self._links, self._widgets = [], [], set()

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self._stack[-1].box.tag, ()):
                self.close(self._stack[-1].box.tag)
        if tag == "br":
            self.add_text(" ")
        if tag in VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return

        classes, role_words, id_words, is_hidden = _parse_attributes_cached(attributes)
        parent = self._stack[-1]
        words = role_words if parent.box.tag in HEADING_RANKS else role_words | id_words
        is_ignored = parent.is_unread or is_hidden or tag in IGNORED_TAGS
        is_link = parent.is_link or tag == "a"
        element = _Element(
            tag, parent.box, is_link, is_ignored, len(self._blocks), not attributes
        )
        is_suspect = (
            parent.in_widget or tag == "form" or not BOILERPLATE_WORDS.isdisjoint(words)
        )
        if tag == "time":
            self._last_title = len(self._blocks)
        if (
            tag == "a"
            and parent.box.tag in HEADING_RANKS
            and _LINK_TO_OTHER_PAGE.search(attributes)
        ):
            self._linked_headings.add(len(self._blocks))
        if tag in BLOCK_TAGS:
            in_post = parent.box.in_post or (
                tag != "body" and not ARTICLE_WORDS.isdisjoint(words)
            )
            is_page_level = parent.box.zone == PAGE and not in_post
            element.box = self._new_box(tag, classes, parent.box, is_page_level)
            element.box.in_post = in_post
            element.is_suspect = tag != "body" and (
                is_suspect or is_page_level and "header" in words
            )
            is_content_section = (
                tag == "section" and DYNAMIC_BOILERPLATE_WORDS.isdisjoint(id_words)
            )
            if (
                is_content_section or tag in HEADING_RANKS
            ) and BOILERPLATE_WORDS.isdisjoint(role_words):
                element.anchor = id_words
        elif is_suspect and not (self._open["pre"] or self._open["code"]):
            element.in_widget = True
            element.is_unread |= bool(ADVERT_CLASS.search(classes))
        self._stack.append(element)
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self._open[tag]:
            while self._pop() != tag:
                continue

    def finish(self) -> list[Block]:
        """Classify the boilerplate candidates and return all blocks.

        A candidate element is marked as boilerplate unless it is a page wrapper, meaning that it
        contains both an ``<h1>`` and most of the text.
        """
        self.end_block()
        while len(self._stack) > 1:
            self._pop()
        cumulative_chars, cumulative_h1s = [0], [0]
        for block in self._blocks:
            is_prose = block.zone != FURNITURE and not block.is_link
            cumulative_chars.append(cumulative_chars[-1] + is_prose * len(block.text))
            cumulative_h1s.append(cumulative_h1s[-1] + (block.heading == 1))
        boilerplate_spans = {
            start: end
            for start, end in sorted(self._suspects)
            if cumulative_h1s[end] == cumulative_h1s[start]
            or 2 * (cumulative_chars[end] - cumulative_chars[start])
            <= cumulative_chars[-1]
        }
        span_end = 0
        for index, block in enumerate(self._blocks):
            span_end = max(span_end, boilerplate_spans.get(index, 0))
            if index < span_end:
                self._blocks[index] = block._replace(zone=FURNITURE)
        return self._blocks

    def _new_box(
        self, tag: str, classes: str, parent: _BlockElement, is_page_level: bool
    ) -> _BlockElement:
        zone = parent.zone
        if (
            zone == FURNITURE
            or tag in BOILERPLATE_TAGS
            or (tag == "header" and is_page_level)
        ):
            zone = FURNITURE
        elif tag == "article":
            zone = ARTICLE
        elif tag == "main":
            zone = max(zone, MAIN)
        self._n_boxes += 1
        new_container = (self._n_boxes, parent.depth + 1)
        inner = (
            parent.inner
            if parent.zone == ARTICLE or tag == "section"
            else new_container
        )
        outer = inner if zone == ARTICLE else parent.inner
        is_plain_prose = tag in PROSE_TAGS and not classes
        path = (
            parent.path
            if is_plain_prose
            else crc32(f"{tag} {classes}".encode(), parent.path) >> 1
        )
        return _BlockElement(tag, path, parent.depth + 1, zone, outer, inner)

    def _pop(self) -> str:
        if self._stack[-1].tag in BLOCK_TAGS:
            self.end_block()
        element = self._stack.pop()
        self._open[element.tag] -= 1
        self._joint = min(self._joint, self._stack[-1].box.depth)
        is_suspect = element.is_suspect and not self._is_named_after_heading(element)
        if element.tag == "article" and self._open["article"]:
            is_suspect |= self._is_comment_or_teaser(element)
        if is_suspect or (element.first_block, element.box.depth) in self._announced:
            self._suspects.append((element.first_block, len(self._blocks)))
        return element.tag

    def _has_plain_words(self) -> bool:
        """Return whether the current block has alphanumeric text outside inline widgets."""
        plain_texts = (
            text for index, text in enumerate(self._texts) if index not in self._widgets
        )
        return any(map(str.isalnum, "".join(plain_texts)))

    def _is_comment_or_teaser(self, article: _Element) -> bool:
        """Return whether a nested ``<article>`` is a comment or teaser, not e.g. a live blog entry.

        It matches if it starts or ends like a comment or teaser, or uses minimal comment markup: no
        attributes, heading or time, in an attribute-free wrapper after the outer article's text.
        """
        if article.first_block == len(self._blocks):
            return False
        wrapper = self._stack[-1]
        first = self._blocks[article.first_block]
        last = self._blocks[-1]
        in_separate_wrapper = (
            self._article_has_prose and wrapper.tag != "article" and wrapper.is_bare
        )
        return bool(
            COMMENT_OPENING.fullmatch(first.text)
            or CLOSING_LINK.fullmatch(last.text)
            or article.first_block in self._linked_headings
            or (
                in_separate_wrapper
                and article.is_bare
                and self._last_title < wrapper.first_block
            )
        )

    def _is_named_after_heading(self, element: _Element) -> bool:
        """Return whether the id, e.g. "market-share", is a slug of a non-boilerplate heading."""
        if element.anchor <= BOILERPLATE_WORDS or element.first_block == len(
            self._blocks
        ):
            return False
        first = self._blocks[element.first_block]
        is_content_heading = first.heading > 0 and not BOILERPLATE_HEADING.fullmatch(
            first.text
        )
        return is_content_heading and element.anchor <= _tokenize_names(first.text)


def _parse_attributes_cached(attributes: str) -> _ParsedAttributes:
    if not (attributes and _RELEVANT_ATTRIBUTE.search(attributes.lower())):
        return _EMPTY_ATTRIBUTES
    if len(attributes) > MAX_CACHED_ATTRIBUTE_LENGTH:
        return _parse_attributes(attributes)
    if not (parsed := _attribute_cache.get(attributes)):
        if len(_attribute_cache) >= ATTRIBUTE_CACHE_SIZE:
            _attribute_cache.clear()
        parsed = _attribute_cache[attributes] = _parse_attributes(attributes)
    return parsed


def _parse_attributes(attributes: str) -> _ParsedAttributes:
    values = {
        name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)
    }
    classes, role, id_, style = (
        values.get(name, "") for name in ("class", "role", "id", "style")
    )
    is_hidden = "hidden" in values or bool(_INVISIBLE_STYLE.search(style))
    role_words = _tokenize_names(f"{classes} {role} {values.get('itemprop', '')}")
    return _ParsedAttributes(classes, role_words, _tokenize_names(id_), is_hidden)


def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(
        word.lower()
        for name in names.split()
        if not _INCIDENTAL_NAME.search(name)
        for word in _NAME_WORD.findall(name)
    )


def _normalize_whitespace(text: str) -> str:
    # Fast path: space is the only printable whitespace character, so most text needs no split.
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Huge numeric references can exceed Python's int digit limit and are invalid code points anyway.
    return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))
