"""Parse HTML into blocks of visible text, annotated with features from the markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags and class/id/role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify an element's purpose.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_LONG_CHARREF_PATTERN = re.compile("&#0*([0-9]{8})[0-9]*")


class ContentSignal(IntEnum):
    """How strongly the markup indicates that an element is main content."""

    NONE = 0
    NAMED_AS_CONTENT = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """A block of whitespace-normalized text with its link density and markup context.

    ``furniture`` is the id of the innermost enclosing boilerplate element (menu, sidebar, etc.), or 0 if none.
    """

    text: str
    link_density: float
    tag: str
    mark: ContentSignal
    furniture: int

    @property
    def is_heading(self) -> bool:
        return self.tag in _HEADING_TAGS


class _Element(NamedTuple):
    """An open element, with the stack depth of its nearest block element and the state its children inherit."""

    tag: str = ""
    block_depth: int = 0
    unseen: bool = False
    link: bool = False
    mark: ContentSignal = ContentSignal.NONE
    furniture: int = 0
    article_header: int = 0


def _extract_attribute_words(attributes: dict[str, str | None]) -> set[str]:
    """Return the lowercase words in an element's class, id and role, skipping names that contain a modifier."""
    words = set()
    for name in " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split():
        parts = [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
        if _MODIFIER_WORDS.isdisjoint(parts):
            words.update(parts)
    return words


def _is_heading_anchor(tag: str, attributes: dict[str, str | None]) -> bool:
    """Return whether this is a heading whose id, such as "social-history", looks like a slug of its text."""
    return tag in _HEADING_TAGS and not _extract_attribute_words(
        {"id": attributes.get("id")}
    ) <= _BOILERPLATE_WORDS | {"title"}


def _get_content_signal(
    tag: str, attributes: dict[str, str | None], words: set[str]
) -> ContentSignal:
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return ContentSignal.ARTICLE
    if tag == "main" or attributes.get("role") == "main":
        return ContentSignal.MAIN
    return (
        ContentSignal.NAMED_AS_CONTENT if words & _CONTENT_WORDS else ContentSignal.NONE
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._numbers = count(1)
        self._parts: list[str] = []
        self._linked_chars, self._after_break = 0, False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        # A single <br> counts as whitespace; two in a row end the paragraph.
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self.end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        while tag in _IMPLICITLY_CLOSED_BY.get(self._block.tag, ()):
            self._close_from(self._open[-1].block_depth)
        if tag == "a":
            self.handle_endtag("a")
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open_tags[tag]:
            self._close_from(
                next(
                    i
                    for i in range(len(self._open) - 1, 0, -1)
                    if self._open[i].tag == tag
                )
            )

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        # Skip inline boilerplate, such as a share button, without dropping the surrounding text.
        if element.unseen or element.furniture not in (0, self._block.furniture):
            return
        self._parts.append(data)
        self._after_break &= data.isspace()
        if element.link:
            self._linked_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the base implementation raises on unknown keywords."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            block = self._block
            boilerplate_id = max(
                block.furniture,
                0 if block.tag in _HEADING_TAGS else block.article_header,
            )
            self.blocks.append(
                Block(
                    text,
                    self._linked_chars / len(text),
                    block.tag,
                    block.mark,
                    boilerplate_id,
                )
            )
        self._parts, self._linked_chars, self._after_break = [], 0, False

    @property
    def _block(self) -> _Element:
        return self._open[self._open[-1].block_depth]

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        (
            _,
            block_depth,
            parent_hidden,
            in_link,
            parent_signal,
            boilerplate_id,
            article_header_id,
        ) = self._open[-1]
        if "id" in attributes and _is_heading_anchor(tag, attributes):
            del attributes["id"]
        words = (
            _extract_attribute_words(attributes)
            if attributes and tag not in ("html", "body")
            else set()
        )
        signal = _get_content_signal(tag, attributes, words)
        boilerplate_hints = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
        if signal is ContentSignal.MAIN:
            # Reset the inherited boilerplate id because some sites wrap the whole page in a <form>.
            boilerplate_id = 0
        elif boilerplate_hints == {"header"} and (
            parent_signal >= ContentSignal.MAIN or signal
        ):
            # Track an article's header separately because it contains the title.
            article_header_id = next(self._numbers)
        elif boilerplate_hints:
            boilerplate_id = next(self._numbers)
        hidden = attributes and (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        return _Element(
            tag,
            len(self._open) if tag in _BLOCK_TAGS else block_depth,
            parent_hidden or tag in _SKIPPED_TAGS or bool(hidden),
            in_link or tag == "a" and "href" in attributes,
            max(parent_signal, signal),
            boilerplate_id,
            article_header_id,
        )

    def _close_from(self, depth: int) -> None:
        if self._open[-1].block_depth >= depth:
            self.end_block()
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1


def parse_blocks(html: str) -> list[Block]:
    """Return the page's non-empty blocks in document order. Unclosed and unmatched tags are tolerated."""
    parser = _BlockParser()
    parser.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    return parser.blocks
