"""Parse an HTML page into a token stream and blocks of visible text, annotated with hints from the markup."""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# HTML element categories.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_ELEMENTS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
INVISIBLE_ELEMENTS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
RAW_TEXT_ELEMENTS = frozenset(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)
IMPLICITLY_CLOSED_ELEMENTS = frozenset("dd dt li option td th tr".split())
# Elements, ARIA roles and class/id keywords that indicate boilerplate around the article.
BOILERPLATE_ELEMENTS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
PAGE, MAIN, ARTICLE = range(3)

_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Matches text followed by a simple tag: lowercase, with all attribute values quoted and free of character references.
_SIMPLE_TAG_PATTERN = re.compile(
    r'([^<]*+)<(?:/([a-z][a-z0-9]*+)|([a-z][a-z0-9]*+)((?: [a-z][a-z0-9-]*+="[^"&<>]*+")*+))>'
)
_SIMPLE_ATTRIBUTE_PATTERN = re.compile(r' ([^=]+)="([^"]*)"')


@dataclass(slots=True)
class Block:
    """A span of words from ``start`` to ``end`` in a token stream. ``slot`` is the ID of its enclosing DOM path."""

    start: int
    end: int
    slot: int
    zone: int
    is_title: bool
    is_link: bool
    is_furniture: bool = False

    def __len__(self) -> int:
        return self.end - self.start


class _Element(NamedTuple):
    tag: str
    slot: int = 0
    zone: int = PAGE
    hidden: bool = False
    is_furniture: bool = False
    first_block: int = 0


def parse_page(html: str, slots: dict[tuple, int]) -> tuple[list[str], list[Block]]:
    """Return a page's tag and word tokens, and its blocks. ``slots`` maps DOM paths to IDs and can span pages."""
    parser = _PageParser(slots)
    # The standard library parser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    return parser.tokens, parser.blocks


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, zone: int, classes: str, name: str, role: str, itemprop: str
) -> tuple[int, bool, tuple]:
    """Return an element's zone, boilerplate flag and first CSS class, given its attributes and parent ``zone``."""
    classes, role = _STATE_CLASS_PATTERN.sub("", classes), role.lower()
    keywords = {
        word.lower().rstrip("0123456789")
        for word in _NAME_WORD_PATTERN.findall(f"{classes} {name}")
    }
    is_article = tag == "article" or itemprop == "articleBody"
    zone = max(zone, ARTICLE if is_article else MAIN if "main" in (tag, role) else PAGE)
    is_site_header = (
        (tag == "header" or "header" in keywords)
        and zone == PAGE
        and not keywords & ARTICLE_KEYWORDS
    )
    has_boilerplate_keyword = tag not in ("html", "body", "main") and bool(
        keywords & BOILERPLATE_KEYWORDS
    )
    is_boilerplate = (
        tag in BOILERPLATE_ELEMENTS
        or role in BOILERPLATE_ROLES
        or is_site_header
        or has_boilerplate_keyword
    )
    return zone, is_boilerplate, tuple(classes.split()[:1])


class _PageParser(HTMLParser):
    def __init__(self, slots: dict[tuple, int]):
        super().__init__()
        self.tokens: list[str] = []
        self.blocks: list[Block] = []
        self._slots = slots
        self._path = [_Element("")]
        self._open = defaultdict(int)
        self._text: list[str] = []
        self._has_plain_text = False
        self._furniture: list[tuple[int, int]] = []

    def parse_starttag(self, start: int) -> int:
        return self._read_plain_markup(start) or super().parse_starttag(start)

    def parse_endtag(self, start: int) -> int:
        return self._read_plain_markup(start) or super().parse_endtag(start)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        has_hidden_style = "style" in attributes and bool(
            _HIDDEN_STYLE_PATTERN.search(attributes["style"])
        )
        is_hidden = (
            tag in INVISIBLE_ELEMENTS or "hidden" in attributes or has_hidden_style
        )
        if tag in INLINE_ELEMENTS or is_hidden or self._path[-1].hidden:
            if tag not in VOID_ELEMENTS:
                parent = self._path[-1]
                self._push(
                    _Element(tag, parent.slot, parent.zone, parent.hidden or is_hidden)
                )
            return
        self._end_block()
        if tag not in VOID_ELEMENTS:
            self.handle_endtag("p")
            if tag in IMPLICITLY_CLOSED_ELEMENTS and self._path[-1].tag == tag:
                self._pop()
            self._push(self._block_element(tag, attributes))
        self.tokens.append(f"< {tag}>")

    def handle_endtag(self, tag: str) -> None:
        if (
            tag in INLINE_ELEMENTS
            and not self._path[-1].hidden
            and self._path[-1].tag not in INLINE_ELEMENTS
        ):
            return
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._path[-1].hidden:
            self._text.append(data)
            self._has_plain_text |= not self._open["a"] and any(map(str.isalnum, data))

    def close(self) -> None:
        """Finish parsing and flag boilerplate, skipping page wrappers that contain the title and most of the words."""
        if len(self.rawdata) > 1 and self.rawdata.startswith("<"):
            self.rawdata = ""  # The page was truncated inside a tag or comment.
        super().close()
        while len(self._path) > 1:
            self._pop()
        self._end_block()
        cumulative_words = [0, *accumulate(map(len, self.blocks))]
        cumulative_titles = [0, *accumulate(block.is_title for block in self.blocks)]
        depth_deltas = [0] * len(cumulative_words)
        for start, end in self._furniture:
            if (
                cumulative_titles[end] == cumulative_titles[start]
                or 2 * (cumulative_words[end] - cumulative_words[start])
                <= cumulative_words[-1]
            ):
                depth_deltas[start] += 1
                depth_deltas[end] -= 1
        for block, depth in zip(self.blocks, accumulate(depth_deltas)):
            block.is_furniture = depth > 0

    def _read_plain_markup(self, start: int) -> int | None:
        """Parse simple tags and the text between them with one regex match each. Return the end offset, or None."""
        end = None
        while not self.cdata_elem and (
            match := _SIMPLE_TAG_PATTERN.match(self.rawdata, end or start)
        ):
            text, end_tag, start_tag, attributes = match.groups()
            if start_tag in RAW_TEXT_ELEMENTS:
                break
            if text:
                self.handle_data(unescape(text))
            if end_tag:
                self.handle_endtag(end_tag)
            else:
                self.handle_starttag(
                    start_tag,
                    _SIMPLE_ATTRIBUTE_PATTERN.findall(attributes) if attributes else [],
                )
            end = match.end()
        return end

    def _block_element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._path[-1]
        get_attribute = attributes.get
        attribute_values = (
            get_attribute("class", ""),
            get_attribute("id", ""),
            get_attribute("role", ""),
            get_attribute("itemprop", ""),
        )
        zone, is_boilerplate, first_class = _classify_element(
            tag, parent.zone, *attribute_values
        )
        slot = self._slots.setdefault(
            (parent.slot, tag, *first_class), len(self._slots) + 1
        )
        return _Element(tag, slot, zone, False, is_boilerplate, len(self.blocks))

    def _push(self, element: _Element) -> None:
        self._path.append(element)
        self._open[element.tag] += 1

    def _pop(self) -> str:
        element = self._path[-1]
        if element.tag not in INLINE_ELEMENTS and not element.hidden:
            self._end_block()
            self.tokens.append(f"</ {element.tag}>")
        if element.is_furniture:
            self._furniture.append((element.first_block, len(self.blocks)))
        self._open[element.tag] -= 1
        return self._path.pop().tag

    def _end_block(self) -> None:
        if words := "".join(self._text).split():
            start, parent = len(self.tokens), self._path[-1]
            self.tokens += words
            is_link = not self._has_plain_text and any(map(str.isalnum, "".join(words)))
            self.blocks.append(
                Block(
                    start,
                    len(self.tokens),
                    parent.slot,
                    parent.zone,
                    self._open["h1"] > 0,
                    is_link,
                )
            )
        self._text, self._has_plain_text = [], False
