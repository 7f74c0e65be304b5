"""Parse the visible text of a web page into lines, one per block, with metadata derived from the markup."""

import re
from collections import defaultdict
from enum import IntEnum
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple
from zlib import crc32


class Region(IntEnum):
    """The role of a page section according to its markup. ``FURNITURE`` is boilerplate such as menus and footers."""

    HIDDEN = 0
    FURNITURE = 1
    UNDECLARED = 2
    MAIN = 3
    ARTICLE = 4


class BlockKind(IntEnum):
    """The kind of block element that contains a line."""

    CONTAINER = 0
    PROSE = 1
    HEADING = 2
    TITLE = 3


class Line(NamedTuple):
    """A block's text and its position in the document tree.

    ``parent`` is the id of the parent block (0 for the body), and ``style`` is a hash of the block's tag and class path.
    ``depth`` is the number of enclosing blocks, and ``shared_depth`` is how many of them also enclose the previous line.
    """

    text: str
    region: int
    kind: int
    parent: int
    style: int
    depth: int
    shared_depth: int


_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("p li dd dt td th pre blockquote caption figcaption".split())
_CONTAINER_TAGS = frozenset(
    """address article aside center details dialog div dl fieldset figure footer form header hgroup hr legend main menu
    nav ol section summary table tbody tfoot thead tr ul""".split()
)
_BLOCK_KIND_BY_TAG = (
    dict.fromkeys(_PROSE_TAGS, BlockKind.PROSE)
    | dict.fromkeys(_HEADING_TAGS, BlockKind.HEADING)
    | {"h1": BlockKind.TITLE}
)
_BLOCK_TAGS = _HEADING_TAGS | _PROSE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form label menu nav".split())

# Maps a start tag to the open blocks it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Words in a class, id or role that mark menus, footers, sidebars, notices, adverts, forms and reader comments.
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar masthead
    footer contentinfo copyright sidebar aside complementary widget related share sharing social
    notice cookie cookies consent gdpr alert popup modal dialog
    ad ads adv advert adverts advertisement advertising banner promo sponsor sponsored
    newsletter subscribe signup login search comment comments reply replies respond discussion""".split()
)
# Names containing these words describe an element's context or topic, not its role, e.g. "has-sidebar" or "tag-social".
_MODIFIER_WORDS = frozenset("has with without no tag category".split())
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def parse_page_lines(html: str) -> list[Line]:
    """Return a page's non-empty blocks in order, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines


class _Block(NamedTuple):
    """An open block element. ``place`` is its index in the stack of open elements."""

    tag: str
    region: Region
    place: int = 0
    depth: int = 0
    number: int = 0
    parent: int = 0
    style: int = 0


class _Element(NamedTuple):
    """An open element and its innermost block, which may be the element itself."""

    tag: str
    region: Region
    block: _Block


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._open = [
            _Element("body", Region.UNDECLARED, _Block("body", Region.UNDECLARED))
        ]
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._block_numbers = count(1)
        self._shared_depth = 0
        self._pieces: list[str] = []
        self._words_in_link: set[bool] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (tag in _BLOCK_TAGS or tag == "br") and self._open[
            -1
        ].region != Region.HIDDEN:
            self._end_line()
        while tag in _BLOCK_TAGS and self._is_ended_by(tag):
            self._close_from(self._open[-1].block.place)
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        region = _classify_region(tag, attributes, self._open[-1].region)
        block = self._open[-1].block
        if tag in _BLOCK_TAGS:
            style_hash = crc32(
                f"{tag}.{attributes.get('class', '')}".encode(), block.style
            )
            block_id = next(self._block_numbers)
            block = _Block(
                tag,
                region,
                len(self._open),
                block.depth + 1,
                block_id,
                block.number,
                style_hash,
            )
        self._places[tag].append(len(self._open))
        self._open.append(_Element(tag, region, block))

    def handle_endtag(self, tag: str) -> None:
        if not self._places[tag]:
            return
        index = self._places[tag][-1]
        closes_blocks = index <= self._open[-1].block.place
        if (
            closes_blocks
            and tag not in _BLOCK_TAGS
            and self._open[index].region == self._open[index - 1].region
        ):
            return  # A misnested formatting end tag does not close the blocks opened after its start tag.
        if closes_blocks and self._open[index - 1].region != Region.HIDDEN:
            self._end_line()
        self._close_from(index)

    def handle_data(self, data: str) -> None:
        _, region, block = self._open[-1]
        if region != Region.HIDDEN and region >= block.region:
            self._pieces.append(data)
            if any(map(str.isalnum, data)):
                self._words_in_link.add(bool(self._places["a"]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; some versions of the base class raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _is_ended_by(self, tag: str) -> bool:
        _, region, block = self._open[-1]
        in_hidden_inline = region == Region.HIDDEN and block.region != Region.HIDDEN
        return not in_hidden_inline and (
            block.tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ())
        )

    def _close_from(self, index: int) -> None:
        while len(self._open) > index:
            self._places[self._open.pop().tag].pop()
        self._shared_depth = min(self._shared_depth, self._open[-1].block.depth)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._open[-1].block
            kind = _BLOCK_KIND_BY_TAG.get(block.tag, BlockKind.CONTAINER)
            may_be_menu = (
                block.region != Region.ARTICLE
                and kind < BlockKind.HEADING
                and block.tag != "p"
            )
            region = (
                Region.FURNITURE
                if may_be_menu and self._words_in_link == {True}
                else block.region
            )
            self.lines.append(
                Line(
                    text,
                    region,
                    kind,
                    block.parent,
                    block.style,
                    block.depth,
                    self._shared_depth,
                )
            )
            self._shared_depth = block.depth
        self._pieces.clear()
        self._words_in_link.clear()


def _classify_region(
    tag: str, attributes: dict[str, str], parent_region: Region
) -> Region:
    if parent_region == Region.HIDDEN or tag in _HIDDEN_TAGS or "hidden" in attributes:
        return Region.HIDDEN
    if "style" in attributes and _HIDDEN_STYLE_PATTERN.search(attributes["style"]):
        return Region.HIDDEN
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_region, Region.MAIN)
    words = _extract_name_words(tag, attributes) if attributes else frozenset()
    is_page_header = (
        parent_region != Region.ARTICLE
        and tag not in _HEADING_TAGS
        and (tag == "header" or "header" in words)
    )
    if (
        parent_region == Region.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or is_page_header
        or words & _BOILERPLATE_WORDS
    ):
        return Region.FURNITURE
    return Region.ARTICLE if tag == "article" else parent_region


def _extract_name_words(tag: str, attributes: dict[str, str]) -> set[str]:
    # A heading's id is usually generated from its text, so it does not indicate the element's role.
    attribute_keys = (
        ("class", "role") if tag in _HEADING_TAGS else ("class", "role", "id")
    )
    all_words = set()
    for name in " ".join(attributes.get(key, "") for key in attribute_keys).split():
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        if not words & _MODIFIER_WORDS:
            all_words |= words
    return all_words
