"""Main text extraction that removes boilerplate by comparing a page with its neighbours in URL order."""

from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import islice
from os.path import commonprefix
from typing import NamedTuple

from cabcordon.llm.alignment import find_lcs_indices
from cabcordon.llm.page_lines import BlockKind, Line, Region

# Maximum number of reference pages. A line counts as shared only if it appears in all of them.
_MAX_REFERENCE_PAGES = 2
# An article element with less than this fraction of the text is treated as a teaser if the title is outside it.
_MIN_DECLARED_SHARE = 0.2
# A same-path page matching at least this fraction of the candidate article is a refetch with another query string.
_MIN_REFETCH_SHARE = 0.9


class Page(NamedTuple):
    """A page's URL, host, path and parsed lines."""

    url: str | None
    host: bytes
    path: bytes
    lines: list[Line]


class ExtractionResult(NamedTuple):
    """The main text, the URL of the closest reference page, and the number of shared template lines removed."""

    text: str
    partner_url: str | None
    shared_lines: int


def extract_page_text(page: Page, neighbours: Sequence[Page]) -> ExtractionResult:
    """Extract a page's main text by comparing it with ``neighbours``, given nearest first in URL order.

    Lines that align with every reference page are removed as site template, unless they are inline with the page's own
    body text. Markup is then used to remove boilerplate that alignment misses, such as user comments and rotating ads.
    """
    lines = page.lines
    content = _content(lines)
    references = list(
        islice(
            _find_reference_pages(
                page, neighbours, _select_article_lines(lines, content)
            ),
            _MAX_REFERENCE_PAGES,
        )
    )
    shared = (
        set.intersection(*(aligned for _, aligned in references))
        if references
        else set()
    )
    template = shared - _find_inline_shared_lines(lines, content - shared, shared)
    main_indices = sorted(
        _select_main_block_lines(
            lines, _select_article_lines(lines, content - template)
        )
    )
    return ExtractionResult(
        "\n".join(lines[i].text for i in main_indices),
        references[0][0] if references else None,
        len(template),
    )


def article_digest(lines: list[Line]) -> bytes:
    """Return a hex digest of the candidate article text, or empty bytes if the page has no lines."""
    article = "\n".join(
        lines[i].text for i in sorted(_select_article_lines(lines, _content(lines)))
    )
    return (
        blake2b(article.encode(), digest_size=8).hexdigest().encode() if lines else b""
    )


def _content(lines: list[Line]) -> set[int]:
    return {i for i, line in enumerate(lines) if line.region != Region.FURNITURE}


def _find_reference_pages(
    page: Page, neighbours: Sequence[Page], article: set[int]
) -> Iterator[tuple[str | None, set[int]]]:
    """Yield the URL and aligned line indices of each overlapping same-host neighbour, longest common path prefix first.

    Duplicates, which contain the entire candidate article, are skipped as uninformative. Refetches, which have the same
    path and nearly all of the article, are skipped because they would make the article look like the template.
    """

    def path_distance(other: Page) -> tuple[bool, int]:
        return other.path == page.path, -len(commonprefix([other.path, page.path]))

    def count_chars(indices: set[int]) -> int:
        return sum(len(texts[i]) for i in indices)

    texts = [line.text for line in page.lines]
    for other in sorted(
        (other for other in neighbours if page.host and other.host == page.host),
        key=path_distance,
    ):
        aligned = find_lcs_indices(texts, [line.text for line in other.lines])
        is_refetch = other.path == page.path and count_chars(
            aligned & article
        ) >= _MIN_REFETCH_SHARE * count_chars(article)
        if aligned and not aligned >= article and not is_refetch:
            yield other.url, aligned


def _find_inline_shared_lines(
    lines: list[Line], unique: set[int], shared: set[int]
) -> set[int]:
    """Return the indices of shared lines inline with the page's unique text, such as a quote used in two articles."""
    parents = {lines[i].parent for i in unique}
    styles = {(lines[i].parent, lines[i].style) for i in unique}
    span = range(min(unique, default=0), max(unique, default=0))

    def is_inline(index: int, line: Line) -> bool:
        is_inside = index in span or line.region == Region.ARTICLE
        if (line.parent, line.style) in styles:
            return is_inside or (line.parent > 0 and line.kind != BlockKind.CONTAINER)
        return is_inside and line.kind >= BlockKind.HEADING and line.parent in parents

    return {i for i in shared if is_inline(i, lines[i])}


def _select_article_lines(lines: list[Line], indices: set[int]) -> set[int]:
    """Filter ``indices`` to lines marked up as article or main content, falling back to all of them."""
    region = max((lines[i].region for i in indices), default=None)
    declared = {i for i in indices if lines[i].region == region}
    char_counts = [
        sum(len(lines[i].text) for i in group) for group in (declared, indices)
    ]
    titles = _select_title_lines(lines, indices)
    is_markup_reliable = (
        char_counts[0] >= _MIN_DECLARED_SHARE * char_counts[1]
        or not titles
        or bool(titles & declared)
    )
    return declared if is_markup_reliable else indices


def _select_main_block_lines(lines: list[Line], indices: set[int]) -> set[int]:
    """Filter ``indices`` to the smallest block containing the title and all lines styled like the longest passage.

    The input is returned unchanged if it is marked up as an article or has no title to confirm the selection.
    """
    titles = _select_title_lines(lines, indices)
    if not titles or lines[min(titles)].region == Region.ARTICLE:
        return indices
    passage_lengths = Counter()
    for i in indices - titles:
        passage_lengths[lines[i].style, lines[i].parent] += len(lines[i].text)
    body_style, _ = max(
        sorted(passage_lengths), key=passage_lengths.get, default=(None, None)
    )
    title_and_body = titles | {i for i in indices if lines[i].style == body_style}

    first, last = min(title_and_body), max(title_and_body)
    depth = min(
        [
            lines[first].depth - 1,
            *(line.shared_depth for line in lines[first + 1 : last + 1]),
        ]
    )
    while first > 0 and lines[first].shared_depth >= depth:
        first -= 1
    while last + 1 < len(lines) and lines[last + 1].shared_depth >= depth:
        last += 1
    return {i for i in indices if first <= i <= last}


def _select_title_lines(lines: list[Line], indices: set[int]) -> set[int]:
    return {i for i in indices if lines[i].kind == BlockKind.TITLE}
