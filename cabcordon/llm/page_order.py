"""Find the nearest distinct pages in URL order, skipping any number of refetches and duplicates.

A fetch is a tuple of (host, path, query, row hash, article digest). The digest is empty if the page has no lines. Two
fetches are distinct pages if both their URLs and their digests differ.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, zip_longest

Fetch = tuple[bytes, ...]

# Number of distinct pages on each side that a page is compared with.
_NEIGHBOURS_PER_SIDE = 2
# Tuple index of the URL component compared at each level: the path within a host, then the query within a path.
_LEVELS = (1, 2)
# Prune fetches that can no longer be selected once the candidate list reaches this size. Only affects performance.
_BACKLOG = 24


def neighbours(fetches: Sequence[Fetch]) -> dict[Fetch, list[Fetch]]:
    """Map each fetch to its nearest distinct pages, first by path and then by query. ``fetches`` must be sorted."""
    neighbours_by_fetch = {fetch: [] for fetch in fetches}
    for level in _LEVELS:
        preceding = _iter_preceding_neighbours(fetches, level)
        following = reversed(list(_iter_preceding_neighbours(fetches[::-1], level)))
        for fetch, *sides in zip(fetches, preceding, following, strict=True):
            neighbours_by_fetch[fetch] += filter(
                None, chain.from_iterable(zip_longest(*sides))
            )
    return neighbours_by_fetch


def select_boundary_candidates(fetches: Sequence[Fetch]) -> list[Fetch]:
    """Return the few fetches that can be neighbours of a page across a run boundary. Input is ordered nearest first."""
    candidates = {
        fetch for level in _LEVELS for fetch in _prune_candidates(fetches, level)
    }
    return [fetch for fetch in fetches if fetch in candidates]


def _iter_preceding_neighbours(
    fetches: Iterable[Fetch], level: int
) -> Iterator[list[Fetch]]:
    """Yield the nearest distinct pages that precede each fetch."""
    candidates = []
    for fetch in fetches:
        yield _find_nearest_distinct(fetch, candidates, level)
        if fetch[-1]:
            candidates.insert(0, fetch)
        if len(candidates) >= _BACKLOG:
            candidates = _prune_candidates(candidates, level)


def _find_nearest_distinct(
    fetch: Fetch, candidates: Iterable[Fetch], level: int
) -> list[Fetch]:
    """Return the first candidates that are distinct from ``fetch`` and from each other."""
    selected = [fetch]
    for candidate in candidates:
        if len(selected) > _NEIGHBOURS_PER_SIDE or candidate[:level] != fetch[:level]:
            break
        if all(
            candidate[level] != other[level] and candidate[-1] != other[-1]
            for other in selected
        ):
            selected.append(candidate)
    return selected[1:]


def _prune_candidates(fetches: Iterable[Fetch], level: int) -> list[Fetch]:
    """Keep only the fetches that ``_find_nearest_distinct`` could select, allowing for any earlier candidates.

    That function selects the first fetch that matches none of up to ``_NEIGHBOURS_PER_SIDE`` excluded URLs and as many
    excluded digests. At most ``(_NEIGHBOURS_PER_SIDE + 1) ** 2`` fetches remain.
    """

    def is_selectable(
        fetch: Fetch, preceding: list[Fetch], url_budget: int, digest_budget: int
    ) -> bool:
        return not preceding or any(
            is_selectable(
                fetch,
                [other for other in preceding if other[field] != preceding[0][field]],
                *remaining
            )
            for field, remaining in (
                (level, (url_budget - 1, digest_budget)),
                (-1, (url_budget, digest_budget - 1)),
            )
            if min(remaining) >= 0 and fetch[field] != preceding[0][field]
        )

    candidates = []
    for fetch in fetches:
        if candidates and fetch[:level] != candidates[0][:level]:
            break
        if fetch[-1] and is_selectable(
            fetch, candidates, _NEIGHBOURS_PER_SIDE, _NEIGHBOURS_PER_SIDE
        ):
            candidates.append(fetch)
        elif fetch[-1] and all(
            fetch[level] != other[level] and fetch[-1] != other[-1]
            for other in candidates
        ):
            break  # Even a page with a new URL and digest can no longer be selected.
    return candidates
