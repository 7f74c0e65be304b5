"""A hierarchical index that finds 64-bit fingerprints within a small Hamming distance of each other."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cabcordon.llm import ragged

_FANOUT = 4
_MAX_FRONTIER = 1 << 16


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return each fingerprint's rank in the reflected Gray code, where consecutive values differ by one bit."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> shift
    return rank


class _TreeLevel(NamedTuple):
    """The nodes at one tree level, with offsets delimiting each parent's children.

    All fingerprints in a node's subtree match its ``pattern`` on the bits set in its ``mask``. The mask excludes bits
    already fixed by the parent, so each bit is compared once along a root-to-leaf path.
    """

    pattern: np.ndarray
    mask: np.ndarray
    last_leaf: np.ndarray
    family_offsets: np.ndarray


class GrayIndex:
    """Fingerprint index with one tree per cell. Leaves are sorted by Gray rank, so nearby leaves share many bits."""

    def __init__(self, fingerprints: np.ndarray, cell_offsets: np.ndarray):
        self._cells = ragged.row_numbers(cell_offsets)
        self._order = np.lexsort((gray_rank(fingerprints), self._cells))
        self._leaves = fingerprints[self._order]
        self._levels: list[_TreeLevel] = []

        and_bits = or_bits = self._leaves
        last_leaf = np.arange(len(fingerprints))
        offsets = cell_offsets
        while (sizes := np.diff(offsets)).max(initial=0) > 1:
            parent_offsets = ragged.lengths_to_offsets(-(-sizes // _FANOUT))
            cells = ragged.row_numbers(parent_offsets)
            child_starts = (
                offsets[cells]
                + (np.arange(len(cells)) - parent_offsets[cells]) * _FANOUT
            )
            child_offsets = np.append(child_starts, offsets[-1])
            parent_and_bits = np.bitwise_and.reduceat(and_bits, child_starts)
            parent_or_bits = np.bitwise_or.reduceat(or_bits, child_starts)
            parent_free_bits = np.repeat(
                parent_and_bits ^ parent_or_bits, np.diff(child_offsets)
            )
            self._levels.append(
                _TreeLevel(
                    and_bits,
                    parent_free_bits & ~(and_bits ^ or_bits),
                    last_leaf,
                    child_offsets,
                )
            )
            and_bits = parent_and_bits
            or_bits = parent_or_bits
            last_leaf = last_leaf[child_offsets[1:] - 1]
            offsets = parent_offsets

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of index pairs for same-cell fingerprints within Hamming distance ``max_distance``.

        Each query fingerprint traverses its tree, accumulating distance at each node. A subtree is pruned once the
        distance exceeds ``max_distance``. Subtrees that precede the query are also pruned, so each pair appears once.
        """
        num_leaves = len(self._leaves)
        frontiers = [
            (
                len(self._levels),
                np.arange(num_leaves),
                self._cells,
                np.zeros(num_leaves, np.uint8),
            )
        ]
        while frontiers and self._levels:
            height, queries, nodes, distances = frontiers.pop()
            if not height:
                yield self._order[queries], self._order[nodes]
            elif len(queries) > _MAX_FRONTIER:
                for half in (slice(len(queries) // 2), slice(len(queries) // 2, None)):
                    frontiers.append(
                        (height, queries[half], nodes[half], distances[half])
                    )
            else:
                level = self._levels[height - 1]
                child_starts = level.family_offsets[nodes]
                child_counts = level.family_offsets[nodes + 1] - child_starts
                queries = np.repeat(queries, child_counts)
                nodes = ragged.concat_ranges(child_starts, child_counts)
                diff_bits = (self._leaves[queries] ^ level.pattern[nodes]) & level.mask[
                    nodes
                ]
                distances = np.repeat(distances, child_counts) + np.bitwise_count(
                    diff_bits
                )
                is_candidate = (distances <= max_distance) & (
                    level.last_leaf[nodes] > queries
                )
                frontiers.append(
                    (
                        height - 1,
                        queries[is_candidate],
                        nodes[is_candidate],
                        distances[is_candidate],
                    )
                )
