"""Longest common subsequence (LCS) of two lists of lines, computed in linear space."""

from collections.abc import Sequence

import numpy as np


def find_lcs_indices(lines: Sequence[str], other_lines: Sequence[str]) -> set[int]:
    """Return the indices in ``lines`` of a longest common subsequence with ``other_lines``.

    Lines unique to either side are filtered out and common prefixes and suffixes are matched first, which is enough
    for most pages from the same site. The remainder is aligned with Hirschberg's algorithm.
    """
    line_ids = {
        line: line_id for line_id, line in enumerate(set(lines) & set(other_lines))
    }
    shared_indices = [index for index, line in enumerate(lines) if line in line_ids]
    left = [line_ids[lines[index]] for index in shared_indices]
    right = [line_ids[line] for line in other_lines if line in line_ids]

    lcs_indices = set()
    stack = [(0, len(left), 0, len(right))]
    while stack:
        start, stop, right_start, right_stop = stack.pop()
        while (
            start < stop
            and right_start < right_stop
            and left[start] == right[right_start]
        ):
            lcs_indices.add(shared_indices[start])
            start, right_start = start + 1, right_start + 1
        while (
            start < stop
            and right_start < right_stop
            and left[stop - 1] == right[right_stop - 1]
        ):
            stop, right_stop = stop - 1, right_stop - 1
            lcs_indices.add(shared_indices[stop])

        right_slice = right[right_start:right_stop]
        if stop - start == 1 and left[start] in right_slice:
            lcs_indices.add(shared_indices[start])
        elif stop - start > 1 and right_slice:
            middle = (start + stop) // 2
            forward = _lcs_prefix_lengths(left[start:middle], right_slice)
            backward = _lcs_prefix_lengths(left[middle:stop][::-1], right_slice[::-1])[
                ::-1
            ]
            split = right_start + int(np.argmax(forward + backward))
            stack += [
                (start, middle, right_start, split),
                (middle, stop, split, right_stop),
            ]
    return lcs_indices


def _lcs_prefix_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_array = np.array(right, np.int32)
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_array == item))
        )
    return lengths
