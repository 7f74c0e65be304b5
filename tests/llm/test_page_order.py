"""Tests for the lookup of nearest distinct pages, checked against a brute-force search of all fetches."""

from hypothesis import given
from hypothesis import strategies as st

from cabcordon.llm.page_order import neighbours, select_boundary_candidates


def generate_random_fetches(rng):
    def sample_field(alphabet):
        return rng.choice(alphabet).strip().encode()

    return sorted(
        (
            sample_field("aaab"),
            sample_field("abccccdefg"),
            sample_field("  xyz"),
            b"%d" % n,
            sample_field(" 1111123456"),
        )
        for n in range(80)
    )


def brute_force_lookup(fetch, candidates, level):
    selected = [fetch]
    for candidate in candidates:
        is_distinct = all(
            candidate[level] != prev[level] and candidate[-1] != prev[-1]
            for prev in selected
        )
        if candidate[-1] and candidate[:level] == fetch[:level] and is_distinct:
            selected.append(candidate)
    return selected[1:3]


@given(st.randoms(use_true_random=True), st.integers(0, 79), st.integers(1, 20))
def test_slice_with_boundary_candidates_matches_full_search(rng, start, length):
    fetches = generate_random_fetches(rng)
    stop = start + length
    full_result = neighbours(fetches)
    for i, fetch in enumerate(fetches):
        sides = fetches[:i][::-1], fetches[i + 1 :]
        expected = [
            neighbour
            for level in (1, 2)
            for side in sides
            for neighbour in brute_force_lookup(fetch, side, level)
        ]
        assert sorted(full_result[fetch]) == sorted(expected)

    slice_result = neighbours(
        sorted(
            [
                *select_boundary_candidates(fetches[:start][::-1]),
                *fetches[start:stop],
                *select_boundary_candidates(fetches[stop:]),
            ]
        )
    )
    assert all(
        slice_result[fetch] == full_result[fetch] for fetch in fetches[start:stop]
    )
