"""Compute per-source targets for a data mix and allocate word counts to meet them.

Operates on aggregates per source and per membership pattern (the set of sources a document belongs to), never on
individual documents.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# Number of steps by which the cost of reusing a pattern's words increases during each pass over them.
STEPS_PER_PASS = 8


def compute_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], total: Fraction
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping each target and redistributing the excess among the other sources."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(caps, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        targets[source] = min(
            Fraction(caps[source]), total * positive_weights[source] / remaining_weight
        )
        total -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Pattern, Counter]:
    """Return the word count each pattern allocates to each of its sources, solved as a min-cost max-flow problem.

    A pattern supplies up to ``max_repeats`` times its size through parallel arcs of increasing cost per word. This
    convex cost makes overlapping sources consume unused text before repeating any, and spreads repeats evenly.
    All other arcs have zero cost, so the shortest augmenting paths start with the cheapest unsaturated arc, and arcs
    can be saturated in cost order. Quotas that compete for too few words are left partly unmet.
    """
    flows: dict[Pattern, Counter] = {pattern: Counter() for pattern in sizes}
    unmet_quotas = Counter(quotas)
    patterns_by_source = defaultdict(list)
    for pattern in sizes:
        for source in pattern:
            patterns_by_source[source].append(pattern)
    saturated: set[Source] = set()

    def find_augmenting_path(start: Pattern) -> list[tuple[Pattern, Source]]:
        """Return the (pattern, source) arcs to augment. Each later pattern reroutes flow from the preceding source."""
        queue = deque([(start, source)] for source in start if source not in saturated)
        visited = set(start)
        while queue:
            path = queue.popleft()
            source = path[-1][1]
            if unmet_quotas[source]:
                return path
            for supplier in patterns_by_source[source]:
                if flows[supplier][source]:
                    next_sources = [
                        other
                        for other in supplier
                        if other not in visited and other not in saturated
                    ]
                    visited.update(next_sources)
                    queue.extend([*path, (supplier, other)] for other in next_sources)
        saturated.update(visited)
        return []

    for step in range(1, max_repeats * STEPS_PER_PASS + 1):
        for pattern, size in sizes.items():
            capacity = size * step // STEPS_PER_PASS
            while (residual := capacity - flows[pattern].total()) and (
                path := find_augmenting_path(pattern)
            ):
                reverse_arcs = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:], strict=False)
                ]
                bottleneck = min(
                    residual,
                    unmet_quotas[path[-1][1]],
                    *(flows[supplier][source] for supplier, source in reverse_arcs),
                )
                for supplier, source in path:
                    flows[supplier][source] += bottleneck
                for supplier, source in reverse_arcs:
                    flows[supplier][source] -= bottleneck
                unmet_quotas[path[-1][1]] -= bottleneck
    return {pattern: +flow for pattern, flow in flows.items()}
