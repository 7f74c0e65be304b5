"""Mix possibly overlapping sources to target weights by downsampling and upsampling whole documents."""

import json
import math
from bisect import insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, cycle, pairwise
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    explode,
    flatten,
    greatest,
    lit,
    regexp_count,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from cabcordon.llm.quota_flow import Source, compute_capped_targets, solve_min_cost_flow
from cabcordon.llm.tables import lookup
from cabcordon.llm.words import WHITE_SPACE
from cabcordon.operators.joins import broadcast_if_small
from cabcordon.session import create_small_df
from cabcordon.workspace import materialize

MAX_PATTERNS = 1_000_000

# Pre-aggregate draws (sampling hashes) into 4,096 bands, so only bands containing a quota cutoff need sorting.
_BAND_SHIFT = 52
# Number of documents, starting at the cutoff, considered for filling the remainder of a pattern's last allocation.
_MAX_FILL_CANDIDATES = 32
_CUTOFF_TYPE = "struct<passes long, draw long, extra_draws array<long>>"
_RULES_SCHEMA = f"mix_pattern string, mix_shares array<struct<source string, start {_CUTOFF_TYPE}, stop {_CUTOFF_TYPE}>>"


class MixResult(NamedTuple):
    """The mixed dataset and its per-source quotas.

    ``documents`` has every input row plus ``drawn_for``, which lists one source for each time the row was sampled.
    ``rows`` has one copy of an input row for each time it was sampled, with only the input columns.
    ``quotas`` has ``source``, ``source_size``, ``target`` and ``routed``, the word count allocated by the flow solver.
    """

    documents: DataFrame
    rows: DataFrame
    quotas: DataFrame


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(f"[^{WHITE_SPACE}]+")), lit(0)).cast(
        "long"
    )


def document_hash() -> Column:
    """Hash ``doc_id`` and ``text``, so documents can be distinguished even when the id is missing."""
    return xxhash64("doc_id", "text")


def assign_weights_round_robin(
    sources: Iterable[Source], weights: Sequence[float]
) -> dict[Source, float]:
    """Assign weights round-robin to the sources, sorted by code point with null last."""
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source or "")),
            cycle(weights),
            strict=False,
        )
    )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[Source, float],
    *,
    sources: Column | None = None,
    size: Column | None = None,
    identity: Column | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> MixResult:
    """Sample ``share`` of the corpus size, split across sources by weight, using a row at most ``max_repeats`` times.

    ``sources`` is the array of sources a row belongs to (default: its ``source``), and ``size`` defaults to its word
    count. Sizes are summed per membership pattern and allocated to quotas by ``solve_min_cost_flow``. Each pattern's
    rows are ordered by their draw, a seeded hash of ``identity`` (default: id and text), and assigned to one source
    after another over repeated passes. A source's sample from a pattern is therefore within one document of its
    allocation, and repeat counts within a pattern differ by at most one. The documents themselves are not shuffled.

    Null is a valid source, and sources without a weight are not sampled. Null or negative sizes and null or empty texts
    count as size 0, and long texts are never split. Rows with the same identity and pattern are sampled together as one
    document. Other columns pass through, and empty input gives an empty mix. More than ``MAX_PATTERNS`` patterns raises
    ``ValueError``, because the flow is solved on the driver.
    """
    spark = documents.sparkSession
    sources_col = array("source") if sources is None else sources
    pattern = to_json(
        sort_array(array_distinct(coalesce(sources_col.cast("array<string>"), array())))
    )
    size_col = greatest(word_count() if size is None else size.cast("long"), lit(0))
    draw = xxhash64(lit(seed), document_hash() if identity is None else identity)
    draws_df = materialize(
        documents.select(
            pattern.alias("pattern"), draw.alias("draw"), size_col.alias("size")
        ),
        "draws",
    )

    totals = dict(
        sorted(draws_df.groupBy("pattern").agg(F.sum("size")).take(MAX_PATTERNS + 1))
    )
    if len(totals) > MAX_PATTERNS:
        raise ValueError(
            f"the documents have more than {MAX_PATTERNS} patterns of sources"
        )
    pattern_sizes = {
        tuple(json.loads(pattern_json)): total for pattern_json, total in totals.items()
    }
    source_sizes = _sum_by_source(
        dict.fromkeys(source_names, total)
        for source_names, total in pattern_sizes.items()
    )
    caps = {source: max_repeats * total for source, total in source_sizes.items()}
    targets = compute_capped_targets(
        weights, caps, Fraction(share) * sum(pattern_sizes.values())
    )
    flows = solve_min_cost_flow(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        max_repeats,
    )

    rules_df = broadcast_if_small(
        _build_sampling_rules(
            draws_df, totals, dict(zip(totals, flows.values(), strict=True))
        )
    )
    joined_df = documents.join(rules_df, pattern == rules_df["mix_pattern"], "left")
    sampled_sources = _sampled_sources(rules_df["mix_shares"], draw)
    allocated = _sum_by_source(flows.values())
    quotas = [
        (source, total, float(targets[source]), allocated[source])
        for source, total in source_sizes.items()
    ]
    return MixResult(
        joined_df.withColumn("drawn_for", sampled_sources).drop(
            rules_df["mix_pattern"], rules_df["mix_shares"]
        ),
        joined_df.select(
            struct(documents["*"]).alias("row"), explode(sampled_sources)
        ).select("row.*"),
        create_small_df(
            spark, quotas, "source string, source_size long, target double, routed long"
        ),
    )


def _sum_by_source(amounts: Iterable[Mapping[Source, int]]) -> Counter:
    totals = Counter()
    for source_amounts in amounts:
        totals.update(source_amounts)
    return totals


def _build_sampling_rules(
    draws_df: DataFrame, sizes: Mapping[str, int], flows: Mapping[str, Counter]
) -> DataFrame:
    """Build one row per pattern with the start and stop cutoffs of each source's allocation.

    A cutoff consists of a number of full passes over the pattern, an exclusive draw threshold and a few extra draws.
    """
    stops = {
        pattern: list(accumulate(flow.values()))
        for pattern, flow in flows.items()
        if flow
    }
    offsets = sorted(
        {
            (pattern, stop % sizes[pattern])
            for pattern in stops
            for stop in stops[pattern]
        }
    )
    cutoff_rows = _collect_cutoff_rows(
        draws_df,
        create_small_df(draws_df.sparkSession, offsets, "pattern string, part long"),
    )

    def compute_cutoff(pattern: str, stop: int) -> tuple[int, int, list[int]]:
        passes, offset = divmod(stop, sizes[pattern])
        if not offset:
            return passes, -(2**63), []
        # Only the last allocation may skip rows; otherwise the next allocation would overlap it.
        rows = cutoff_rows[pattern, offset][
            : _MAX_FILL_CANDIDATES if stop == stops[pattern][-1] else 1
        ]
        return passes, rows[0].draw, _select_fill_draws(offset - rows[0].before, rows)

    def build_allocations(pattern: str) -> list[tuple]:
        cutoffs = [compute_cutoff(pattern, stop) for stop in (0, *stops[pattern])]
        return [
            (source, *bounds)
            for source, bounds in zip(flows[pattern], pairwise(cutoffs), strict=True)
        ]

    return create_small_df(
        draws_df.sparkSession,
        [(pattern, build_allocations(pattern)) for pattern in stops],
        _RULES_SCHEMA,
    )


def _collect_cutoff_rows(
    draws_df: DataFrame, offsets_df: DataFrame
) -> dict[tuple[str, int], list[Row]]:
    """Collect up to ``_MAX_FILL_CANDIDATES`` draws from where a pattern's cumulative size exceeds each ``part``."""

    def sum_preceding(value_col: str, order_col: str, *keys: str) -> Column:
        return F.sum(value_col).over(
            Window.partitionBy("pattern", *keys).orderBy(order_col)
        ) - col(value_col)

    def filter_candidates(spans_df: DataFrame, order_col: str) -> DataFrame:
        tail_df = spans_df.filter(col("before") + col("size") > col("part"))
        return tail_df.withColumn(
            "passed", sum_preceding("rows", order_col, "part")
        ).filter(col("passed") < _MAX_FILL_CANDIDATES)

    banded_df = draws_df.withColumn("band", shiftright("draw", _BAND_SHIFT))
    aggs = (F.sum("size").alias("size"), F.count("*").alias("rows"))
    band_totals_df = (
        banded_df.groupBy("pattern", "band")
        .agg(*aggs)
        .withColumn("before", sum_preceding("size", "band"))
    )
    cutoff_bands_df = filter_candidates(
        band_totals_df.join(broadcast_if_small(offsets_df), "pattern"), "band"
    )

    candidates_df = banded_df.join(
        lookup(cutoff_bands_df.select("pattern", "part", "band", "before")),
        ["pattern", "band"],
    )
    draw_totals_df = candidates_df.groupBy("pattern", "part", "before", "draw").agg(
        *aggs
    )
    start = F.min("before").over(Window.partitionBy("pattern", "part"))
    cutoff_rows = defaultdict(list)
    for row in filter_candidates(
        draw_totals_df.withColumn(
            "before", start + sum_preceding("size", "draw", "part")
        ),
        "draw",
    ).collect():
        insort(cutoff_rows[row.pattern, row.part], row, key=attrgetter("draw"))
    return cutoff_rows


def _select_fill_draws(remaining: int, rows: Sequence[Row]) -> list[int]:
    """Greedily select draws that fit in ``remaining``, plus the smallest skipped one unless it increases the error."""
    selected, skipped = [], []
    for row in rows:
        if row.size <= remaining:
            selected.append(row.draw)
            remaining -= row.size
        else:
            skipped.append((row.size, row.draw))
    size, draw = min(skipped, default=(math.inf, 0))
    return [*selected, draw] if size <= 2 * remaining else selected


def _sampled_sources(shares: Column, draw: Column) -> Column:
    def get_sources_for_draw(row_draw: Column) -> Column:
        def count_copies_before(cutoff: Column) -> Column:
            return cutoff["passes"] + (
                (row_draw < cutoff["draw"])
                | array_contains(cutoff["extra_draws"], row_draw)
            ).cast("long")

        def repeat_source(share: Column) -> Column:
            count = count_copies_before(share["stop"]) - count_copies_before(
                share["start"]
            )
            return array_repeat(share["source"], count.cast("int"))

        return flatten(transform(shares, repeat_source))

    # Wrap the draw in an array so it is evaluated once per row instead of once per allocation.
    return coalesce(transform(array(draw), get_sources_for_draw)[0], array())
