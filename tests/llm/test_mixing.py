"""Tests for source mixing: targets and flows checked against brute force, and document sampling."""

from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cabcordon.llm import queries
from cabcordon.llm.mixing import assign_weights_round_robin, mix_sources
from cabcordon.llm.quota_flow import (
    STEPS_PER_PASS,
    compute_capped_targets,
    solve_min_cost_flow,
)
from cabcordon.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    read_table_rows,
    with_clashing_columns,
    split_words,
)


def reshared(weights, sizes):
    """Compute reference targets by capping sources and redistributing the excess until none exceeds its cap."""
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: 3 * sizes[s] if s in capped else remaining * weights[s] / uncapped_weight
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


@given(st.lists(st.integers(0, 30).map(lambda size: size**2), min_size=1, max_size=7))
def test_excess_over_cap_is_redistributed_by_weight(sizes):
    sizes = dict(zip("abcdefg", sizes, strict=False))
    weights = assign_weights_round_robin(sizes, (5, 2, 1))
    caps = {source: 3 * size for source, size in sizes.items()}
    targets = compute_capped_targets(weights, caps, Fraction(sum(sizes.values())))
    assert targets == pytest.approx(reshared(weights, sizes))


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last():
    assert assign_weights_round_robin([None, "é", "a", "B", ""], (5, 2, 1)) == {
        "": 5,
        "B": 2,
        "a": 1,
        "é": 5,
        None: 2,
    }


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(0, 3), min_size=3, max_size=3),
    st.lists(st.integers(0, 4), min_size=3, max_size=3),
)
def test_solver_finds_min_cost_max_flow(sizes, quotas):
    sizes = dict(zip([("a", "b"), ("b", "c"), ("a",)], sizes, strict=True))
    quotas = dict(zip("abc", quotas, strict=True))
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts, strict=True):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(
            outflow[pattern] > 2 * sizes[pattern] for pattern in sizes
        ) or not inflow <= Counter(quotas):
            return (-1, 0)
        steps = (
            -(-unit * STEPS_PER_PASS // sizes[pattern])
            for pattern in sizes
            for unit in range(1, outflow[pattern] + 1)
        )
        return outflow.total(), -sum(step**2 for step in steps)

    flows = solve_min_cost_flow(sizes, quotas, max_repeats=2)
    candidate_flows = product(*(range(quotas[source] + 1) for _, source in arcs))
    assert score_flow([flows[pattern][source] for pattern, source in arcs]) == max(
        map(score_flow, candidate_flows)
    )


def test_multi_source_documents_are_allocated_to_minimize_repeats(spark):
    memberships = (
        [["web"]] * 400
        + [["web", "books"], ["books", "web", "web"]] * 100
        + [["books"]] * 200
        + [[], None]
    )
    docs_df = create_small_df(
        spark, enumerate(memberships), "doc_id long, lists array<string>"
    )
    options = {"sources": col("lists"), "size": lit(10), "identity": col("doc_id")}

    mix = mix_sources(docs_df, {"web": 1, "books": 3}, share=800 / 802, **options)
    mixed_rows = mix.documents.orderBy("doc_id").collect()
    assert Counter(source for row in mixed_rows for source in row.drawn_for) == {
        "web": 200,
        "books": 600,
    }
    assert Counter(tuple(row.drawn_for) for row in mixed_rows[400:800]) == {
        ("books",): 200,
        ("books", "books"): 200,
    }
    assert [row.drawn_for for row in mixed_rows[800:]] == [[], []]

    balanced_rows = (
        mix_sources(docs_df, {"web": 5, "books": 3}, share=800 / 802, **options)
        .documents.orderBy("doc_id")
        .collect()
    )
    assert Counter(tuple(row.drawn_for) for row in balanced_rows[:800]) == {
        ("web",): 500,
        ("books",): 300,
    }


def test_upsampling_edge_case_rows_preserves_all_columns(spark):
    input_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS[:-2]))
    mix = mix_sources(input_df, {"a": 1, "b": 1, None: 1}, share=10)
    eligible_df = input_df.filter("source IS NULL OR source IN ('a', 'b')")
    assert collect_multiset(mix.rows) == {
        row: 3 * count for row, count in collect_multiset(eligible_df).items()
    }
    assert collect_multiset(mix.documents.drop("drawn_for")) == collect_multiset(
        input_df
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]])
def test_samples_no_rows_from_empty_or_blank_corpus(spark, rows):
    mix = mix_sources(documents(spark, rows), {"a": 1})
    assert (mix.documents.count(), mix.rows.count()) == (len(rows), 0)


def test_sampling_depends_on_seed_not_partitioning(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    weights = queries.source_weights(docs_df)
    baseline, repartitioned, reseeded = (
        collect_multiset(mix_sources(df, weights, seed=seed).rows.select("doc_id"))
        for df, seed in ((docs_df, 1), (docs_df.repartition(5), 1), (docs_df, 2))
    )
    assert baseline == repartitioned != reseeded


@pytest.mark.parametrize("is_odd", [False, True])
def test_sampled_size_per_source_is_within_half_a_document_of_target(
    spark, sample_dir, tmp_path, is_odd
):
    data_dir = str(tmp_path) if is_odd else sample_dir
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (row["doc_id"], row["source"], len(split_words(row["text"])))
        for row in read_table_rows(data_dir, "documents")
    ]
    sizes = {
        source: sum(size for _, doc_source, size in expected if doc_source == source)
        for _, source, _ in expected
    }
    rows = queries.source_mix(spark, data_dir).collect()

    assert Counter((row.doc_id, row.source, row.size) for row in rows) == Counter(
        expected
    )
    assert all(row.taken == row.copies * row.size and row.copies <= 3 for row in rows)
    for source, target in reshared(
        assign_weights_round_robin(sizes, (5, 2, 1)), sizes
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        assert is_odd or sum(row.taken for row in source_rows) == pytest.approx(
            target, rel=0.02
        )
