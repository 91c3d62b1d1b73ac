"""Test min-cost flow against exhaustive search, and source mixing against hand-computed targets."""

from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import generate_text, table
from tests.support.compare import assert_same_rows
from tremorlake.llm import queries
from tremorlake.llm.flow import solve_min_cost_flow
from tremorlake.llm.mixing import mix_sources

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


@settings(database=None, deadline=None, max_examples=40)
@given(
    st.sets(st.sampled_from(["a", "b", "c", "ab", "bc", "ac"]), min_size=1, max_size=3),
    st.tuples(*[st.integers(0, 5)] * 3),
)
def test_solver_finds_min_cost_max_flow(pool_names, quota_values):
    pools = {tuple(name): 4 for name in sorted(pool_names)}
    quotas = dict(zip("abc", quota_values))
    arcs = [(pool, source) for pool in pools for source in pool]

    def score_flows(flows):
        pool_totals, source_totals = Counter(), Counter()
        for (pool, source), word_count in zip(arcs, flows):
            pool_totals[pool] += word_count
            source_totals[source] += word_count
        is_feasible = (
            all(source_totals[s] <= quotas[s] for s in source_totals)
            and max(pool_totals.values()) <= 8
        )
        return (
            is_feasible,
            pool_totals.total(),
            -sum(word_count**2 for word_count in pool_totals.values()),
        )

    allocation = solve_min_cost_flow(pools, quotas, max_epochs=2)
    best_score = max(
        map(score_flows, product(*(range(quotas[source] + 1) for _, source in arcs)))
    )
    assert (
        score_flows([allocation[source][pool] for pool, source in arcs]) == best_score
    )


def test_caps_targets_at_two_epochs_and_redistributes_excess(spark):
    doc_counts = {"Z": 10, "a": 300, "é": 60, None: 30}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = table(
        spark,
        [(n, generate_text(n, 10), source) for n, source in enumerate(sources)],
        SOURCE_DOCS_SCHEMA,
    )
    mix = queries.build_production_mix(docs)
    # With a 6000-word budget, Z and null (weight 5 each) are capped first, then é (weight 1 vs. 2).
    targets = [("Z", 200.0), ("a", 4000.0), ("é", 1200.0), (None, 600.0)]
    assert_same_rows(mix.sources.select("source", "target").collect(), targets)
    choices = mix.choices.collect()
    for source, target in targets:
        assert sum(row.taken for row in choices if row.pool == [source]) == target
    assert {row.taken for row in choices} == {10, 20}

    assert mix.documents.columns == docs.columns
    copy_counts = Counter(row.doc_id for row in mix.documents.collect())
    assert copy_counts == {row.doc_id: row.taken // 10 for row in choices}
    assert sorted(
        queries.build_production_mix(docs.repartition(7)).choices.collect()
    ) == sorted(choices)


def test_allocates_shared_pool_to_underrepresented_source(spark):
    pools = (
        [["big"]] * 60
        + [["small", "big", "big"]] * 20
        + [["small"]] * 10
        + [None, [], ["x"]]
    )
    rows = [(n, generate_text(n, 10), pool) for n, pool in enumerate(pools)]
    docs = table(spark, rows, "doc_id long, text string, tags array<string>")
    mix = mix_sources(
        docs, {"big": 1, "small": 1}, share=600 / 930, memberships=col("tags")
    )
    sample_counts = Counter(
        (*row.pool, source) for row in mix.choices.collect() for source in row.taken_for
    )
    assert sample_counts == {
        ("big", "big"): 30,
        ("big", "small", "small"): 20,
        ("small", "small"): 10,
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "empty"),
        (2, " ", "s"),
        (None, "a\xa0b c", "s"),
        *[(3, "a b", "s")] * 49,
    ]
    rows += [(4, generate_text("long", 60_000), "unwanted")]
    mix = mix_sources(
        table(spark, rows, SOURCE_DOCS_SCHEMA), {"s": 1, "empty": 9}, share=150 / 60_100
    )
    choices = mix.choices.collect()
    assert Counter(row.size for row in choices) == {0: 2, 2: 50, 60_000: 1}
    assert Counter(row.taken for row in choices) == {0: 3, 2: 25, 4: 25}
    assert mix.documents.count() == 75


def test_handles_empty_input(spark):
    mix = queries.build_production_mix(table(spark, [], SOURCE_DOCS_SCHEMA))
    assert not mix.choices.collect() and not mix.documents.collect()


def test_source_mix_query_meets_targets_on_sample_data(spark, medium_data):
    report = queries.source_mix(spark, medium_data).toPandas()
    assert report.doc_id.is_unique and (report.taken <= 2 * report["size"]).all()
    source_stats = report.groupby(["source_size", "target"], as_index=False).agg(
        taken=("taken", "sum"), words=("size", "sum"), longest=("size", "max")
    )
    assert source_stats.words.equals(source_stats.source_size)
    assert source_stats.target.sum() == pytest.approx(1.5 * report["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.longest / 2 + 1
    ).all()
