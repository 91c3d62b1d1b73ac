"""Tests comparing the generic operators with plain Python on skewed data with one hot key."""

import random
import statistics
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tests.support.brute_force import linked_groups
from tests.support.compare import assert_same_rows, physical_plan
from tremorlake.operators import grouping
from tremorlake.operators.blocks import (
    BLOCK_COLUMN,
    map_group_batches,
    replicate_into_blocks,
)
from tremorlake.operators.components import connected_components
from tremorlake.operators.joins import broadcast_if_small, sharded_join
from tremorlake.operators.medians import exact_median, exact_medians
from tremorlake.operators.ordering import (
    SLICE_COLUMN,
    with_range_slices,
    with_lag_and_lead,
    with_running_totals,
)

RNG = random.Random(1)
ROWS = [
    (
        "hot" if n % 5 else f"{'ax'[n % 2]}{n % 7}",
        n,
        RNG.choice([None, *map(float, range(90))]),
    )
    for n in range(600)
] + [("valueless", 600, None)]
GROUPS = {key: [row for row in ROWS if row[0] == key] for key, _, _ in ROWS}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(pa.table(list(zip(*ROWS)), ["key", "n", "value"]))


def non_null_values(group):
    return [value for _, _, value in group if value is not None]


def test_range_slices_split_hot_key(rows):
    sizes = (
        with_range_slices(rows, ["key", "n"]).groupBy(SLICE_COLUMN).count().collect()
    )
    assert max(size for _, size in sizes) < len(GROUPS["hot"]) / 2


def test_lag_and_lead_cross_slice_boundaries(rows):
    ordered_df = with_lag_and_lead(rows, ["key"], ["n"])
    result_df = ordered_df.select("n", "position", "previous.n", "following.n")
    expected = []
    for group in GROUPS.values():
        padded = [None, *(n for _, n, _ in group), None]
        expected += [
            (padded[i], i, padded[i - 1], padded[i + 1])
            for i in range(1, len(group) + 1)
        ]
    assert_same_rows(result_df.collect(), expected)


def test_lag_and_lead_without_partition_keys_use_global_order(rows):
    result_df = with_lag_and_lead(rows, [], ["n"]).select("n", "position", "previous.n")
    assert_same_rows(
        result_df.collect(), [(n, n + 1, n - 1 if n else None) for _, n, _ in ROWS]
    )


def test_medians_per_group_are_exact(rows):
    expected = [
        (key, statistics.median(non_null_values(g)))
        for key, g in GROUPS.items()
        if non_null_values(g)
    ]
    assert_same_rows(exact_medians(rows, ["key"], "value").collect(), expected)


@pytest.mark.parametrize("short", [1, 100])
@pytest.mark.parametrize(
    ("values", "median"),
    [
        ([1, 2, 4, 10], 3),
        ([5, None, 1, 2], 2),
        ([1, 1, 1, 9], 1),
        ([7], 7),
        ([None], None),
    ],
)
def test_exact_median_of_column(spark, values, median, short):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, pa.float64())}))
    assert exact_median(df, "value", short) == median


def test_greatest_and_least_per_key_rank_nulls_lowest(rows):
    def sort_key(row):
        return row[2] is not None, row[2], row[1]

    for operator, reference_fn in (
        (grouping.greatest_per_key, max),
        (grouping.least_per_key, min),
    ):
        expected = [reference_fn(group, key=sort_key) for group in GROUPS.values()]
        assert_same_rows(operator(rows, ["key"], ["value"]).collect(), expected)


def test_returns_top_n_rows_per_group(rows):
    result_df = grouping.top_per_group(rows.repartition(7), ["key"], [desc("n")], 3)
    expected = [
        (*row, i) for g in GROUPS.values() for i, row in enumerate(g[:-4:-1], start=1)
    ]
    assert_same_rows(result_df.collect(), expected)


def test_adds_group_totals_to_every_row(rows):
    aggregations = {"size": (F.sum, lit(1)), "least": (F.min, col("n"))}
    result_df = grouping.with_group_totals(rows, "key", "n", aggregations)
    assert_same_rows(
        result_df.collect(), [(*r, len(g), g[0][1]) for g in GROUPS.values() for r in g]
    )


def test_sharded_join_matches_regular_join(rows):
    probe_df = rows.filter("n < 12").select("key", col("n").alias("probe"))
    result_df = sharded_join(probe_df, rows, ["key"], spread_by="n", rows_per_shard=50)
    assert_same_rows(result_df.collect(), probe_df.join(rows, "key").collect())


def test_each_join_pair_appears_in_exactly_one_bounded_block(rows):
    is_left = col("n") % 3 == 0

    def collect_pairs(df, *join_keys):
        left_df, right_df = (
            df.filter(side).select(*join_keys, "n") for side in (is_left, ~is_left)
        )
        return left_df.join(right_df, list(join_keys)).drop(*join_keys).collect()

    blocks_df = replicate_into_blocks(
        rows, "key", is_left, spread_by="n", shard_rows=(10, 40)
    )
    assert_same_rows(
        collect_pairs(blocks_df, "key", BLOCK_COLUMN), collect_pairs(rows, "key")
    )
    assert (
        blocks_df.groupBy("key", BLOCK_COLUMN).count().agg(F.max("count")).first()[0]
        < 120
    )


def test_groups_are_not_split_across_arrow_batches(rows, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    def count_values(batch):
        counts = batch["value"].value_counts()
        yield pa.RecordBatch.from_struct_array(counts).rename_columns(
            ["value", "count"]
        )

    result_df = map_group_batches(
        rows.dropna(), ["value"], count_values, "value double, count long"
    )
    assert_same_rows(
        result_df.collect(), rows.dropna().groupBy("value").count().collect()
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHash"), (10**4, "SortMerge")]
)
def test_broadcasts_only_below_size_threshold(rows, limit, join):
    assert f"{join}Join" in physical_plan(
        rows.join(broadcast_if_small(rows, limit), "n", "semi")
    )


@pytest.mark.parametrize("edges_per_chunk", [40, 10_000])
def test_connected_components_of_long_path_star_and_disjoint_pairs(
    spark, edges_per_chunk
):
    nodes = [f"n{n}" for n in random.Random(2).sample(range(900), 900)]
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], neighbour) for neighbour in nodes[300:600]),
        *zip(nodes[600::2], nodes[601::2]),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, *edges[:9])), ["a", "b"])
    )
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df, edges_per_chunk).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, linked_groups(edges))
    )


def test_running_totals_accumulate_across_slices(spark):
    records = [
        (None if n % 10 else f"g{n % 3}", n, n % 7, n * 37 % 101 or None)
        for n in range(400)
    ]
    df = spark.createDataFrame(records, "k string, n int, amount int, value int")
    result_df = with_running_totals(
        df, ["k"], ["n"], {"sum": col("amount")}, {"max": col("value")}
    )
    window = Window.partitionBy("k").orderBy("n")
    expected_df = df.select(
        "*", F.sum("amount").over(window), F.max("value").over(window)
    )
    assert_same_rows(result_df.collect(), expected_df.collect())
