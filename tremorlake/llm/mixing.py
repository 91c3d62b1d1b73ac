"""Mix sources to target weights, where a document may belong to several sources.

Documents with the same sources form a pool. A minimum-cost flow allocates words from each pool to
each source, so that text is repeated as little as the targets allow. The documents of a pool are
then concatenated in a seeded order, repeated once per epoch, and its sources are allocated
consecutive ranges of word offsets. Each document copy is assigned to the source whose range
contains its midpoint, so each allocation is met to within one document and no document is split.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tremorlake.llm.columns import document_key, apply_text_udf, unique_column_name
from tremorlake.llm.flow import solve_min_cost_flow
from tremorlake.llm.words import count_words
from tremorlake.operators.components import connected_components, with_components
from tremorlake.operators.joins import broadcast_if_small
from tremorlake.operators.ordering import with_exclusive_running_sum
from tremorlake.scratch import measured, staged

Weights = Mapping[str | None, float] | Sequence[float]

_ALLOCATION_RANGE_TYPE = pa.struct({"source": pa.string(), "end": pa.int64()})
_ALLOCATION_SCHEMA = pa.schema(
    {"pool": pa.list_(pa.string()), "stretches": pa.list_(_ALLOCATION_RANGE_TYPE)}
)


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`.

    `sources`: `source`, `source_size`, `weight` and `target`, with sizes and targets in words.
    `choices`: one row per input row, with `doc_id`, `size`, `pool` (its sources), `taken_for` (the
    source of each copy) and `taken` (its word count in the mix, including repeats).
    `documents`: the input rows with all their columns, repeated once per sampled copy.
    """

    sources: DataFrame
    choices: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 2,
    memberships: Column | None = None,
    seed: int = 0,
) -> MixResult:
    """Sample `share` times the word count of `docs`, split among the sources by `weights`.

    `weights` is either a mapping, where omitted sources default to 0, or a list that is cycled over
    the sources in code point order, nulls last. Each target is capped at `max_epochs` times the
    source's size, and the excess is redistributed among the others. No document is sampled more
    than `max_epochs` times, so sources that share documents can fall short of their targets.

    `memberships` is an array of each row's sources, defaulting to its `source` alone. Null is a
    valid source. Rows without sources or words are not sampled. Duplicate rows count separately.
    Sampling depends only on `seed`, ids and texts, not on row order or partitioning.
    """
    source_list = array("source") if memberships is None else memberships
    pool = array_sort(
        array_distinct(coalesce(source_list.cast("array<string>"), array()))
    )
    word_count = apply_text_udf(lambda texts: map(count_words, texts), pa.int64())
    columns = {"key": document_key(), "pool": pool, "size": word_count}
    doc_sizes = docs.select(*(column.alias(name) for name, column in columns.items()))
    doc_sizes = staged(doc_sizes.withColumn("row", monotonically_increasing_id()))
    pools, total_words, max_sources_per_pool = measured(
        doc_sizes.groupBy("pool").agg(F.sum("size").alias("pool_size")),
        F.sum("pool_size"),
        F.max(size("pool")),
    )
    edges = pools.withColumn("source", explode("pool"))
    source_sizes = edges.groupBy("source").agg(F.sum("pool_size").alias("source_size"))
    sources = _with_targets(
        _with_weights(source_sizes, weights), share * (total_words or 0), max_epochs
    )
    allocations = _allocate_pools(
        edges, sources, max_epochs, overlapping=(max_sources_per_pool or 0) > 1
    )
    assignments = _assign_documents(
        doc_sizes, pools.join(allocations, "pool"), max_epochs, seed
    )

    join_key = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(
        join_key, struct(document_key().alias("key"), pool.alias("pool"))
    )
    copies = assignments.select(
        struct("key", "pool").alias(join_key), explode("taken_for")
    ).select(join_key)
    sampled_words = (size("taken_for") * col("size")).alias("taken")
    return MixResult(
        sources=sources,
        choices=assignments.select(
            "key.doc_id", "size", "pool", "taken_for", sampled_words
        ),
        documents=keyed_docs.dropDuplicates([join_key])
        .join(copies, join_key)
        .drop(join_key),
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("There must be at least one weight, and none below 0.")
    if isinstance(weights, Mapping):
        weight_rows = [([source], float(weight)) for source, weight in weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            weight_rows, "name array<string>, weight double"
        )
        weighted = sources.join(weight_lookup, array("source") == col("name"), "left")
        return weighted.drop("name").fillna(0.0, ["weight"])
    ranked = with_exclusive_running_sum(
        sources, [], [asc_nulls_last("source")], lit(1), "rank"
    )
    cycle = array(*(lit(float(weight)) for weight in values))
    return ranked.withColumn(
        "weight", cycle[(col("rank") % len(values)).cast("int")]
    ).drop("rank")


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target`, raising the words per unit of weight until the capped targets use `budget`."""
    sources, uncapped_weight = measured(sources, F.sum("weight"))
    cap = col("source_size").cast("double") * max_epochs
    words_per_weight = 0.0
    capped_words = 0.0
    while (
        uncapped_weight and (budget - capped_words) / uncapped_weight > words_per_weight
    ):
        words_per_weight = (budget - capped_words) / uncapped_weight
        is_capped = col("weight") * words_per_weight > cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
    return sources.withColumn("target", least(col("weight") * words_per_weight, cap))


def _allocate_pools(
    edges: DataFrame, sources: DataFrame, max_epochs: int, overlapping: bool
) -> DataFrame:
    """Return the ranges (`stretches`) of each `pool`, solving connected components independently."""
    quotas = sources.select(
        col("source").alias("name"), F.round("target").cast("long").alias("quota")
    )
    network = edges.join(quotas, col("source").eqNullSafe(col("name")))
    network = network.withColumn("node", xxhash64("source"))
    if overlapping:
        overlap_edges = edges.select(xxhash64("source"), xxhash64(get("pool", 0)))
        network = with_components(network, "node", connected_components(overlap_edges))

    def solve_component(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: repr(row["pool"]))
        pool_sizes = {tuple(row["pool"]): row["pool_size"] for row in rows}
        flows = solve_min_cost_flow(
            pool_sizes, {row["source"]: row["quota"] for row in rows}, max_epochs
        )
        allocations = []
        for pool in pool_sizes:
            end, ranges = 0, []
            for source in pool:
                end += flows[source][pool]
                ranges.append({"source": source, "end": end})
            allocations.append({"pool": pool, "stretches": ranges})
        return pa.Table.from_pylist(allocations, _ALLOCATION_SCHEMA)

    groups = network.groupBy("component" if overlapping else "node")
    return groups.applyInArrow(solve_component, from_arrow_schema(_ALLOCATION_SCHEMA))


def _assign_documents(
    doc_sizes: DataFrame, allocations: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Add `taken_for`: for each copy of a document, the source whose range contains its midpoint."""
    hashed = doc_sizes.withColumn("lot", xxhash64(lit(seed), "key"))
    doc_offsets = with_exclusive_running_sum(
        hashed, ["pool"], ["lot", "row"], col("size"), "before"
    )

    def find_range(epoch: int) -> Column:
        twice_midpoint = 2 * (epoch * col("pool_size") + col("before")) + col("size")
        candidates = F.filter(
            "stretches", lambda word_range: 2 * word_range.end > twice_midpoint
        )
        return when(col("size") > 0, get(candidates, 0))

    copies = array_compact(array(*map(find_range, range(max_epochs))))
    joined = doc_offsets.join(broadcast_if_small(allocations), "pool", "left")
    return joined.select("key", "size", "pool", copies["source"].alias("taken_for"))
