"""Connected components for graphs of any size and diameter.

Each iteration splits the edges into bounded chunks and contracts each chunk independently to one
root per local component. Nodes shared between chunks link their roots, and those links form the
next, smaller graph. Roots are chosen at random, so an iteration keeps at most three quarters of
the nodes on average and never adds edges (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). When adjacent nodes have similar IDs, two or three iterations suffice.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tremorlake.schema import struct_of
from tremorlake.scratch import checkpointed, counted, stage_and_count

EDGES_PER_CHUNK = 1_000_000

# Once the graph has shrunk to this size, a single final chunk is faster than another iteration.
_SMALL_GRAPH_EDGES = 100_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return the `component` label of every `node` in `edges`.

    `edges` must have two non-null columns of the same type. Each component is labelled with the ID
    of an arbitrary member node.
    """
    edges, edge_count = counted(edges.toDF("a", "b"))
    mappings = []
    while edge_count > min(edges_per_chunk, _SMALL_GRAPH_EDGES):
        # Partitioning on both endpoints co-locates a node's edges but splits high-degree nodes.
        sorted_edges = edges.repartitionByRange("a", "b").sortWithinPartitions("a")
        local_roots = _find_local_roots(
            sorted_edges, edges_per_chunk, seed=len(mappings)
        )
        min_root, max_root = F.min("root"), F.max("root")
        mapping = checkpointed(
            local_roots.groupBy("node").agg(
                min_root.alias("component"), (min_root != max_root).alias("shared")
            )
        )
        mappings.append(mapping.drop("shared"))
        root_edges = local_roots.join(mapping.where("shared"), "node").where(
            col("root") != col("component")
        )
        edges, edge_count = stage_and_count(
            root_edges.select("component", "root").toDF("a", "b").distinct()
        )

    labels = _find_local_roots(edges.coalesce(1), edges_per_chunk, seed=0).toDF(
        "node", "component"
    )
    for mapping in reversed(mappings):
        labels = with_components(
            mapping.withColumnRenamed("component", "root"), "root", labels
        )
        labels = labels.select("node", "component")
    return checkpointed(labels) if mappings else labels


def with_components(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str = "component"
) -> DataFrame:
    """Add the component label for each row's `node_col`. An isolated node is its own component."""
    labels = components.select(
        col("node").alias(node_col), col("component").alias(output_col)
    )
    return df.join(labels, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _find_local_roots(edges: DataFrame, chunk_size: int, seed: int) -> DataFrame:
    """Map each `node` in each chunk to the `root` of its component within that chunk."""
    node_type = edges.schema["a"].dataType
    contract = partial(_contract_chunks, chunk_size=chunk_size, seed=seed)
    return checkpointed(
        edges.mapInArrow(contract, struct_of(node=node_type, root=node_type))
    )


def _contract_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int, seed: int
) -> Iterator[pa.RecordBatch]:
    pending, edge_count = [], 0
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            pending.append(batch.slice(start, chunk_size))
            edge_count += len(pending[-1])
            if edge_count >= chunk_size:
                yield _contract_edges(pa.concat_batches(pending), seed)
                pending, edge_count = [], 0
    if pending:
        yield _contract_edges(pa.concat_batches(pending), seed)


def _contract_edges(edges: pa.RecordBatch, seed: int) -> pa.RecordBatch:
    """Map each node in `edges` to its root, the node with the lowest hash in its component."""
    # Index the nodes in hash order.
    encoded = pa.concat_arrays(edges.columns).dictionary_encode()
    hashes = hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    hash_order = np.argsort(hash_array(hashes + np.uint64(seed)))
    nodes = encoded.dictionary.take(hash_order)
    endpoints = np.argsort(hash_order)[encoded.indices.to_numpy()].reshape(2, -1)

    # Union-find: link each root to its lowest neighbour, compress paths, and drop self-loops.
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes.take(roots)})
