"""Near-duplicate embedding detection by cosine similarity, with a tiled int8 prefilter.

Each unit vector is quantised to 8-bit codes and a scale, with a quantisation error of known norm.
For two vectors with errors e and f, the approximate dot product differs from the true cosine by at
most |e| + |f| + |e| |f|. Only pairs that this bound cannot prune are recomputed in double
precision, so the result is identical to a brute-force all-pairs comparison.

Identical vectors are deduplicated first. Instead of pairs, each tile emits only a link count and a
representative per linked vector, so large clusters of near-duplicates add few rows. The number of
tiles is still quadratic in the number of distinct vectors.
"""

from collections.abc import Iterator
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    expr,
    lit,
    monotonically_increasing_id,
)

from tremorlake.llm.arrays import to_blob
from tremorlake.llm.vectors import (
    to_padded_matrix,
    block_count,
    pack_into_blocks,
    is_finite_vector,
    map_block_pairs,
    pad_or_truncate,
)
from tremorlake.operators.components import connected_components, with_components
from tremorlake.operators.grouping import with_group_totals
from tremorlake.scratch import staged, stage_and_count

_LINK_SCHEMA = pa.schema({"node": pa.int64(), "links": pa.int64(), "root": pa.int64()})
_MAX_QUANTISED_VALUE = 127
_ROWS_PER_BATCH = 128
# Safety margin that exceeds the float32 rounding error in the similarity bound.
_ROUNDING_TOLERANCE = 1e-5


def cluster_by_cosine_similarity(
    embeddings_df: DataFrame, threshold: float = 0.95, rows_per_block: int = 8192
) -> DataFrame:
    """Cluster embeddings, returning `vec_id`, `n_links`, `component_id` and `kept` for each row.

    Two rows are linked if the cosine similarity of their `embedding`s is at least `threshold`.
    Each connected component is identified by its smallest id, and rows with that id are kept.
    Null vectors, zero vectors and vectors with null or non-finite elements have no links. Shorter
    vectors are zero-padded. Duplicate rows link to each other. A row with a null id is linked
    normally, but never supplies a component id and is not kept.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be between -1 and 1.")
    vector = col("embedding")
    is_valid = is_finite_vector(vector) & exists(vector, lambda value: value != 0)
    vectors_df = embeddings_df.select(
        col("vec_id").cast("long").alias("vec_id"), "embedding"
    )
    distinct_df, count = stage_and_count(
        vectors_df.filter(is_valid)
        .groupBy("embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    count = block_count(count, rows_per_block)
    blocks_df = staged(pack_into_blocks(distinct_df, "node", count, _quantise))
    links_df = staged(
        map_block_pairs(
            blocks_df.withColumn("partners", expr(f"sequence(block, {count - 1})")),
            blocks_df.withColumn("partners", expr("sequence(0L, block)")),
            partial(_link_tile, threshold=threshold),
            _LINK_SCHEMA,
        )
    )

    edges_df = links_df.filter("node != root").select("node", "root").distinct()
    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    nodes_df = distinct_df.join(degrees_df, "node", "left").withColumn(
        "n_links", n_links
    )
    components_df = with_group_totals(
        with_components(
            nodes_df.filter("n_links > 0"), "node", connected_components(edges_df)
        ),
        key="component",
        spread_by="node",
        totals={"smallest_id": (F.min, col("first_id"))},
    )
    # Materialise so that AQE can split a join partition skewed by a very common vector.
    assignments_df = staged(components_df.select("embedding", "n_links", "smallest_id"))
    component_id = coalesce("smallest_id", "vec_id")
    return vectors_df.join(assignments_df, "embedding", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _scale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled float64 vectors and their L2 norms.

    Each vector is scaled by a power of two, which is exact, to avoid overflow or underflow when
    computing its norm.
    """
    scaled = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(scaled).max(axis=1, keepdims=True))
    scaled = np.ldexp(scaled, -exponents)
    return scaled, np.linalg.norm(scaled, axis=1)


def _quantise(table: pa.Table) -> bytes:
    vectors = to_padded_matrix(table["embedding"])
    scaled, norms = _scale_vectors(vectors)
    unit_vectors = scaled / norms[:, None]
    scales = (np.abs(unit_vectors).max(axis=1) / _MAX_QUANTISED_VALUE).astype(
        np.float32
    )
    codes = np.rint(unit_vectors / scales[:, None])
    return to_blob(
        nodes=table["node"].to_numpy(),
        copies=table["copies"].to_numpy(),
        vectors=vectors,
        codes=codes.astype(np.int8),
        scales=scales,
        errors=np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1).astype(
            np.float32
        ),
    )


def _find_candidate_links(
    left: SimpleNamespace, right: SimpleNamespace, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `left` row indices with the `right` rows whose similarity may reach `threshold`."""
    dim = right.codes.shape[1]
    # Float matmul is much faster than integer matmul, and code dot products are exact in this dtype.
    exact_dtype = np.float32 if dim * _MAX_QUANTISED_VALUE**2 < 2**24 else np.float64
    left_codes = pad_or_truncate(left.codes, dim).astype(exact_dtype)
    right_codes = right.codes.astype(exact_dtype)
    is_same_block = left.nodes[0] == right.nodes[0]
    row_thresholds = threshold - _ROUNDING_TOLERANCE - left.errors
    min_thresholds = row_thresholds - (1 + left.errors) * right.errors.max()
    for start in range(0, len(left_codes), _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        right_start = start * is_same_block
        dot_products = left_codes[rows] @ right_codes[right_start:].T
        dot_products *= right.scales[right_start:]
        if is_same_block:
            dot_products[np.tril_indices(len(dot_products))] = -np.inf
        is_candidate = (
            dot_products.max(axis=1) * left.scales[rows] >= min_thresholds[rows]
        )
        for row in start + np.flatnonzero(is_candidate):
            estimates = dot_products[row - start] * left.scales[row]
            error_margin = (1 + left.errors[row]) * right.errors[right_start:]
            yield row, right_start + np.flatnonzero(
                estimates + error_margin >= row_thresholds[row]
            )


def _link_tile(
    left: SimpleNamespace, right: SimpleNamespace, threshold: float
) -> pa.Table:
    """Return each linked `node` with its link count (`links`) and component `root` in this tile."""
    (left_vectors, left_norms), (right_vectors, right_norms) = _scale_vectors(
        left.vectors
    ), _scale_vectors(right.vectors)
    left_vectors = pad_or_truncate(left_vectors, right_vectors.shape[1])
    nodes = np.concatenate([right.nodes, left.nodes])
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for row, columns in _find_candidate_links(left, right, threshold):
        cosines = (
            right_vectors[columns]
            @ left_vectors[row]
            / (right_norms[columns] * left_norms[row])
        )
        columns = columns[cosines >= threshold]
        if len(columns):
            neighbour_roots = roots[columns]
            if neighbour_roots.min() != neighbour_roots.max():
                roots[np.isin(roots, neighbour_roots)] = neighbour_roots.min()
            roots[len(right_vectors) + row] = neighbour_roots.min()
            link_counts[len(right_vectors) + row] = right.copies[columns].sum()
            link_counts[columns] += left.copies[row]
    has_links = link_counts > 0
    return pa.table(
        [nodes[has_links], link_counts[has_links], nodes[roots[has_links]]],
        _LINK_SCHEMA,
    )
