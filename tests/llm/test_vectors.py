"""Test top-k search and cosine similarity clustering against brute-force pairwise dot products."""

import math

import numpy as np
import pytest

from tests.llm.support import embeddings, reference_component_ids, run_reference_sql
from tests.support.compare import assert_same_rows
from tremorlake.llm import queries
from tremorlake.llm.embedding_dedup import cluster_by_cosine_similarity
from tremorlake.llm.impact_search import ImpactIndex, quantise_embeddings
from tremorlake.llm.tables import read_table

INVALID_VECTORS = [
    (5000, None),
    (5001, [1.0, None]),
    (5002, [math.nan, 1.0]),
    (5003, [-math.inf, 0.0]),
]


def to_padded_matrix(rows):
    """Return the vectors as a zero-padded float64 matrix, along with a mask of valid rows."""
    valid_mask = [
        v is not None and all(x is not None and math.isfinite(x) for x in v)
        for _, v, *_ in rows
    ]
    matrix = np.zeros((len(rows), max(len(row[1] or ()) for row in rows)))
    for i in np.flatnonzero(valid_mask):
        matrix[i, : len(rows[i][1])] = np.float32(rows[i][1])
    return matrix, np.array(valid_mask)


def reference_top_k(rows, k):
    matrix, valid_mask = to_padded_matrix(rows)
    ids = np.array([row[0] for row in rows])[valid_mask]
    quantised = np.floor(256 * matrix[valid_mask]).astype(int)
    for query_id, scores in zip(ids.tolist(), (quantised @ quantised.T).tolist()):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in zip(ids.tolist(), scores)
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1)
        )


def reference_groups(rows, threshold):
    matrix, _ = to_padded_matrix(rows)
    norms = np.linalg.norm(matrix, axis=1)
    norm_products = np.outer(norms, norms)
    adjacency = (
        (matrix @ matrix.T >= threshold * norm_products)
        & (norm_products > 0)
        & ~np.eye(len(rows), dtype=bool)
    )
    ids = [row[0] for row in rows]
    groups = zip(
        ids, adjacency.sum(axis=1).tolist(), reference_component_ids(ids, adjacency)
    )
    return [
        (vec_id, degree, group_id, vec_id is not None and vec_id == group_id)
        for vec_id, degree, group_id in groups
    ]


def search_all(spark, rows, k, rows_per_shard=4096):
    vectors = quantise_embeddings(embeddings(spark, rows))
    return ImpactIndex.build(vectors, rows_per_shard).search(vectors, k, 300).collect()


@pytest.mark.parametrize(
    ("spread", "rows_per_shard"), [(0.2, 4096), (0.004, 150), (3000.0, 400)]
)
def test_top_k_handles_ties_zero_vectors_and_mixed_dimensions(
    spark, spread, rows_per_shard
):
    samples = np.random.default_rng(0).normal(0, spread, (700, 12)).tolist()
    vectors = [
        *samples,
        *[samples[0]] * 60,
        [0.0] * 12,
        [],
        samples[1][:3],
        [*samples[2], spread],
    ]
    rows = [*enumerate(vectors, -20), *INVALID_VECTORS]
    assert_same_rows(
        search_all(spark, rows, 5, rows_per_shard), reference_top_k(rows, 5)
    )


def test_top_k_handles_fewer_than_k_rows_and_null_or_duplicate_ids(spark):
    rows = [
        (1, [1.0]),
        (1, [1.0]),
        (1, [-1.0]),
        (2, [-0.5]),
        (None, [1.0]),
        (3, [3e38]),
    ]
    assert_same_rows(
        search_all(spark, rows, 5, 1), [(1, 1, 2, -32768), (2, 1, 1, -32768)]
    )


@pytest.mark.parametrize(
    ("threshold", "rows_per_block"), [(0.95, 8192), (0.95, 90), (0.6, 200)]
)
def test_clusters_match_reference_near_similarity_threshold(
    spark, threshold, rows_per_block
):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 16))
    vectors = (
        centroids[rng.integers(40, size=400)] + rng.normal(0, 0.25, (400, 16))
    ).tolist()
    vectors += (centroids[0] + rng.normal(0, 0.01, (150, 16))).tolist() + [
        vectors[0]
    ] * 50
    for plane, cosine in enumerate([threshold - 1e-6, threshold + 1e-6]):
        padding = [0.0] * (16 + 2 * plane)
        vectors += [
            [*padding, 1e30],
            [*padding, cosine * 1e-30, math.sqrt(1 - cosine**2) * 1e-30],
        ]
    rows = [
        *enumerate(vectors),
        *INVALID_VECTORS,
        *INVALID_VECTORS,
        (-1, [0.0]),
        (-2, [0.0]),
        (-3, []),
    ]
    rows += [(None, vectors[5]), (None, None), (7, vectors[7]), (7, vectors[8])]
    actual = cluster_by_cosine_similarity(
        embeddings(spark, rows), threshold, rows_per_block
    ).collect()
    assert_same_rows(actual, reference_groups(rows, threshold))


def test_handles_empty_input(spark):
    assert not search_all(spark, [], 5)
    assert not cluster_by_cosine_similarity(embeddings(spark, [])).collect()


def test_vector_queries_match_reference_on_sample_data(spark, large_data):
    hits = queries.top_inner_products(spark, large_data).collect()
    assert_same_rows(
        hits, run_reference_sql("top_inner_products", large_data, "embeddings")
    )
    expected_groups = reference_groups(
        read_table(spark, large_data, "embeddings").collect(), 0.95
    )
    assert_same_rows(
        queries.embedding_groups(spark, large_data).collect(), expected_groups
    )
