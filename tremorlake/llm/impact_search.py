"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

Each index shard quantises its vector components to a few impact levels. Rows with the same impact
in a dimension form a posting segment, and segments are stored by descending absolute impact. A
search adds the segments to its accumulators in order. Each row's residual (its unread postings plus
the quantisation error) has a known norm, which gives upper and lower bounds on the row's true score
by the Cauchy-Schwarz inequality. A query terminates early once those bounds prove that all but a
few rows fall below its k-th score, and the remaining candidates are rescored exactly.

Every query block is searched against every shard, so the cost is proportional to queries times rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    expr,
    floor,
    lit,
    row_number,
    transform,
)

from tremorlake.llm.arrays import run_starts, to_blob
from tremorlake.llm.vectors import (
    to_padded_matrix,
    block_count,
    pack_into_blocks,
    is_finite_vector,
    map_block_pairs,
    pad_or_truncate,
)
from tremorlake.scratch import staged, stage_and_count

IMPACT_LEVELS = 32

_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
# Below this squared norm, the inner product of two vectors cannot overflow 64 bits.
_MAX_SQUARED_LENGTH = 2.0**61
_QUERIES_PER_BATCH = 256
_PAIRS_PER_BATCH = 2**14
# Rescoring this fraction of a shard costs about as much as reading one more impact level.
_RESCORE_FRACTION = 1 / 32
# A generous bound on double-precision rounding error, relative to the product of two vector norms.
_ROUNDING_TOLERANCE = 1e-9


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `vector`, quantising each `embedding` component x to floor(`scale` * x).

    Rows are dropped if their id or vector is null, a component is null or not finite, or the norm
    is so large that scores could overflow 64 bits. Rows are deduplicated by id, keeping the
    lexicographically greatest vector.
    """
    embedding = col("embedding").cast("array<double>")
    squared_norm = aggregate(
        embedding, lit(0.0), lambda acc, value: acc + value * value
    )
    is_valid = is_finite_vector(embedding) & (
        squared_norm * scale**2 < _MAX_SQUARED_LENGTH
    )
    vector = transform(embedding, lambda value: floor(value * scale))
    valid_rows = embeddings.filter(is_valid & col("vec_id").isNotNull())
    return valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


@dataclass(frozen=True)
class ImpactIndex:
    """A materialised index of `shard_count` shards that can be reused across searches."""

    shards: DataFrame
    shard_count: int

    @classmethod
    def build(cls, vectors: DataFrame, rows_per_shard: int = 4096) -> "ImpactIndex":
        """Build an index over `vectors`, as returned by `quantise_embeddings`."""
        vectors, row_count = stage_and_count(vectors.select("vec_id", "vector"))
        shard_count = block_count(row_count, rows_per_shard)
        return cls(
            staged(pack_into_blocks(vectors, "vec_id", shard_count, _index_shard)),
            shard_count,
        )

    def search(
        self, queries: DataFrame, k: int, queries_per_block: int = 8192
    ) -> DataFrame:
        """Return the top `k` rows for each query as `query_id`, `rank`, `vec_id` and `score`.

        Self-matches are excluded and ties go to the smaller id. A query returns fewer than `k` rows
        only if the index has no more. Vectors of different dimensions are treated as zero-padded.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        queries, query_count = stage_and_count(queries.select("vec_id", "vector"))
        query_block_count = block_count(query_count, queries_per_block)
        blocks = pack_into_blocks(
            queries, "vec_id", query_block_count, _serialise_query_block
        )
        hits = map_block_pairs(
            self.shards.withColumn(
                "partners", expr(f"sequence(0L, {query_block_count - 1})")
            ),
            blocks.withColumn(
                "partners", expr(f"sequence(0L, {self.shard_count - 1})")
            ),
            partial(_search_shard, k=k),
            _HIT_SCHEMA,
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= k)


def _serialise_query_block(table: pa.Table) -> bytes:
    return to_blob(
        ids=table["vec_id"].to_numpy(),
        vectors=_downcast_integers(to_padded_matrix(table["vector"])),
    )


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast integers to the smallest signed dtype that holds them."""
    return values.astype(np.min_scalar_type(-int(np.abs(values).max(initial=0)) - 1))


def _index_shard(table: pa.Table) -> bytes:
    vectors = to_padded_matrix(table["vector"])
    step = block_count(int(np.abs(vectors).max()), IMPACT_LEVELS)
    quantised = np.sign(vectors) * ((np.abs(vectors) + step // 2) // step * step)
    rows, dimensions = np.nonzero(quantised)
    impacts = quantised[rows, dimensions]
    order = np.lexsort((impacts, dimensions, -np.abs(impacts)))
    rows = rows[order]
    dimensions = dimensions[order]
    impacts = impacts[order]
    segment_starts = run_starts(impacts, dimensions)
    level_starts = run_starts(np.abs(impacts[segment_starts]))
    # Compute each row's residual norm before the first impact level and after every level.
    thresholds = [np.inf, *np.abs(impacts[segment_starts[level_starts]])]
    residual_norms = [
        np.linalg.norm(vectors - quantised * (np.abs(quantised) >= threshold), axis=1)
        for threshold in thresholds
    ]
    return to_blob(
        ids=table["vec_id"].to_numpy(),
        vectors=_downcast_integers(vectors),
        postings=_downcast_integers(rows),
        segment_bounds=np.append(segment_starts, len(rows)),
        dimensions=dimensions[segment_starts],
        impacts=impacts[segment_starts],
        level_ends=np.append(level_starts, len(segment_starts)),
        untold=np.nextafter(np.array(residual_norms, np.float32), np.float32(np.inf)),
    )


def _search_shard(shard: SimpleNamespace, block: SimpleNamespace, k: int) -> pa.Table:
    """Return the top `k` rows of `shard` for each query in `block`."""
    hits = []
    for start in range(0, len(block.ids), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        query_ids = block.ids[batch]
        queries = pad_or_truncate(block.vectors[batch], shard.vectors.shape[1]).astype(
            np.int64
        )
        for query_idx, row_idx in _find_top_k_candidates(shard, query_ids, queries, k):
            scores = np.empty(len(row_idx), np.int64)
            for pair_start in range(0, len(row_idx), _PAIRS_PER_BATCH):
                pairs = slice(pair_start, pair_start + _PAIRS_PER_BATCH)
                scores[pairs] = (
                    queries[query_idx[pairs]] * shard.vectors[row_idx[pairs]]
                ).sum(axis=1)
            order = np.lexsort((row_idx, -scores, query_idx))
            rank = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            top_k = order[rank < k]
            hits.append(
                pa.table(
                    [
                        query_ids[query_idx[top_k]],
                        shard.ids[row_idx[top_k]],
                        scores[top_k],
                    ],
                    _HIT_SCHEMA,
                )
            )
    return pa.concat_tables(hits)


def _find_top_k_candidates(
    shard: SimpleNamespace, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and row indices of pairs not pruned by the bounds, as queries terminate."""
    query_norms = np.linalg.norm(queries, axis=1)
    max_row_norm = float(shard.untold[0].max())
    score_dtype = (
        np.int32 if 2 * max_row_norm * max(1, query_norms.max()) < 2**31 else np.int64
    )
    active = np.arange(len(query_ids))
    weights = np.ascontiguousarray(queries.T, score_dtype)
    partial_scores = np.zeros((len(shard.ids), len(query_ids)), score_dtype)
    postings = shard.postings.astype(np.intp)
    segments_read = 0
    for level_end, residual_norms in zip(shard.level_ends, shard.untold):
        for segment in range(segments_read, level_end):
            rows = postings[
                shard.segment_bounds[segment] : shard.segment_bounds[segment + 1]
            ]
            partial_scores[rows] += weights[shard.dimensions[segment]] * int(
                shard.impacts[segment]
            )
        segments_read = level_end
        is_last = level_end == shard.level_ends[-1]
        # Skip the termination check while large residuals make the bounds too loose to be useful.
        if not is_last and residual_norms.mean() > shard.untold[0].mean() / 8:
            continue

        margins = np.outer(
            residual_norms.astype(np.float64) + _ROUNDING_TOLERANCE * max_row_norm,
            query_norms[active],
        )
        is_not_self = shard.ids[:, None] != query_ids[active]
        lower_bounds = np.where(is_not_self, partial_scores - margins, -np.inf)
        threshold = (
            np.partition(lower_bounds, -k, axis=0)[-k]
            if len(lower_bounds) >= k
            else -np.inf
        )
        is_candidate = (partial_scores + margins >= threshold) & is_not_self
        is_done = is_last | (
            is_candidate.sum(axis=0) <= max(k, _RESCORE_FRACTION * len(is_candidate))
        )
        row_idx, query_idx = np.nonzero(is_candidate & is_done)
        yield active[query_idx], row_idx
        if is_done.all():
            return
        active = active[~is_done]
        weights = weights.compress(~is_done, axis=1)
        partial_scores = partial_scores.compress(~is_done, axis=1)
