"""Bin-pack document chunks into fixed-capacity training sequences.

A sequence holds at most two chunks longer than a third of its capacity, so those are paired
greedily: the longest with the longest that still fits. Shorter chunks are then placed by best-fit
decreasing.

Both steps depend only on the histogram of chunk lengths, so they run on that histogram and fill
whole runs of identical sequences at a time. The plan matches what a single machine would produce
for the whole corpus, and its size depends only on the capacity. Each chunk's position is then
derived from its rank among chunks of the same length.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tremorlake.llm.columns import unique_column_name
from tremorlake.operators.ordering import with_exclusive_running_sum
from tremorlake.scratch import staged


class Placement(NamedTuple):
    """An assignment of `pieces` chunks of one `length`, starting at `first_rank`, to sequences.

    Consecutive sequences from `first_sequence` receive `each` chunks, starting at `first_offset`.
    """

    length: int
    first_rank: int
    pieces: int
    each: int
    first_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """A run of `sequences` consecutive sequences starting at `first`, each with `gap` tokens free."""

    gap: int
    first: int
    sequences: int


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` within it.

    Sequences are numbered from 0 and filled contiguously. Every row gets its own position, including
    duplicates. Existing `sequence_id` and `offset` columns are replaced; all others are preserved.
    """
    input_struct = struct("*").alias("whole")
    row_id = monotonically_increasing_id().alias("row")
    staged_chunks = staged(
        chunks.drop("sequence_id", "offset").select(input_struct, row_id)
    )
    staged_chunks = staged_chunks.select(
        "whole.length", "whole.doc_id", "whole.piece", "row", "whole"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged_chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )

    plan = np.array(plan_packing(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements = chunks.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=Placement._fields)
    )
    ranked = with_exclusive_running_sum(
        staged_chunks, ["length"], ["doc_id", "piece", "row"], lit(1), "rank"
    )
    return (
        ranked.join(broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < first_rank + pieces")
        .selectExpr(
            "whole.*",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def pack_with_ids(chunks: DataFrame, capacity: int) -> DataFrame:
    """Apply `pack` to chunks with token `ids`, which bypass ranking and are shuffled only once."""
    join_key = unique_column_name(chunks, "row")
    chunks = chunks.drop("sequence_id", "offset")
    staged_chunks = staged(chunks.withColumn(join_key, monotonically_increasing_id()))
    positions = pack(
        staged_chunks.select(join_key, "doc_id", "piece", "length"), capacity
    )
    # A shuffle hash join built on the narrow position rows avoids sorting the token ids.
    return staged_chunks.join(
        positions.select(join_key, "sequence_id", "offset").hint("shuffle_hash"),
        join_key,
    ).drop(join_key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per `sequence_id` with `doc_ids`, `offsets` and `ids`."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute chunk placements from a histogram of chunk lengths.

    Each length adds at most three runs of sequences, and a run has one placement for each length
    in it. This gives roughly ten thousand placements for a capacity of 4096, regardless of counts.
    """
    planner = _PackingPlanner(histogram, capacity)
    planner.match([length for length in sorted(histogram) if 3 * length > capacity])
    for length in sorted(histogram, reverse=True):
        planner.best_fit(length)
    return planner.placements


class _PackingPlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._left = Counter(histogram)
        self._capacity, self._opened = capacity, 0
        self._runs: list[_SequenceRun] = []

    def match(self, lengths: list[int]) -> None:
        """Open a sequence for each pair or unpaired chunk. `lengths` must be in ascending order."""
        while lengths:
            longest = lengths[-1]
            candidate_count = len(lengths) - (self._left[longest] == 1)
            fit_count = bisect_right(
                lengths, self._capacity - longest, hi=candidate_count
            )
            length_counts = Counter(
                [longest, lengths[fit_count - 1]] if fit_count else [longest]
            )
            run = self._open(
                min(
                    self._left[length] // count
                    for length, count in length_counts.items()
                )
            )
            for length, count in length_counts.items():
                run = self._put(run, length, count)
                if not self._left[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self._runs, run)

    def best_fit(self, length: int) -> None:
        """Place the remaining chunks of `length` in the smallest gaps that fit, or new sequences."""
        while remaining := self._left[length]:
            best_fit_idx = bisect_left(self._runs, (length,))
            if best_fit_idx < len(self._runs):
                run = self._runs.pop(best_fit_idx)
            else:
                run = self._open(max(1, remaining // (self._capacity // length)))
            # The chosen gap remains the best fit as long as another chunk of this length fits.
            per_sequence = min(run.gap // length, remaining)
            filled = min(run.sequences, remaining // per_sequence)
            insort(
                self._runs,
                self._put(run._replace(sequences=filled), length, per_sequence),
            )
            if filled < run.sequences:
                insort(
                    self._runs,
                    _SequenceRun(run.gap, run.first + filled, run.sequences - filled),
                )

    def _open(self, sequence_count: int) -> _SequenceRun:
        self._opened += sequence_count
        return _SequenceRun(
            self._capacity, self._opened - sequence_count, sequence_count
        )

    def _put(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        rank = self._histogram[length] - self._left[length]
        chunk_count = run.sequences * per_sequence
        offset = self._capacity - run.gap
        self.placements.append(
            Placement(length, rank, chunk_count, per_sequence, run.first, offset)
        )
        self._left[length] -= chunk_count
        return run._replace(gap=run.gap - per_sequence * length)
