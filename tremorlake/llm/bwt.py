"""Build Burrows-Wheeler transforms (BWTs) of small shards and merge them without a suffix re-sort.

The merge maintains an interleave: the merged order of all shards' rows. If the rows are sorted by
their first h bytes, one stable radix sort pass on the last column sorts them by h + 1 bytes (Holt
and McMillan, "Merging of multi-string BWTs with applications", 2014). The pass in which two
adjacent rows first differ gives their longest common prefix (LCP) length (Egidi and Manzini,
"Lightweight BWT and LCP merging via the Gap algorithm", 2017).

Each shard is treated as a cyclic string, so no byte value is reserved as a sentinel.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# At this shard size, three ranks and a position fit in one 64-bit sort key.
_RANK_BITS = np.uint64(16)
SHARD_BYTES = 2**14


class BwtResult(NamedTuple):
    """The start offsets (`starts`) and final bytes (`last`) of a shard's sorted rotations."""

    starts: np.ndarray
    last: np.ndarray


def transform(text: np.ndarray, depth: int) -> BwtResult:
    """Compute the BWT of up to `SHARD_BYTES` bytes, sorting by at least the first `depth` bytes."""
    positions = np.arange(len(text), dtype=np.uint64)
    ranks = text.astype(np.uint64)
    ranks = ranks << np.uint64(8) | np.roll(ranks, -1)
    prefix_length = 2
    while True:
        keys = ranks
        for part in (
            np.roll(ranks, -prefix_length),
            np.roll(ranks, -2 * prefix_length),
            positions,
        ):
            keys = keys << _RANK_BITS | part
        keys.sort()
        starts = keys.astype(np.uint16).astype(np.intp)
        prefix_length = 3 * prefix_length
        if prefix_length >= depth:
            return BwtResult(starts, text[starts - 1])
        prefixes = keys >> _RANK_BITS
        ranks[starts] = np.cumsum(np.diff(prefixes, prepend=prefixes[:1]) != 0)


def merge(
    last_columns: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge BWTs using only their last columns, ordering rows by their first `depth` bytes.

    Returns the interleave, as row indices into the concatenated shards, and the LCP array: the
    length of each row's common prefix with the previous row, capped at `depth`.
    """
    last_bytes = np.concatenate(last_columns)
    # Pack each row's last byte into the low 8 bits and its within-shard LF mapping above them.
    packed_lf = np.empty(len(last_bytes), np.int64)
    row_offset = 0
    for column in last_columns:
        rows = np.arange(row_offset, row_offset + len(column))
        packed_lf[row_offset + np.argsort(column, kind="stable")] = rows << 8
        row_offset += len(column)
    packed_lf |= last_bytes

    same_first_byte = np.diff(np.sort(last_bytes, kind="stable")) == 0
    interleave = np.arange(len(last_bytes))
    interval_ids = np.zeros(len(last_bytes), np.int32)
    lcp = np.zeros(len(last_bytes), np.min_scalar_type(depth))
    interleaved_lf = np.empty_like(packed_lf)
    source_interval_ids = np.empty_like(interval_ids)
    for _ in range(depth):
        # Indices are always in range; `clip` only lets NumPy write to `out` without buffering.
        packed_lf.take(interleave, out=interleaved_lf, mode="clip")
        sort_order = np.argsort(interleaved_lf.astype(np.uint8), kind="stable")
        interleaved_lf.take(sort_order, out=interleave, mode="clip")
        interleave >>= 8
        interval_ids.take(sort_order, out=source_interval_ids, mode="clip")
        same_prefix = (
            source_interval_ids[1:] == source_interval_ids[:-1]
        ) & same_first_byte
        if not same_prefix.any():
            break
        lcp[1:] += same_prefix.view(np.uint8)
        interval_ids[1:] = ~same_prefix
        np.cumsum(interval_ids, dtype=np.int32, out=interval_ids)
    return interleave, lcp
