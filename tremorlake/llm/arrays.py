"""Small numpy helpers for the work inside a task."""

import io
from types import SimpleNamespace

import numpy as np

# The odd 64-bit constants of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each start, that many consecutive numbers from it on, all in one array."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which any of `keys` takes a new value."""
    is_new = np.zeros(len(keys[0]), bool)
    is_new[:1] = True
    for key in keys:
        is_new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_new)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """The lengths of the runs that begin at `starts` and together fill `total` positions."""
    return np.diff(starts, append=total)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each whole number. Different numbers get different hashes."""
    mixed = values.astype(np.uint64) + np.uint64(GOLDEN_RATIO)
    for factor in _HASH_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(30)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of `width` consecutive `values`, built by doubling."""
    hashes, covered = values.astype(np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        left = hashes[:-step] * np.uint64(_HASH_MULTIPLIERS[0] + 2 * covered)
        left ^= left >> np.uint64(29)
        left += hashes[step:]
        hashes, covered = left, covered + step
    hashes *= np.uint64(GOLDEN_RATIO)
    return hashes


def window_sums(values: np.ndarray, width: int) -> np.ndarray:
    """The sum of each run of `width` consecutive `values`."""
    totals = np.concatenate([[0], np.cumsum(values)])
    return totals[width:] - totals[:-width]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite half-open spans, given in order of their starts, that overlap or touch.

    Returns the index of the first span of each union, and the end of that union.
    """
    if not len(starts):
        return np.empty(0, np.int64), ends
    reach = np.maximum.accumulate(ends)
    firsts = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return firsts, np.maximum.reduceat(ends, firsts)


def to_blob(**arrays: np.ndarray) -> bytes:
    """Named arrays as one value of a binary column."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def from_blob(blob: bytes) -> SimpleNamespace:
    """The arrays that `to_blob` was given, as attributes."""
    with np.load(io.BytesIO(blob)) as arrays:
        return SimpleNamespace(**arrays)
