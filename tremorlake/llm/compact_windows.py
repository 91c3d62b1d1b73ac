"""Compact windows: a three-integer encoding of all subsequences of a text that share a min-hash.

In the Cartesian tree over a text's token hashes, the root is the token with the minimum hash, and
the intervals to its left and right are its subtrees. Every subsequence that contains a node and
lies within the node's interval has that node's hash as its minimum. Intervals shorter than the
window size are not split further, which leaves about 2n / (t + 1) nodes for n tokens and window
size t (Peng, Wang and Deng, "Near-duplicate sequence search at scale for large language model
memorization evaluation", 2023).
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from tremorlake.llm.arrays import GOLDEN_RATIO, hash_integers


class CompactWindows(NamedTuple):
    """Groups of windows that start in [`firsts`, `ends`) and have their min-hash token at
    `centres`. `signatures` identify that token and the hash function."""

    signatures: np.ndarray
    centres: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray

    @classmethod
    def together(cls, parts: Iterable["CompactWindows"]) -> "CompactWindows":
        """Concatenate the windows of all `parts`."""
        return cls(*map(np.concatenate, zip(*parts)))

    def moved(self, offset: int) -> "CompactWindows":
        """Return the windows with all positions shifted forward by `offset` tokens."""
        return CompactWindows(
            self.signatures, *(column + offset for column in self[1:])
        )

    def only(self, indexer: np.ndarray) -> "CompactWindows":
        """Select windows by boolean mask or index array."""
        return CompactWindows(*(column[indexer] for column in self))

    def depth(self, size: int) -> np.ndarray:
        """Count the [`firsts`, `ends`) intervals that cover each of `size` positions."""
        deltas = np.zeros(size + 1, np.int16)
        np.add.at(deltas, self.firsts, np.int16(1))
        np.add.at(deltas, self.ends, np.int16(-1))
        return np.cumsum(deltas[:-1], dtype=np.int16)


def compact_windows(
    tokens: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    window_size: int,
    function: int = 0,
) -> CompactWindows:
    """Compute the compact windows of `window_size` tokens for each text `tokens[start:end]`.

    `tokens` are 64-bit hashes, and `function` is the index of the hash function that orders them.
    Texts must be sorted by position and must not overlap. Each sliding window belongs to exactly
    one compact window.
    """
    salt = hash_integers(np.array([function]))[0]
    # The low bits of a key hold its position, permuted so that equal tokens give a balanced tree.
    modulus = 1 << len(tokens).bit_length()
    mask = np.uint64(modulus - 1)
    multiplier = GOLDEN_RATIO * modulus >> 64 | 1
    keys = np.arange(len(tokens) + 1, dtype=np.uint64) * np.uint64(multiplier) & mask
    keys[:-1] |= tokens * (salt | np.uint64(1)) & ~mask
    mod_inverse = np.uint64(pow(multiplier, -1, modulus))

    nodes = [np.empty((0, 3), np.int64)]
    intervals = np.column_stack([starts, ends])
    while len(
        intervals := intervals.compress(
            intervals[:, 1] - intervals[:, 0] >= window_size, axis=0
        )
    ):
        min_keys = np.minimum.reduceat(keys[: intervals[-1, 1] + 1], intervals.ravel())[
            ::2
        ]
        left, right = intervals.T
        centre = (min_keys * mod_inverse & mask).astype(np.int64)
        nodes.append(np.column_stack([left, centre, right]))
        intervals = np.column_stack([left, centre, centre + 1, right]).reshape(-1, 2)

    left, centre, right = np.concatenate(nodes).T
    min_starts = np.maximum(left, centre - window_size + 1)
    max_starts = np.minimum(centre, right - window_size)
    return CompactWindows(
        hash_integers(tokens[centre] ^ salt), centre, min_starts, max_starts + 1
    )
