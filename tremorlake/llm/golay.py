"""Fuzzy hashing with the binary Golay code.

The code is perfect: every 23-bit word lies within 3 bits of exactly one of its 4096 codewords.
For two words at Hamming distance at most 2, some intermediate word is within 1 bit of both, so its
codeword is within 4 bits of both. Every word has one or six codewords within that radius, and their
12-bit indices are its hash keys (Berkovich and El-Qawasmeh, "Reversing the error-correction scheme
for a fault-tolerant indexing", 2000).
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
TOLERATED_ERRORS = 2

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_LIST_RADIUS = 4
_LIST_LENGTH = 6


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_error_patterns() -> np.ndarray:
    """Build a table of each syndrome's error patterns of up to 4 bits, repeated to fill the row."""
    bits = [1 << bit for bit in range(WORD_BITS)]
    weights = range(_LIST_RADIUS + 1)
    patterns = np.array(
        [sum(subset) for weight in weights for subset in combinations(bits, weight)]
    )
    syndromes = _compute_syndromes(patterns)
    counts = np.bincount(syndromes)[:, None]
    offsets = np.cumsum(counts, axis=0) - counts
    return patterns[np.argsort(syndromes, kind="stable")][
        offsets + np.arange(_LIST_LENGTH) % counts
    ]


_ERROR_PATTERNS = _build_error_patterns()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return one row per 23-bit word with the indices of codewords within 4 bits, nearest first.

    If a word has only one such codeword, its index is repeated six times.
    """
    return (words[:, None] ^ _ERROR_PATTERNS[_compute_syndromes(words)]) >> _CHECK_BITS
