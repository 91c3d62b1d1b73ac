"""Executor-side word utilities for UTF-8 text. Words are delimited by ASCII whitespace."""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

WHITESPACE_BYTES = b" \t\n\v\f\r"

# Long texts are split into words in slices of about this many bytes to bound memory usage.
_SLICE_BYTES = 2**18
_WHITESPACE_PATTERN = re.compile(rb"\s")


def iter_binary_values(texts: pa.Array) -> Iterator[bytes]:
    """Iterate lazily over the values of a binary Arrow array."""
    return (text.as_py() for text in texts)


def iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Yield the words of `text` in order, in batches of bounded size."""
    start = 0
    while delimiter := _WHITESPACE_PATTERN.search(text, start + _SLICE_BYTES):
        yield text[start : delimiter.start()].split()
        start = delimiter.end()
    yield text[start:].split()


def count_words(text: bytes) -> int:
    """Return the number of words in `text`."""
    return sum(map(len, iter_word_batches(text)))


def hash_words(text: bytes) -> np.ndarray:
    """Return a 32-bit hash of each word in `text`."""
    return np.fromiter(
        map(xxh32_intdigest, chain.from_iterable(iter_word_batches(text))), np.uint32
    )


def find_word_offsets(text: bytes) -> np.ndarray:
    """Return the `[start, end)` byte offsets of the words in `text`, one row per word."""
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(WHITESPACE_BYTES)] = False
    word_mask = is_word_byte[np.frombuffer(text, np.uint8)]
    return np.flatnonzero(np.diff(word_mask, prepend=False, append=False)).reshape(
        -1, 2
    )
