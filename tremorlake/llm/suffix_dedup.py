"""Exact substring deduplication using merged Burrows-Wheeler transforms.

A single transform of the whole corpus would need one shuffle per byte of depth. Suffixes are
therefore partitioned first so that those with a long common prefix stay together: identical
strings have the same minimizer (the substring with the smallest hash), and `routing` sends passages
that share one to the same bucket. Each bucket is split into shards, whose transforms are merged by
interleave refinement. Rows with a long enough common prefix then form an LCP interval, in which
every suffix that is not from the interval's earliest document is a duplicate.

Hashes are only used to select candidates. Equality is determined by comparing bytes.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tremorlake.llm import bwt
from tremorlake.llm.arrays import run_lengths, run_starts, window_hashes
from tremorlake.llm.compact_windows import CompactWindows, compact_windows
from tremorlake.llm.repeats import remove_duplicate_spans
from tremorlake.llm.routing import SizeLimits
from tremorlake.llm.strips import Strip

# The merge scans a bucket once per byte of depth, so a bucket should fit in the CPU cache.
DEFAULT_SIZES = SizeLimits(bucket_symbols=2**16)


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 50, sizes: SizeLimits = DEFAULT_SIZES
) -> DataFrame:
    """Remove substrings of at least `min_bytes` that also occur in a document with a smaller id.

    Returns every row of `docs` with `removed` (maximal byte spans) and `kept` (the remaining bytes,
    which may begin or end mid-character). Existing columns with those names are replaced.

    Substrings are matched against the input, not the text left after removal, and never span
    documents. A null text is treated as empty. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching.
    """
    if not 1 <= min_bytes <= bwt.SHARD_BYTES // 2:
        raise ValueError(f"min_bytes must be between 1 and {bwt.SHARD_BYTES // 2}.")
    return remove_duplicate_spans(docs, _ExactSubstringSearch(min_bytes), sizes)


@dataclass(frozen=True)
class _ExactSubstringSearch:
    """Exact duplicate search over substrings of `width` bytes."""

    width: int
    symbol_type = np.uint8
    quorum = 1

    @property
    def crowd_widths(self) -> tuple[int, ...]:
        return (self.width,)

    def symbols(self, text: bytes) -> np.ndarray:
        return np.frombuffer(text, np.uint8)

    def signatures(self, strip: Strip) -> CompactWindows:
        # Shorter minimizers would match by chance, and longer ones change more often between windows.
        minimizer_width = (self.width + 1) // 2
        starts = strip.bounds[:-1]
        ends = strip.bounds[1:] - minimizer_width + 1
        hashes = window_hashes(strip.symbols, minimizer_width)
        return compact_windows(hashes, starts, ends, self.width - minimizer_width + 1)

    def repeated(self, strip: Strip) -> np.ndarray:
        # Shards overlap so that every substring is fully contained in the shard where it starts.
        stride = bwt.SHARD_BYTES - self.width + 1
        positions, last_columns = [], []
        for offset in range(0, len(strip.symbols), stride):
            shard = bwt.transform(
                strip.symbols[offset : offset + bwt.SHARD_BYTES], self.width
            )
            positions.append(np.where(shard.starts < stride, offset + shard.starts, -1))
            last_columns.append(shard.last)
        interleave, lcp = bwt.merge(last_columns, self.width)

        is_window_start = np.zeros(len(strip.symbols) + 1, bool)
        is_window_start[strip.window_starts(self.width)] = True
        suffixes = np.concatenate(positions)[interleave]
        is_valid = is_window_start[suffixes]
        suffixes = suffixes[is_valid]
        intervals = run_starts(np.cumsum(lcp < self.width)[is_valid])
        doc_ids = np.repeat(strip.doc_ids, np.diff(strip.bounds))[suffixes]
        min_doc_ids = np.minimum.reduceat(doc_ids, intervals)
        return np.sort(
            suffixes[
                doc_ids > np.repeat(min_doc_ids, run_lengths(intervals, len(doc_ids)))
            ]
        )

    def byte_spans(self, text: bytes, spans: np.ndarray) -> np.ndarray:
        return spans
