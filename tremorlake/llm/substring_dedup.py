"""Remove passages that are near-duplicates of an earlier document, using MinHash compact windows.

A window of words is a multiset of shingles. For each of several hash functions, Cartesian trees
group a text's windows into intervals that share a min-hash. Joining those intervals on min-hash
shows which windows collide with another document under enough functions, and only these passages
are co-located (see `routing`). Each window is then paired with the earlier ones that share its
min-hashes, and a pair is a match once the Jaccard similarity of its shingles has been verified.

One verified match is enough, so candidates are checked earliest first and the full list of pairs is
never materialized. When a min-hash has a long posting list, the search falls back to the window's
rarest shingles, at least one of which any similar window must contain (prefix filtering).
"""

import math
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tremorlake.llm.arrays import (
    concat_ranges,
    run_lengths,
    run_starts,
    window_hashes,
    window_sums,
)
from tremorlake.llm.compact_windows import CompactWindows, compact_windows
from tremorlake.llm.repeats import remove_duplicate_spans
from tremorlake.llm.routing import SizeLimits
from tremorlake.llm.strips import Strip
from tremorlake.llm.words import find_word_offsets, hash_words

_HOLDERS_BY_MIN_HASH = 4
_PAIRS_PER_BATCH = 2**15


def remove_similar_passages(
    docs: DataFrame,
    window_words: int = 50,
    shingle_words: int = 5,
    similarity: float = 0.8,
    hashes: int = 8,
    quorum: int = 4,
    sizes: SizeLimits = SizeLimits(),
) -> DataFrame:
    """Remove each window of words that is similar to one in a document with a smaller id.

    Returns every row of `docs` with `removed` (maximal word spans) and `kept` (the remaining text;
    whitespace after a removed span is dropped too). Existing columns with those names are replaced.

    Words are compared exactly, whitespace is ignored, and repeated shingles count. Nothing below
    `similarity` is removed, and a verbatim duplicate is always removed. An inexact match is found
    if `quorum` of its `hashes` min-hashes agree. The defaults give 99% recall at a similarity of
    0.8, regardless of how many other documents contain the shingles. Windows are aligned on a
    shared shingle, so a window with its halves swapped is not treated as a duplicate.

    Passages are matched against the input, not the text left after removal. Null texts and texts
    shorter than a window are unchanged. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching.
    """
    if not (
        1 <= shingle_words <= window_words
        and 0 < similarity <= 1
        and 1 <= quorum <= hashes
    ):
        raise ValueError(
            "Needs shingles within the window, a similarity in (0, 1] and a quorum."
        )
    search = _SimilarWindowSearch(
        window_words, shingle_words, similarity, hashes, quorum
    )
    remaining_text = when(col("text").isNotNull(), col("kept").cast("string"))
    return remove_duplicate_spans(docs, search, sizes).withColumn(
        "kept", remaining_text
    )


@dataclass(frozen=True)
class _SimilarWindowSearch:
    """Near-duplicate search over windows of `width` words."""

    width: int
    shingle_words: int
    similarity: float
    hashes: int
    quorum: int
    symbol_type = np.uint32

    @property
    def crowd_widths(self) -> tuple[int, ...]:
        return self.width, self.shingle_words

    @property
    def shingles(self) -> int:
        """The number of shingles in a window."""
        return self.width - self.shingle_words + 1

    @property
    def overlap(self) -> int:
        """The minimum number of shingles two windows must share to reach the similarity threshold."""
        return math.ceil(
            round(2 * self.shingles * self.similarity / (1 + self.similarity), 9)
        )

    def symbols(self, text: bytes) -> np.ndarray:
        return hash_words(text)

    def trees(self, strip: Strip) -> list[CompactWindows]:
        """Compute the compact windows of `strip` for each hash function."""
        shingle_hashes = window_hashes(strip.symbols, self.shingle_words)
        fragment_bounds = strip.bounds[:-1], strip.bounds[1:] - self.shingle_words + 1
        return [
            compact_windows(shingle_hashes, *fragment_bounds, self.shingles, n)
            for n in range(self.hashes)
        ]

    def signatures(self, strip: Strip) -> CompactWindows:
        return CompactWindows.together(self.trees(strip))

    def repeated(self, strip: Strip) -> np.ndarray:
        return self.repeated_among(strip, strip.window_starts(self.width))

    def repeated_among(self, strip: Strip, starts: np.ndarray) -> np.ndarray:
        # Among identical windows only the first needs a search, since the later ones match it.
        content_hashes = window_hashes(strip.symbols, self.width)[starts]
        _, first_idx, inverse = np.unique(
            content_hashes, return_index=True, return_inverse=True
        )
        matcher = _WindowMatcher(self, strip)
        first_starts = starts[first_idx[inverse]]
        matcher.match(np.sort(starts[first_idx]))
        return starts[
            matcher.is_matched[first_starts]
            | (matcher.doc_ids[starts] > matcher.doc_ids[first_starts])
        ]

    def byte_spans(self, text: bytes, spans: np.ndarray) -> np.ndarray:
        return np.append(find_word_offsets(text)[:, 0], len(text))[spans]


class _WindowMatcher:
    """Matches windows of a strip to similar windows from earlier documents in the same strip."""

    def __init__(self, search: _SimilarWindowSearch, strip: Strip) -> None:
        self._search, self._strip = search, strip
        self.doc_ids = np.repeat(strip.doc_ids, np.diff(strip.bounds))
        self.is_matched = np.zeros(len(strip.symbols), bool)

        # Inverted index: `_holders` concatenates the shingles' posting lists, each earliest first.
        # For each position, `_lists` is the offset of its posting list and `_earlier` is the number
        # of postings from earlier documents.
        shingle_hashes = window_hashes(strip.symbols, search.shingle_words)
        self._holders = np.argsort(shingle_hashes, kind="stable")
        sorted_keys = shingle_hashes[self._holders], self.doc_ids[self._holders]
        self._lists, same_doc_starts = np.empty((2, len(shingle_hashes)), np.int32)
        for column, starts in (
            (self._lists, run_starts(sorted_keys[0])),
            (same_doc_starts, run_starts(*sorted_keys)),
        ):
            column[self._holders] = np.repeat(
                starts, run_lengths(starts, len(shingle_hashes))
            )
        self._earlier = same_doc_starts - self._lists

        # For each window and hash function, the position of its min-hash.
        self._centres = np.zeros((len(shingle_hashes), search.hashes), np.int32)
        for hash_idx, tree in enumerate(search.trees(strip)):
            counts = tree.ends - tree.firsts
            self._centres[concat_ranges(tree.firsts, counts), hash_idx] = np.repeat(
                tree.centres, counts
            )

    def match(self, starts: np.ndarray) -> None:
        """Set `is_matched` for each window at `starts` that has a match in an earlier document."""
        num_shingles = self._search.shingles
        min_overlap = self._search.overlap
        starts = starts[
            window_sums(self._earlier > 0, num_shingles)[starts] >= min_overlap
        ]
        self._try_holders(starts, self._centres[starts], _HOLDERS_BY_MIN_HASH)

        starts = starts[~self.is_matched[starts]]
        starts = starts[
            self._earlier[self._centres[starts]].max(axis=1) > _HOLDERS_BY_MIN_HASH
        ]
        posting_counts = sliding_window_view(self._earlier, num_shingles)[starts]
        max_missing = num_shingles - min_overlap
        rarest = np.argpartition(posting_counts, max_missing, axis=1)[
            :, : max_missing + 1
        ]
        self._try_holders(starts, starts[:, None] + rarest, len(self._holders))

    def _try_holders(
        self, starts: np.ndarray, anchors: np.ndarray, max_postings: int
    ) -> None:
        """Check each window against earlier postings of its `anchors`, doubling the count each round."""
        num_checked = 0
        while len(starts) and num_checked < max_postings:
            step = max(1, num_checked)
            batch_size = max(1, _PAIRS_PER_BATCH // (step * anchors.shape[1]))
            for offset in range(0, len(starts), batch_size):
                batch_anchors = anchors[offset : offset + batch_size]
                counts = np.clip(self._earlier[batch_anchors] - num_checked, 0, step)
                postings = self._holders[
                    concat_ranges(
                        self._lists[batch_anchors].ravel() + num_checked, counts.ravel()
                    )
                ]
                probes = np.repeat(
                    starts[offset : offset + batch_size], counts.sum(axis=1)
                )
                self._verify(
                    probes,
                    self._lined_up(
                        postings, np.repeat(batch_anchors, counts.ravel()) - probes
                    ),
                )
            num_checked += step
            is_pending = ~self.is_matched[starts] & (
                self._earlier[anchors].max(axis=1) > num_checked
            )
            starts = starts[is_pending]
            anchors = anchors[is_pending]

    def _lined_up(self, postings: np.ndarray, anchor_offsets: np.ndarray) -> np.ndarray:
        """Return the window starts `anchor_offsets` before `postings`, clipped to fragment bounds."""
        bounds = self._strip.bounds
        fragment_idx = self._strip.piece_at(postings)
        return np.clip(
            postings - anchor_offsets,
            bounds[fragment_idx],
            bounds[fragment_idx + 1] - self._search.width,
        )

    def _verify(self, probes: np.ndarray, candidates: np.ndarray) -> None:
        distinct_idx = run_starts(probes, candidates)
        pairs = np.array([probes[distinct_idx], candidates[distinct_idx]])
        probe_signatures, candidate_signatures = self._lists[self._centres[pairs]]
        pairs = pairs[
            :,
            (probe_signatures == candidate_signatures).sum(axis=1)
            >= self._search.quorum,
        ]
        multisets = sliding_window_view(self._lists, self._search.shingles)[pairs]
        # Fast path: comparing shingles position by position resolves most pairs without sorting.
        is_similar = (multisets[0] == multisets[1]).sum(axis=1) >= self._search.overlap
        is_similar[~is_similar] = (
            _multiset_intersection_sizes(multisets[:, ~is_similar])
            >= self._search.overlap
        )
        self.is_matched[pairs[0, is_similar]] = True


def _multiset_intersection_sizes(multisets: np.ndarray) -> np.ndarray:
    """Return the row-wise multiset intersection sizes of `multisets[0]` and `multisets[1]`."""
    items = np.sort(multisets).astype(np.int64)
    positions = np.arange(multisets.shape[-1])
    run_offsets = np.maximum.accumulate(
        positions * (np.diff(items, prepend=-1) != 0), axis=-1
    )
    occurrence_keys = items * len(positions) + positions - run_offsets
    return (np.diff(np.sort(np.hstack(occurrence_keys))) == 0).sum(axis=1)
