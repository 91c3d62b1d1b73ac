"""Concatenate fragments of many documents into one array for vectorized search."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import zstandard

from tremorlake.llm.arrays import from_blob, concat_ranges, to_blob


class DocumentFragment(NamedTuple):
    """A contiguous slice of a document's `symbols`, starting at symbol index `offset`."""

    doc_id: int
    text_hash: int
    offset: int
    symbols: np.ndarray


class Strip(NamedTuple):
    """A ragged array of document fragments.

    Fragment `i` is `symbols[bounds[i] : bounds[i + 1]]`, from document `doc_ids[i]`.
    """

    symbols: np.ndarray
    bounds: np.ndarray
    doc_ids: np.ndarray
    text_hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, fragments: Sequence[DocumentFragment]) -> "Strip":
        """Concatenate one or more `fragments` in the given order."""
        *metadata, symbols = zip(*fragments)
        bounds = np.cumsum([0, *map(len, symbols)])
        return cls(np.concatenate(symbols), bounds, *np.array(metadata, np.int64))

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "Strip":
        """Deserialize a strip produced by `to_bytes`."""
        return cls(**vars(from_blob(zstandard.decompress(serialized))))

    def to_bytes(self) -> bytes:
        """Serialize the strip with Zstandard compression."""
        return zstandard.compress(to_blob(**self._asdict()), level=3)

    def piece_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the fragment containing each position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start of every window of `width` symbols that fits within one fragment."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(0, np.diff(self.bounds) - width + 1)
        )

    def sections(self, size: int) -> Iterator[tuple[int, "Strip"]]:
        """Yield (start position, section) pairs of about `size` symbols, keeping fragments intact."""
        split_points = np.unique(self.piece_at(np.arange(0, len(self.symbols), size)))
        for start, end in zip(split_points, [*split_points[1:], len(self.doc_ids)]):
            bounds = self.bounds[start : end + 1]
            metadata = (column[start:end] for column in self[2:])
            yield bounds[0], Strip(
                self.symbols[bounds[0] : bounds[-1]], bounds - bounds[0], *metadata
            )
