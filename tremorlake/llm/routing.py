"""Assign routing keys that co-locate the candidate duplicate passages of a corpus.

Duplicate windows share signatures. A counting pass (see `census`) finds, for every block of text,
which of its signatures are shared and where each first occurs. That first occurrence determines the
routing key (`place`). The windows of a copied passage all get the same key, so the passage is
shuffled as one row, and text with no shared signatures is not routed at all.

A signature can be too frequent for one group (a hot key). Its windows are deferred to a second pass
with finer signatures, including each window's full content. There, a group that is still too large
is salted into subgroups (`room`), and the passage of the first occurrence is replicated to each.

This handles exact duplicates, but a near-duplicate's only match may be in another subgroup. Windows
of hot shingles that have not been removed therefore become probes. Each is compared with every
distinct window containing one of its rarest shingles, as any match must (prefix filtering).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exists,
    explode,
    expr,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tremorlake.llm import census
from tremorlake.llm.arrays import (
    merge_spans,
    run_lengths,
    run_starts,
    hash_integers,
    window_hashes,
)
from tremorlake.llm.census import MESSAGE_SCHEMA, SignatureCounter
from tremorlake.llm.columns import document_key, text_bytes
from tremorlake.llm.compact_windows import CompactWindows
from tremorlake.llm.strips import DocumentFragment, Strip
from tremorlake.llm.words import iter_binary_values
from tremorlake.operators.joins import broadcast_if_small
from tremorlake.scratch import Workspace
from tremorlake.session import get_shuffle_partitions

# A null `place` defers a passage to the second pass. A null `room` replicates it to all subgroups.
_PASSAGE_SCHEMA = pa.schema(
    {
        "place": pa.int64(),
        "room": pa.int64(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "offset": pa.int64(),
        "symbols": pa.binary(),
    }
)
_ALL_SUBGROUPS = -1
# Sentinel `room` values that mark probes and their candidates for `route_deferred_passages`.
_SEEKER, _PARTNER = -2, -3
_BLOCKS_PER_BUCKET = 2
# Blocks are processed in sections of this many symbols to keep the working set in the CPU cache.
_SECTION_SYMBOLS = 2**17


class DuplicateSearch(Protocol):
    """Strategy for detecting duplicate windows of `width` symbols."""

    width: int
    symbol_type: type[np.integer]
    # The number of signatures that two windows must share to be compared.
    quorum: int
    # For hot keys, every n-gram of these widths is a signature of the windows that contain it.
    crowd_widths: tuple[int, ...]

    def symbols(self, text: bytes) -> np.ndarray:
        """Tokenize `text` into symbols."""

    def signatures(self, strip: Strip) -> CompactWindows:
        """Compute signatures for all windows in `strip`. Identical windows must get the same ones."""

    def repeated(self, strip: Strip) -> np.ndarray:
        """Return the ascending starts of windows that duplicate one in a document with a smaller id.

        The fragments of `strip` are sorted by document id.
        """

    def byte_spans(self, text: bytes, spans: np.ndarray) -> np.ndarray:
        """Convert symbol spans to the byte spans to remove from `text`."""


@runtime_checkable
class NearDuplicateSearch(DuplicateSearch, Protocol):
    """Strategy that allows inexact matches. `crowd_widths` holds the window and shingle widths."""

    # A match must share at least `overlap` of the `shingles` in a window.
    shingles: int
    overlap: int

    def repeated_among(self, strip: Strip, starts: np.ndarray) -> np.ndarray:
        """Like `repeated`, but only find matches for the windows at `starts` (sorted ascending)."""


@dataclass(frozen=True)
class SizeLimits:
    """Limits on how much data a task holds in memory at once."""

    piece_symbols: int = 2**14
    block_bytes: int = 2**22
    crowded_block_symbols: int = 2**18
    # A routing key covers this many symbols of the first document, and is hot above `crowd` copies.
    stretch_symbols: int = 512
    crowd: int = 1024
    # A hot key is salted into subgroups of about this many copies.
    room: int = 256
    bucket_symbols: int = 2**18


def route_passages(
    docs: DataFrame, search: DuplicateSearch, sizes: SizeLimits, workspace: Workspace
) -> tuple[DataFrame, int, DataFrame]:
    """Assign passages of `docs` the routing key (`place`) and subgroup (`room`) to be compared in.

    Returns the routed passages, their symbol count, and the passages deferred to
    `route_deferred_passages`.
    """
    texts = docs.select(document_key().alias("key"), text_bytes().alias("text"))
    texts = texts.select("key.*", "text").where("doc_id IS NOT NULL")
    first_pass, first_size = _Router(search, sizes, is_second=False).route(
        texts, workspace
    )
    hot_passages = first_pass.where("place IS NULL")
    second_pass, second_size = _Router(search, sizes, is_second=True).route(
        hot_passages, workspace
    )

    routed = first_pass.where("place IS NOT NULL").unionByName(
        second_pass.where("room >= 0")
    )
    subgroups = second_pass.where("room >= 0").select("place", "room").distinct()
    originals = workspace.staged(
        second_pass.where("room IS NULL").drop("room").distinct()
    )
    return (
        routed.unionByName(originals.join(subgroups, "place")),
        first_size + second_size,
        second_pass.where("room < 0"),
    )


def route_deferred_passages(
    deferred: DataFrame,
    removals: DataFrame,
    search: NearDuplicateSearch,
    sizes: SizeLimits,
    workspace: Workspace,
) -> tuple[DataFrame, int]:
    """Route the probes not covered by `removals` (`key`, `spans`), along with their candidates.

    For each routing key, both sides are hashed into groups of bounded size, and every group of
    probes (`seeks`) shares a `room` with every group of candidates. Returns the routed passages
    and their symbol count, as in `route_passages`.
    """
    size = (octet_length("symbols") / np.dtype(search.symbol_type).itemsize).cast(
        "long"
    )
    start = col("offset")
    is_probe = col("room") == _SEEKER
    is_same_doc = expr("doc_id = key.doc_id AND text_hash = key.text_hash")
    is_removed = exists(
        "spans", lambda span: (span["start"] <= start) & (start + size <= span["end"])
    )
    remaining = deferred.where(is_probe).join(
        removals.hint("merge"), is_same_doc & is_removed, "anti"
    )
    probes = workspace.staged(remaining)

    max_probe_ids = broadcast_if_small(
        probes.groupBy("place").agg(F.max("doc_id").alias("latest"))
    )
    candidates = (
        deferred.where(~is_probe)
        .join(max_probe_ids, "place")
        .where("doc_id < latest")
        .drop("latest")
    )
    passages = probes.unionByName(candidates)

    side_sizes = F.sum(when(is_probe, size)).alias("seeking"), F.sum(
        when(~is_probe, size)
    ).alias("sought")
    grid_rows, grid_cols = (
        ceil(2 * col(side) / sizes.bucket_symbols) for side in ("seeking", "sought")
    )
    key_sizes, num_symbols = workspace.measured(
        passages.groupBy("place").agg(*side_sizes).where("sought IS NOT NULL"),
        F.sum(col("seeking") * grid_cols + col("sought") * grid_rows),
    )

    def compute_salt(num_groups: Column) -> Column:
        return pmod(xxhash64("doc_id", "text_hash", "offset"), num_groups)

    row_cells = sequence(
        compute_salt(grid_rows) * grid_cols,
        (compute_salt(grid_rows) + 1) * grid_cols - 1,
    )
    column_cells = sequence(
        compute_salt(grid_cols), grid_rows * grid_cols - 1, grid_cols
    )
    routed = passages.join(broadcast_if_small(key_sizes), "place").select(
        *("place", *DocumentFragment._fields, is_probe.alias("seeks")),
        explode(when(is_probe, row_cells).otherwise(column_cells)).alias("room"),
    )
    return routed, num_symbols or 0


def iter_fragments(
    passages: pa.Table | pa.RecordBatch, search: DuplicateSearch
) -> Iterator[DocumentFragment]:
    """Iterate over the rows of `passages` as document fragments."""
    metadata = (passages[name].to_pylist() for name in DocumentFragment._fields[:-1])
    decode_symbols = partial(np.frombuffer, dtype=search.symbol_type)
    return map(
        DocumentFragment,
        *metadata,
        map(decode_symbols, iter_binary_values(passages["symbols"])),
    )


def _compute_routing_keys(totals: np.ndarray) -> np.ndarray:
    """Hash the first occurrence in each signature count record into a routing key."""
    return hash_integers(hash_integers(totals["doc_id"]) + totals["stretch"]).view(
        np.int64
    )


@dataclass(frozen=True)
class _Router:
    """A single routing pass, which counts signatures and extracts passages based on the counts."""

    search: DuplicateSearch
    sizes: SizeLimits
    is_second: bool

    def route(self, df: DataFrame, workspace: Workspace) -> tuple[DataFrame, int]:
        """Return the passages of `df` and the symbol count of those that have a routing key."""
        num_partitions = get_shuffle_partitions(df.sparkSession)
        message_schema = from_arrow_schema(MESSAGE_SCHEMA)
        with Workspace(df.sparkSession) as temp_workspace:
            serialized = df.mapInArrow(self._blocks, "strip binary, size long")
            numbered = serialized.withColumn("number", monotonically_increasing_id())
            blocks, total_symbols = temp_workspace.measured(numbered, F.sum("size"))
            min_buckets = (total_symbols or 0) // (
                _BLOCKS_PER_BUCKET * self._block_symbols
            )
            counter = SignatureCounter(
                buckets=num_partitions * (1 + min_buckets // num_partitions),
                exact=self.is_second,
            )

            partial_counts = blocks.mapInArrow(
                partial(self._reports, counter), message_schema
            )
            buckets = partial_counts.repartitionById(num_partitions, "bucket").groupBy(
                "bucket"
            )
            shared_counts = buckets.applyInArrow(census.answer, message_schema)
            passages = (
                blocks.repartition(num_partitions, "number")
                .groupBy("number")
                .cogroup(
                    shared_counts.repartition(num_partitions, "block").groupBy("block")
                )
                .applyInArrow(
                    lambda block, counts: self._passages(counter, block, counts),
                    from_arrow_schema(_PASSAGE_SCHEMA),
                )
            )
            routed_bytes_expr = F.sum(
                when(col("place").isNotNull(), octet_length("symbols"))
            )
            passages, routed_bytes = workspace.measured(passages, routed_bytes_expr)
        return (
            passages,
            (routed_bytes or 0) // np.dtype(self.search.symbol_type).itemsize,
        )

    @property
    def _block_symbols(self) -> int:
        if self.is_second:
            return self.sizes.crowded_block_symbols
        return self.sizes.block_bytes // np.dtype(self.search.symbol_type).itemsize

    def _blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_block() -> pa.RecordBatch:
            return pa.record_batch(
                {"strip": [Strip.of(pending).to_bytes()], "size": [size]}
            )

        pending, size = [], 0
        for batch in batches:
            for fragment in (
                iter_fragments(batch, self.search)
                if self.is_second
                else self._cut(batch)
            ):
                pending.append(fragment)
                size += len(fragment.symbols)
                if size >= self._block_symbols:
                    yield build_block()
                    pending, size = [], 0
        if pending:
            yield build_block()

    def _cut(self, texts: pa.RecordBatch) -> Iterator[DocumentFragment]:
        """Split texts into overlapping fragments of bounded size, with each window in exactly one."""
        width = self.search.width
        step = self.sizes.piece_symbols
        keys = (texts[name].to_pylist() for name in ("doc_id", "text_hash"))
        for *key, text in zip(*keys, iter_binary_values(texts["text"])):
            symbols = self.search.symbols(text)
            for offset in range(0, len(symbols) - width + 1, step):
                yield DocumentFragment(
                    *key, offset, symbols[offset : offset + step + width - 1]
                )

    def _windows(self, strip: Strip) -> CompactWindows:
        return CompactWindows.together(
            windows.moved(position)
            for position, section in strip.sections(_SECTION_SYMBOLS)
            for windows in self._signatures(section)
        )

    def _signatures(self, strip: Strip) -> Iterator[CompactWindows]:
        if not self.is_second:
            yield self.search.signatures(strip)
            return
        for width in self.search.crowd_widths:
            ngram_starts = strip.window_starts(width)
            fragment_idx = strip.piece_at(ngram_starts)
            first_starts = np.maximum(
                ngram_starts + width - self.search.width, strip.bounds[fragment_idx]
            )
            last_starts = np.minimum(
                ngram_starts, strip.bounds[fragment_idx + 1] - self.search.width
            )
            hashes = hash_integers(window_hashes(strip.symbols, width)[ngram_starts])
            yield CompactWindows(hashes, ngram_starts, first_starts, last_starts + 1)

    def _locate(
        self, strip: Strip, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's fragment index and its segment (`stretch`) within the document."""
        fragment_idx = strip.piece_at(positions)
        doc_offsets = (
            positions - strip.bounds[fragment_idx] + strip.offsets[fragment_idx]
        )
        return fragment_idx, doc_offsets // self.sizes.stretch_symbols

    def _reports(
        self, counter: SignatureCounter, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, serialized in zip(
                batch["number"].to_pylist(), iter_binary_values(batch["strip"])
            ):
                strip = Strip.from_bytes(serialized)
                windows = self._windows(strip)
                fragment_idx, segment_idx = self._locate(strip, windows.centres)
                keys = counter.keys(windows.signatures)
                yield counter.report(
                    block_id, keys, strip.doc_ids[fragment_idx], segment_idx
                )

    def _passages(
        self, counter: SignatureCounter, block: pa.Table, shared_counts: pa.Table
    ) -> pa.Table:
        if not len(shared_counts):
            return _PASSAGE_SCHEMA.empty_table()
        strip = Strip.from_bytes(block["strip"][0].as_py())
        windows = self._windows(strip)
        keys = counter.keys(windows.signatures)
        shared, totals = census.lookup_shared_keys(
            iter_binary_values(shared_counts["records"]), keys
        )
        windows = windows.only(shared)
        routing_keys = _compute_routing_keys(totals)
        is_hot = totals["count"] > self.sizes.crowd
        if self.is_second:
            subgroups = self._rooms(block["number"][0].as_py(), strip, windows, totals)
            tables = [
                self._excerpts(
                    strip, windows.firsts, windows.ends, routing_keys, subgroups
                )
            ]
            if isinstance(self.search, NearDuplicateSearch) and is_hot.any():
                tables += self._set_aside(counter, strip, shared_counts)
            return pa.concat_tables(tables)

        starts, ends = self._in_quorum(strip, windows)
        is_candidate = np.searchsorted(starts, windows.ends) > np.searchsorted(
            ends, windows.firsts + 1
        )
        is_routed = is_candidate & ~is_hot
        tables = [
            self._excerpts(
                strip,
                windows.firsts[is_routed],
                windows.ends[is_routed],
                routing_keys[is_routed],
            ),
            self._excerpts(strip, *self._in_quorum(strip, windows.only(is_hot))),
        ]
        return pa.concat_tables(tables)

    def _set_aside(
        self, counter: SignatureCounter, strip: Strip, shared_counts: pa.Table
    ) -> Iterator[pa.Table]:
        """Yield the windows that could match on hot shingles alone, as candidates and as probes."""

        def lookup_counts(ngrams: CompactWindows) -> tuple[CompactWindows, np.ndarray]:
            keys = counter.keys(ngrams.signatures)
            shared, totals = census.lookup_shared_keys(
                iter_binary_values(shared_counts["records"]), keys
            )
            return ngrams.only(shared), totals

        (full_windows, window_totals), (shingles, totals) = map(
            lookup_counts, self._signatures(strip)
        )
        hot_idx = np.flatnonzero(totals["count"] > self.sizes.crowd)
        hot_idx = hot_idx[
            np.lexsort(
                (_compute_routing_keys(totals[hot_idx]), totals["count"][hot_idx])
            )
        ]
        shingles = shingles.only(hot_idx)
        routing_keys = _compute_routing_keys(totals[hot_idx])

        # Skip copies of an earlier document's window: they are removed anyway, and the original is
        # the better candidate.
        is_candidate = shingles.depth(len(strip.symbols)) >= self.search.overlap
        is_duplicate = (
            strip.doc_ids[strip.piece_at(full_windows.centres)]
            > window_totals["doc_id"]
        )
        is_candidate[full_windows.centres[is_duplicate]] = False
        starts = np.flatnonzero(is_candidate)

        range_starts, range_ends = np.searchsorted(
            starts, [shingles.firsts, shingles.ends]
        )
        has_windows = range_starts < range_ends
        range_starts = starts[range_starts[has_windows]]
        last_starts = starts[range_ends[has_windows] - 1]
        yield self._excerpts(
            strip, range_starts, last_starts + 1, routing_keys[has_windows], _PARTNER
        )

        # A match lacks at most `max_missing` shingles. Unranked shingles are not hot, so all
        # windows containing them have already been compared.
        ranks = np.full(len(strip.symbols), -1, np.int32)
        ranks[shingles.centres] = np.arange(len(routing_keys))
        rarest = sliding_window_view(ranks, self.search.shingles)[starts]
        rarest.partition(max_missing := self.search.shingles - self.search.overlap)
        window_idx, prefix_idx = np.nonzero(rarest[:, : max_missing + 1] >= 0)
        range_starts = starts[window_idx]
        yield self._excerpts(
            strip,
            range_starts,
            range_starts + 1,
            routing_keys[rarest[window_idx, prefix_idx]],
            _SEEKER,
        )

    def _in_quorum(self, strip: Strip, windows: CompactWindows) -> np.ndarray:
        """Return the starts and ends of the position ranges where at least `quorum` `windows` overlap."""
        meets_quorum = windows.depth(len(strip.symbols)) >= self.search.quorum
        return (
            np.flatnonzero(np.diff(meets_quorum, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )

    def _rooms(
        self, block_id: int, strip: Strip, windows: CompactWindows, totals: np.ndarray
    ) -> np.ndarray:
        # Round up to a power of two so that adjacent windows rarely differ and passages stay intact.
        min_subgroups = np.where(
            totals["count"] > self.sizes.crowd, totals["count"] / self.sizes.room, 1
        )
        num_subgroups = 2 ** np.ceil(np.log2(np.maximum(min_subgroups, 1))).astype(
            np.int64
        )
        fragment_idx, segment_idx = self._locate(strip, windows.centres)
        is_first = (strip.doc_ids[fragment_idx] == totals["doc_id"]) & (
            segment_idx == totals["stretch"]
        )
        salts = hash_integers(hash_integers(fragment_idx) + np.uint64(block_id)).view(
            np.int64
        )
        return np.where(
            is_first & (num_subgroups > 1), _ALL_SUBGROUPS, salts % num_subgroups
        )

    def _excerpts(
        self,
        strip: Strip,
        starts: np.ndarray,
        ends: np.ndarray,
        routing_keys: np.ndarray | None = None,
        subgroups: np.ndarray | int = 0,
    ) -> pa.Table:
        """Extract passages for the given window ranges, merging overlaps with the same destination."""
        is_deferred = routing_keys is None
        routes = np.array(
            np.broadcast_arrays(
                0 if is_deferred else routing_keys, subgroups, strip.piece_at(starts)
            )
        )
        order = np.lexsort((starts, routes[1], routes[0]))
        routes, starts, ends = (
            routes[:, order],
            starts[order],
            ends[order] + self.search.width - 1,
        )
        route_starts = run_starts(*routes)
        route_offsets = np.repeat(
            route_starts, run_lengths(route_starts, len(order))
        ) * (len(strip.symbols) + 1)
        first_idx, ends = merge_spans(starts + route_offsets, ends + route_offsets)
        starts, ends, (routing_keys, subgroups, fragment_idx) = (
            starts[first_idx],
            ends - route_offsets[first_idx],
            routes[:, first_idx],
        )
        columns = [
            pa.nulls(len(first_idx), pa.int64()) if is_deferred else routing_keys,
            pa.array(subgroups, mask=subgroups == _ALL_SUBGROUPS),
            strip.doc_ids[fragment_idx],
            strip.text_hashes[fragment_idx],
            starts - strip.bounds[fragment_idx] + strip.offsets[fragment_idx],
            [strip.symbols[start:end].tobytes() for start, end in zip(starts, ends)],
        ]
        return pa.table(columns, _PASSAGE_SCHEMA)
