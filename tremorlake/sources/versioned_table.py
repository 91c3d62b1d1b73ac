"""A merge-on-read Parquet table that supports upserts and deletes without a full rewrite.

Each version is written as a segment, a directory holding only the changed rows, and readers take
the latest row per key. Rewriting a version overwrites it, so batch retries are idempotent. Every 16
segments are compacted into one, every 16 of those again, and so on, so readers open few segments
and each row is rewritten only a few times.

Segments are named after their version range. Those superseded by compaction are retained for two
more versions, for retries and in-flight reads. After that this process deletes the ones it wrote;
any left by an earlier run can be deleted manually.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import BooleanType, LongType, StructType

from tremorlake.operators.grouping import greatest_per_key
from tremorlake.operators.joins import broadcast_if_small
from tremorlake.schema import struct_of
from tremorlake.scratch import resolve_hadoop_path
from tremorlake.sources.buckets import read_buckets, write_buckets
from tremorlake.sources.store import Store, create_empty_df

# Optional tombstone flag on written rows: true deletes the row's key.
REMOVED_COLUMN = "_removed"
_VERSION_COLUMN = "_version"
_METADATA_SCHEMA = struct_of(
    **{_VERSION_COLUMN: LongType(), REMOVED_COLUMN: BooleanType()}
)
_MERGE_LEVELS = 5
_GRACE_VERSIONS = 2

_written_in_current_run: set[str] = set()


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table with versions numbered from 0. Append-only if it has no `key`.

    Keys must not be null. Compacted files are sorted by the `cluster_by` column, so that a filter
    on it can skip most of them. With `indexed_by`, large segments are instead bucketed by those
    columns, and a lookup on them reads only the matching buckets.
    """

    store: Store
    name: str
    schema: StructType
    key: Sequence[str] = ()
    cluster_by: str | None = None
    fan_in: int = 16
    indexed_by: Sequence[str] = ()

    def versions(self) -> int:
        """Return the number of committed versions, which is also the next version number."""
        return sum(map(len, self._parts()))

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write `df` (at most one row per key) as `version`, and read it back with tombstone flags."""
        if (num_versions := self.versions()) not in (version, version + 1):
            raise ValueError(
                f"Table '{self.name}' has {num_versions} versions, so version {version} is neither the "
                "next one nor a retry. A stream's tables and its checkpoint must be kept together."
            )
        is_removed = col(REMOVED_COLUMN) if REMOVED_COLUMN in df.columns else lit(False)
        versioned_df = df.select(
            *self.schema.names,
            lit(version).cast("long").alias(_VERSION_COLUMN),
            is_removed.alias(REMOVED_COLUMN),
        )
        next_version = version + 1
        self._save(range(version, next_version), versioned_df)
        for merged_segment in self._merged_at(next_version):
            self._merge(merged_segment)
        for merged_segment in self._merged_at(next_version - _GRACE_VERSIONS):
            self._remove_parts_of(merged_segment)
        return self._scan([range(version, next_version)]).drop(_VERSION_COLUMN)

    def read(
        self,
        before: float = math.inf,
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just prior to version `before`.

        `where` (a predicate) and `matching` (a DataFrame of lookup values) filter the scan before
        any shuffle. On a keyed table, they may only reference key columns.
        """
        segments = list(self._parts(before=before))
        if not segments:
            return create_empty_df(self.store.spark, self.schema)
        lookup_df = (
            None if matching is None else broadcast_if_small(matching.distinct())
        )
        can_use_index = lookup_df is not None and set() < set(self.indexed_by) <= set(
            lookup_df.columns
        )
        index_keys_df = lookup_df.select(*self.indexed_by) if can_use_index else None

        def scan_filtered(selected_segments: Sequence[range]) -> DataFrame:
            df = self._scan(selected_segments, index_keys_df)
            df = df if where is None else df.filter(where)
            return (
                df
                if lookup_df is None
                else df.join(lookup_df, lookup_df.columns, "semi")
            )

        if self.key and len(segments) > 1:
            # The oldest segment holds most rows. Broadcast a small change set to avoid shuffling it.
            base_df = scan_filtered(segments[:1])
            changes_df = scan_filtered(segments[1:])
            unchanged_df = base_df.join(
                broadcast_if_small(changes_df.select(*self.key)), [*self.key], "anti"
            )
            df = unchanged_df.unionByName(
                self._newest(changes_df) if len(segments) > 2 else changes_df
            )
        else:
            df = scan_filtered(segments)
        return df.filter(~col(REMOVED_COLUMN)).select(*self.schema.names)

    def combined_with(
        self, df: DataFrame, version: int, *aggregates: Column
    ) -> DataFrame:
        """Aggregate `df` by key, together with the matching stored rows from before `version`."""
        existing_df = self.read(before=version, matching=df.select(*self.key))
        return existing_df.unionByName(df).groupBy(*self.key).agg(*aggregates)

    @property
    def _sizes(self) -> list[int]:
        """The number of versions per segment at each compaction level, in ascending order."""
        return [self.fan_in**level for level in range(_MERGE_LEVELS + 1)]

    def _folder(self, segment: range) -> str:
        return f"{self.name}/versions-{segment[0]:010d}-{segment[-1]:010d}"

    def _parts(self, start: int = 0, before: float = math.inf) -> Iterator[range]:
        """Yield the fewest committed segments covering versions [`start`, `before`), oldest first."""
        while True:
            candidates = (
                range(start, start + n) for n in reversed(self._sizes) if start % n == 0
            )
            committed = (
                s
                for s in candidates
                if s.stop <= before and self.store.has(self._folder(s))
            )
            segment = next(committed, None)
            if segment is None:
                return
            yield segment
            start = segment.stop

    def _merged_at(self, end: int) -> list[range]:
        """Return the version ranges to compact once there are `end` versions, smallest first."""
        return [
            range(end - size, end)
            for size in self._sizes[1:]
            if end > 0 and end % size == 0
        ]

    def _parts_of(self, merged_segment: range) -> list[range]:
        step = len(merged_segment) // self.fan_in
        return [
            segment
            for start in merged_segment[::step]
            for segment in self._parts(start, start + step)
        ]

    def _merge(self, merged_segment: range) -> None:
        df = self._newest(self._scan(self._parts_of(merged_segment)))
        if self.cluster_by:
            df = df.orderBy(self.cluster_by, xxhash64(*self.schema.names))
        self._save(merged_segment, df)

    def _remove_parts_of(self, merged_segment: range) -> None:
        if self.store.has(self._folder(merged_segment)):
            paths = {
                self.store.path(self._folder(segment))
                for segment in self._parts_of(merged_segment)
            }
            for path in paths & _written_in_current_run:
                file_system, hadoop_path = resolve_hadoop_path(self.store.spark, path)
                file_system.delete(hadoop_path, True)
                _written_in_current_run.remove(path)

    def _save(self, segment: range, df: DataFrame) -> None:
        if self.indexed_by:
            write_buckets(self.store, self._folder(segment), df, self.indexed_by)
        else:
            self.store.save(self._folder(segment), df)
        _written_in_current_run.add(self.store.path(self._folder(segment)))

    def _scan(
        self, segments: Sequence[range], index_keys_df: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType([*self.schema, *_METADATA_SCHEMA])
        return read_buckets(
            self.store, list(map(self._folder, segments)), schema, index_keys_df
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return greatest_per_key(df, self.key, [_VERSION_COLUMN]) if self.key else df
