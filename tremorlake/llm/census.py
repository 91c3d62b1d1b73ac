"""Compute each signature's corpus frequency, first occurrence and whether documents share it.

Each text block pre-aggregates its signatures, so even one that occurs in every document shuffles
only one record per block. Records are compressed into one row per block and bucket, at about six
bytes each. A bucket returns totals only for signatures that occur in multiple documents.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tremorlake.llm.arrays import run_lengths, run_starts

# `doc_id` and `stretch` locate the first occurrence. `shared` is true if the key also occurs in
# another document.
RECORD_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("doc_id", "<i8"),
        ("stretch", "<u4"),
        ("count", "<i8"),
        ("shared", "?"),
    ]
)
MESSAGE_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "block": pa.int64(), "records": pa.binary()}
)


@dataclass(frozen=True)
class SignatureCounter:
    """A signature counter that is hash-partitioned into `buckets` buckets.

    Unless `exact` is set, signatures are truncated to 32 bits within a bucket, which halves the
    shuffle size. About one signature in 4,000 then collides with another and shares its count.
    """

    buckets: int
    exact: bool

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's aggregation key: its bucket id followed by its low bits."""
        buckets = (signatures >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(
            32
        )
        return buckets << np.uint64(self._bits) | signatures & np.uint64(
            2**self._bits - 1
        )

    def report(
        self, block: int, keys: np.ndarray, doc_ids: np.ndarray, segments: np.ndarray
    ) -> pa.RecordBatch:
        """Pre-aggregate the occurrences in `block` into one message per bucket."""
        occurrences = {"key": keys, "doc_id": doc_ids, "stretch": segments}
        ones = np.ones(len(keys), np.int64)
        records, _ = _aggregate_by_key(
            occurrences | {"count": ones, "shared": ones == 0}
        )
        buckets = (records["key"] >> np.uint64(self._bits)).astype(np.int32)
        return _build_message_batch(buckets, np.full(len(records), block), records)

    @property
    def _bits(self) -> int:
        return 64 - self.buckets.bit_length() if self.exact else 32


def answer(reports: pa.Table) -> pa.Table:
    """Merge a bucket's partial counts into per-block messages with shared-signature totals."""
    partials = [_unpack(packed.as_py()) for packed in reports["records"]]
    totals, inverse_indices = _aggregate_by_key(np.concatenate(partials))
    is_shared = totals["shared"][inverse_indices]
    report_indices = np.repeat(np.arange(len(partials)), list(map(len, partials)))[
        is_shared
    ]
    buckets, blocks = (
        reports[name].to_numpy()[report_indices] for name in ("bucket", "block")
    )
    return pa.table(
        _build_message_batch(buckets, blocks, totals.take(inverse_indices[is_shared]))
    )


def lookup_shared_keys(
    responses: Iterable[bytes], keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and records of the `keys` marked as shared in a block's `responses`."""
    records = np.concatenate([np.empty(0, RECORD_DTYPE), *map(_unpack, responses)])
    indices = pc.index_in(keys, pa.array(records["key"]))
    return np.flatnonzero(indices.is_valid()), records.take(
        indices.drop_null().to_numpy()
    )


def _aggregate_by_key(
    records: np.ndarray | dict[str, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return one aggregate per key, sorted by key, and each input record's index into them."""
    sort_order = np.argsort(records["key"])
    keys = records["key"][sort_order]
    doc_ids = records["doc_id"][sort_order]
    starts = run_starts(keys)
    group_ids = np.repeat(np.arange(len(starts)), run_lengths(starts, len(keys)))
    totals = np.empty(len(starts), RECORD_DTYPE)
    totals["key"] = keys[starts]
    totals["doc_id"] = np.minimum.reduceat(doc_ids, starts)
    is_later_doc = doc_ids != totals["doc_id"][group_ids]
    segments = np.where(
        is_later_doc, np.iinfo(np.uint32).max, records["stretch"][sort_order]
    )
    totals["stretch"] = np.minimum.reduceat(segments, starts)
    totals["count"] = np.add.reduceat(records["count"][sort_order], starts)
    totals["shared"] = np.logical_or.reduceat(
        is_later_doc | records["shared"][sort_order], starts
    )
    inverse_indices = np.empty_like(group_ids)
    inverse_indices[sort_order] = group_ids
    return totals, inverse_indices


def _build_message_batch(
    buckets: np.ndarray, blocks: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    starts = run_starts(buckets, blocks)
    packed = [_pack(group) for group in np.split(records, starts)[1:]]
    return pa.record_batch(
        [buckets[starts], blocks[starts], packed], schema=MESSAGE_SCHEMA
    )


def _pack(records: np.ndarray) -> bytes:
    """Compress records, first transposing them into byte planes for a better compression ratio."""
    return zstandard.compress(
        records.view(np.uint8).reshape(len(records), -1).T.tobytes(), level=1
    )


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        RECORD_DTYPE.itemsize, -1
    )
    return np.ascontiguousarray(planes.T).view(RECORD_DTYPE).ravel()
