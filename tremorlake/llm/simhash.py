"""Detect near-duplicate documents with SimHash, using Golay-code blocking keys.

A fingerprint is split into three segments. Two bit errors leave one segment unchanged and affect at
most two of the 23 bits that follow it, which the Golay code tolerates. A blocking key is one exact
segment plus a codeword near those 23 bits, so close fingerprints always share a key.

Fingerprints are deduplicated before the search. A hot key, shared by many distinct fingerprints,
skips the self-join: its members are linked through their one-bit neighbours instead, which is
equally exact and costs 65 rows per fingerprint regardless of bucket size.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from tremorlake.llm import golay
from tremorlake.llm.columns import document_key, apply_text_udf, unique_column_name
from tremorlake.llm.words import iter_word_batches
from tremorlake.operators.components import connected_components, with_components
from tremorlake.operators.grouping import with_group_totals
from tremorlake.scratch import staged

BITS = 64
SEED = 42

# The start bit and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def simhash(shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of the `text` column as a long.

    A bit is set if it is set in over half of the XXH64 hashes of the text's word shingles. ASCII
    letters are lowercased first. A text with too few words forms a single shingle; a null text, or
    one with no words, gets 0.
    """
    return apply_text_udf(
        lambda texts: [_simhash(text, shingle_words) for text in texts], pa.int64()
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, crowd: int = 32
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of each row in `docs`.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and each connected
    component is labelled with its smallest document id. Texts without words all have fingerprint 0
    and so form one group. Duplicate input rows are preserved. A row with a null id is linked
    normally but never supplies the label, so a group of only such rows has a null `component_id`.
    `crowd` is the largest bucket size to self-join; it affects performance, not the result.
    """
    fingerprints, representatives = _cluster_fingerprints(
        docs, shingle_words, max_distance, crowd
    )
    return fingerprints.join(representatives, "fingerprint").select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, crowd: int = 32
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns."""
    _, representatives = _cluster_fingerprints(docs, shingle_words, max_distance, crowd)
    key = unique_column_name(docs, "key")
    unique_docs = docs.withColumn(key, document_key()).dropDuplicates([key])
    return unique_docs.join(
        representatives.filter("leads").select(col("leader").alias(key)), key, "semi"
    ).drop(key)


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int = 2, crowd: int = 32
) -> DataFrame:
    """Return edges (`a`, `b`) connecting all distinct `fingerprint`s within `max_distance` bits.

    Every edge is verified by Hamming distance. Pairs that are connected transitively may have no
    direct edge.
    """
    if not 0 <= max_distance <= golay.TOLERATED_ERRORS:
        raise ValueError(
            f"max_distance must be between 0 and {golay.TOLERATED_ERRORS}."
        )
    keyed = fingerprints.select("fingerprint").mapInArrow(
        _generate_blocking_keys, "bucket long, fingerprint long"
    )
    shared_buckets = (
        keyed.groupBy("bucket").agg(count("*").alias("members")).filter("members > 1")
    )
    members = staged(keyed.join(staged(shared_buckets), "bucket"))
    small_buckets = members.filter(col("members") <= crowd).select(
        "bucket", "fingerprint"
    )
    pairs = (
        small_buckets.toDF("bucket", "a")
        .join(small_buckets.toDF("bucket", "b"), "bucket")
        .filter("a < b")
    )
    hot_key_members = (
        members.filter(col("members") > crowd).select("fingerprint").distinct()
    )
    candidates = pairs.select("a", "b").unionByName(
        _link_via_neighbours(hot_key_members)
    )
    distance = bit_count(col("a").bitwiseXOR(col("b")))
    return candidates.filter(distance.between(1, max_distance)).distinct()


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, crowd: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster documents by fingerprint and select a representative for each cluster.

    Returns two DataFrames: each row's `key` and `fingerprint`, and each fingerprint's cluster
    representative (`leader`) with whether it is the representative's own fingerprint (`leads`).
    """
    fingerprint = simhash(shingle_words).alias("fingerprint")
    fingerprints = staged(docs.select(document_key().alias("key"), fingerprint))
    sort_key = struct(isnull("key.doc_id").alias("nameless"), "key")
    unique_fingerprints = staged(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_hamming_links(unique_fingerprints, max_distance, crowd)
    )
    clustered = with_group_totals(
        with_components(unique_fingerprints, "fingerprint", components),
        key="component",
        spread_by="fingerprint",
        totals={"best": (F.min, col("first"))},
    )
    representatives = clustered.selectExpr(
        "fingerprint", "best.key AS leader", "best = first AS leads"
    )
    # Materialize so that adaptive query execution can split a join skewed by a frequent fingerprint.
    return fingerprints, staged(representatives)


def _link_via_neighbours(fingerprints: DataFrame) -> DataFrame:
    """Link the fingerprints within one bit of a value (at most 65) to the one closest to that value."""
    flip_masks = array(
        lit(0).cast("long"), *(expr(f"shiftleft(1L, {b})") for b in range(BITS))
    )
    exploded = fingerprints.select(
        col("fingerprint").alias("b"), explode(flip_masks).alias("flip")
    )
    neighbour_window = Window.partitionBy(col("b").bitwiseXOR(col("flip")))
    return exploded.select(
        first("b").over(neighbour_window.orderBy(col("flip") != 0, "b")).alias("a"), "b"
    )


def _generate_blocking_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for segment_idx, (start_bit, width) in enumerate(_SEGMENTS):
            segment_keys = (
                _bits(fingerprints, start_bit, width) * len(_SEGMENTS) + segment_idx
            )
            indices = golay.find_nearby_codewords(
                _bits(fingerprints, (start_bit + width) % BITS, golay.WORD_BITS)
            )
            row, column = np.nonzero(np.diff(indices, prepend=-1))
            buckets = segment_keys[row] << golay.INDEX_BITS | indices[row, column]
            yield pa.record_batch({"bucket": buckets, "fingerprint": fingerprints[row]})


def _bits(fingerprints: np.ndarray, start_bit: int, width: int) -> np.ndarray:
    """Extract `width` bits from each fingerprint, starting at `start_bit` and wrapping around."""
    unsigned = fingerprints.view(np.uint64)
    rotated = unsigned >> np.uint64(start_bit) | unsigned << np.uint64(
        -start_bit % BITS
    )
    return rotated.view(np.int64) & (1 << width) - 1


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_batches(text.lower(), shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _iter_shingle_batches(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of `text` in batches of bounded size."""
    carryover, num_words = [], 0
    for batch in iter_word_batches(text):
        words, num_words = carryover + batch, num_words + len(batch)
        yield map(b" ".join, zip(*(words[shift:] for shift in range(width))))
        carryover = words[max(0, len(words) - width + 1) :]
    if 0 < num_words < width:
        yield iter([b" ".join(carryover)])
