"""Test BWT merging against sorted rotations, and deduplication against a full substring index."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    TINY_SIZES,
    documents,
    make_edge_case_documents,
    generate_text,
    find_true_runs,
)
from tests.support.compare import assert_same_rows
from tremorlake.llm import bwt, queries
from tremorlake.llm.suffix_dedup import DEFAULT_SIZES, remove_repeated_strings
from tremorlake.llm.tables import read_table


def reference_dedup(rows, width=50):
    """Yield (doc_id, removed spans, remaining bytes) for each row using brute-force deduplication."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_by_substring = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - width + 1):
            first_doc_by_substring.setdefault(text[start : start + width], doc_id)
    for doc_id, text in texts:
        duplicate_mask = [False] * len(text)
        for start in range(len(text) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_substring[text[start : start + width]] < doc_id
            ):
                duplicate_mask[start : start + width] = [True] * width
        yield doc_id, find_true_runs(duplicate_mask), bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_dedup_matches_reference(spark, rows, width=50, sizes=DEFAULT_SIZES):
    docs = documents(spark, rows)
    result = remove_repeated_strings(docs, width, sizes)
    assert result.columns == [*docs.columns, "removed", "kept"]
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), row.kept)
        for row in result.collect()
    ]
    assert_same_rows(actual, reference_dedup(rows, width))


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=40),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 20),
)
@example([[0, 1], [1, 0, 1, 0], [255]], 300)
def test_bwt_merge_sorts_rotations_and_computes_lcp_array(shards, depth):
    transforms = [bwt.transform(np.array(shard, np.uint8), depth) for shard in shards]
    rotations = [
        bytes((shard * (depth + 1))[start : start + depth])
        for shard, transform in zip(shards, transforms)
        for start in transform.starts
    ]
    interleave, lcp = bwt.merge([transform.last for transform in transforms], depth)
    merged = [rotations[row] for row in interleave]
    assert merged == sorted(rotations)
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])
    ]


@pytest.mark.parametrize("sizes", [DEFAULT_SIZES, TINY_SIZES])
def test_handles_duplicates_shared_passages_boilerplate_and_edge_cases(spark, sizes):
    base_text = "".join(random.Random(0).choices("abcdefgh", k=400))
    rows = [
        (1, base_text),
        (2, f"<{base_text[7:56]}>"),
        (3, f"<{base_text[70:120]}>"),
        (4, base_text),
    ]
    rows += [(5, base_text[:60] + base_text[200:260]), (6, generate_text(6, 20) * 2)]
    rows += [
        (7, "x" * 30),
        (8, "x" * 30),
        (9, "x" * 300),
        (10, "x" * 70),
        (11, "xy" * 90),
    ]
    rows += [
        (
            n,
            f"{generate_text(n, n % 9)} {generate_text('footer', 25)} {generate_text(-n, 4)}",
        )
        for n in range(20, 90)
    ]
    assert_dedup_matches_reference(
        spark, [*make_edge_case_documents(), *reversed(rows)], sizes=sizes
    )


def test_removes_short_repeated_substrings_in_random_text(spark):
    rng = random.Random(2)
    rows = [
        (n // 2, "".join(rng.choices("ab", k=rng.randrange(150)))) for n in range(60)
    ]
    assert_dedup_matches_reference(spark, rows, width=11, sizes=TINY_SIZES)


def test_deduplicates_long_texts_across_shards(spark):
    long_text = generate_text("long", 50_000)
    edited_text = "#".join(
        long_text[start : start + 170] for start in range(0, len(long_text), 171)
    )
    assert_dedup_matches_reference(spark, [(2, edited_text), (1, long_text)])


def test_handles_empty_input(spark):
    assert_dedup_matches_reference(spark, [])


def test_repeated_strings_query_matches_reference_on_sample_data(spark, small_data):
    expected = [
        (
            doc_id,
            len(remaining_bytes) + removed_count,
            removed_count,
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, spans, remaining_bytes in reference_dedup(
            read_table(spark, small_data, "documents").collect()
        )
        for removed_count in [sum(end - start for start, end in spans)]
    ]
    assert_same_rows(queries.repeated_strings(spark, small_data).collect(), expected)
