"""Test compact windows and passage deduplication against a brute-force window comparison."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    TINY_SIZES,
    documents,
    make_edge_case_documents,
    generate_text,
    words,
)
from tremorlake.llm import queries
from tremorlake.llm.arrays import hash_integers
from tremorlake.llm.compact_windows import compact_windows
from tremorlake.llm.routing import SizeLimits
from tremorlake.llm.substring_dedup import remove_similar_passages
from tremorlake.llm.tables import read_table


def reference_removed_words(rows, overlap):
    """Return (doc_id, word index) for every word in a duplicate 50-word window.

    A window is a duplicate if it shares at least `overlap` shingles with a window in an
    earlier document.
    """
    removed_words = set()
    inverted_index = defaultdict(list)
    shingles_by_doc = {}
    for doc_id, text, *_ in sorted(rows):
        tokens = text.encode().split()
        shingles = shingles_by_doc[doc_id] = [
            tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)
        ]
        for start in range(len(shingles) - 45):
            window = shingles[start : start + 46]
            # Prefix filter: a match must contain at least one of any (47 - overlap) of these shingles.
            rarest_shingles = sorted(
                window, key=lambda shingle: len(inverted_index[shingle])
            )[: 47 - overlap]
            candidates = (
                shingles_by_doc[other_id][other_start : other_start + 46]
                for shingle in rarest_shingles
                for other_id, position in inverted_index[shingle]
                for other_start in range(
                    min(position, len(shingles_by_doc[other_id]) - 46),
                    max(-1, position - 46),
                    -1,
                )
            )
            if any(
                (Counter(window) & Counter(candidate)).total() >= overlap
                for candidate in candidates
            ):
                removed_words.update(
                    (doc_id, word_index) for word_index in range(start, start + 50)
                )
        for position, shingle in enumerate(shingles):
            inverted_index[shingle].append((doc_id, position))
    return removed_words


def assert_duplicates_detected(result, rows):
    removed_words = {
        (row.doc_id, word_index)
        for row in result
        for span in row.removed
        for word_index in range(*span)
    }
    near_duplicate_words = reference_removed_words(rows, overlap=41)
    assert (
        reference_removed_words(rows, overlap=46)
        <= removed_words
        <= near_duplicate_words
    )
    assert len(removed_words) >= 0.99 * len(near_duplicate_words) > 0


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=80),
    st.integers(1, 12),
    st.integers(0, 80),
)
def test_each_window_has_one_signature_determined_by_its_token_set(
    tokens, width, split_index
):
    split_index = min(split_index, len(tokens))
    text_bounds = np.array([0, split_index]), np.array([split_index, len(tokens)])
    starts = []
    signatures_by_token_set = defaultdict(set)
    for signature, centre, first, end in zip(
        *compact_windows(hash_integers(np.array(tokens)), *text_bounds, width)
    ):
        for start in range(first, end):
            assert start <= centre < start + width
            starts.append(start)
            signatures_by_token_set[frozenset(tokens[start : start + width])].add(
                signature
            )
    assert sorted(starts) == [
        s for left, right in zip(*text_bounds) for s in range(left, right - width + 1)
    ]
    assert all(len(signatures) == 1 for signatures in signatures_by_token_set.values())


@pytest.mark.parametrize("sizes", [SizeLimits(), TINY_SIZES])
def test_removes_edited_passages_and_frequent_boilerplate(spark, sizes):
    source = words("source", 300)
    footer = words("footer", 60)
    texts = [
        source,
        [*words(1, 30), *source[20:70], *words(-1, 30)],
        [
            *source[:40],
            "changed",
            *source[41:120],
            "added",
            *source[120:200],
            *source[201:],
        ],
        [*words(3, 30), *source[100:140], *words(-3, 30)],
        [word if position % 12 else "noise" for position, word in enumerate(source)],
        words(5, 60) * 2,
        ["echo"] * 200,
        ["echo"] * 55,
        *(
            [*words(n, n), *footer[:n], *footer[n + n % 2 :], *words(-n, 9)]
            for n in range(8, 50)
        ),
    ]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    result = remove_similar_passages(
        documents(spark, reversed(rows)), sizes=sizes
    ).collect()
    assert_duplicates_detected(result, rows)
    assert {row.doc_id for row in result if row.kept == row.text} == {0, 3, 4, 5, 6, 8}
    for row in result:
        removed_indices = {
            word_index for span in row.removed for word_index in range(*span)
        }
        assert row.kept.split() == [
            w for n, w in enumerate(texts[row.doc_id]) if n not in removed_indices
        ]


@pytest.mark.parametrize(
    "sizes", [SizeLimits(), SizeLimits(crowd=16, room=2, bucket_symbols=100)]
)
def test_finds_only_match_for_near_duplicate_made_of_frequent_shingles(spark, sizes):
    # Many earlier documents contain every shingle of each passage, in halves too far apart to match.
    passages = [words(("passage", n), 60) for n in range(6)]
    halves = [half for passage in passages for half in (passage[:35], passage[25:])]
    boilerplate = [word for half in halves for word in (*words(half, 20), *half)]
    near_duplicates = [
        [*passage[:30], "changed", *passage[31:]] for passage in passages
    ]
    boilerplate_count = sizes.crowd + 50
    texts = [*[boilerplate] * boilerplate_count, *passages, *near_duplicates]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    # Repeat the same windows under the same ID. Both rows must match the original passage.
    rows.append((rows[-1][0], "\t".join(near_duplicates[-1])))

    result = remove_similar_passages(documents(spark, rows), sizes=sizes)
    non_empty_rows = result.filter("kept != ''").select("doc_id", "kept").collect()
    assert sorted(non_empty_rows) == [
        rows[0],
        *rows[boilerplate_count : boilerplate_count + len(passages)],
    ]


def test_handles_edge_case_rows_and_long_text(spark):
    long_text = generate_text("long", 60_000)
    rows = [
        *make_edge_case_documents(),
        (1, long_text),
        (2, "\n" + long_text.replace(" ", "\t ")),
    ]
    result = remove_similar_passages(documents(spark, rows)).collect()
    assert len(result) == len(rows)
    changed_rows = sorted(
        (row.doc_id, row.kept) for row in result if row.kept != row.text
    )
    assert changed_rows == [(2, "\n"), (906, ""), (906, ""), (906, "")]


def test_handles_empty_input(spark):
    assert not remove_similar_passages(documents(spark, [])).collect()


def test_dedup_and_query_match_reference_on_sample_data(spark, small_data):
    docs = read_table(spark, small_data, "documents")
    result = remove_similar_passages(docs).collect()
    assert_duplicates_detected(result, docs.collect())
    report = {
        tuple(row) for row in queries.similar_passages(spark, small_data).collect()
    }
    assert report == {
        (
            row.doc_id,
            sum(end - start for start, end in row.removed),
            len(row.removed),
            row.kept,
        )
        for row in result
    }
