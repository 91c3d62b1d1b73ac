"""Test token chunks against the tokenizer, and packing against a sequential reference."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, make_edge_case_documents, generate_text, table
from tests.support.compare import assert_same_rows
from tremorlake.llm import queries
from tremorlake.llm.packing import assemble_sequences, pack, plan_packing
from tremorlake.llm.tables import read_table
from tremorlake.llm.tokens import Encoder, tokenize_into_chunks


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def reference_sequence_lengths(lengths, capacity):
    """Pack chunks one at a time and return the sorted sequence lengths."""
    large_lengths = sorted(n for n in lengths if 3 * n > capacity)
    seq_lengths = []
    while large_lengths:
        seq_lengths.append(large_lengths.pop())
        if candidate_lengths := [
            n for n in large_lengths if seq_lengths[-1] + n <= capacity
        ]:
            seq_lengths[-1] += candidate_lengths[-1]
            large_lengths.remove(candidate_lengths[-1])
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidate_bins := [
            seq_length for seq_length in seq_lengths if seq_length + length <= capacity
        ]:
            seq_lengths[seq_lengths.index(max(candidate_bins))] += length
        else:
            seq_lengths.append(length)
    return sorted(seq_lengths)


def get_contiguous_sequence_lengths(placements):
    """Assert (sequence, offset, length) placements are contiguous; return sorted sequence lengths."""
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    return sorted(seq_lengths.values())


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_encoder_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(tokenizer, remembered_words=20)
    edge_cases = [*" \t\n\x01\x1c\x85\xa0́'sΣİéÉWß1.%", "<|endoftext|>", "'ll", "word"]

    @settings(database=None, deadline=None, max_examples=300)
    @given(
        st.lists(st.sampled_from(edge_cases) | st.characters(codec="utf-8")).map(
            "".join
        )
    )
    def assert_token_ids_match(text):
        token_ids = np.frombuffer(encoder.encode(text.encode()), "<u4").tolist()
        assert token_ids == tokenizer.encode(text, add_special_tokens=False).ids

    assert_token_ids_match()


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30) | st.integers(9, 16), max_size=80))
def test_packing_plan_matches_sequential_reference(lengths):
    plan = plan_packing(Counter(lengths), 30)
    placements = [
        (
            p.first_sequence + n // p.each,
            p.first_offset + n % p.each * p.length,
            p.length,
        )
        for p in plan
        for n in range(p.pieces)
    ]
    assert Counter(length for *_, length in placements) == Counter(lengths)
    assert get_contiguous_sequence_lengths(placements) == reference_sequence_lengths(
        lengths, 30
    )


def test_plan_size_is_bounded_for_billions_of_chunks():
    counts = (
        np.random.default_rng(0).integers(10**7, size=4096) * 4096 // np.arange(1, 4097)
    )
    assert len(plan_packing(dict(enumerate(counts.tolist(), 1)), 4096)) < 10 * 4096


def test_packs_all_chunks_of_edge_case_and_long_texts(spark):
    rows = [
        *make_edge_case_documents(),
        (1, generate_text("long", 60_000)),
        *[(2, "the same row")] * 100,
    ]
    packed_df = pack(
        tokenize_into_chunks(
            documents(spark, rows), get_tokenizer_path(), 64, end_id=1
        ),
        64,
    )
    actual = packed_df.collect()
    assert_same_rows([row[:5] for row in actual], reference_chunks(rows, 64))
    seq_lengths = get_contiguous_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert seq_lengths == reference_sequence_lengths([row.length for row in actual], 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_preserves_extra_columns_and_rejects_oversized_chunks(spark):
    chunks_df = table(
        spark, [(1, 0, 6), (2, 0, 4)], "doc_id long, piece int, length long"
    )
    packed_df = pack(chunks_df, 10)
    assert packed_df.columns == [*chunks_df.columns, "sequence_id", "offset"]
    assert_same_rows(
        packed_df.select("doc_id", "sequence_id", "offset").collect(),
        [(1, 0, 0), (2, 0, 6)],
    )
    with pytest.raises(ValueError, match="1 pieces"):
        pack(chunks_df, 5)


def test_handles_empty_input(spark):
    assert not queries.pack_production_documents(documents(spark, [])).collect()


def test_packing_query_matches_reference_on_sample_data(spark, small_data):
    actual = queries.packed_pieces(spark, small_data).collect()
    expected_chunks = reference_chunks(
        read_table(spark, small_data, "documents").collect(), 4096
    )
    assert_same_rows(
        [row[:5] for row in actual],
        [
            (*metadata, zlib.crc32(token_ids))
            for *metadata, token_ids in expected_chunks
        ],
    )
    seq_lengths = get_contiguous_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert max(seq_lengths) <= 4096 and len(seq_lengths) < sum(seq_lengths) / 4096 + 2
