"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    reference_component_ids,
    words,
)
from tests.support.compare import assert_same_rows
from tremorlake.llm import golay, queries
from tremorlake.llm.simhash import (
    find_hamming_links,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tremorlake.llm.tables import read_table


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall("[^\x20\x09-\x0d]+", lowercased)
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def build_adjacency_matrix(fingerprints, max_distance):
    return [
        [(a ^ b).bit_count() <= max_distance for b in fingerprints]
        for a in fingerprints
    ]


def reference_groups(rows):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            reference_component_ids(ids, build_adjacency_matrix(fingerprints, 2)),
        )
    )


def test_values_within_hamming_distance_two_share_a_codeword():
    values = np.random.default_rng(0).integers(2**23, size=300)
    codewords = golay.find_nearby_codewords(values)
    assert {len(set(row)) for row in codewords.tolist()} == {1, 6}
    for first_bit, second_bit in combinations(range(24), 2):
        neighbour_codewords = golay.find_nearby_codewords(
            values ^ (1 << first_bit | 1 << second_bit) % 2**23
        )
        assert (
            (codewords[:, :, None] == neighbour_codewords[:, None, :])
            .any(axis=(1, 2))
            .all()
        )


@pytest.mark.parametrize(("distance", "crowd"), [(2, 1000), (2, 1), (2, 6), (1, 3)])
def test_hamming_links_match_reference_components(spark, distance, crowd):
    rng, fingerprints = random.Random(1), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
    fingerprints = sorted(fingerprints)
    signed_rows = [(value - 2**64 * (value >> 63),) for value in fingerprints]
    edges_df = find_hamming_links(
        spark.createDataFrame(signed_rows, "fingerprint long"), distance, crowd
    )
    edges = {frozenset(node % 2**64 for node in edge) for edge in edges_df.collect()}
    assert all((a ^ b).bit_count() <= distance for a, b in edges)
    adjacency = [[{a, b} in edges for b in fingerprints] for a in fingerprints]
    assert reference_component_ids(fingerprints, adjacency) == reference_component_ids(
        fingerprints, build_adjacency_matrix(fingerprints, distance)
    )


def test_groups_edge_case_long_and_near_duplicate_texts(spark):
    base_words = words("base", 900)
    edited_rows = [
        (n, " ".join([*base_words[:n], "CHANGED", *base_words[n + 1 :]]))
        for n in range(0, 800, 20)
    ]
    rows = [
        *make_edge_case_documents(),
        *edited_rows,
        (1, generate_text("long", 60_000)),
    ]
    actual = find_near_duplicate_groups(documents(spark, rows), crowd=4).collect()
    expected = reference_groups(rows)
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in actual
        ],
        expected,
    )
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == 0}) > 5
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(
        spark, [*make_edge_case_documents(), (None, "only a null id has this text")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected_ids = {(group_id,) for *_, group_id in reference_groups(docs.collect())}
    assert_same_rows(deduped_df.select("doc_id").collect(), expected_ids)


def test_handles_empty_input(spark):
    assert not find_near_duplicate_groups(documents(spark, [])).collect()


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_hamming_links(spark.range(1).toDF("fingerprint"), max_distance=3)


def test_simhash_query_matches_reference_on_sample_data(spark, small_data):
    expected = reference_groups(read_table(spark, small_data, "documents").collect())
    actual = queries.simhash_groups(spark, small_data).collect()
    assert_same_rows(
        actual,
        [
            (doc_id, f"{fingerprint:016x}", group_id)
            for doc_id, fingerprint, group_id in expected
        ],
    )
