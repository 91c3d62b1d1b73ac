"""Integration tests for the corpus pipeline, where each stage consumes the previous one's output."""

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import make_edge_case_documents, generate_text, table
from tests.support.compare import assert_same_rows
from tests.test_executor_loss import simulate_executor_loss
from tremorlake.llm.packing import assemble_sequences
from tremorlake.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER_FILE
from tremorlake.llm.tables import SCHEMAS, read_table
from tremorlake.llm.tokens import TOKEN_ID_DTYPE
from tremorlake.scratch import Workspace, staged


def collect_stage_results(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        input_columns = docs.columns
        docs = staged(stage(spark, docs, data_dir))
        assert name == "packing" or docs.columns == input_columns
        results[name] = docs.collect()
    return results


def make_documents_df(spark, texts):
    rows = [
        (doc_id, text, None, "web" if doc_id else None, len(text or ""))
        for doc_id, text in texts
    ]
    return table(spark, rows, SCHEMAS["documents"])


def test_removes_low_quality_documents_duplicates_and_quoted_passages(
    spark, medium_data
):
    positive_labels = read_table(spark, medium_data, "labels").filter("quality = 1")
    docs = (
        read_table(spark, medium_data, "documents")
        .join(positive_labels, "doc_id")
        .filter("n_chars > 3000")
    )
    first, second, third = [row.text for row in docs.orderBy("doc_id").take(3)]
    text_with_quote = f"{second}\n{' '.join(first.split()[100:170])}"
    # Corrupt clean text to create a synthetic low-quality document.
    noisy_text = third.replace(" ", "### ")
    texts = enumerate(
        [
            first,
            first,
            text_with_quote,
            noisy_text,
            third,
            " ".join(third.split()[50:150]),
        ],
        1,
    )
    results = collect_stage_results(spark, make_documents_df(spark, texts), medium_data)

    ids_by_stage = {
        name: sorted(row.doc_id for row in rows) for name, rows in results.items()
    }
    assert ids_by_stage["quality"] == [1, 2, 3, 5, 6]
    assert ids_by_stage["simhash_dedup"] == [1, 3, 5, 6]
    deduped = {row.doc_id: row for row in results["substring_dedup"]}
    assert (sorted(deduped), deduped[1].text, deduped[5].text) == (
        [1, 3, 5],
        first,
        third,
    )
    assert second.startswith(deduped[3].text) and len(second) - 100 < deduped[
        3
    ].n_chars == len(deduped[3].text)
    assert set(ids_by_stage["mixing"]) == {1, 3, 5} and len(ids_by_stage["mixing"]) in (
        4,
        5,
    )
    packed_counts = Counter(row.doc_id for row in results["packing"] if row.piece == 0)
    assert packed_counts == Counter(ids_by_stage["mixing"])


def test_packed_sequences_contain_tokens_of_deduplicated_texts(spark, small_data):
    source_text = generate_text("source", 3000)
    unique_text = generate_text("own", 200)
    docs = make_documents_df(
        spark, [(1, source_text), (2, f"{unique_text} {source_text}")]
    )
    deduped_df = staged(corpus_pipeline.cut_repeated_passages(spark, docs, small_data))
    texts = dict(deduped_df.select("doc_id", "text").collect())
    assert texts[1] == source_text and unique_text.startswith(texts[2])

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    token_ids = {
        doc_id: [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            END_OF_DOCUMENT_ID,
        ]
        for doc_id, text in texts.items()
    }
    packed_df = staged(
        corpus_pipeline.pack_sequences(spark, deduped_df.union(deduped_df), small_data)
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    assert sum(map(len, sequences.values())) == 2 * sum(map(len, token_ids.values()))
    for chunk in packed_df.collect():
        packed_tokens = sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
        assert (
            packed_tokens
            == token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_edge_case_rows(spark, small_data, name, stage):
    docs = make_documents_df(spark, make_edge_case_documents())
    result = stage(spark, docs, small_data)
    assert name == "packing" or result.dtypes == docs.dtypes
    assert {row.doc_id for row in result.collect()} <= {
        doc_id for doc_id, _ in make_edge_case_documents()
    }


def test_handles_empty_input(spark, small_data):
    assert not any(
        collect_stage_results(spark, make_documents_df(spark, []), small_data).values()
    )


def test_output_is_unchanged_by_executor_loss_after_each_step(
    spark, small_data, monkeypatch
):
    expected = corpus_pipeline.run(spark, small_data).collect()
    original_staged = Workspace.staged

    def stage_with_executor_loss(workspace, df):
        staged_df = original_staged(workspace, df)
        # `Workspace` is serialized to tasks with its methods, so don't capture the session here.
        simulate_executor_loss(df.sparkSession)
        return staged_df

    monkeypatch.setattr(Workspace, "staged", stage_with_executor_loss)
    assert expected
    assert_same_rows(corpus_pipeline.run(spark, small_data).collect(), expected)
