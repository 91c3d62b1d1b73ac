"""Tests for the quality and toxicity classifiers, evaluated on held-out documents."""

import zlib

import numpy as np
import pandas as pd
import pytest

from tests.llm.support import documents, make_edge_case_documents, generate_text, table
from tests.support.compare import area_under_curve
from tremorlake.llm import byte_network, queries
from tremorlake.llm.learning import sigmoid
from tremorlake.llm.quality import QualityClassifier
from tremorlake.llm.tables import SCHEMAS
from tremorlake.llm.toxicity import ToxicityClassifier, risk_gradient

CLASSIFIERS = [
    (queries.quality_scores, "quality", 3, 1),
    (queries.toxicity_scores, "toxic", 4, 2),
]


def in_fold(ids, folds, fold):
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold)


@pytest.mark.parametrize(("query", "label", "folds", "fold"), CLASSIFIERS)
def test_accuracy_on_held_out_documents(spark, large_data, query, label, folds, fold):
    scores = query(spark, large_data).toPandas()
    assert scores.score.between(0, 1).all()
    assert scores.held_out.equals(in_fold(scores.doc_id, folds, fold))
    holdout = scores[scores.held_out].merge(
        pd.read_parquet(f"{large_data}/labels.parquet")
    )
    assert area_under_curve(holdout[label] == 1, holdout.score) > 0.98
    assert (holdout.predicted == holdout[label]).groupby(
        holdout[label]
    ).mean().min() > 0.9


@pytest.mark.parametrize(("query", "label", "folds", "fold"), CLASSIFIERS)
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, small_data, tmp_path, query, label, folds, fold
):
    labels = pd.read_parquet(f"{small_data}/labels.parquet")
    labels.loc[in_fold(labels.doc_id, folds, fold), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = pd.read_parquet(f"{small_data}/documents.parquet")
    docs[::-1].assign(lang="xx", source="other").to_parquet(
        tmp_path / "documents.parquet"
    )
    before, after = (
        sorted(query(spark, data_dir).collect()) for data_dir in (small_data, tmp_path)
    )
    assert before == after


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
@pytest.mark.parametrize(
    ("rows", "labels"),
    [
        ([], []),
        (make_edge_case_documents(), []),
        (
            [*make_edge_case_documents(), (1, generate_text("long", 60_000))],
            [
                (None, 1, 1),
                (1, None, None),
                (77, 0, 1),
                *[(n, 1, 1) for n in range(900, 907)] * 2,
            ],
        ),
    ],
)
def test_scores_all_edge_case_rows(spark, tmp_path, query, rows, labels):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, labels, SCHEMAS["labels"]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    actual = query(spark, str(tmp_path)).collect()
    assert len(actual) == len(rows)
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in actual)
    assert len({row.score for row in actual if row.doc_id in (900, 901)}) <= 1


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: value.shape for name, value in byte_network.init_weights(rng).items()
    }
    weights = {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    text = generate_text(0, 60).encode()
    gradients = byte_network.compute_gradients(
        weights, byte_network.split_into_chunks(text)[None], np.ones(1)
    )
    for name, gradient in gradients.items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        weights_plus, weights_minus = (
            weights | {name: weights[name] + sign * perturbation} for sign in (1, -1)
        )
        loss_delta = np.log(
            byte_network.probability(weights_minus, text)
            / byte_network.probability(weights_plus, text)
        )
        assert loss_delta / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


@pytest.mark.parametrize("size", [6, 127, 128, 129, 251, 252, 1000])
def test_chunks_cover_every_convolution_window(size):
    text = np.random.default_rng(size).bytes(size)
    chunks = [bytes(c) for c in byte_network.split_into_chunks(text)]
    width = byte_network.FILTER_BYTES
    for start in range(size - width + 1):
        assert any(text[start : start + width] in chunk for chunk in chunks)


def test_rejects_low_quality_document_with_clean_prefix(spark):
    def generate_noisy_text(seed, count):
        return generate_text(seed, count).replace(" ", "$$ ")

    examples = [
        (n, generate_text(n, 50) if n % 2 else generate_noisy_text(n, 50))
        for n in range(60)
    ]
    labels = table(spark, [(n, n % 2, 0) for n in range(60)], SCHEMAS["labels"])
    classifier = QualityClassifier.fit(documents(spark, examples), labels, steps=100)
    docs = documents(
        spark,
        [
            (1, generate_text("a", 3000)),
            (2, generate_text("b", 3000) + generate_noisy_text("c", 30_000)),
        ],
    )
    filtered_df = classifier.keep_good(docs)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1]


def test_detects_toxicity_when_most_positives_are_unlabelled(spark):
    # "zorp" and "wuzzy" are placeholders for toxic words.
    def make_text(n):
        return generate_text(n, 30) + (
            " Zorp!" if n % 10 == 0 else " wuzzy," if n % 10 == 5 else ""
        )

    docs = documents(spark, [(n, make_text(n)) for n in range(1000)])
    classifier = ToxicityClassifier.fit(docs, docs.where("doc_id % 25 = 0"), prior=0.2)
    for n in range(1000, 1100):
        assert (classifier.probability(make_text(n).encode()) > 0.5) == (n % 5 == 0)
    assert (
        classifier.probability(f"{generate_text('long', 60_000)} zorp wuzzy".encode())
        > 0.5
    )


@pytest.mark.parametrize("unlabelled_logit", [0.5, -6.0])
def test_risk_gradient_applies_non_negative_correction(unlabelled_logit):
    def compute_objective(logits):
        positive_mean = sigmoid(logits[:2]).mean()
        unlabelled_mean = sigmoid(logits[2:]).mean()
        negative_risk = unlabelled_mean - 0.3 * positive_mean
        return (
            0.3 * (1 - positive_mean) + negative_risk
            if negative_risk >= 0
            else -negative_risk
        )

    logits = np.array([1.0, 2.0, *[unlabelled_logit] * 3])
    numerical_gradient = [
        (compute_objective(logits + step) - compute_objective(logits - step)) / 2e-6
        for step in np.eye(5) * 1e-6
    ]
    assert risk_gradient(logits, np.arange(5) < 2, 0.3) == pytest.approx(
        numerical_gradient, rel=1e-4
    )
