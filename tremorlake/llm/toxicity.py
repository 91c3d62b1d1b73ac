"""Toxicity classifier trained with positive-unlabelled (PU) learning.

Unlabelled text is a mixture in which a known fraction, the class prior, is toxic. The risk on the
negative class is therefore estimated as the risk on unlabelled text minus the prior times the risk
on confirmed toxic examples. Overfitting drives this estimate below zero, at which point training
reverses its gradient (Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with
non-negative risk estimator", 2017). No document is ever treated as a known negative.

The model is linear in binary term features (words and their stems) and in the log of the distinct
term count, which corrects for long texts matching more terms by chance.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, explode, lit, sqrt

from tremorlake.llm.columns import doc_id, apply_text_udf
from tremorlake.llm.learning import Adam, get_document_labels, sample_texts, sigmoid
from tremorlake.llm.words import iter_word_batches
from tremorlake.scratch import Workspace

_STEM_BYTES = 6
_NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
)
# Minimum z-score for a term to count as overrepresented in toxic examples.
_MIN_EVIDENCE = 4.0
_MIN_EXAMPLES = 2
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 1e-5
_TYPICAL_TERM_COUNT = 256


def terms(text: bytes) -> set[bytes]:
    """Return the distinct lowercase words of `text` and their stems, with punctuation removed."""
    normalized = (
        text.decode(errors="replace").lower().encode().translate(_NON_LETTERS_TO_SPACES)
    )
    words = set(chain.from_iterable(iter_word_batches(normalized)))
    return words | {word[:_STEM_BYTES] for word in words}


@dataclass(frozen=True)
class ToxicityClassifier:
    """Trained linear model with a weight per vocabulary term, a length weight and a bias."""

    term_weights: Mapping[bytes, float]
    length_weight: float
    bias: float

    @classmethod
    def from_labels(
        cls, docs: DataFrame, labels: DataFrame, **options: int
    ) -> "ToxicityClassifier":
        """Fit using documents with `labels.toxic` = 1 as positives and their rate as the prior.

        The prior is valid only if the labelled documents are a random sample. Null labels are
        ignored, and multiple labels for a document are resolved by majority vote.
        """
        doc_labels = get_document_labels(docs, labels, "toxic")
        (prior,) = doc_labels.agg(avg("label")).first()
        return cls.fit(docs, doc_labels.filter("label >= 0.5"), prior or 0.0, **options)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        confirmed: DataFrame,
        prior: float,
        max_confirmed: int = 4000,
        max_unlabelled: int = 16_000,
        max_terms: int = 1024,
        steps: int = 400,
        seed: int = 0,
    ) -> "ToxicityClassifier":
        """Train with the `doc_id`s in `confirmed` as positives and sampled `docs` as unlabelled.

        `prior` is the fraction of `docs` that is toxic. Training uses at most `max_confirmed`
        positive and `max_unlabelled` unlabelled documents, with up to `max_terms` binary term
        features. If there are no positive examples, every text scores 0.
        """
        if not 0 <= prior <= 1:
            raise ValueError("prior must be between 0 and 1.")

        def sample(df: DataFrame, limit: int, is_confirmed: bool) -> DataFrame:
            ids = df.select(doc_id()).dropna().distinct()
            return sample_texts(docs, ids, limit, seed).withColumn(
                "confirmed", lit(is_confirmed)
            )

        train_df = sample(confirmed, max_confirmed, True).union(
            sample(docs, max_unlabelled, False)
        )
        with Workspace(docs.sparkSession) as workspace:
            train_df, positive_rate = workspace.measured(
                train_df, avg(col("confirmed").cast("int"))
            )
            if not positive_rate:
                return cls({}, 0.0, -math.inf)
            vocabulary = _select_informative_terms(train_df, positive_rate, max_terms)
            features = train_df.select(
                "doc_id", "confirmed", _extract_features(vocabulary).alias("features")
            )
            examples = features.select("doc_id", "confirmed", "features.*").toArrow()
        examples = examples.sort_by(
            [("confirmed", "ascending"), ("doc_id", "ascending")]
        )
        *weights, length_weight, bias = _train(
            examples, len(vocabulary), prior, steps
        ).tolist()
        return cls(dict(zip(vocabulary, weights)), length_weight, bias)

    def probability(self, text: bytes) -> float:
        """Return the probability that `text` is toxic."""
        doc_terms = terms(text)
        term_score = math.fsum(
            map(self.term_weights.get, self.term_weights.keys() & doc_terms)
        )
        return float(
            sigmoid(
                self.bias + self.length_weight * _length_feature(doc_terms) + term_score
            )
        )

    def score(self) -> Column:
        """Return a toxicity probability column for the full `text`, treating null as empty."""
        return apply_text_udf(lambda texts: map(self.probability, texts), pa.float64())


def risk_gradient(
    logits: np.ndarray, is_confirmed: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk (sigmoid loss) with respect to the logits.

    If the estimated negative-class risk is below zero, return that term's negated gradient instead.
    """
    positive_weights = is_confirmed * prior / is_confirmed.sum()
    negative_weights = ~is_confirmed / (~is_confirmed).sum() - positive_weights
    probabilities = sigmoid(logits)
    is_overfitting = negative_weights @ probabilities < 0
    sample_weights = (
        -negative_weights if is_overfitting else negative_weights - positive_weights
    )
    return sample_weights * probabilities * (1 - probabilities)


def _length_feature(doc_terms: set[bytes]) -> float:
    """Return the log-scaled term count, centred so that a typical text gives 0."""
    return math.log((1 + len(doc_terms) / _TYPICAL_TERM_COUNT) / 2)


def _select_informative_terms(
    examples: DataFrame, positive_rate: float, limit: int
) -> list[bytes]:
    """Select up to `limit` terms overrepresented in positive examples, ranked by z-score."""
    doc_terms = apply_text_udf(
        lambda texts: [list(terms(text)) for text in texts], pa.list_(pa.binary())
    )
    counts = (
        examples.select("confirmed", explode(doc_terms).alias("term"))
        .groupBy("term")
        .agg(count_if("confirmed").alias("toxic"), count("*").alias("total"))
    )
    stddev = sqrt(col("total") * positive_rate * (1 - positive_rate))
    z_score = (col("toxic") - col("total") * positive_rate) / stddev
    significant = counts.filter(
        (z_score >= _MIN_EVIDENCE) & (col("toxic") >= _MIN_EXAMPLES)
    )
    return [
        bytes(row.term)
        for row in significant.orderBy(z_score.desc(), "term").take(limit)
    ]


def _extract_features(vocabulary: list[bytes]) -> Column:
    term_ids = {term: index for index, term in enumerate(vocabulary)}

    def featurize(texts: Iterator[bytes]) -> Iterator[tuple[list[int], float]]:
        for doc_terms in map(terms, texts):
            yield sorted(
                map(term_ids.get, term_ids.keys() & doc_terms)
            ), _length_feature(doc_terms)

    return apply_text_udf(
        featurize, pa.struct({"terms": pa.list_(pa.int32()), "length": pa.float64()})
    )


def _train(examples: pa.Table, term_count: int, prior: float, steps: int) -> np.ndarray:
    """Train with Adam and return the term weights, length weight and bias, in that order."""
    term_ids = examples["terms"].combine_chunks()
    rows = term_ids.value_parent_indices().to_numpy()
    columns = term_ids.flatten().to_numpy()
    lengths = examples["length"].to_numpy()
    is_confirmed = examples["confirmed"].to_numpy()
    weights = np.zeros(term_count + 2)
    weights[-1] = math.log((prior + 1e-3) / (1 - prior + 1e-3))
    optimiser = Adam({"all": weights}, _LEARNING_RATE, steps)
    for _ in range(steps):
        term_scores = np.bincount(rows, weights[columns], len(examples))
        logit_grads = risk_gradient(
            term_scores + weights[-2] * lengths + weights[-1], is_confirmed, prior
        )
        gradient = np.append(
            np.bincount(columns, logit_grads[rows], term_count), logit_grads @ lengths
        )
        optimiser.step(
            {
                "all": np.append(
                    gradient + _WEIGHT_DECAY * weights[:-1], logit_grads.sum()
                )
            }
        )
        # Keep term weights non-negative, or adding words could cancel out toxic terms.
        np.maximum(weights[:-2], 0, out=weights[:-2])
    return weights
