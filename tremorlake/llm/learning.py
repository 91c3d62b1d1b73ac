"""Shared classifier utilities: bounded training samples and the optimiser."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, lit, xxhash64

from tremorlake.llm.columns import doc_id

Weights = dict[str, np.ndarray]


def in_fold(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`.

    A null id belongs to no fold.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def get_document_labels(
    docs: DataFrame, labels: DataFrame, label_column: str
) -> DataFrame:
    """Return `doc_id` and the mean `label` for the `docs` labelled 0 or 1 in `label_column`."""
    mean_labels = (
        labels.filter(col(label_column).isin(0, 1))
        .groupBy(doc_id())
        .agg(avg(label_column).alias("label"))
    )
    return mean_labels.join(docs.select(doc_id()).distinct(), "doc_id", "semi")


def sample_texts(docs: DataFrame, ids: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample up to `limit` rows of `ids` by `doc_id` hash, joining each to one `text` from `docs`."""
    sampled_ids = ids.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(limit)
    texts = docs.select(doc_id(), "text").join(broadcast(sampled_ids), "doc_id")
    return texts.groupBy(*ids.columns).agg(F.max("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay to 0 over `steps`."""

    _DECAYS = (0.9, 0.999)

    def __init__(self, weights: Weights, rate: float, steps: int) -> None:
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._moments = {
            name: np.zeros((2, *value.shape)) for name, value in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Update the weights in place from their `gradients`."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for name, gradient in gradients.items():
            moments, bias_corrected = self._moments[name], []
            for power, decay in enumerate(self._DECAYS):
                moments[power] = decay * moments[power] + (1 - decay) * gradient ** (
                    power + 1
                )
                bias_corrected.append(moments[power] / (1 - decay**self._taken))
            first_moment, second_moment = bias_corrected
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
