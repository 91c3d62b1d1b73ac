"""A quality classifier that operates on the raw bytes of whole documents."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tremorlake.llm import byte_network
from tremorlake.llm.columns import apply_text_udf
from tremorlake.llm.learning import Weights, get_document_labels, sample_texts
from tremorlake.llm.words import iter_binary_values


@dataclass(frozen=True)
class QualityClassifier:
    """A trained network. Its weights are about 20 kB and are serialised with each task."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 8000,
        chunks_per_example: int = 16,
        steps: int = 600,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on the texts of `docs` to predict `labels.quality` (1 for good, 0 for bad).

        Training uses at most `max_examples` labelled documents, with up to `chunks_per_example`
        chunks sampled from across each one: at most 16 MB by default. Null labels are ignored and
        multiple labels for a document are averaged. With no labels, every text scores 0.5.
        """

        def sample_chunks(texts: Iterator[bytes]) -> Iterator[bytes]:
            for text in texts:
                rng = np.random.default_rng([seed, zlib.crc32(text)])
                yield rng.permutation(byte_network.split_into_chunks(text))[
                    :chunks_per_example
                ].tobytes()

        texts = sample_texts(
            docs, get_document_labels(docs, labels, "quality"), max_examples, seed
        )
        chunked = texts.select(
            "doc_id",
            "label",
            apply_text_udf(sample_chunks, pa.binary()).alias("chunks"),
        )
        sample = chunked.toArrow().sort_by("doc_id")
        examples = [
            np.frombuffer(chunks, np.uint8).reshape(-1, byte_network.CHUNK_BYTES)
            for chunks in iter_binary_values(sample["chunks"])
        ]
        return cls(
            byte_network.train(examples, sample["label"].to_numpy(), steps, seed)
        )

    def score(self) -> Column:
        """Return the probability that the full `text` is high quality. Null is treated as empty."""
        score_text = partial(byte_network.probability, self.weights)
        return apply_text_udf(partial(map, score_text), pa.float64())

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter `docs` to rows that score at least `threshold`."""
        return docs.filter(self.score() >= threshold)
