"""Logistic regression on word counts, fitted to probabilistic labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import offsets_to_segment_ids
from shelfcast.llm.learning import Adam, sample_by_hash, sigmoid
from shelfcast.llm.voters import Vocabulary
from shelfcast.llm.words import apply_text_udf

TRAINING_STEPS = 300
LEARNING_RATE = 0.2
REGULARIZATION = 0.02


@dataclass(frozen=True)
class WordRegression:
    """A logistic regression whose features are the square-rooted counts of the words and stems in ``vocabulary``."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, examples: DataFrame, vocabulary: Vocabulary, max_rows: int, seed: int = 0
    ) -> "WordRegression":
        """Minimise the L2-regularised log loss on at most ``max_rows`` of the ``examples`` (text, posterior, weight)."""

        def vectorize(texts: pa.Array) -> pa.Array:
            offsets, word_ids, values = _features(vocabulary, texts)
            return pa.ListArray.from_arrays(
                offsets,
                pa.StructArray.from_arrays([word_ids, values], ["word", "value"]),
            )

        features = apply_text_udf(
            vectorize, "array<struct<word: long, value: double>>"
        ).alias("features")
        table = sample_by_hash(
            examples.groupBy(features, "posterior", "weight").count(), max_rows, seed
        ).toArrow()
        targets = table["posterior"].to_numpy()
        sample_weights = table["weight"].to_numpy() * table["count"].to_numpy()
        row_ids = pc.list_parent_indices(table["features"]).to_numpy()
        entries = pc.list_flatten(table["features"])
        word_ids, values = (
            pc.struct_field(entries, name).to_numpy() for name in ("word", "value")
        )

        base_rate = (sample_weights @ targets + 1e-3) / (sample_weights.sum() + 1)
        weights = np.zeros(len(vocabulary.keys))
        bias = np.array([np.log(base_rate / (1 - base_rate))])
        optimiser = Adam([weights, bias], LEARNING_RATE)
        for _ in range(TRAINING_STEPS):
            errors = sample_weights * (
                sigmoid(
                    bias
                    + np.bincount(row_ids, weights[word_ids] * values, len(targets))
                )
                - targets
            )
            weight_grads = np.bincount(word_ids, errors[row_ids] * values, len(weights))
            optimiser.step(
                [weight_grads + REGULARIZATION * weights, errors.sum(keepdims=True)]
            )
        return cls(vocabulary, weights, float(bias[0]))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        offsets, word_ids, values = _features(self.vocabulary, texts)
        return sigmoid(
            self.bias
            + np.bincount(
                offsets_to_segment_ids(offsets),
                self.weights[word_ids] * values,
                len(texts),
            )
        )


def _features(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one sparse feature row per text in CSR form: row offsets, word ids and square-rooted counts."""
    text_idx, _, word_ids = vocabulary.find(texts)
    pairs, counts = np.unique(text_idx << 32 | word_ids, return_counts=True)
    text_idx, word_ids = np.divmod(pairs, 2**32)
    return (
        np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        word_ids,
        np.sqrt(counts),
    )
