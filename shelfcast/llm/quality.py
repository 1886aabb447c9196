"""Document quality classifier: a calibrated neural network over pooled random-indexing word vectors.

The word vectors are fitted on the full corpus and the network on a bounded sample of labelled
documents. No text is shuffled, and the model has a fixed size of about 2 MB.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shelfcast.llm.learning import sample_by_hash, get_valid_labels, presample_by_hash
from shelfcast.llm.network import Network
from shelfcast.llm.random_indexing import POOLED_WIDTH, WordVectors
from shelfcast.llm.words import apply_text_udf


@dataclass(frozen=True)
class QualityClassifier:
    """Scores a text using only its words. If ``network`` is None, every non-blank text scores ``constant``."""

    vectors: WordVectors
    network: Network | None
    constant: float = 1.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 20_000,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on ``documents`` (doc_id, text) and at most ``max_training_rows`` ``labels`` (doc_id, label).

        Label 1 means high quality. Null, conflicting and unmatched labels are ignored. If there are no
        negative examples, including when either table is empty, every non-blank text scores 1. If there
        are only negative examples, every text scores 0.
        """
        vectors = WordVectors.fit(documents, seed)
        valid_labels = get_valid_labels(labels).join(
            documents.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        valid_labels = presample_by_hash(
            valid_labels, valid_labels.count(), max_training_rows, seed
        )
        sampled_labels = broadcast(
            sample_by_hash(valid_labels, max_training_rows, seed)
        )
        pooled = apply_text_udf(
            lambda texts: list(vectors.pool(texts)), "array<double>"
        ).alias("pooled")
        examples = (
            documents.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .select("doc_id", "label", pooled)
        )
        # Duplicate doc_ids can fan out the join, so apply the row limit again.
        sample = sample_by_hash(examples, max_training_rows, seed).toArrow()
        targets = sample["label"].to_numpy()
        if len(np.unique(targets)) < 2:
            return cls(vectors, None, float(targets.all()))
        features = (
            pc.list_flatten(sample["pooled"]).to_numpy().reshape(-1, POOLED_WIDTH)
        )
        return cls(vectors, Network.fit(features, targets, seed))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        pooled = self.vectors.pool(texts)
        return np.where(
            pooled.any(axis=1),
            self.network.probabilities(pooled) if self.network else self.constant,
            0.0,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the probability that the full text is high quality.

        Null or blank text scores 0. Every row is scored, including duplicates; identical texts get the same score.
        """
        return documents.withColumn(
            "score", apply_text_udf(self.probabilities, "double")
        )

    def keep_good(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Filter to documents that score at least ``min_score``, leaving the schema unchanged."""
        return documents.filter(
            apply_text_udf(self.probabilities, "double") >= min_score
        )
