"""A toxicity classifier trained by weak supervision.

1. Labeling functions based on word lists and patterns vote on every document (``voters``). Additional
   word lists are mined from labelled documents, if there are any.
2. A generative model learns the labeling functions' accuracies and correlations from their votes over
   the whole corpus, and assigns each document a posterior label (``label_model``).
3. A logistic regression on word counts is trained on these posteriors, so it generalises to words that
   no labeling function covers (``word_regression``). Only this model is used for scoring.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count_if, get, lit

from shelfcast.llm.label_model import NO_PARENT, LabelModel
from shelfcast.llm.learning import sample_by_hash, get_valid_labels, presample_by_hash
from shelfcast.llm.tables import broadcast_if_small
from shelfcast.llm.voters import (
    LabelingFunctionSet,
    Vocabulary,
    Voter,
    default_labeling_functions,
    find_discriminative_words,
)
from shelfcast.llm.word_regression import WordRegression
from shelfcast.llm.words import apply_text_udf, sanitized_text
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import create_local_table

# Bounds the number of distinct vote bitmasks, whose counts are collected to the driver.
MAX_LABELING_FUNCTIONS = 18
# Mined words are split into lists that each fire on one match; further functions require several matches from any list.
MINED_LISTS, MINED_COUNTS = 3, (2, 3)
NUM_MINED_FUNCTIONS = MINED_LISTS + len(MINED_COUNTS)
MAX_MINED_WORDS = 5_000
MAX_FEATURE_WORDS = 20_000
UNKNOWN = -1


@dataclass(frozen=True)
class ToxicityClassifier:
    """A regression model that scores texts, with the labeling functions and label model used to train it."""

    regression: WordRegression
    voters: Sequence[Voter]
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame | None = None,
        labeling_functions: Sequence[Voter] | None = None,
        max_training_rows: int = 30_000,
        seed: int = 0,
    ) -> "ToxicityClassifier":
        """Train on ``documents`` (doc_id, text) and optional ``labels`` (doc_id, label; 1 is toxic).

        Word mining uses all labelled documents, and the label model uses all documents. The regression is
        fitted on at most ``max_training_rows`` documents, half from each class as predicted by the posterior.

        Labels that are null, conflicting or match no document are ignored. Rows with a null id contribute
        votes but are not sampled. If no labeling function fires, as with an empty table, all texts score near 0.
        """
        spark = documents.sparkSession
        labeling_functions = (
            default_labeling_functions()
            if labeling_functions is None
            else list(labeling_functions)
        )
        if len(labeling_functions) + NUM_MINED_FUNCTIONS > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"At most {MAX_LABELING_FUNCTIONS - NUM_MINED_FUNCTIONS} voters may be given"
            )
        texts = documents.select("doc_id", sanitized_text())
        valid_labels = broadcast_if_small(
            get_valid_labels(
                create_local_table(spark, [], "doc_id long, label int")
                if labels is None
                else labels
            )
        )
        lf_set = LabelingFunctionSet(
            [
                *labeling_functions,
                *_mine_labeling_functions(texts.join(valid_labels, "doc_id")),
            ]
        )

        vote_mask = apply_text_udf(lf_set.ballots, "int")
        votes = materialize(documents.select("doc_id", vote_mask.alias("ballot")))
        votes = votes.join(valid_labels, "doc_id", "left")
        vote_counts = (
            votes.groupBy("ballot", "label")
            .count()
            .orderBy("ballot", "label")
            .toArrow()
        )
        vote_masks, gold_labels, counts = (
            column.to_numpy() for column in vote_counts.columns
        )
        label_model = LabelModel.fit(
            vote_masks,
            counts,
            gold_labels,
            np.array([lf.says_toxic for lf in lf_set.voters]),
        )

        posterior = np.where(
            np.isnan(gold_labels), label_model.posterior(vote_masks), gold_labels
        )
        sampled_votes = _sample_training_rows(
            votes,
            vote_counts.append_column("posterior", [posterior]),
            max_training_rows,
            seed,
        )
        # Recompute the vote bitmask to disambiguate rows that share a doc_id.
        sample = materialize(
            texts.join(broadcast(sampled_votes), "doc_id").withColumn(
                "recast", vote_mask
            )
        )
        sample = sample.filter("recast = ballot")
        feature_keys = find_discriminative_words(
            sample, *_count_labels(sample), min_lift=5, limit=MAX_FEATURE_WORDS
        )
        regression = WordRegression.fit(
            sample,
            Vocabulary(lf_set.vocabulary.keys, feature_keys),
            max_training_rows,
            seed,
        )
        return cls(regression, lf_set.voters, label_model)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the probability that the text as a whole is toxic.

        Null or empty texts get the same score as any text with no vocabulary words. Every row is scored,
        including duplicates, and identical texts get identical scores.
        """
        return documents.withColumn(
            "score", apply_text_udf(self.regression.probabilities, "double")
        )

    def voter_report(self, spark: SparkSession) -> DataFrame:
        """Report each labeling function's estimated accuracy, the function it depends on, and their correlation."""
        model, rows = self.label_model, []
        for index, (lf, parent) in enumerate(
            zip(self.voters, model.parents, strict=True)
        ):
            dependency = (None, None)
            if parent != NO_PARENT:
                dependency = (
                    self.voters[parent].name,
                    model.correlations[index, parent],
                )
            rows.append((lf.name, lf.says_toxic, model.accuracies[index], *dependency))
        schema = "voter string, says_toxic boolean, accuracy double, echoes string, correlation double"
        return create_local_table(spark, rows, schema)


def _count_labels(examples: DataFrame) -> tuple[int, int]:
    return examples.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()


def _mine_labeling_functions(examples: DataFrame) -> list[Voter]:
    word_keys = find_discriminative_words(
        examples, *_count_labels(examples), min_lift=10, limit=MAX_MINED_WORDS
    )
    word_list_lfs = [
        Voter(f"mined_list_{index + 1}", keys=word_keys[index::MINED_LISTS])
        for index in range(MINED_LISTS)
    ]
    return word_list_lfs + [
        Voter(f"{count}_mined_words", keys=word_keys, min_words=count)
        for count in MINED_COUNTS
    ]


def _sample_training_rows(
    votes: DataFrame, vote_counts: pa.Table, max_rows: int, seed: int
) -> DataFrame:
    """Draw a class-balanced sample of ``votes``.

    Each row has its ``posterior``, the thresholded posterior as ``label``, and a ``weight`` that restores
    the original class proportions.
    """
    max_per_class = max(1, max_rows // 2)
    class_counts = np.bincount(
        vote_counts["posterior"].to_numpy() >= 0.5, vote_counts["count"].to_numpy(), 2
    )
    sample_sizes = np.clip(class_counts, 1, max_per_class)
    weights = (
        class_counts / sample_sizes * sample_sizes.sum() / max(class_counts.sum(), 1)
    )
    posteriors = broadcast(
        votes.sparkSession.createDataFrame(vote_counts).fillna({"label": UNKNOWN})
    )
    labelled = (
        votes.dropna(subset="doc_id")
        .fillna({"label": UNKNOWN})
        .join(posteriors, ["ballot", "label"])
    )
    labelled = labelled.select(
        "doc_id",
        "ballot",
        "posterior",
        (col("posterior") >= 0.5).cast("int").alias("label"),
    )
    strata = (
        presample_by_hash(
            labelled.filter(col("label") == label),
            int(class_counts[label]),
            max_per_class,
            seed,
        )
        for label in (0, 1)
    )
    clean, toxic = (sample_by_hash(stratum, max_per_class, seed) for stratum in strata)
    return (
        clean.union(toxic)
        .distinct()
        .withColumn("weight", get(lit(weights.tolist()), "label"))
    )
