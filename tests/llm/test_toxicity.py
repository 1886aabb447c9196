"""Tests for the label model (on simulated votes) and the classifier (on held-out texts). All insults are synthetic."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.label_model import LabelModel
from shelfcast.llm.toxicity import ToxicityClassifier
from shelfcast.llm.voters import LabelingFunctionSet, default_labeling_functions
from shelfcast.sources.tables import create_local_table
from tests.llm.corpora import documents, generate_text, with_clashing_columns

KNOWN_INSULTS = ["idiot", "stupid", "scum", "crap", "loser", "worthless", "vermin"]
UNKNOWN_INSULTS = [f"zorb{letter}" for letter in "aeiouä"]


def generate_texts(seed, count, insults):
    """Generate random texts, appending three of the given insults to every fifth one."""
    rng = random.Random(seed)
    return [
        " ".join([generate_text(rng, 60), *rng.sample(insults, 3 * (row % 5 == 0))])
        for row in range(count)
    ]


def accuracy(classifier, texts):
    return np.mean(
        (classifier.regression.probabilities(pa.array(texts)) >= 0.5)
        == (np.arange(len(texts)) % 5 == 0)
    )


@pytest.fixture(scope="module")
def unsupervised(spark):
    texts = [
        *generate_texts(0, 1500, [*KNOWN_INSULTS, "zorba"]),
        None,
        "",
        "twice",
        "twice",
    ]
    return ToxicityClassifier.fit(
        with_clashing_columns(documents(spark, texts, [*range(1500), None, 1, 2, 2]))
    )


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(200_000) < 0.2
    vote_rates = np.where(
        y_true[:, None],
        [0.7, 0.6, 0.5, 0.4, 0.4, 0.05],
        [0.02, 0.05, 0.01, 0.1, 0.1, 0.4],
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes[:, 4] = np.where(rng.random(len(y_true)) < 0.9, votes[:, 3], votes[:, 4])
    polarities = np.arange(6) < 5
    vote_masks, counts = np.unique(votes @ 2 ** np.arange(6), return_counts=True)
    model = LabelModel.fit(
        vote_masks, counts, np.full(len(vote_masks), np.nan), polarities
    )
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [np.mean(y_true[votes[:, v]] == polarities[v]) for v in range(6)], abs=0.02
    )
    assert {frozenset(pair) for pair in enumerate(model.parents) if pair[1] >= 0} == {
        frozenset([3, 4])
    }
    assert (
        model.correlations[3, 4] == pytest.approx(0.9, abs=0.02)
        and abs(model.correlations[0, 1]) < 0.02
    )
    expected_posterior = y_true[(votes == [0, 0, 0, 1, 1, 0]).all(axis=1)].mean()
    assert model.posterior(np.array([0b11000])) == pytest.approx(
        expected_posterior, abs=0.02
    )


def test_labeling_functions_match_keywords_and_patterns():
    lf_set = LabelingFunctionSet(default_labeling_functions())
    texts = [
        "You are such an IDIOT!",
        "shut up, CRÉTIN",
        "thanks",
        "idiotic scumble",
        "sh*t",
    ]
    vote_masks = lf_set.ballots(pa.array(texts))
    names = [
        {lf.name for bit, lf in enumerate(lf_set.voters) if mask >> bit & 1}
        for mask in vote_masks
    ]
    assert names == [
        {"insult", "name_calling"},
        {"dismissal", "foreign_insult"},
        {"courtesy"},
        set(),
        {"masked_word"},
    ]


def test_unsupervised_classifier_generalizes_beyond_labeling_functions(
    spark, unsupervised
):
    assert accuracy(unsupervised, generate_texts(1, 500, KNOWN_INSULTS)) > 0.99
    insult_score, neutral_score = unsupervised.regression.probabilities(
        pa.array(["zorba zorba", "quux quux"])
    )
    assert insult_score > 10 * neutral_score
    assert (
        unsupervised.voter_report(spark).where("voter = 'insult'").first().accuracy
        > 0.95
    )


def test_learns_vocabulary_from_labels_despite_duplicated_toxic_text(spark):
    texts = generate_texts(2, 1500, UNKNOWN_INSULTS)
    labels = [(row, int(row % 5 == 0 or row >= 1500)) for row in range(500, 2500)] + [
        (None, 1),
        (1, None),
        (500, 0),
    ]
    df = documents(spark, texts + [texts[0]] * 1000)
    classifier = ToxicityClassifier.fit(
        df, create_local_table(spark, labels, "doc_id long, label int")
    )
    assert accuracy(classifier, generate_texts(3, 500, UNKNOWN_INSULTS)) > 0.99


def test_learns_shared_stem_from_rare_word_forms(spark):
    word_forms = [f"zorb{number}" for number in range(1000)]
    labels_df = create_local_table(
        spark, [(row, int(row % 5 == 0)) for row in range(60)], "doc_id long, label int"
    )
    classifier = ToxicityClassifier.fit(
        documents(spark, generate_texts(5, 300, word_forms[:500])), labels_df
    )
    assert accuracy(classifier, generate_texts(6, 500, word_forms[500:])) > 0.99


def test_scores_edge_case_rows_without_truncating_long_texts(spark, unsupervised):
    long_text = generate_text(random.Random(4), 200_000)
    df = documents(
        spark,
        [None, "", long_text, f"{long_text} STUPID idiot", f"{long_text} STUPID idiot"],
        [1, None, 2, 3, 3],
    )
    scores = [
        row.score for row in unsupervised.score(with_clashing_columns(df)).collect()
    ]
    assert (
        0 < scores[0] == scores[1] < 0.05
        and scores[2] < 0.5 < scores[3] == scores[4] <= 1
    )


@pytest.mark.parametrize("texts", [[], ["calm words", None]])
def test_corpus_without_votes_is_scored_as_non_toxic(spark, texts):
    df = documents(spark, texts)
    assert [
        row.score < 0.05 for row in ToxicityClassifier.fit(df).score(df).collect()
    ] == [True] * len(texts)


def test_query_is_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    holdout_mask = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(toxic=labels.toxic.mask(holdout_mask, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    pd.read_parquet(f"{sample_dir}/documents.parquet")[["doc_id", "text"]].to_parquet(
        tmp_path / "documents.parquet"
    )
    scored, scored_flipped = (
        labels.merge(queries.toxicity_scores(spark, str(path)).toPandas())
        for path in (sample_dir, tmp_path)
    )
    assert scored.equals(scored_flipped) and scored.held_out.equals(holdout_mask)
    assert (scored.predicted == scored.toxic)[holdout_mask].mean() > 0.97
