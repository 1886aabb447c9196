"""Test the quality classifier's embeddings against a naive reference and its scores on held-out documents."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelfcast.llm import queries, random_indexing
from shelfcast.llm.learning import sigmoid
from shelfcast.llm.network import Network, fit_temperature
from shelfcast.llm.quality import QualityClassifier
from shelfcast.llm.random_indexing import DIMENSIONS, WordVectors
from shelfcast.sources.tables import create_local_table
from tests.llm.corpora import documents, generate_text, with_clashing_columns


def create_label_table(spark, rows):
    return create_local_table(spark, rows, "doc_id long, label int")


def generate_quality_text(rng, is_clean):
    """Generate text and, unless `is_clean` is set, apply one of three random corruptions."""
    words = generate_text(rng, rng.randint(20, 150)).split()
    corrupt = rng.choice(
        [
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word} |",
            lambda word: f"{word} " * 6,
        ]
    )
    return " ".join(words if is_clean else map(corrupt, words))


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(0)
    texts = [generate_quality_text(rng, i % 3) for i in range(600)]
    df = with_clashing_columns(
        documents(spark, [*texts, None, "x"], [*range(600), 1, None])
    )
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(2, 900)] + [
        (None, 1),
        (0, None),
        (3, 1),
        (4, 1),
        (5, 7),
    ]
    return QualityClassifier.fit(
        df,
        with_clashing_columns(create_label_table(spark, labels)),
        max_training_rows=400,
    )


def test_classifies_held_out_texts_accurately(classifier):
    rng = random.Random(1)
    scores = classifier.probabilities(
        pa.array([generate_quality_text(rng, i % 2) for i in range(400)])
    )
    assert np.mean((scores >= 0.7) == np.arange(400) % 2) > 0.98


def test_scores_edge_case_rows_without_truncating_text(spark, classifier):
    clean_text = generate_text(random.Random(2), 100)
    texts = [None, " ", clean_text, clean_text, clean_text + " JUNK!!" * 100_000]
    df = with_clashing_columns(documents(spark, texts, [1, 2, None, None, 3]))
    scores = [row.score for row in classifier.score(df).collect()]
    assert scores[:2] == [0, 0] and scores[2] == scores[3] > 0.7 > scores[4]
    assert classifier.keep_good(df, 0.7).collect() == df.collect()[2:4]


@pytest.mark.parametrize(
    ("texts", "labels", "score"),
    [([], [(0, 0)], None), (["a"], [], 1), (["a"], [(0, 0)], 0)],
)
def test_empty_tables_and_single_class_labels(spark, texts, labels, score):
    df = documents(spark, texts)
    scored_df = QualityClassifier.fit(df, create_label_table(spark, labels)).score(df)
    assert [row.score for row in scored_df.collect()] == [score] * len(texts)


def test_words_with_same_context_get_similar_vectors_regardless_of_partitioning(spark):
    df = documents(
        spark, [f"the {pet} sleeps" for pet in ("cat", "dog")] * 200 + ["a rock falls"]
    )
    vectors = WordVectors.fit(df)
    cat, dog, rock = vectors.pool(pa.array(["cat", "dog", "rock"]))[:, :DIMENSIONS]
    assert cat @ dog > max(cat @ rock, dog @ rock) + 0.3
    assert np.array_equal(WordVectors.fit(df.coalesce(1)).vectors, vectors.vectors)


def test_blockwise_pooling_matches_naive_means(classifier, monkeypatch):
    monkeypatch.setattr(random_indexing, "POOL_WORDS", 7)
    texts = [
        generate_text(random.Random(num_words), num_words) for num_words in (3, 7, 40)
    ]
    for text, pooled in zip(texts, classifier.vectors.pool(pa.array(texts))):
        embeddings = classifier.vectors.pool(pa.array(text.split()))[:, :DIMENSIONS]
        diffs = [
            embeddings - embeddings.mean(axis=0),
            embeddings[1:] - embeddings[:-1],
            embeddings[2:] - embeddings[:-2],
        ]
        expected = [
            *embeddings.mean(axis=0),
            *(np.square(diff).sum(axis=1).mean() for diff in diffs),
            np.log1p(len(embeddings)),
        ]
        assert pooled == pytest.approx(expected)


def test_network_learns_nonlinear_boundary_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(8000, 3))
    true_probs = sigmoid(4 * inputs[:, 0] * inputs[:, 1])
    network = Network.fit(
        inputs[:6000], (rng.random(8000) < true_probs)[:6000].astype(int)
    )
    assert (
        np.abs(network.probabilities(inputs[6000:]) - true_probs[6000:]).mean() < 0.05
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.06)


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    labels.assign(quality=labels.quality.mask(held_out, 1 - labels.quality)).to_parquet(
        tmp_path / "labels.parquet"
    )
    pd.read_parquet(f"{sample_dir}/documents.parquet")[["doc_id", "text"]].to_parquet(
        tmp_path / "documents.parquet"
    )
    scored, scored_flipped = (
        labels.merge(queries.quality_scores(spark, str(path)).toPandas())
        for path in (sample_dir, tmp_path)
    )
    assert scored.equals(scored_flipped) and scored.held_out.equals(held_out)
    assert (scored.predicted == scored.quality)[held_out].mean() > 0.97
