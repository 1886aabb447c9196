"""Tests for histogram-based splitting of large tree nodes."""

import tracemalloc

import numpy as np
import pytest

from shelfcast.models import subtrees
from tests import brute_force


def generate_rows(num_rows: int, num_features: int, trees: int = 1) -> tuple:
    rng = np.random.default_rng(1)
    x = 3 * rng.integers(0, 80, (num_rows, num_features), np.uint8)
    y = rng.integers(-(10**6), 10**6, num_rows)
    return (
        x,
        y,
        subtrees.bootstrap_counts(np.arange(trees), np.arange(num_rows)),
        np.arange(trees, dtype=np.uint64),
    )


def test_large_node_splits_match_reference_tree():
    x, y, sample_counts, keys = generate_rows(3000, 4)
    nodes, gains = subtrees.grow_subtrees(
        x, y, sample_counts, keys, subtrees.GrowthParams(4, 30, 5)
    )
    in_bag = sample_counts[0] > 0
    expected_gains = np.zeros(4)
    x = x.astype(float)
    rng = np.random.default_rng(0)
    expected = brute_force.fit_predict_tree(
        x[in_bag],
        1.0 * y[in_bag],
        sample_counts[0, in_bag],
        x,
        5,
        30,
        4,
        rng,
        expected_gains,
    )
    assert nodes["value"][subtrees.leaves(nodes, x)[0]] == pytest.approx(expected)
    assert gains[0] == pytest.approx(expected_gains)


@pytest.mark.parametrize("histogram_rows", [2, 10**6])
def test_histogram_and_sort_based_splits_produce_same_trees(
    monkeypatch, histogram_rows
):
    x, *other_args = generate_rows(1500, 6, trees=3)

    def fit_predict() -> np.ndarray:
        nodes, _ = subtrees.grow_subtrees(
            x, *other_args, subtrees.GrowthParams(2, 1, None)
        )
        return nodes["value"][subtrees.leaves(nodes, x + 1)]

    expected = fit_predict()
    monkeypatch.setattr(subtrees, "HISTOGRAM_ROWS", histogram_rows)
    monkeypatch.setattr(subtrees, "PIECE_CANDIDATES", 300)
    assert np.array_equal(fit_predict(), expected)


def test_peak_memory_does_not_scale_with_rows_times_candidate_features():
    inputs = generate_rows(50_000, 64)
    tracemalloc.start()
    try:
        subtrees.grow_subtrees(*inputs, subtrees.GrowthParams(64, 2, 2))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * 2**20
