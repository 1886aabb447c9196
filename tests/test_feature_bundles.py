"""Tests for bundling low-cardinality features into a single histogram column."""

from itertools import islice
from unittest import mock

import numpy as np

from shelfcast.models import histogram_trees


def test_feature_bundling_produces_identical_trees_with_fewer_columns(monkeypatch):
    rng = np.random.default_rng(0)
    num_bins = np.array([200, 3, 1, 4, 40, 2])
    bins = rng.integers(0, num_bins, (8000, len(num_bins)))
    residuals = np.rint(
        1000
        * (
            bins[:, 1] * bins[:, 3]
            + (bins / num_bins).sum(axis=1)
            + rng.normal(size=8000)
        )
    )
    bins, bin_features = (bins + num_bins.cumsum() - num_bins).astype(
        np.uint8
    ), np.arange(len(num_bins)).repeat(num_bins)

    def grow_trees_and_count_columns() -> tuple[np.ndarray, int]:
        trees = histogram_trees.grow_trees(
            bins, residuals, bin_features, histogram_trees.TreeParams(0.3, 8, 31, 0.0)
        )
        with mock.patch.object(
            histogram_trees, "_histogram", wraps=histogram_trees._histogram
        ) as histogram_spy:
            return (
                np.concatenate(list(islice(trees, 4))),
                histogram_spy.call_args.args[0].shape[1],
            )

    bundled_trees, bundled_column_count = grow_trees_and_count_columns()
    assert bundled_column_count == 3
    monkeypatch.setattr(histogram_trees, "MAX_BUNDLE_CELLS", 0)
    unbundled_trees, unbundled_column_count = grow_trees_and_count_columns()
    assert unbundled_column_count == 6 and np.array_equal(
        bundled_trees, unbundled_trees
    )
