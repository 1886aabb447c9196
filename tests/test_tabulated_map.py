"""Tests for the lookup-table approximation of RBF features."""

import numpy as np

from shelfcast.models.kernel_maps import KernelMap, TabulatedRbfMap


def test_tabulated_features_match_computed_features_within_half_a_quantization_step():
    kernel_map = KernelMap.draw("rbf", 0.2, 128, 5)
    x = np.random.default_rng(0).normal(size=(500, 5))
    tabulated_map = TabulatedRbfMap(kernel_map)
    assert (
        np.abs(tabulated_map.unpaired(tabulated_map(x)) - kernel_map(x)).max() * 64**0.5
        < 5e-5
    )
