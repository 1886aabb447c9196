"""Test gradient computation shared across the candidates of an SVR hyperparameter search."""

import numpy as np
import pytest

from shelfcast.models import svr


@pytest.mark.parametrize("disagreement", [0.0, 0.1, 10.0])
def test_shared_gradients_match_per_candidate_gradients(disagreement):
    rng = np.random.default_rng(0)
    held_out_folds = np.tile(np.arange(3), 8)
    residuals = rng.normal(size=(200, 1)) + disagreement * rng.normal(size=(200, 24))
    loss_derivatives = np.clip(50 * residuals, -1, 1) * (
        np.arange(200)[:, None] % 3 != held_out_folds
    )
    features = rng.normal(size=(200, 40))
    assert svr._gradients(loss_derivatives, features, held_out_folds) == pytest.approx(
        loss_derivatives.T @ features, abs=1e-10
    )
