"""Two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

from shelfcast.llm.learning import Adam, sigmoid

HIDDEN_UNITS = 32
TRAINING_STEPS = 1500
BATCH_SIZE = 256
LEARNING_RATE = 0.01
# Group lasso penalty on the L2 norm of each input's weights, which suppresses uninformative features.
INPUT_PENALTY = 0.002
OUTPUT_WEIGHT_DECAY = 0.001
CALIBRATION_FRACTION = 0.2
TEMPERATURES = np.geomspace(1 / 4, 16, 121)


@dataclass(frozen=True)
class Network:
    """Multilayer perceptron with standardized inputs, one ReLU hidden layer and a temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, inputs: np.ndarray, labels: np.ndarray, seed: int = 0) -> "Network":
        """Train the network, then calibrate the temperature on a stratified holdout set."""
        rng = np.random.default_rng(seed)
        is_holdout = np.zeros(len(labels), bool)
        for label in (0, 1):
            indices = rng.permutation(np.flatnonzero(labels == label))
            is_holdout[indices[: int(CALIBRATION_FRACTION * len(indices))]] = True
        network = cls(
            inputs.mean(axis=0),
            np.where(inputs.std(axis=0) > 1e-9, inputs.std(axis=0), 1),
            rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
            np.zeros(1),
        )
        parameters = [
            network.hidden_weights,
            network.hidden_bias,
            network.output_weights,
            network.output_bias,
        ]
        optimizer = Adam(parameters, LEARNING_RATE)
        for indices in rng.choice(
            np.flatnonzero(~is_holdout), (TRAINING_STEPS, BATCH_SIZE)
        ):
            optimizer.step(network.gradients(inputs[indices], labels[indices]))
        return replace(
            network,
            temperature=fit_temperature(
                network.logits(inputs[is_holdout]), labels[is_holdout]
            ),
        )

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        standardized = (inputs - self.centre) / self.scale
        hidden = np.maximum(standardized @ self.hidden_weights + self.hidden_bias, 0)
        return standardized, hidden, hidden @ self.output_weights + self.output_bias

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return self._layers(inputs)[2]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return sigmoid(self.logits(inputs) / self.temperature)

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the regularized mean log loss.

        They are returned in the order: hidden weights, hidden bias, output weights, output bias.
        """
        standardized, hidden, logits = self._layers(inputs)
        logit_grads = (sigmoid(logits) - labels) / len(labels)
        hidden_grads = np.outer(logit_grads, self.output_weights) * (hidden > 0)
        penalty_grads = self.hidden_weights / (
            np.linalg.norm(self.hidden_weights, axis=1, keepdims=True) + 1e-9
        )
        return [
            standardized.T @ hidden_grads + INPUT_PENALTY * penalty_grads,
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads + OUTPUT_WEIGHT_DECAY * self.output_weights,
            logit_grads.sum(keepdims=True),
        ]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if either class is missing.

    Labels are Laplace-smoothed so that perfectly classified data does not drive the temperature to zero.
    """
    if len(np.unique(labels)) < 2:
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])
