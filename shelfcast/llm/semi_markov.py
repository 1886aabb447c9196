"""A semi-Markov conditional random field, after Sarawagi and Cohen (2004).

A labelling segments a token sequence into typed entities of bounded length and single outside tokens.
Its score is the sum of its entities' feature weights, plus a transition weight for each pair of adjacent entities.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfcast.llm.learning import Adam

FEATURE_BITS = 17
MAX_ENTITY_TOKENS = 14
# For training, the tokens are split into rows of this length, which are processed in vectorised batches.
TOKENS_PER_ROW = 48
BATCH_SIZE = 48
# Features that occur in fewer rows keep a weight of 0, since they would only overfit.
MIN_FEATURE_ROWS = 8
EPOCHS = 4
MIN_STEPS = 80
LEARNING_RATE = 0.15
LOG_ZERO = -1e30
OUTSIDE = -1


class Segments(NamedTuple):
    """Candidate entities: token ranges (end exclusive), each with a row of hashed span-level features."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray

    def take(self, indexer: np.ndarray) -> "Segments":
        """Return the segments selected by an index array or boolean mask."""
        return Segments(*(values[indexer] for values in self))


@dataclass(frozen=True)
class SemiMarkovModel:
    """A semi-Markov CRF with emission weights ``weights[feature, type]`` and transition weights ``touching``.

    ``touching[a, b]`` applies when an entity of type b immediately follows one of type a.
    """

    weights: np.ndarray
    touching: np.ndarray

    @classmethod
    def fit(
        cls, segments: Segments, types: np.ndarray, num_types: int, seed: int = 0
    ) -> "SemiMarkovModel":
        """Fit the model by maximising the conditional likelihood of ``types`` (``OUTSIDE`` for non-entities).

        No segment may cross a multiple of ``TOKENS_PER_ROW``.
        """
        model = cls(
            np.zeros((2**FEATURE_BITS, num_types), np.float32),
            np.zeros((num_types, num_types)),
        )
        optimiser = Adam([model.weights, model.touching], LEARNING_RATE, damping=0.01)
        rng = np.random.default_rng(seed)
        row_ids = segments.starts // TOKENS_PER_ROW
        nonempty_rows = np.unique(row_ids)
        occurrences = (
            np.unique(row_ids[:, None] << FEATURE_BITS | segments.features)
            % 2**FEATURE_BITS
        )
        is_trainable = (
            np.bincount(occurrences, minlength=2**FEATURE_BITS) >= MIN_FEATURE_ROWS
        )
        for _ in range(
            max(MIN_STEPS, EPOCHS * len(nonempty_rows) // BATCH_SIZE)
            if len(nonempty_rows)
            else 0
        ):
            batch_mask = np.isin(row_ids, rng.permutation(nonempty_rows)[:BATCH_SIZE])
            weight_grads, transition_grads = model._gradients(
                segments.take(batch_mask), types[batch_mask]
            )
            optimiser.step([weight_grads * is_trainable[:, None], transition_grads])
        return model

    def scores(self, segments: Segments) -> np.ndarray:
        """Return the score of each segment for each entity type."""
        return sum(self.weights.take(column, axis=0) for column in segments.features.T)

    def hopeful(self, segments: Segments) -> Segments:
        """Prune segments that cannot outscore labelling their tokens as outside, even with the best transitions."""
        return segments.take(
            self.scores(segments).max(axis=1) + 2 * max(self.touching.max(), 0) > 0
        )

    def decode(self, segments: Segments) -> list[tuple[int, int, int]]:
        """Return the entities (start, end, type) of the best labelling, using Viterbi decoding over segments."""
        scores = self.scores(segments)
        starts = segments.starts.tolist()
        ends = segments.ends.tolist()
        # A path is (score, linked list of entities). `paths_by_end` holds the best path per end position and type.
        paths_by_end: dict[int, list[tuple]] = {}
        best_prefix = (0.0, None)
        for index in np.argsort(segments.starts, kind="stable").tolist():
            start, end = starts[index], ends[index]
            for prev_end in [pos for pos in paths_by_end if pos < start]:
                best_prefix = max(
                    best_prefix, *paths_by_end.pop(prev_end), key=lambda path: path[0]
                )
            best_by_type = paths_by_end.setdefault(
                end, [(LOG_ZERO, None)] * len(self.touching)
            )
            for type_id, score in enumerate(scores[index].tolist()):
                adjacent = [
                    (path[0] + self.touching[a, type_id], path[1])
                    for a, path in enumerate(paths_by_end.get(start, []))
                ]
                prev_score, entities = max(
                    [best_prefix, *adjacent], key=lambda path: path[0]
                )
                if prev_score + score > best_by_type[type_id][0]:
                    best_by_type[type_id] = (
                        prev_score + score,
                        ((start, end, type_id), entities),
                    )
        _, entities = max(
            [best_prefix, *(path for paths in paths_by_end.values() for path in paths)],
            key=lambda path: path[0],
        )
        decoded = []
        while entities:
            entity, entities = entities
            decoded.append(entity)
        return decoded[::-1]

    def expectations(self, segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Compute the marginal of each segment and type, and the expected transition counts, by forward-backward."""
        _, row = np.unique(segments.starts // TOKENS_PER_ROW, return_inverse=True)
        start = segments.starts % TOKENS_PER_ROW
        length = segments.ends - segments.starts
        scores = self.scores(segments)
        max_len = MAX_ENTITY_TOKENS
        # State 0 is an outside token, and state 1 + t is an entity of type t.
        transitions = np.pad(self.touching, (1, 0))
        by_start, by_end = np.full(
            (2, TOKENS_PER_ROW, max_len, row.max() + 1, len(self.touching)), LOG_ZERO
        )
        by_start[start, length - 1, row] = by_end[
            start + length - 1, max_len - length, row
        ] = scores

        alpha_end, alpha_start, beta_end, beta_start = np.full(
            (4, TOKENS_PER_ROW + max_len, row.max() + 1, len(transitions)), LOG_ZERO
        )
        alpha_end[0, :, 0] = beta_end[TOKENS_PER_ROW] = 0
        for pos in range(TOKENS_PER_ROW):
            alpha_start[pos + max_len - 1] = _logsumexp(
                alpha_end[pos].T[:, :, None] + transitions[:, None, :]
            )
            alpha_end[pos + 1, :, 0] = alpha_start[pos + max_len - 1, :, 0]
            alpha_end[pos + 1, :, 1:] = _logsumexp(
                alpha_start[pos : pos + max_len, :, 1:] + by_end[pos]
            )
        for pos in reversed(range(TOKENS_PER_ROW)):
            beta_start[pos, :, 0] = beta_end[pos + 1, :, 0]
            beta_start[pos, :, 1:] = _logsumexp(
                beta_end[pos + 1 : pos + 1 + max_len, :, 1:] + by_start[pos]
            )
            beta_end[pos] = _logsumexp(
                beta_start[pos].T[:, :, None] + transitions.T[:, None, :]
            )

        log_z = beta_end[0, :, :1]
        marginals = np.exp(
            alpha_start[start + max_len - 1, row, 1:]
            + scores
            + beta_end[start + length, row, 1:]
            - log_z[row]
        )
        pair_marginals = np.exp(
            (alpha_end[:, :, 1:] - log_z)[..., None]
            + self.touching
            + beta_start[:, :, None, 1:]
        )
        return marginals, pair_marginals.sum(axis=(0, 1))

    def _gradients(self, segments: Segments, types: np.ndarray) -> list[np.ndarray]:
        errors, transition_grads = self.expectations(segments)
        gold = np.flatnonzero(types != OUTSIDE)
        gold = gold[np.argsort(segments.starts[gold])]
        errors[gold, types[gold]] -= 1
        left, right = gold[:-1], gold[1:]
        is_adjacent = (segments.ends[left] == segments.starts[right]) & (
            segments.starts[right] % TOKENS_PER_ROW > 0
        )
        np.subtract.at(
            transition_grads, (types[left[is_adjacent]], types[right[is_adjacent]]), 1
        )
        features = segments.features.reshape(-1).astype(np.int64)
        num_features = segments.features.shape[1]
        weight_grads = [
            np.bincount(features, np.repeat(column, num_features), len(self.weights))
            for column in errors.T
        ]
        return [np.column_stack(weight_grads).astype(np.float32), transition_grads]


def _logsumexp(values: np.ndarray) -> np.ndarray:
    """Compute a numerically stable log-sum-exp along the first axis."""
    max_values = values.max(axis=0)
    return max_values + np.log(
        np.exp(np.maximum(values - max_values, -100)).sum(axis=0)
    )
