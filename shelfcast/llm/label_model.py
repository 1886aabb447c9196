"""Generative label model that combines votes from noisy labeling functions (voters) into label probabilities.

Conditioned on the latent label, each voter depends on at most one other voter, so correlated voters are not
double-counted. The dependencies form a Chow-Liu forest over conditional mutual information. Edges are added
one at a time so that they capture only the correlation the label does not explain. The model is fitted by
expectation-maximization (EM) on the counts of distinct vote patterns, with any known labels held fixed.
"""

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.learning import sigmoid

MAX_ITERATIONS = 200
TOLERANCE = 1e-6
# Priors for voter accuracy and for the fraction of texts with label 1.
PRIOR_ACCURACY, PRIOR_SHARE = 0.8, 0.01
NO_PARENT = -1


def _unpack_votes(vote_masks: np.ndarray, n_voters: int) -> np.ndarray:
    return (
        vote_masks[:, None] >> np.arange(n_voters, dtype=vote_masks.dtype) & 1
    ).astype(np.int8)


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents == NO_PARENT, 0, votes[:, parents])


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``prior`` is the probability of label 1, and ``rates[label, voter, parent_vote]`` is the conditional
    probability that a voter fires. ``accuracies`` holds the fraction of each voter's votes that are correct,
    and ``correlations`` holds the pairwise voter correlations conditioned on the label.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        vote_masks: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        is_positive: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to vote bitmasks with the given ``counts`` and ``labels`` (NaN where unlabeled).

        ``is_positive`` is True for voters that vote for label 1 and False for those that vote for label 0.
        """
        votes = _unpack_votes(vote_masks, len(is_positive))
        probs = np.where(votes @ np.where(is_positive, 1, -1) > 0, PRIOR_ACCURACY, 0.0)
        for max_edges in range(len(is_positive)):
            for _ in range(MAX_ITERATIONS):
                soft_labels = np.where(np.isnan(labels), probs, labels)
                weights = counts * np.stack([1 - soft_labels, soft_labels])
                model = cls._estimate(votes, weights, is_positive, max_edges)
                probs, prev_probs = model.posterior(vote_masks), probs
                if np.abs(probs - prev_probs).max(initial=0) < TOLERANCE:
                    break
            if np.array_equal(
                cls._estimate(votes, weights, is_positive, max_edges + 1).parents,
                model.parents,
            ):
                break
        return model

    @classmethod
    def _estimate(
        cls,
        votes: np.ndarray,
        weights: np.ndarray,
        is_positive: np.ndarray,
        max_edges: int,
    ) -> "LabelModel":
        """Run the M-step, estimating the best model with at most ``max_edges`` dependencies.

        ``weights[label, pattern]`` is the expected number of texts with that label and vote pattern.
        """
        n_texts = weights.sum(axis=1)
        n_votes = weights @ votes
        n_joint = np.stack([(votes.T * weight) @ votes for weight in weights])
        parents = _chow_liu_forest(
            _pairwise_likelihood_gains(n_texts, n_votes, n_joint),
            np.log(n_texts.sum() + 2),
            max_edges,
        )

        # Smooth each voter that ever fires with one pseudo-count, split between labels by the prior accuracy.
        matches_label = np.stack([~is_positive, is_positive])
        smoothed_votes = n_votes + np.where(
            matches_label, PRIOR_ACCURACY, 1 - PRIOR_ACCURACY
        )
        base_rates = np.where(
            n_votes.any(axis=0), smoothed_votes / (n_texts[:, None] + 1), 1e-9
        )
        parent_masks = [_get_parent_votes(votes, parents) == vote for vote in (0, 1)]
        rates = np.stack(
            [
                (weights @ (votes * mask) + base_rates) / (weights @ mask + 1)
                for mask in parent_masks
            ],
            axis=-1,
        )

        expected_joint = (
            n_votes[:, :, None]
            * n_votes[:, None, :]
            / np.maximum(n_texts, 1e-9)[:, None, None]
        )
        covariance = (n_joint - expected_joint).sum(axis=0)
        std = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
        accuracies = (smoothed_votes * matches_label).sum(axis=0) / smoothed_votes.sum(
            axis=0
        )
        prior = (n_texts[1] + PRIOR_SHARE) / (n_texts.sum() + 1)
        return cls(prior, parents, rates, accuracies, covariance / np.outer(std, std))

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote bitmask."""
        votes = _unpack_votes(vote_masks, len(self.parents))
        parent_votes = _get_parent_votes(votes, self.parents)
        log_odds = np.full(len(vote_masks), np.log(self.prior / (1 - self.prior)))
        for voter in range(len(self.parents)):
            rates = self.rates[:, voter, parent_votes[:, voter]]
            likelihoods = np.where(votes[:, voter], rates, 1 - rates)
            log_odds += np.log(likelihoods[1]) - np.log(likelihoods[0])
        return sigmoid(log_odds)


def _pairwise_likelihood_gains(
    n_texts: np.ndarray, n_votes: np.ndarray, n_joint: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood gain from adding a dependency between each pair of voters."""

    def entropy_term(*counts: np.ndarray) -> np.ndarray:
        return sum(count * np.log(np.maximum(count, 1e-12)) for count in counts)

    total = n_texts[:, None, None]
    n_first = n_votes[:, :, None]
    n_second = n_votes[:, None, :]
    joint_term = entropy_term(
        n_joint,
        n_first - n_joint,
        n_second - n_joint,
        total - n_first - n_second + n_joint,
        total,
    )
    return (
        joint_term - entropy_term(n_first, total - n_first, n_second, total - n_second)
    ).sum(axis=0)


def _chow_liu_forest(gains: np.ndarray, min_gain: float, max_edges: int) -> np.ndarray:
    """Return each voter's parent in the maximum spanning tree, pruned to the top ``max_edges`` edges above ``min_gain``."""
    voters = np.arange(len(gains))
    parents = np.full(len(gains), NO_PARENT)
    in_tree = voters == 0
    while not in_tree.all():
        candidate_gains = np.where(in_tree[:, None] & ~in_tree, gains, -np.inf)
        parent, child = np.unravel_index(candidate_gains.argmax(), gains.shape)
        parents[child], in_tree[child] = parent, True
    edge_gains = np.where(parents == NO_PARENT, 0, gains[parents, voters])
    return np.where(
        (edge_gains > min_gain) & np.isin(voters, np.argsort(-edge_gains)[:max_edges]),
        parents,
        NO_PARENT,
    )
