"""A generative label model that combines noisy labeling function (LF) votes into probabilities.

Given the latent label, each LF fires with a probability that may also depend on one parent LF, so
correlated LFs are not double-counted. Such pairs appear as large entries in the inverse covariance
matrix of the votes (Varma et al., 2019); weaker agreement is attributed to the label, which makes
the accuracies identifiable. Accuracies are estimated by expectation maximization from the counts
of distinct vote patterns. With ``n`` LFs there are at most ``2**n`` patterns, regardless of corpus
size.
"""

from dataclasses import dataclass

import numpy as np

_PSEUDO_COUNT = 0.5
# Weight of the initial guess, in documents. It dominates when the votes are uninformative.
_PRIOR_WEIGHT = 200
_MIN_DEPENDENCE = 0.5
_N_ITERATIONS = 60


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model, where ``joint[label, i, j, a, b]`` is P(label, LF i = a, LF j = b)."""

    joint: np.ndarray
    parents: tuple[int | None, ...]

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        guess: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to vote patterns weighted by their ``counts``.

        ``labels`` is 1, 0 or NaN for unlabeled. ``guess`` initializes the unlabeled probabilities
        and determines which of the two latent classes is positive.
        """
        states = np.stack([~votes, votes], axis=-1).astype(float)
        probs = guess
        parents = _learn_dependencies(votes, counts)
        for _ in range(_N_ITERATIONS):
            probs = np.where(np.isnan(labels), probs, labels)
            weights = np.stack([1 - probs, probs]) * counts
            joint = np.einsum(
                "yn,nia,njb->yijab", weights, states, states, optimize=True
            )
            # Scale smoothing by class prior so LFs that never fire don't favour the majority class.
            class_priors = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
            joint += _PSEUDO_COUNT * class_priors.reshape(2, 1, 1, 1, 1)
            model = cls(joint / joint[:, 0, 0].sum(), parents)
            probs = np.average(
                [model.posterior(votes), guess], 0, [counts.sum(), _PRIOR_WEIGHT]
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the label is 1 for each row of votes."""
        votes = votes.astype(int)
        marginals = self._single
        prior = marginals[:, 0].sum(axis=-1, keepdims=True)
        log_probs = np.log(prior) + np.zeros(len(votes))
        for lf, parent in enumerate(self.parents):
            if parent is None:
                log_probs += np.log(marginals[:, lf, votes[:, lf]] / prior)
            else:
                pair_probs = self.joint[:, lf, parent, votes[:, lf], votes[:, parent]]
                log_probs += np.log(pair_probs / marginals[:, parent, votes[:, parent]])
        return np.exp(log_probs[1] - np.logaddexp(*log_probs))

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability that the label is 1 given that it fires."""
        return self._single[1, :, 1] / self._single[:, :, 1].sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs, conditional on the label."""
        fire_probs = self._single[:, :, 1]
        prior = self._single[:, :1].sum(axis=-1)
        expected_joint = (
            fire_probs[:, :, None] * fire_probs[:, None, :] / prior[:, :, None]
        )
        covariance = (self.joint[..., 1, 1] - expected_joint).sum(axis=0)
        stddev = np.sqrt((fire_probs - fire_probs**2 / prior).sum(axis=0))
        correlations = covariance / np.outer(stddev, stddev)
        np.fill_diagonal(correlations, 1)
        return correlations

    @property
    def _single(self) -> np.ndarray:
        return self.joint[:, :, 0].sum(axis=-1)


def _learn_dependencies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[int | None, ...]:
    """Return each LF's parent, if any, in the spanning forest of strong partial correlations."""
    centred = votes - counts @ votes / max(counts.sum(), 1)
    precision = np.linalg.inv((centred.T * counts) @ centred + np.eye(votes.shape[1]))
    strength = np.abs(precision) / np.sqrt(
        np.outer(precision.diagonal(), precision.diagonal())
    )
    lfs, parents = range(len(strength)), {0: None}
    while len(parents) < len(lfs):
        edges = [
            (child, parent)
            for child in lfs
            if child not in parents
            for parent in parents
        ]
        child, parent = max(edges, key=lambda edge: strength[edge])
        parents[child] = parent if strength[child, parent] >= _MIN_DEPENDENCE else None
    return tuple(parents[lf] for lf in lfs)
