"""Label model that aggregates votes from noisy labellers without ground truth.

Based on Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm" (1979).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BAD, GOOD, ABSTAIN = 0, 1, 2

# Vote pseudo-counts for the bad and good classes. They prevent label switching and keep every probability above zero.
_PRIOR_VOTE_COUNTS = np.array([[1.0, 0.5, 1.0], [0.05, 1.45, 1.0]])
_MAX_ROUNDS, _TOLERANCE = 500, 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Class priors and per-labeller confusion matrices, indexed as ``confusion[labeller, class, vote]``."""

    class_shares: np.ndarray
    confusion: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model by expectation-maximisation, given the distinct vote patterns and their document counts."""
        one_hot = np.eye(3)[patterns]
        model = cls._from_counts(np.zeros(2), np.zeros((patterns.shape[1], 2, 3)))
        for _ in range(_MAX_ROUNDS):
            p_good = (
                1
                + np.tanh(
                    (
                        model._prior_odds
                        + np.einsum("plv,lv->p", one_hot, model._vote_odds)
                    )
                    / 2
                )
            ) / 2
            expected_counts = np.stack([1 - p_good, p_good]) * counts
            model, previous = (
                cls._from_counts(
                    expected_counts.sum(axis=1),
                    np.einsum("cp,plv->lcv", expected_counts, one_hot),
                ),
                model,
            )
            if np.abs(model.confusion - previous.confusion).max() < _TOLERANCE:
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint = self.confusion[:, :, :ABSTAIN] * self.class_shares[:, None]
        return (joint[:, BAD, BAD] + joint[:, GOOD, GOOD]) / joint.sum(axis=(1, 2))

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        vote_log_odds = (
            F.lit(log_odds)[votes[labeller]]
            for labeller, log_odds in enumerate(self._vote_odds.tolist())
        )
        return 1 / (1 + F.exp(-sum(vote_log_odds, F.lit(self._prior_odds))))

    @classmethod
    def _from_counts(
        cls, class_counts: np.ndarray, vote_counts: np.ndarray
    ) -> LabelModel:
        class_counts = class_counts + 1
        vote_counts = vote_counts + _PRIOR_VOTE_COUNTS
        return cls(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )

    @property
    def _prior_odds(self) -> float:
        return float(np.log(self.class_shares[GOOD] / self.class_shares[BAD]))

    @property
    def _vote_odds(self) -> np.ndarray:
        return np.log(self.confusion[:, GOOD] / self.confusion[:, BAD])
