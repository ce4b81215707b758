"""Estimate labeller accuracies from votes alone using expectation-maximisation (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

from ordercast.llm.heuristics import JUNK, PROSE

# Labellers are assumed to classify most prose correctly and to be no worse than chance. This prevents label
# switching, even in a corpus that contains only one class.
_MIN_ACCURACY_ON_PROSE = 0.8

# Each accuracy is smoothed with one pseudo-observation that is correct with these probabilities.
_PRIOR_ON_PROSE, _PRIOR_ON_JUNK = 0.95, 0.5

_MAX_STEPS, _TOLERANCE = 200, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The class prior for prose and each labeller's accuracy on prose and on junk."""

    prose_share: float
    accuracy_on_prose: np.ndarray
    accuracy_on_junk: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model to the distinct vote patterns in ``votes``, weighted by the number of texts with each."""
        posterior = 0.25 ** (votes == JUNK).sum(axis=1)
        for _ in range(_MAX_STEPS):
            model = cls._most_likely(
                votes, prose=counts * posterior, junk=counts * (1 - posterior)
            )
            prev_posterior = posterior
            posterior = model.posterior(votes)
            if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of prose for each row of ``votes``, ignoring abstentions."""
        log_odds = (
            np.log(self.prose_share / (1 - self.prose_share))
            + (votes == PROSE)
            @ np.log(self.accuracy_on_prose / (1 - self.accuracy_on_junk))
            + (votes == JUNK)
            @ np.log((1 - self.accuracy_on_prose) / self.accuracy_on_junk)
        )
        return 0.5 + 0.5 * np.tanh(log_odds / 2)

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, prose: np.ndarray, junk: np.ndarray
    ) -> "LabelModel":
        has_vote = (votes == PROSE) | (votes == JUNK)
        prose_accuracy = (prose @ (votes == PROSE) + _PRIOR_ON_PROSE) / (
            prose @ has_vote + 1
        )
        junk_accuracy = (junk @ (votes == JUNK) + _PRIOR_ON_JUNK) / (
            junk @ has_vote + 1
        )
        prose_accuracy = np.maximum(prose_accuracy, _MIN_ACCURACY_ON_PROSE)
        prose_share = (prose.sum() + 1) / (prose.sum() + junk.sum() + 2)
        return cls(
            float(prose_share),
            prose_accuracy,
            np.maximum(junk_accuracy, 1 - prose_accuracy),
        )
