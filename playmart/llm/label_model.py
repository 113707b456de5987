"""Estimate labeler accuracies from their agreement, without ground truth (Dawid and Skene, 1979).

A vote is 1 for good, -1 for bad, or 0 to abstain. Labelers are assumed to be conditionally independent given the
true class, and abstentions are treated as uninformative.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the number of vote patterns collected to the driver at 3 ** 10, regardless of row count.
MAX_LABELLERS = 10

# Every estimate is smoothed with pseudo-counts. These priors identify which class is the good one, and prevent a
# corpus with no bad documents from being split into two classes anyway.
_PRIOR_PSEUDO_COUNT = 10
_PRIOR_ACCURACY_ON_GOOD = 0.95
_PRIOR_ACCURACY_ON_BAD = 0.5
_PRIOR_GOOD_SHARE = 0.7
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 10_000


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good rows and each labeler's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        prior_log_odds, good_vote_weights, bad_vote_weights = self._log_odds()
        log_likelihood_ratios = (
            F.when(votes[i] > 0, float(good_weight))
            .when(votes[i] < 0, float(bad_weight))
            .otherwise(0.0)
            for i, (good_weight, bad_weight) in enumerate(
                zip(good_vote_weights, bad_vote_weights)
            )
        )
        return 1 / (
            1 + F.exp(-sum(log_likelihood_ratios, F.lit(float(prior_log_odds))))
        )

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        return (
            np.log(self.good_share / (1 - self.good_share)),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )


def fit_label_model(df: DataFrame, num_labelers: int) -> LabelModel:
    """Estimate labeler accuracies from the ``votes`` array column using expectation-maximization (EM).

    Rows with identical votes are interchangeable, so Spark aggregates them by vote pattern once and EM iterates
    on the counts. Empty input returns the prior.
    """
    if num_labelers > MAX_LABELLERS:
        raise ValueError(f"at most {MAX_LABELLERS} labellers are supported")
    pattern_counts = sorted(df.groupBy("votes").count().collect())
    votes = np.array([votes for votes, _ in pattern_counts]).reshape(-1, num_labelers)
    counts = np.array([count for _, count in pattern_counts], float)
    voted_good = votes > 0
    voted_bad = votes < 0
    voted = votes != 0

    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        np.full(num_labelers, _PRIOR_ACCURACY_ON_GOOD),
        np.full(num_labelers, _PRIOR_ACCURACY_ON_BAD),
    )
    prev_posterior = np.full(len(counts), np.inf)
    for _ in range(_MAX_ITERATIONS):
        prior_log_odds, good_vote_weights, bad_vote_weights = model._log_odds()
        posterior = 1 / (
            1
            + np.exp(
                -(
                    prior_log_odds
                    + voted_good @ good_vote_weights
                    + voted_bad @ bad_vote_weights
                )
            )
        )
        if np.all(np.abs(posterior - prev_posterior) < _TOLERANCE):
            break
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        prev_posterior = posterior
        model = LabelModel(
            _smooth_rate(good_counts.sum(), counts.sum(), _PRIOR_GOOD_SHARE),
            _smooth_rate(
                good_counts @ voted_good, good_counts @ voted, _PRIOR_ACCURACY_ON_GOOD
            ),
            _smooth_rate(
                bad_counts @ voted_bad, bad_counts @ voted, _PRIOR_ACCURACY_ON_BAD
            ),
        )
    return model


def _smooth_rate(successes, trials, prior: float):
    return (successes + _PRIOR_PSEUDO_COUNT * prior) / (trials + _PRIOR_PSEUDO_COUNT)
