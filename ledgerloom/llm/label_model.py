"""Estimate the accuracy of noisy labelling rules from their votes alone, using expectation-maximisation.

Uses the Dawid and Skene (1979) model: each document has a latent class, good or bad, and the rules' votes (for, against
or abstain) are conditionally independent given that class.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, exp, lit

AGAINST, ABSTAIN, FOR = -1, 0, 1

# Votes are aggregated by pattern, so at most 3 ** MAX_RULES rows are collected to the driver.
MAX_RULES = 12

# Per-rule pseudo-counts of against, abstain and for votes on bad and good documents. They prevent label switching
# and regularise the model on a corpus that is tiny or has only one class.
_PRIOR_VOTES = np.array([[4.0, 4.0, 2.0], [0.2, 4.8, 5.0]])
_PRIOR_DOCUMENTS = np.array([2.0, 8.0])


@dataclass(frozen=True)
class LabelModel:
    """Class priors (bad, good) in `shares`, and conditional vote probabilities in `voting[rule, class, vote + 1]`."""

    rules: Sequence[str]
    shares: np.ndarray
    voting: np.ndarray

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each rule when it does not abstain."""
        joint = self.voting * self.shares[:, None]
        correct = joint[:, 0, 0] + joint[:, 1, 2]
        incorrect = joint[:, 0, 2] + joint[:, 1, 0]
        return dict(zip(self.rules, (correct / (correct + incorrect)).tolist()))

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.shares[1] / self.shares[0]))

    @property
    def weights(self) -> np.ndarray:
        """The good-to-bad log-likelihood ratio per rule and vote, clipped so no vote favours the opposite class."""
        log_ratios = np.log(self.voting[:, 1] / self.voting[:, 0])
        return np.clip(log_ratios, [-np.inf, -np.inf, 0], [0, np.inf, np.inf])

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given a struct with each rule's vote."""
        terms = (
            lit(weights)[votes[rule] + 1]
            for rule, weights in zip(self.rules, self.weights.tolist())
        )
        return 1 / (1 + exp(-sum(terms, lit(self.prior_log_odds))))


def fit_label_model(
    votes: DataFrame, max_iterations: int = 200, tolerance: float = 1e-8
) -> LabelModel:
    """Fit the model to all rows of a DataFrame with one vote column per rule. Empty input returns the prior."""
    rules = votes.columns
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"the label model takes 1 to {MAX_RULES} rules")
    patterns = (
        votes.groupBy(*rules)
        .agg(count("*").alias("_n"))
        .toArrow()
        .sort_by([(r, "ascending") for r in rules])
    )
    counts = patterns["_n"].to_numpy()
    one_hot_votes = np.stack([patterns[rule].to_numpy() for rule in rules], axis=1)[
        ..., None
    ] == [AGAINST, ABSTAIN, FOR]

    def run_m_step(class_counts: np.ndarray) -> LabelModel:
        vote_counts = (
            np.einsum("cp,prv->rcv", class_counts, one_hot_votes) + _PRIOR_VOTES
        )
        totals = class_counts.sum(axis=1) + _PRIOR_DOCUMENTS
        return LabelModel(
            rules,
            totals / totals.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )

    model = run_m_step(np.zeros((2, len(counts))))
    p_good = np.full(len(counts), np.inf)
    for _ in range(max_iterations):
        log_odds = model.prior_log_odds + np.einsum(
            "prv,rv->p", one_hot_votes, model.weights
        )
        prev_p_good = p_good
        p_good = 1 / (1 + np.exp(-log_odds))
        if np.abs(p_good - prev_p_good).max(initial=0) < tolerance:
            break
        model = run_m_step(np.stack([1 - p_good, p_good]) * counts)
    return model
