"""Combine rules that vote good or bad, or abstain, into one probability.

No labels are needed. Expectation-maximisation finds how often each rule is
right on good and on bad rows, from how the rules agree over all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Before any data: the share of good rows, how often a rule is right on a
#: good row, and on a bad one (a rule sees one kind of fault, so misses most).
GOOD, RIGHT_ON_GOOD, RIGHT_ON_BAD = 0.85, 0.99, 0.3
#: Weight of these beliefs, as a share of the rows.
BELIEF = 0.05
#: A rule is written to spare good rows, so it is right on these at least this often.
LEAST_RIGHT = 0.98


def measure_votes(rules: dict[str, tuple[Column, Column, float, float]]) -> dict[str, Column]:
    """Votes of rules of the form (part, whole, good_up_to, bad_from).

    1 if part / whole is at most ``good_up_to``, -1 if it is at least
    ``bad_from``, else 0: between the two, or without a whole, a rule abstains.
    """
    return {name: F.when(whole <= 0, 0).when(part <= whole * good, 1).when(part >= whole * bad, -1).otherwise(0)
            for name, (part, whole, good, bad) in rules.items()}


@dataclass(frozen=True)
class RuleWeights:
    """Log-odds of a good row: before any vote, and by each rule's vote."""

    base: float
    when_good: dict[str, float]
    when_bad: dict[str, float]

    def probability(self) -> Column:
        """Posterior probability that a row is good, from its vote columns."""
        odds = F.lit(self.base)
        for rule in self.when_good:
            odds = odds + F.when(F.col(rule) == 1, self.when_good[rule]).when(F.col(rule) == -1, self.when_bad[rule]).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_rules(votes: DataFrame, rules: list[str], rounds: int = 50) -> RuleWeights:
    """Estimate the rules' accuracies from the vote columns ``rules``.

    The rows are first counted by pattern of votes, of which there are at most
    3 to the power of the number of rules; only these counts leave the cluster.
    An empty table gives the beliefs held before any data.
    """
    rows = votes.groupBy(*rules).count().collect()
    cast = np.array([[r[x] for x in rules] for r in rows], float).reshape(-1, len(rules))
    n = np.array([r["count"] for r in rows], float)
    belief = BELIEF * n.sum() + 1
    good = np.full(len(rules), RIGHT_ON_GOOD)
    bad = np.full(len(rules), RIGHT_ON_BAD)
    share = GOOD
    for _ in range(rounds):
        yes, no = np.log(good / (1 - bad)), np.log((1 - good) / bad)
        base = np.log(share / (1 - share))
        p = 1 / (1 + np.exp(-(base + (cast == 1) @ yes + (cast == -1) @ no)))
        share = (n @ p + belief * GOOD) / (n.sum() + belief)
        good = ((n * p) @ (cast == 1) + belief * RIGHT_ON_GOOD) / ((n * p) @ (cast != 0) + belief)
        good = np.maximum(good, LEAST_RIGHT)
        bad = ((n * (1 - p)) @ (cast == -1) + belief * RIGHT_ON_BAD) / ((n * (1 - p)) @ (cast != 0) + belief)
    return RuleWeights(float(base), dict(zip(rules, map(float, yes))), dict(zip(rules, map(float, no))))
