"""Unsupervised probabilistic record linkage.

Implements the Fellegi-Sunter model, fitted by expectation maximization (EM). Each record pair has a
comparison vector, ``pattern``: an array with one small integer agreement level per compared field,
or null where a value is missing. Spark counts the patterns and EM runs on those counts only, so its
input size depends on the number of fields and levels rather than the number of pairs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIT_ITERATIONS = 100


@dataclass(frozen=True)
class MatchModel:
    """Prior log odds of a match, with additive match weights per field and agreement level."""

    prior: float
    weights: list[list[float]]

    def probability(self, pattern: Column) -> Column:
        """Return the match probability of a candidate pair with the given comparison vector."""
        field_weights = [
            F.zeroifnull(F.get(F.lit(level_weights), pattern[field]))
            for field, level_weights in enumerate(self.weights)
        ]
        return 1 / (1 + F.exp(-sum(field_weights, F.lit(self.prior))))


def fit_match_model(
    pairs: DataFrame, level_counts: Sequence[int], record_count: int
) -> MatchModel:
    """Fit the model to pairs drawn from ``record_count`` records.

    ``pairs`` has ``pattern`` and ``is_candidate`` columns. Non-candidate pairs are a random sample
    used to estimate chance agreement (the u probabilities). The prior is computed over all possible
    pairs, so being a candidate is not itself evidence of a match. Higher levels must indicate
    closer agreement.
    """
    pattern_rows = sorted(
        pairs.groupBy("pattern", "is_candidate").count().collect(), key=str
    )
    counts = np.array([row["count"] for row in pattern_rows], dtype=float)
    candidate_counts = counts * np.array(
        [row.is_candidate for row in pattern_rows], dtype=bool
    )
    # One matrix per field, one-hot encoding the agreement level of each pattern.
    one_hot_matrices = [
        np.array([row.pattern[field] for row in pattern_rows], dtype=float)[:, None]
        == np.arange(levels)
        for field, levels in enumerate(level_counts)
    ]

    def log_normalize(frequencies: np.ndarray) -> np.ndarray:
        return np.log(frequencies / frequencies.sum())

    expected_matches = candidate_counts / 2
    for _ in range(FIT_ITERATIONS):
        weights = []
        for one_hot in one_hot_matrices:
            # Smooth with about one pseudocount per class to stabilize the weights on small inputs.
            pseudocounts = 0.25 ** np.arange(one_hot.shape[1])
            weights.append(
                log_normalize(expected_matches @ one_hot + pseudocounts[::-1])
                - log_normalize((counts - candidate_counts) @ one_hot + pseudocounts)
            )
        prior = np.log(
            (expected_matches.sum() + 1)
            / (math.comb(record_count, 2) - expected_matches.sum() + 1)
        )
        log_odds = prior + sum(
            one_hot @ weight for one_hot, weight in zip(one_hot_matrices, weights)
        )
        expected_matches = candidate_counts / (1 + np.exp(-log_odds))
    return MatchModel(float(prior), [weight.tolist() for weight in weights])
