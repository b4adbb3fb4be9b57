"""Feature selection for terms and term pairs that explain a classifier's residual errors.

Each candidate is scored by the log-likelihood gain from giving it a dedicated weight. The best of n uninformative
candidates gains about log n by chance, so that is the threshold a candidate must exceed.
"""

import math

import numpy as np
import pyarrow as pa

from filmlake.llm.arrays import element_row_indices, sigmoid
from filmlake.llm.features import SparseRows

TRIAL_WEIGHTS = (-6.0, -2.0, -0.5, 0.5, 2.0, 4.0, 7.0)

# Pair gains are only estimates, so their threshold multiplies the number of candidate pairs by this factor.
_PAIR_PENALTY = 10
# Defer much weaker candidates to the next pass, as they may just be correlated with the strong ones.
_SHARE_OF_BEST_GAIN = 1 / 32


def compute_term_stats(
    terms: SparseRows, labels: np.ndarray, log_odds: np.ndarray
) -> pa.RecordBatch:
    """For each ``term``, sum the absolute error (``stake``) and the gain of each trial weight over its examples."""
    unique_terms, inverse = np.unique(terms.columns, return_inverse=True)
    losses = np.logaddexp(
        0, np.where(labels, -1, 1) * (log_odds + np.array([0, *TRIAL_WEIGHTS])[:, None])
    )
    example_stats = [np.abs(labels - sigmoid(log_odds)), *(losses[0] - losses[1:])]
    sums = [
        np.bincount(inverse, np.repeat(values, terms.sizes)).astype(np.float32)
        for values in example_stats
    ]
    return pa.record_batch(
        [unique_terms, *sums],
        ["term", "stake", *(f"gain{n}" for n in range(len(TRIAL_WEIGHTS)))],
    )


def sum_pair_errors(
    terms: SparseRows, labels: np.ndarray, log_odds: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """For each pair of ``candidates``, sum the absolute errors of the examples that contain both terms.

    Returns one matrix for the positive examples and one for the negative examples.
    """
    features = terms.among(candidates)
    weighted = np.zeros((len(labels), len(candidates)), np.float32)
    rows = element_row_indices(features.sizes)
    weighted[rows, features.columns] = np.sqrt(np.abs(labels - sigmoid(log_odds)))[rows]
    return np.array(
        [
            class_rows.T @ class_rows
            for class_rows in (weighted[labels], weighted[~labels])
        ]
    )


def select_informative_terms(
    top_terms: pa.Table, n_terms: int, candidates: np.ndarray, errors: np.ndarray
) -> dict[int, float]:
    """Return the terms whose gain exceeds the threshold, in descending order of gain.

    Each term maps to its best individual weight, or to 0 if it only qualifies as part of a pair.

    ``top_terms`` holds the best of all ``n_terms`` terms with their ``gain`` and ``weight``, and ``errors`` is the
    aggregated output of :func:`sum_pair_errors`. A pair is scored by its gain over the better of its two terms.
    """
    joint_gains = (errors[0] - errors[1]) ** 2 / np.maximum(errors[0] + errors[1], 1)
    pair_gains = (
        joint_gains - np.maximum.outer(joint_gains.diagonal(), joint_gains.diagonal())
    ).max(axis=1, initial=0)
    terms = np.append(top_terms["term"], candidates)
    gains = np.append(top_terms["gain"], pair_gains)
    noise_floors = math.log1p(n_terms), math.log1p(
        _PAIR_PENALTY * math.comb(len(candidates), 2)
    )
    thresholds = np.maximum(
        np.repeat(noise_floors, [len(top_terms), len(candidates)]),
        _SHARE_OF_BEST_GAIN * gains.max(initial=0),
    )
    order = np.argsort(-gains, kind="stable")
    weights = {
        row["term"]: row["weight"]
        for row in top_terms.filter((gains > thresholds)[: len(top_terms)]).to_pylist()
    }
    return {
        term: weights.get(term, 0.0)
        for term in terms[order[(gains > thresholds)[order]]].tolist()
    }
