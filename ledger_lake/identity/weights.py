"""Fellegi-Sunter match probabilities, learned without labels by expectation maximisation.

Spark aggregates record pairs into counts per agreement pattern. There are at most a few hundred
patterns regardless of the number of pairs, and the model is fitted on those counts.
"""

from collections.abc import Mapping

import numpy as np

# Agreement levels for one field of a record pair. A missing value is no evidence either way.
MISSING, DIFFERENT, NEAR, EQUAL = range(4)

Pattern = tuple[int, ...]

# Prior pseudocounts for the DIFFERENT, NEAR and EQUAL levels of a field, for matching and
# non-matching pairs.
_MATCH_PRIOR = (1.0, 2.0, 7.0)
_NON_MATCH_PRIOR = (1.0, 0.1, 0.1)
_ITERATIONS = 100


def match_probabilities(
    candidate_counts: Mapping[Pattern, int],
    random_pair_counts: Mapping[Pattern, int],
    total_pairs: float,
) -> dict[Pattern, float]:
    """Estimate the match probability of each agreement pattern among the candidate pairs.

    ``random_pair_counts`` holds the pattern counts of randomly sampled pairs, and ``total_pairs``
    is the number of possible record pairs. Assumes that every true match is among the candidates.
    """
    if not candidate_counts:
        return {}
    levels, counts = _one_hot(candidate_counts, len(next(iter(candidate_counts))))
    non_match_likelihood = _likelihood(
        levels,
        _estimate_level_rates(
            *_one_hot(random_pair_counts, levels.shape[1]), _NON_MATCH_PRIOR
        ),
    )

    expected_matches = counts / 2
    m_probabilities = _estimate_level_rates(levels, np.zeros_like(counts), _MATCH_PRIOR)
    for _ in range(_ITERATIONS):
        match_mass = expected_matches.sum() * _likelihood(levels, m_probabilities)
        posterior = match_mass / (
            match_mass
            + max(total_pairs - expected_matches.sum(), 1) * non_match_likelihood
        )
        expected_matches = posterior * counts
        m_probabilities = _estimate_level_rates(levels, expected_matches, _MATCH_PRIOR)
    return dict(zip(candidate_counts, posterior.tolist()))


def _one_hot(
    pattern_counts: Mapping[Pattern, int], n_fields: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a one-hot array indexed by (pattern, field, level), and the pattern counts."""
    patterns = np.array(list(pattern_counts), dtype=int).reshape(
        len(pattern_counts), n_fields, 1
    )
    return patterns == (DIFFERENT, NEAR, EQUAL), np.array(
        list(pattern_counts.values()), dtype=float
    )


def _estimate_level_rates(
    levels: np.ndarray, counts: np.ndarray, prior: tuple[float, ...]
) -> np.ndarray:
    smoothed_counts = np.tensordot(counts, levels, axes=1) + prior
    return smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)


def _likelihood(levels: np.ndarray, rates: np.ndarray) -> np.ndarray:
    return np.where(levels, rates, 1.0).prod(axis=(1, 2))
