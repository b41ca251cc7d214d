"""Exact lower-tail cutoffs for the binomial distribution."""

from __future__ import annotations

import math

import numpy as np


def binomial_lower_cutoff(n: int, p: float, alpha: float) -> int:
    """Return the largest ``k`` such that ``P(X < k) <= alpha`` for ``X ~ Binomial(n, p)``."""
    if p <= 0 or p >= 1:
        return 0 if p <= 0 else n
    # Probability mass beyond this distance from the mean is negligible in double precision.
    radius = 100 + 20 * math.sqrt(n * p * (1 - p))
    lower = max(0, int(n * p - radius))
    upper = min(n, int(n * p + radius))
    counts = np.arange(lower, upper)
    log_pmf_ratios = np.log((n - counts) / (counts + 1) * p / (1 - p))
    log_weights = np.concatenate([[0.0], np.cumsum(log_pmf_ratios)])
    cum_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
    return lower + int(
        np.searchsorted(cum_weights / cum_weights[-1], alpha, side="right")
    )
