"""Tail probability of the chi-squared distribution for whole degrees of freedom."""

from __future__ import annotations

import math


def chi2_sf(x: float, k: int) -> float:
    """P(X > x) for X chi-squared with k degrees of freedom; 1 for k = 0.

    For whole k the incomplete gamma function is a finite sum, taken from
    logarithms so that no term overflows.
    """
    h = x / 2
    if k <= 0 or h <= 0:
        return 1.0
    start = 0.5 if k % 2 else 0.0
    terms = [math.exp((start + j) * math.log(h) - h - math.lgamma(start + j + 1)) for j in range(k // 2)]
    return min(1.0, math.fsum([math.erfc(math.sqrt(h)) if k % 2 else 0.0, *terms]))
