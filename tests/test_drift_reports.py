"""Category drift, thresholds per feature and alarm rates on small built rows."""

import math
import random

import pytest

from kestrel.functions.chi2 import chi2_sf


def test_chi_squared_tail_against_known_values():
    # Upper 5 % and 1 % points of the distribution, as printed in common tables.
    for k, five, one in ((1, 3.841459, 6.634897), (2, 5.991465, 9.210340), (5, 11.070498, 15.086272), (10, 18.307038, 23.209251), (100, 124.342113, 135.806723)):
        assert chi2_sf(five, k) == pytest.approx(0.05, abs=1e-7)
        assert chi2_sf(one, k) == pytest.approx(0.01, abs=1e-7)
    assert chi2_sf(0.0, 3) == 1.0 and 0 <= chi2_sf(5000.0, 4) < 1e-300


def chi_squared(a, b):
    """Statistic of the full table of counts."""
    total = len(a) + len(b)
    out = 0.0
    for value in {*a, *b}:
        column = a.count(value) + b.count(value)
        for side in (a, b):
            expected = column * len(side) / total
            out += (side.count(value) - expected) ** 2 / expected
    return out, len({*a, *b})
