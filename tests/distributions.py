"""Tail probabilities by numeric integration, to compare with the library's own."""

from __future__ import annotations

import math

import numpy as np


def normal_upper(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def beta_share(x: float, a: float, b: float) -> float:
    """The part of a beta distribution below x, for a and b of at least 1/2."""
    def area(top: float) -> float:
        angle = np.linspace(0.0, top, 400_001)
        return float(np.trapezoid(np.sin(angle) ** (2 * a - 1) * np.cos(angle) ** (2 * b - 1), angle))

    return area(math.asin(math.sqrt(x))) / area(math.pi / 2)


def t_both(t: float, df: float) -> float:
    return beta_share(df / (df + t * t), df / 2, 0.5)


def f_upper(f: float, df1: float, df2: float) -> float:
    return beta_share(df2 / (df2 + df1 * f), df2 / 2, df1 / 2)


def chi2_upper(x: float, df: float) -> float:
    root = np.linspace(math.sqrt(x), math.sqrt(x) + 40, 400_001)
    return float(np.trapezoid(2 * root ** (df - 1) * np.exp(-root * root / 2), root)) / (2 ** (df / 2) * math.gamma(df / 2))
