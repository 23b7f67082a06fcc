"""Small numeric helpers: normal and Student-t quantiles, normal-equation solves.

They run on the driver or inside grouped pandas steps on a handful of
numbers (a Gram matrix, a quantile grid), never on rows.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_NORMAL = NormalDist()


def normal_quantile(p: float) -> float:
    return _NORMAL.inv_cdf(p)


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta function (Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def _betainc(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_cdf(t: float, df: float) -> float:
    x = df / (df + t * t)
    tail = 0.5 * _betainc(df / 2.0, 0.5, x)
    return 1.0 - tail if t >= 0 else tail


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t with ``df`` degrees of freedom (bisection on the CDF)."""
    if df > 1e7:
        return normal_quantile(p)
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13:
            break
    return 0.5 * (lo + hi)


class SingularDesign(ValueError):
    """The rows do not determine a unique least-squares solution."""


def gram_matrices(sums: dict[str, float], names: list[str]) -> tuple[np.ndarray, np.ndarray, float, float, int]:
    """X'X, X'y, y'y, sum y and n from the aggregated sums (first term is the intercept)."""
    p = len(names)
    xtx = np.empty((p, p))
    xty = np.empty(p)
    for i in range(p):
        xty[i] = sums[f"xy_{i}"]
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = sums[f"xx_{i}_{j}"]
    return xtx, xty, float(sums["yy"]), float(sums["y"]), int(sums["n"])


def solve_normal_equations(xtx: np.ndarray, xty: np.ndarray, rcond: float = 1e-10) -> np.ndarray:
    """Unique solution of X'X b = X'y, or :class:`SingularDesign`.

    The matrix is scaled to unit diagonal before the rank test so that
    columns on very different scales (miles against minutes) do not mask a
    dependency.
    """
    d = np.sqrt(np.diag(xtx))
    if np.any(d == 0) or not np.all(np.isfinite(xtx)):
        raise SingularDesign("a term is identically zero")
    scaled = xtx / np.outer(d, d)
    s = np.linalg.svd(scaled, compute_uv=False)
    if s[-1] <= rcond * s[0]:
        raise SingularDesign(f"design is rank deficient (condition {s[0] / max(s[-1], 1e-300):.3g})")
    return np.linalg.solve(scaled, xty / d) / d
