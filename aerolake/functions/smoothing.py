"""Least-squares weight of simple exponential smoothing, for one short series."""

from __future__ import annotations

import math

import numpy as np


def golden_min(f, lo: float, hi: float, tol: float = 1e-10, iters: int = 200) -> tuple[float, float]:
    g = (math.sqrt(5) - 1) / 2
    a, b = lo, hi
    c, d = b - g * (b - a), a + g * (b - a)
    fc, fd = f(c), f(d)
    for _ in range(iters):
        if b - a < tol:
            break
        if fc < fd:
            b, d, fd = d, c, fc
            c = b - g * (b - a)
            fc = f(c)
        else:
            a, c, fc = c, d, fd
            d = a + g * (b - a)
            fd = f(d)
    x = (a + b) / 2
    return x, f(x)


def grid_then_golden(f, lo: float, hi: float, points: int = 400) -> tuple[float, float]:
    """Global grid search on [lo, hi], then golden-section refinement around the best."""
    xs = np.linspace(lo, hi, points)
    vals = np.array([f(x) for x in xs])
    k = int(np.argmin(vals))
    a, b = xs[max(k - 1, 0)], xs[min(k + 1, points - 1)]
    x, fx = golden_min(f, a, b)
    if vals[k] < fx:
        return float(xs[k]), float(vals[k])
    return float(x), float(fx)


def ses_level(y: np.ndarray, alpha: float, level0: float | None = None) -> tuple[float, np.ndarray]:
    """Final level and one-step errors of simple exponential smoothing.

    The level starts at ``level0`` (default: the first value) and takes every
    value in turn; error t is y[t] minus the level before it.
    """
    level = float(y[0]) if level0 is None else float(level0)
    errors = np.empty(len(y))
    for t, v in enumerate(y):
        errors[t] = v - level
        level = alpha * v + (1 - alpha) * level
    return level, errors


def ses_sse(y: np.ndarray, alpha: float) -> float:
    """Sum of squared one-step errors from the second value on (level starts at y[0])."""
    _, e = ses_level(y, alpha)
    return float(np.sum(e[1:] ** 2))


def ses_optimal(y: np.ndarray, lo: float = 0.0001, hi: float = 0.9999) -> tuple[float, float, float]:
    """Least-squares smoothing weight: (alpha, final level, SSE)."""
    alpha, sse = grid_then_golden(lambda a: ses_sse(y, a), lo, hi, points=2000)
    level, _ = ses_level(y, alpha)
    return alpha, level, sse
