"""ARIMA and exponential smoothing for one short series of known values.

Each model tries several forms and keeps the one with the least corrected
Akaike criterion. What is linear in the errors (a constant, starting level and
slope) is solved by least squares. The other parameters are bounded, and many
settings of them are computed at once, as rows of arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np


class Fit(NamedTuple):
    """A form's criterion, its name, and its forecasts with their standard errors."""

    criterion: float
    spec: str
    forecast: np.ndarray
    deviation: np.ndarray


def least(cost: Callable[[np.ndarray], np.ndarray], low: Sequence[float], high: Sequence[float],
          points: int = 24, rounds: int = 26) -> np.ndarray:
    """The point of a box where ``cost``, which takes one point a row, is least: ever closer draws around the best so far."""
    low, high = np.array(low, float), np.array(high, float)
    if not len(low):
        return low
    rng = np.random.default_rng(0)
    drawn = rng.uniform(low, high, (4 * points, len(low)))
    best, lowest = drawn[0], np.inf
    for width in 0.3 * 0.68 ** np.arange(rounds):
        costs = cost(drawn)
        first = int(np.argmin(costs))
        if costs[first] < lowest:
            best, lowest = drawn[first], costs[first]
        drawn = np.clip(best + width * (high - low) * rng.normal(size=(points, len(low))), low, high)
    return best


def corrected(deviance: float, n: int, k: int) -> float:
    """Corrected Akaike criterion for ``k`` parameters; infinite with too few observations."""
    return float(deviance + 2 * k * (1 + (k + 1) / (n - k - 1))) if n > k + 1 else np.inf


def at_least(squares: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of squared errors, where a perfect fit counts as a tiny error relative to the values."""
    return np.maximum(squares, 1e-16 * (values @ values) + 1e-200)


# ---------------------------------------------------------------- ARIMA

def coefficients(partial: np.ndarray) -> np.ndarray:
    """Autoregressive coefficients from partial autocorrelations; those within -1 and 1 give a stationary process."""
    out = partial[:, :0]
    for last in partial.T[:, :, None]:
        out = np.hstack([out - last * out[:, ::-1], last])
    return out


class Filtered(NamedTuple):
    errors: np.ndarray  # by time, setting and column, divided by their standard deviations
    variances: np.ndarray  # by time and setting, in units of the noise's variance
    state: np.ndarray  # expected after the last value
    move: np.ndarray
    load: np.ndarray


def kalman(columns: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> Filtered:
    """One-step errors of ``columns`` under each row of ARMA coefficients, begun in the process's own distribution."""
    sets, p, q = len(ar), ar.shape[1], ma.shape[1]
    size = max(p, q + 1)
    move, load = np.zeros((sets, size, size)), np.zeros((sets, size, 1))
    move[:, :p, 0], load[:, 0, 0], load[:, 1:q + 1, 0] = ar, 1, ma
    move[:, range(size - 1), range(1, size)] = 1
    turned, noise = move.transpose(0, 2, 1), load @ load.transpose(0, 2, 1)
    twice = np.einsum("kij,klm->kiljm", move, move).reshape(sets, size * size, -1)
    spread = np.linalg.solve(np.eye(size * size) - twice, noise.reshape(sets, -1, 1)).reshape(noise.shape)
    state, errors, variances = np.zeros((sets, size, columns.shape[1])), [], []
    for row in columns:
        error, variance = row - state[:, :1], spread[:, :1, :1]
        gain = move @ spread[:, :, :1] / variance
        state = move @ state + gain @ error
        spread = move @ spread @ turned + noise - variance * gain @ gain.transpose(0, 2, 1)
        errors.append((error / np.sqrt(variance))[:, 0])
        variances.append(variance[:, 0, 0])
    return Filtered(np.array(errors), np.array(variances), state, move, load)


def constant(errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per setting, the constant that makes the squared errors least, and their sum."""
    series, ones = errors[..., 0], errors[..., 1]
    level = (series * ones).sum(0) / (ones * ones).sum(0)
    return level, ((series - level * ones) ** 2).sum(0)


def arima(y: np.ndarray, steps: int, most: int = 3) -> Fit:
    """ARIMA(p, d, q) with a constant: d is 0 or 1, p and q up to ``most``, found by a stepwise search.

    Forms are compared by the likelihood of all values given the first, which
    differenced and plain series share. The winner's constant and variance are
    then fitted to all values.
    """
    n, tried = len(y) - 1, {}

    def fit(p: int, d: int, q: int) -> tuple[float, int, int, np.ndarray]:
        if (p, d, q) not in tried:
            columns = np.stack([np.diff(y) if d else y, np.ones(len(y) - d)], 1)

            def deviance(points: np.ndarray) -> np.ndarray:
                found = kalman(columns, coefficients(points[:, :p]), -coefficients(points[:, p:]))
                squares = at_least(constant(found.errors[1 - d:])[1], y)
                return n * np.log(squares / n) + np.log(found.variances[1 - d:]).sum(0)

            fits = n > p + q + 3
            point = least(deviance, [-0.98] * (p + q), [0.98] * (p + q)) if fits else np.zeros(p + q)
            tried[p, d, q] = (corrected(deviance(point[None])[0], n, p + q + 2) if fits else np.inf, p + q, d, point)
        return tried[p, d, q]

    def rank(order: tuple[int, int, int]) -> tuple[float, int, int]:
        return fit(*order)[:3]

    for d in (0, 1):
        order = min([(0, d, 0), (1, d, 0), (0, d, 1), (2, d, 2)], key=rank)
        while True:
            p, _, q = order
            near = [(p + i, d, q + j) for i in (-1, 0, 1) for j in (-1, 0, 1) if 0 <= p + i <= most and 0 <= q + j <= most]
            nearest = min(near, key=rank)
            if rank(nearest) >= rank(order):
                break
            order = nearest
    p, d, q = min(tried, key=rank)
    criterion, *_, point = tried[p, d, q]
    columns = np.stack([np.diff(y) if d else y, np.ones(len(y) - d)], 1)
    found = kalman(columns, coefficients(point[None, :p]), -coefficients(point[None, p:]))
    level, squares = constant(found.errors)
    state, echo = found.state[0] @ [1, -level[0]], found.load[0, :, 0]
    ahead, echoes = np.zeros(steps), np.zeros(steps)
    for h in range(steps):
        ahead[h], echoes[h] = state[0] + level[0], echo[0]
        state, echo = found.move[0] @ state, found.move[0] @ echo
    if d:
        ahead, echoes = y[-1] + np.cumsum(ahead), np.cumsum(echoes)
    variance = squares[0] / max(len(columns) - p - q - 1, 1)
    return Fit(criterion, f"ARIMA({p},{d},{q})" + " with drift" * d, ahead, np.sqrt(variance * np.cumsum(echoes ** 2)))


# ---------------------------------------------------------------- exponential smoothing

class Smoothed(NamedTuple):
    expected: np.ndarray  # by setting and time
    deviance: np.ndarray
    squares: np.ndarray  # of errors, relative ones if those are modelled
    level: np.ndarray
    slope: np.ndarray


def smooth(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray, damping: np.ndarray, trend: bool, relative: bool) -> Smoothed:
    """Smooth ``y`` under each setting, from the starting level and slope that fit it best.

    Errors are linear in these two, so the series, a unit level and a unit
    slope run side by side. Relative errors are weighed by the values expected
    in a first, plain fit.
    """
    alpha, beta, damping = alpha[:, None], beta[:, None], damping[:, None]
    level, slope = np.tile([0.0, 1, 0], (len(alpha), 1)), np.tile([0.0, 0, 1], (len(alpha), 1))
    errors = []
    for value in y:
        expected = level + damping * slope
        errors.append([value, 0, 0] - expected)
        level, slope = expected + alpha * errors[-1], damping * slope + beta * errors[-1]
    errors = np.array(errors).transpose(1, 0, 2)
    effects, weight = errors[..., 1:2 + trend], np.ones(errors.shape[:2])
    for _ in range(1 + relative):
        start = -np.linalg.pinv(effects * weight[..., None]) @ (errors[..., :1] * weight[..., None])
        left = (errors[..., :1] + effects @ start)[..., 0]
        if relative:
            weight = 1 / np.maximum(y - left, 1e-9 * np.abs(y).max() + 1e-200)
    squares = ((left * weight) ** 2).sum(1)
    deviance = len(y) * np.log(at_least(squares, y * weight[0] if relative else y) / len(y)) - 2 * np.log(weight).sum(1)
    start = np.concatenate([np.ones((len(alpha), 1)), start[..., 0]], 1)
    return Smoothed(y - left, np.where((y - left > 0).all(1) | (not relative), deviance, np.inf), squares,
                    (level[:, :2 + trend] * start).sum(1), (slope[:, :2 + trend] * start).sum(1) * trend)


def smoothing_forms(y: np.ndarray, steps: int) -> list[Fit]:
    """The best fit of each form: additive or, for positive series, relative errors; no, a lasting or a damped trend."""
    found = []
    for relative in (False, True)[:1 + bool((y > 0).all())]:
        for letter, k, high in (("N", 3, [1.0]), ("A", 5, [1.0, 1.0]), ("Ad", 6, [1.0, 1.0, 0.98])):
            trend = k > 3

            def run(points: np.ndarray) -> tuple[Smoothed, np.ndarray, np.ndarray, np.ndarray]:
                alpha = points[:, 0]
                beta = alpha * points[:, 1] if trend else 0 * alpha
                damping = points[:, 2] if k == 6 else np.full(len(points), float(trend))
                return smooth(y, alpha, beta, damping, trend, relative), alpha, beta, damping

            if k > 3 and len(y) <= k + 1:
                continue
            best, (alpha,), (beta,), (damping,) = run(least(lambda points: run(points)[0].deviance, [0, 0, 0.8][:len(high)], high)[None])
            powers = np.cumsum(damping ** np.arange(1, steps + 1))
            ahead, echoes = best.level[0] + best.slope[0] * powers, (alpha + beta * powers) ** 2
            variance = best.squares[0] / max(len(y) - k + 1, 1)
            if relative:
                # Later errors grow with the values they fall on.
                second = np.zeros(steps)
                for h in range(steps):
                    second[h] = ahead[h] ** 2 + variance * (echoes[:h] @ second[:h][::-1])
                spread = (1 + variance) * second - ahead ** 2
            else:
                spread = variance * np.concatenate([[1.0], 1 + np.cumsum(echoes)[:-1]])
            found.append(Fit(corrected(best.deviance[0], len(y), k), f"ETS({'M' if relative else 'A'},{letter},N)", ahead, np.sqrt(np.maximum(spread, 0))))
    return found


def ets(y: np.ndarray, steps: int) -> Fit:
    """The form of exponential smoothing with the least criterion; the simplest one, if the series is too short to tell."""
    return min(smoothing_forms(y, steps), key=lambda fit: round(fit.criterion, 6))
