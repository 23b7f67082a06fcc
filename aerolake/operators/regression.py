"""Ordinary least squares over a whole table, and per group.

The fit needs only the Gram matrix X'X, X'y, y'y and n. They are computed in
one aggregation pass — sums of products, which Spark combines map-side — so
the cost is one scan whatever the row count, and a hot group is combined
before the shuffle like any other. The 8 × 8 system is then solved on the
driver (one row of sums) or, per group, in a grouped pandas step over one
row per group. Metrics and residuals are a second pass with the
coefficients as literals, all inside generated code.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions import stats
from aerolake.functions.expressions import nan_to_null
from aerolake.functions.stats import (
    SingularDesign,
    gram_matrices,
    normal_quantile,
    solve_normal_equations,
    t_quantile,
)
from aerolake.schemas import REGRESSION_FEATURES, REGRESSION_LABEL
from aerolake.session import checkpoint_dir, ship_by_value

# The per-group solves run in Python tasks; send their NumPy helpers with them.
ship_by_value(stats)


def design(df: DataFrame, label: str = REGRESSION_LABEL, features: list[str] = REGRESSION_FEATURES,
           keep: list[str] = (), missing_features: str = "zero") -> DataFrame:
    """Design rows ``y, x1 .. xk`` as doubles, for rows with a known label.

    ``missing_features`` says what a NULL or NaN feature means: ``"zero"``
    (the delay causes are only reported for delays of 15 minutes or more,
    so a missing cause is no minutes) or ``"drop"`` (leave the row out).
    """
    if missing_features not in ("zero", "drop"):
        raise ValueError("missing_features is 'zero' or 'drop'")
    y = nan_to_null(F.col(label).cast("double"))
    xs = [nan_to_null(F.col(c).cast("double")) for c in features]
    if missing_features == "zero":
        xs = [F.coalesce(x, F.lit(0.0)) for x in xs]
    rows = df.select(*keep, y.alias("y"), *[x.alias(f"x{i + 1}") for i, x in enumerate(xs)])
    keep_row = F.col("y").isNotNull()
    if missing_features == "drop":
        for i in range(len(features)):
            keep_row = keep_row & F.col(f"x{i + 1}").isNotNull()
    return rows.where(keep_row)


def _terms(p: int):
    return [F.lit(1.0)] + [F.col(f"x{i}") for i in range(1, p)]


def gram_aggregates(p: int) -> list:
    """Aggregate expressions for X'X (upper triangle), X'y, y'y, sum y and n."""
    x = _terms(p)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"), F.sum(F.col("y") * F.col("y")).alias("yy")]
    for i in range(p):
        aggs.append(F.sum(x[i] * F.col("y")).alias(f"xy_{i}"))
        for j in range(i, p):
            aggs.append(F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}"))
    return aggs


class OlsFit:
    """Coefficients of one fit (feature order, intercept last) and its Gram data."""

    def __init__(self, features: list[str], coef: np.ndarray, intercept: float,
                 xtx: np.ndarray, n: int, y_sum: float, yy_sum: float):
        self.features = features
        self.coef = coef
        self.intercept = intercept
        self.xtx = xtx
        self.n = n
        self.y_sum = y_sum
        self.yy_sum = yy_sum

    def total_sum_of_squares(self) -> float:
        """Σ(y - ȳ)², from the sums the fit already aggregated."""
        return max(self.yy_sum - self.y_sum * self.y_sum / self.n, 0.0)

    def prediction(self) -> "F.Column":
        pred = F.lit(float(self.intercept))
        for i, b in enumerate(self.coef):
            pred = pred + F.lit(float(b)) * F.col(f"x{i + 1}")
        return pred


def fit(rows: DataFrame, features: list[str] = REGRESSION_FEATURES) -> OlsFit:
    """Fit OLS with an intercept over design rows (see :func:`design`)."""
    p = len(features) + 1
    sums = rows.agg(*gram_aggregates(p)).first().asDict()
    if not sums["n"]:
        raise SingularDesign("no rows with a known label")
    xtx, xty, yy, y, n = gram_matrices(sums, ["intercept", *features])
    b = solve_normal_equations(xtx, xty)
    return OlsFit(features, b[1:], float(b[0]), xtx, n, y, yy)


def coefficients(spark, model: OlsFit) -> DataFrame:
    """(term, estimate): the features in order, then the intercept."""
    rows = [(f, float(b)) for f, b in zip(model.features, model.coef)]
    rows.append(("intercept", model.intercept))
    return spark.createDataFrame(rows, "term string, estimate double")


def fit_metrics(rows: DataFrame, model: OlsFit) -> dict:
    """n, SSE (one pass over the design rows) and SST (from the fit's sums)."""
    resid = F.col("y") - model.prediction()
    out = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(resid * resid).alias("sse")).first().asDict()
    out["sst"] = model.total_sum_of_squares()
    return out


def metrics(spark, rows: DataFrame, model: OlsFit) -> DataFrame:
    """One row: n, R² = 1 - SSE/SST and RMSE = sqrt(SSE/n)."""
    m = fit_metrics(rows, model)
    r2 = 1.0 - m["sse"] / m["sst"] if m["sst"] else float("nan")
    return spark.createDataFrame([(m["n"], r2, math.sqrt(m["sse"] / m["n"]))],
                                 "n bigint, r2 double, rmse double")


def coefficient_table(spark, rows: DataFrame, model: OlsFit, level: float = 0.95) -> DataFrame:
    """Estimates with standard errors and ``level`` confidence intervals.

    s² = SSE / (n - p); the covariance is s² (X'X)⁻¹; the interval uses the
    Student-t quantile with n - p degrees of freedom. Intercept last.
    """
    m = fit_metrics(rows, model)
    p = len(model.features) + 1
    dof = m["n"] - p
    if dof <= 0:
        raise SingularDesign("not enough rows for standard errors")
    s2 = m["sse"] / dof
    d = np.sqrt(np.diag(model.xtx))
    cov = s2 * (np.linalg.inv(model.xtx / np.outer(d, d)) / np.outer(d, d))
    se = np.sqrt(np.diag(cov))
    t = t_quantile(0.5 + level / 2.0, dof)
    est = [*model.coef, model.intercept]
    ses = [*se[1:], se[0]]
    names = [*model.features, "intercept"]
    data = [(n, float(b), float(s), float(b - t * s), float(b + t * s)) for n, b, s in zip(names, est, ses)]
    return spark.createDataFrame(
        data, "term string, estimate double, std_error double, ci_low double, ci_high double"
    )


def residuals(rows: DataFrame, model: OlsFit) -> DataFrame:
    """actual, predicted and residual of every design row."""
    pred = model.prediction()
    return rows.select(
        F.col("y").alias("actual"), pred.alias("predicted"), (F.col("y") - pred).alias("residual")
    )


# Cells of the histograms that find ranks, over all spans together.
HISTOGRAM_CELLS = 8192


def _cell(value: Column, spans: list[tuple[float, float]], cells: int, first: int = 0) -> Column:
    """The cell of ``value``, counted on over the sorted spans; NULL outside them. Halves the spans at each step."""
    if len(spans) == 1:
        low, high = spans[0]
        scale = 1.0 if math.isfinite(high - low) else 0.5
        share = (value * scale - F.lit(low * scale)) / F.lit(high * scale - low * scale)
        place = F.when(value == F.lit(high), F.lit(cells - 1)).otherwise(F.least(F.floor(share * cells), F.lit(cells - 1)))
        return F.when(value.between(low, high), place + first * cells)
    half = len(spans) // 2
    return F.when(value < F.lit(spans[half][0]), _cell(value, spans[:half], cells, first)) \
        .otherwise(_cell(value, spans[half:], cells, first + half))


def values_at_ranks(values: DataFrame, column: str, ranks: list[int]) -> dict[int, float]:
    """The values that stand at the given places (from 1) in ascending order.

    Every pass counts the values in a histogram and keeps its count, least
    and greatest value per cell. Only the cells that hold a wanted rank are
    divided further, all in the same next pass, until each holds one value.
    So values are neither sorted nor moved, however often one repeats, and a
    few thousand numbers a pass reach the driver. NULL, NaN and infinite
    values take no place.
    """
    v = F.col(column).cast("double")
    known = values.where(F.abs(v) <= F.lit(sys.float_info.max))
    low, high, n = known.agg(F.min(v), F.max(v), F.count(v)).first()
    found: dict[int, float] = {}
    # Spans still open: their bounds, how many values lie below, how many within, and the ranks sought there.
    spans = [(low, high, 0, n, sorted({r for r in ranks if 1 <= r <= n}))] if n else []
    while spans:
        wanted = []
        for low, high, below, within, sought in spans:
            # The first and the last value of a span are its bounds.
            found |= {r: low for r in sought if low == high or r == below + 1} | {r: high for r in sought if r == below + within}
            if left := [r for r in sought if r not in found]:
                wanted.append((low, high, below, left))
        if not wanted:
            break
        cells = max(2, HISTOGRAM_CELLS // len(wanted))
        cell = _cell(v, [w[:2] for w in wanted], cells)
        counted = known.select(v.alias("v"), cell.alias("cell")).where("cell IS NOT NULL") \
            .groupBy("cell").agg(F.count("v"), F.min("v"), F.max("v")).collect()
        spans, passed = [], {}
        for number, count, low, high in sorted(counted):
            of = number // cells
            below = wanted[of][2] + passed.get(of, 0)
            passed[of] = passed.get(of, 0) + count
            if sought := [r for r in wanted[of][3] if below < r <= below + count]:
                spans.append((low, high, below, count, sought))
    return found


def exact_quantiles(values: DataFrame, column: str, probs: list[float]) -> dict[float, float]:
    """Exact quantiles with linear interpolation at position 1 + p(n - 1); None without values."""
    n = values.where(F.abs(F.col(column).cast("double")) <= F.lit(sys.float_info.max)).count()
    if n == 0:
        return {p: None for p in probs}
    places = {p: 1.0 + p * (n - 1) for p in probs}
    got = values_at_ranks(values, column, [r for h in places.values() for r in (math.floor(h), math.ceil(h))])
    return {p: got[math.floor(h)] + (h - math.floor(h)) * (got[math.ceil(h)] - got[math.floor(h)]) for p, h in places.items()}


def residual_qq(spark, rows: DataFrame, model: OlsFit, points: int = 99) -> DataFrame:
    """Residual quantiles against standard normal quantiles at p = 1/(points+1) ... ."""
    probs = [round((i + 1) / (points + 1), 10) for i in range(points)]
    q = exact_quantiles(residuals(rows, model), "residual", probs)
    data = [(p, normal_quantile(p), float(q[p])) for p in probs]
    return spark.createDataFrame(data, "p double, theoretical double, observed double")


def fit_by_group(rows: DataFrame, group: str, features: list[str] = REGRESSION_FEATURES) -> DataFrame:
    """One OLS fit per group: (group, term, estimate, n).

    The Gram sums are aggregated per group in one pass; the per-group solve
    runs in a grouped pandas step over one row per group. Groups whose rows
    do not determine a unique solution give no rows.
    """
    p = len(features) + 1
    sums = rows.where(F.col(group).isNotNull()).groupBy(group).agg(*gram_aggregates(p))
    names = ["intercept", *features]

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for rec in pdf.to_dict("records"):
            xtx, xty, _, _, n = gram_matrices(rec, names)
            try:
                b = solve_normal_equations(xtx, xty)
            except SingularDesign:
                continue
            for term, est in zip([*features, "intercept"], [*b[1:], b[0]]):
                out.append((rec[group], term, float(est), n))
        return pd.DataFrame(out, columns=[group, "term", "estimate", "n"])

    schema = f"{group} string, term string, estimate double, n bigint"
    parts = max(1, rows.sparkSession.sparkContext.defaultParallelism)
    return sums.repartition(parts, group).groupBy(group).applyInPandas(solve, schema)


def uniform_sample(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, N) rows drawn uniformly without replacement.

    A row's key is a hash of its content, the seed and, if the row repeats, a
    number for each copy. The sample is the n smallest keys, so it depends on
    the rows and the seed alone, not on files, partitions or order. Only two
    hashes a row are shuffled to count copies, combined within each task
    first. A threshold a few standard deviations above n/N keeps about n
    keys, and the surplus is dropped with a small top-k.
    """
    total = df.count()
    if total <= n:
        return df
    checkpoint_dir(df.sparkSession)
    keyed = df.select("*", F.xxhash64(F.lit(1), *df.columns).alias("_h1"), F.xxhash64(F.lit(2), *df.columns).alias("_h2"))
    copies = keyed.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
    # Copies are numbered by thousands and units, which keeps the arrays short.
    each = copies.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / 1000)))) \
        .withColumn("_u", F.explode(F.sequence(F.lit(0).cast("bigint"), F.least(F.lit(999), F.col("_n") - 1 - F.col("_k") * 1000)))) \
        .select("_h1", "_h2", F.xxhash64("_h1", "_h2", "_k", "_u", F.lit(seed)).alias("_key"), "_k", "_u")
    frac = n / total
    margin = 6.0 * math.sqrt(frac * (1 - frac) / total) + 1.0 / total
    while True:
        bound = min(2**63 - 1, int(-(2**63) + (frac + margin) * 2.0**64))
        drawn = each.where(F.col("_key") <= bound).checkpoint()
        surplus = drawn.count() - n
        if surplus >= 0:
            break
        margin *= 2.0
    last = drawn.orderBy(F.desc("_key"), "_h1", "_h2", "_k", "_u").limit(surplus)
    taken = drawn.join(last, ["_h1", "_h2", "_k", "_u"], "left_anti").groupBy("_h1", "_h2").agg(F.count(F.lit(1)).cast("int").alias("_taken"))
    # Equal rows can't be told apart: one of them stands for as many as were drawn.
    return keyed.join(taken, ["_h1", "_h2"]).dropDuplicates(["_h1", "_h2"]) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_taken")))).select(*df.columns)
