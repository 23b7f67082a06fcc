"""Automatic ARIMA, exponential smoothing and Theta forecasts of many series.

Series are spread over tasks, one row each. ARIMA and smoothing forms are
fitted there, series by series (:mod:`aerolake.functions.series_models`).
Theta has two parameters only: array functions run each series through a grid
of them, and the pair with the least squared one-step errors wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions import series_models
from aerolake.session import ship_by_value

# The fits run in Python tasks; send their NumPy helpers with them.
ship_by_value(series_models)

FITS = {"arima": series_models.arima, "ets": series_models.ets}
FITTED = "unique_id string, model string, spec string, y_hat array<double>, deviation array<double>"


def fitted(series: DataFrame, models: Sequence[str], steps: int) -> DataFrame:
    """Forecasts of ``models``, keys of :data:`FITS`, with their standard errors and chosen forms."""
    chosen = {model: FITS[model] for model in models}

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(name, model, fit(np.array(y, float), steps)) for name, y in zip(batch["unique_id"], batch["y"]) for model, fit in chosen.items()]
            yield pd.DataFrame([(name, model, f.spec, f.forecast, f.deviation) for name, model, f in found],
                               columns=["unique_id", "model", "spec", "y_hat", "deviation"])

    return series.select("unique_id", "y").mapInPandas(fit, FITTED)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def theta(series: DataFrame, steps: int) -> DataFrame:
    """Theta method: the trend line, and the smoothed series with its distance from that line stretched by theta.

    Of equally good pairs the least stretched and smoothed wins. Columns as
    those of :func:`fitted`.
    """
    def smoothed(values: Column) -> Column:
        start = F.struct(F.element_at(values, 1).alias("level"), F.lit(0.0).alias("sse"))
        return F.aggregate(values, start, lambda before, value: F.struct(
            (before["level"] + F.col("alpha") * (value - before["level"])).alias("level"),
            (before["sse"] + (value - before["level"]) * (value - before["level"])).alias("sse")))

    n, places = F.size("y"), F.transform("y", lambda _, i: (i + 1).cast("double"))
    middle, mean = (n + 1) / 2, _dot(F.col("y"), F.transform("y", lambda _: F.lit(1.0))) / n
    rows = (
        series.withColumn("b", (_dot(F.col("y"), places) - n * middle * mean) / (n * (n * n - 1) / 12))
        .withColumn("a", mean - F.col("b") * middle)
        .withColumn("theta", F.explode(F.transform(F.sequence(F.lit(4), F.lit(40)), lambda i: i / 4)))
        .withColumn("alpha", F.explode(F.transform(F.sequence(F.lit(1), F.lit(19)), lambda i: i / 20)))
        .withColumn("z", F.transform("y", lambda y, i: F.col("theta") * y + (1 - F.col("theta")) * (F.col("a") + F.col("b") * (i + 1))))
        .withColumn("last", smoothed(F.col("z")))
    )
    # A perfect fit counts as a tiny error, relative to the series.
    error = F.greatest(F.col("last.sse") / (F.col("theta") * F.col("theta")), _dot(F.col("y"), F.col("y")) * 1e-16)
    share = 1 - 1 / F.col("theta")
    form = F.struct(error.alias("sse"), "theta", "alpha", (share * F.col("b")).alias("drift"), n.alias("n"),
                    (share * (F.col("a") + F.col("b") * n) + F.col("last.level") / F.col("theta")).alias("start"))
    ahead = F.sequence(F.lit(1), F.lit(steps))
    variance = F.col("sse") / F.greatest(F.col("n") - 3, F.lit(1))
    return rows.groupBy("unique_id").agg(F.min(form).alias("form")).select("unique_id", "form.*").select(
        "unique_id", F.lit("theta").alias("model"), F.format_string("Theta(theta=%.2f)", "theta").alias("spec"),
        F.transform(ahead, lambda h: F.col("start") + F.col("drift") * h).alias("y_hat"),
        F.transform(ahead, lambda h: F.sqrt(variance * (1 + (h - 1) * F.col("alpha") * F.col("alpha")))).alias("deviation"))
