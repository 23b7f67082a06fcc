"""Monthly volume forecasting for many series at once.

Series are built from the monthly silver aggregate (overall and per carrier)
and are tiny: one row per series and month. Closed-form models (the
training mean, smoothing with a fixed weight) are plain Spark aggregations
and higher-order functions. Automatic models are fitted series by series
(:mod:`aerolake.operators.auto_models`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions import smoothing
from aerolake.functions.smoothing import ses_optimal
from aerolake.operators import auto_models, silver
from aerolake.session import ship_by_value

# The per-series fits run in Python tasks; send their NumPy helpers with them.
ship_by_value(smoothing)

SERIES_YEAR = 2015
TRAIN_START, TRAIN_END = dt.date(2015, 1, 1), dt.date(2015, 9, 1)
TEST_START, TEST_END = dt.date(2015, 10, 1), dt.date(2015, 12, 1)
HORIZON_START, HORIZON_END = dt.date(2015, 10, 1), dt.date(2016, 6, 1)


def monthly_series(flights: DataFrame, year: int = SERIES_YEAR) -> DataFrame:
    """(unique_id, ds, y): flights per month of ``year``, overall ('total') and per carrier.

    Built from the monthly silver table restricted to ``year``. Months with
    no rows are absent.
    """
    monthly = silver.monthly_metrics(flights.where(F.col("year") == year))
    per_airline = monthly.select(
        F.col("airline").alias("unique_id"), "month", F.col("total_flights").cast("double").alias("y")
    )
    total = monthly.groupBy("month").agg(F.sum(F.col("total_flights").cast("double")).alias("y")) \
        .select(F.lit("total").alias("unique_id"), "month", "y")
    both = per_airline.unionByName(total)
    return both.select(
        "unique_id", F.make_date(F.lit(year), F.col("month").cast("int"), F.lit(1)).alias("ds"), "y"
    )


def split_series(series: DataFrame) -> DataFrame:
    """Label each row 'train' (January–September 2015) or 'test' (October–December 2015)."""
    ds = F.col("ds")
    split = (
        F.when(ds.between(F.lit(TRAIN_START), F.lit(TRAIN_END)), F.lit("train"))
        .when(ds.between(F.lit(TEST_START), F.lit(TEST_END)), F.lit("test"))
    )
    return series.withColumn("split", split).where(F.col("split").isNotNull())


def horizon() -> "F.Column":
    """The nine forecast months, October 2015 to June 2016, as an exploded column."""
    return F.explode(
        F.sequence(F.lit(HORIZON_START), F.lit(HORIZON_END), F.expr("INTERVAL 1 MONTH"))
    ).alias("ds")


# The band of the mean model is specified with the 0.95 normal quantile to four decimals.
MEAN_BAND_Z = 1.6449


def mean_model(split: DataFrame, z: float = MEAN_BAND_Z) -> DataFrame:
    """Training mean with a ``z`` band of s·sqrt(1 + 1/k); series with k ≥ 2."""
    stats = (
        split.where(F.col("split") == "train")
        .groupBy("unique_id")
        .agg(F.avg("y").alias("m"), F.stddev_samp("y").alias("s"), F.count(F.lit(1)).alias("k"))
        .where(F.col("k") >= 2)
    )
    half = F.lit(z) * F.col("s") * F.sqrt(1.0 + 1.0 / F.col("k"))
    return stats.select(
        "unique_id", horizon(), F.col("m").alias("y_hat"),
        (F.col("m") - half).alias("lo_90"), (F.col("m") + half).alias("hi_90"),
    )


def ses_fixed(split: DataFrame, alpha: float = 0.5) -> DataFrame:
    """Simple exponential smoothing with weight ``alpha``, folded in ds order.

    The level starts at the first value and takes every value in turn; each
    series' training values are gathered in order (a dozen at most) and
    folded with a higher-order function, inside generated code.
    """
    ordered = (
        split.where(F.col("split") == "train")
        .groupBy("unique_id")
        .agg(F.array_sort(F.collect_list(F.struct("ds", "y"))).alias("pts"))
    )
    a = F.lit(float(alpha))
    level = F.aggregate(
        F.col("pts"),
        F.col("pts")[0]["y"],
        lambda acc, x: a * x["y"] + (F.lit(1.0) - a) * acc,
    )
    return ordered.select("unique_id", horizon(), level.alias("y_hat"))


def _train_arrays(split: DataFrame) -> DataFrame:
    """Training rows spread by series over one partition per core.

    The rows are few but each series' fit is CPU work, so they are
    repartitioned by an explicit count (which adaptive execution keeps,
    instead of merging the tiny shuffle into a single task); the grouping
    that follows reuses this partitioning.
    """
    parts = max(1, split.sparkSession.sparkContext.defaultParallelism)
    return (
        split.where(F.col("split") == "train")
        .select("unique_id", "ds", "y")
        .repartition(parts, "unique_id")
    )


def ses_optimized(split: DataFrame) -> DataFrame:
    """Smoothing weight per series by least squares on one-step errors; ≥ 3 training rows."""
    dates = pd.date_range(HORIZON_START, HORIZON_END, freq="MS").date

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        y = pdf["y"].to_numpy(float)
        if len(y) < 3:
            return pd.DataFrame(columns=["unique_id", "ds", "y_hat", "alpha"])
        alpha, level, _ = ses_optimal(y)
        return pd.DataFrame({
            "unique_id": pdf["unique_id"].iloc[0], "ds": dates, "y_hat": level, "alpha": alpha,
        })

    return _train_arrays(split).groupBy("unique_id").applyInPandas(
        fit, "unique_id string, ds date, y_hat double, alpha double"
    )


Z90 = 1.6448536269514722  # standard normal quantile at 0.95: two-sided 90% band


def fitted_forecasts(split: DataFrame, models: Sequence[str] = ("arima", "ets", "theta"), z: float = Z90) -> DataFrame:
    """Nine-step forecasts with ``z`` bands of the automatic models, per series.

    Each model picks its own form per series by information criterion
    (ARIMA order, ETS trend and damping, Theta coefficient). Series with
    fewer than three training points give no rows.
    """
    series = _train_arrays(split).groupBy("unique_id").agg(F.array_sort(F.collect_list(F.struct("ds", "y"))).alias("points")) \
        .select("unique_id", F.col("points.y").alias("y")).where(F.size("y") >= 3)
    dates = [day.date() for day in pd.date_range(HORIZON_START, HORIZON_END, freq="MS")]
    fits = [m for m in models if m in auto_models.FITS]
    found = [auto_models.fitted(series, fits, len(dates))] if fits else []
    if "theta" in models:
        found.append(auto_models.theta(series, len(dates)))
    rows = reduce(DataFrame.unionByName, found).select(
        "unique_id", "model", "spec", F.inline(F.arrays_zip(F.array(*map(F.lit, dates)).alias("ds"), "y_hat", "deviation")))
    half = z * F.col("deviation")
    return rows.select("unique_id", "model", "spec", "ds", "y_hat", (F.col("y_hat") - half).alias("lo_90"), (F.col("y_hat") + half).alias("hi_90"))


def test_mae(split: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Test MAE per (unique_id, model) over test months that have a forecast, ranked."""
    test = split.where(F.col("split") == "test").select("unique_id", "ds", "y")
    joined = test.join(forecasts, ["unique_id", "ds"])
    mae = joined.groupBy("unique_id", "model").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(F.col("y") - F.col("y_hat"))).alias("mae")
    )
    return mae.withColumn(
        "mae_rank", F.rank().over(Window.partitionBy("unique_id").orderBy("mae")).cast("int")
    )
