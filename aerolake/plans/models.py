"""Model jobs: the arrival-delay regression and monthly volume forecasts.

The regression reads the gold join of the landed tables (computed, not
written); forecasts read the monthly series of 2015. ``*_SQL`` constants
state in SQL what the closed-form jobs return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.oracle import with_clean
from aerolake.operators import forecast, regression
from aerolake.operators.joins import gold_flights
from aerolake.sources.tables import read_airlines, read_airports, read_flights

SAMPLE_SIZE = 500_000
SAMPLE_SEED = 42


def _gold(spark: SparkSession, base: str) -> DataFrame:
    return gold_flights(read_flights(spark, base), read_airlines(spark, base), read_airports(spark, base))


def _design(spark: SparkSession, base: str) -> DataFrame:
    return regression.design(_gold(spark, base))


# ---------------------------------------------------------------- regression

def ols_fit(spark: SparkSession, base: str) -> DataFrame:
    """Arrival delay on departure delay, distance and the five causes: estimates."""
    rows = _design(spark, base)
    return regression.coefficients(spark, regression.fit(rows))


def ols_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Rows used, in-sample R² and RMSE of the arrival-delay regression."""
    rows = _design(spark, base)
    return regression.metrics(spark, rows, regression.fit(rows))


def ols_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Estimates with standard errors and 95% intervals."""
    rows = _design(spark, base)
    return regression.coefficient_table(spark, rows, regression.fit(rows))


def ols_residuals(spark: SparkSession, base: str) -> DataFrame:
    """Actual, predicted and residual arrival delay of every row used."""
    rows = _design(spark, base)
    return regression.residuals(rows, regression.fit(rows))


def residual_qq(spark: SparkSession, base: str) -> DataFrame:
    """Residual quantiles against normal quantiles at p = 0.01 ... 0.99."""
    rows = _design(spark, base)
    return regression.residual_qq(spark, rows, regression.fit(rows))


def regression_by_airline(spark: SparkSession, base: str) -> DataFrame:
    """The arrival-delay regression fitted per carrier name."""
    rows = regression.design(_gold(spark, base), keep=["airline_name"])
    return regression.fit_by_group(rows, "airline_name")


SAMPLE_COLUMNS = [
    "year", "month", "day", "origin_airport", "airline_name", "departure_delay", "arrival_delay",
    "distance", "air_system_delay", "airline_delay", "weather_delay", "late_aircraft_delay",
    "security_delay",
]


def regression_sample(spark: SparkSession, base: str) -> DataFrame:
    """A seeded uniform sample of 500,000 gold rows (all rows if fewer)."""
    gold = _gold(spark, base).select(*SAMPLE_COLUMNS)
    return regression.uniform_sample(gold, SAMPLE_SIZE, SAMPLE_SEED)


# ---------------------------------------------------------------- forecasting

def _split(spark: SparkSession, base: str) -> DataFrame:
    return forecast.split_series(forecast.monthly_series(read_flights(spark, base)))


def monthly_series(spark: SparkSession, base: str) -> DataFrame:
    """Flights per month of 2015, overall and per carrier."""
    return forecast.monthly_series(read_flights(spark, base))


def series_split(spark: SparkSession, base: str) -> DataFrame:
    """The monthly series labelled train (Jan–Sep) or test (Oct–Dec)."""
    return _split(spark, base)


def forecast_mean_model(spark: SparkSession, base: str) -> DataFrame:
    """Training-mean forecast with a 90% band for every series."""
    return forecast.mean_model(_split(spark, base))


def forecast_ses_fixed(spark: SparkSession, base: str) -> DataFrame:
    """Simple exponential smoothing with weight 0.5 for every series."""
    return forecast.ses_fixed(_split(spark, base))


def forecast_ses_optimized(spark: SparkSession, base: str) -> DataFrame:
    """Simple exponential smoothing with a least-squares weight per series."""
    return forecast.ses_optimized(_split(spark, base))


def _model(spark: SparkSession, base: str, model: str) -> DataFrame:
    return forecast.fitted_forecasts(_split(spark, base), [model]).drop("model")


def forecast_arima(spark: SparkSession, base: str) -> DataFrame:
    """Automatic ARIMA per series, order chosen by AICc."""
    return _model(spark, base, "arima")


def forecast_ets(spark: SparkSession, base: str) -> DataFrame:
    """Automatic exponential smoothing per series, form chosen by AICc."""
    return _model(spark, base, "ets")


def forecast_theta(spark: SparkSession, base: str) -> DataFrame:
    """Optimised Theta method per series."""
    return _model(spark, base, "theta")


def forecast_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Nine-step forecasts with 90% bands of the three automatic models."""
    return forecast.fitted_forecasts(_split(spark, base))


def forecast_mae(spark: SparkSession, base: str) -> DataFrame:
    """Test MAE of the mean and fixed-smoothing forecasts per series, ranked."""
    split = _split(spark, base).cache()
    fc = forecast.mean_model(split).select("unique_id", "ds", "y_hat", F.lit("mean").alias("model"))
    fc = fc.unionByName(
        forecast.ses_fixed(split).select("unique_id", "ds", "y_hat", F.lit("ses").alias("model"))
    )
    return forecast.test_mae(split, fc).select("unique_id", "model", "n_test", "mae", "mae_rank")


# ---------------------------------------------------------------- results in SQL

_SERIES_CTE = """
m AS (SELECT month, airline, count(flight_number) AS tf FROM clean WHERE year = 2015
      GROUP BY month, airline),
series AS (
  SELECT airline AS unique_id, make_date(2015, month, 1) AS ds, tf::DOUBLE AS y FROM m
  UNION ALL
  SELECT 'total', make_date(2015, month, 1), sum(tf)::DOUBLE FROM m GROUP BY month),
split AS (
  SELECT *, CASE WHEN ds BETWEEN DATE '2015-01-01' AND DATE '2015-09-01' THEN 'train'
                 WHEN ds BETWEEN DATE '2015-10-01' AND DATE '2015-12-01' THEN 'test' END AS split
  FROM series),
h AS (SELECT unnest(generate_series(DATE '2015-10-01', DATE '2016-06-01', INTERVAL 1 MONTH))::DATE AS ds),
mean_fc AS (
  SELECT unique_id, h.ds, avg(y) AS y_hat,
         avg(y) - 1.6449 * stddev_samp(y) * sqrt(1 + 1.0 / count(*)) AS lo_90,
         avg(y) + 1.6449 * stddev_samp(y) * sqrt(1 + 1.0 / count(*)) AS hi_90
  FROM split, h WHERE split = 'train' GROUP BY unique_id, h.ds HAVING count(*) >= 2),
ses_fc AS (
  SELECT unique_id, h.ds, list_reduce(list(y ORDER BY split.ds), lambda acc, x: 0.5 * x + 0.5 * acc)
           AS y_hat
  FROM split, h WHERE split = 'train' GROUP BY unique_id, h.ds)
"""

MONTHLY_SERIES_SQL = with_clean(f"WITH {_SERIES_CTE} SELECT unique_id, ds, y FROM series")
SERIES_SPLIT_SQL = with_clean(
    f"WITH {_SERIES_CTE} SELECT unique_id, ds, y, split FROM split WHERE split IS NOT NULL"
)
FORECAST_MEAN_MODEL_SQL = with_clean(f"WITH {_SERIES_CTE} SELECT * FROM mean_fc")
FORECAST_SES_FIXED_SQL = with_clean(f"WITH {_SERIES_CTE} SELECT * FROM ses_fc")
FORECAST_MAE_SQL = with_clean(f"""WITH {_SERIES_CTE},
fc AS (SELECT unique_id, ds, y_hat, 'mean' AS model FROM mean_fc
       UNION ALL SELECT unique_id, ds, y_hat, 'ses' FROM ses_fc),
e AS (SELECT f.unique_id, f.model, count(*)::BIGINT AS n_test, avg(abs(s.y - f.y_hat)) AS mae
      FROM split s JOIN fc f ON s.unique_id = f.unique_id AND s.ds = f.ds
      WHERE s.split = 'test' GROUP BY f.unique_id, f.model)
SELECT unique_id, model, n_test, mae,
       rank() OVER (PARTITION BY unique_id ORDER BY mae)::INTEGER AS mae_rank FROM e
""")


def forecast_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Test MAE of the automatic ARIMA, ETS and Theta forecasts per series, best ranked first."""
    split = _split(spark, base).cache()
    fc = forecast.fitted_forecasts(split).select("unique_id", "ds", "y_hat", "model", "spec")
    specs = fc.select("unique_id", "model", "spec").distinct()
    scored = forecast.test_mae(split, fc.drop("spec"))
    return scored.join(specs, ["unique_id", "model"]).select(
        "unique_id", "model", "spec", "n_test", "mae", "mae_rank"
    )
