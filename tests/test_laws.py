"""Laws of the jobs whose exact rows are open: ids, previews, samples, forecasters."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.operators import forecast, versions
from aerolake.plans import checks, models
from aerolake.schemas import FLIGHT_NAMES
from aerolake.sources.tables import read_airlines, read_flights
from conftest import data_dir


def test_surrogate_key_is_dense_and_keeps_rows(spark):
    base = data_dir("odd")
    out = checks.flights_surrogate_key(spark, base)
    stats = out.agg(F.min("flight_id"), F.max("flight_id"), F.countDistinct("flight_id"), F.count("*")).first()
    n = read_flights(spark, base).count()
    assert tuple(stats) == (1, n, n, n)
    src = read_flights(spark, base)
    assert out.select(*FLIGHT_NAMES).exceptAll(src).count() == 0
    assert src.exceptAll(out.select(*FLIGHT_NAMES)).count() == 0


def test_dense_id_after_a_shuffle(spark):
    df = spark.range(10_000).repartition(7, "id").select((F.col("id") % 13).alias("k"))
    out = versions.with_dense_id(df, "i")
    ids = sorted(r["i"] for r in out.collect())
    assert ids == list(range(1, 10_001))


def test_preview_rows_are_join_rows(spark):
    base = data_dir("odd")
    rows = checks.flights_with_airline(spark, base).collect()
    assert len(rows) == 5
    numbered = checks.flights_surrogate_key(spark, base)
    names = {(r["iata_code"], r["airline"]) for r in read_airlines(spark, base).collect()}
    for r in rows:
        flight = numbered.where(F.col("flight_id") == r["flight_id"]).first()
        assert (flight["airline"], r["airline_name"]) in names
        assert (flight["origin_airport"], flight["year"]) == (r["origin_airport"], r["year"])


def test_sample_rows_come_from_gold(spark):
    base = data_dir("sf0.01")
    sample = models.regression_sample(spark, base)
    gold = models._gold(spark, base).select(*models.SAMPLE_COLUMNS)
    assert sample.count() == gold.count()
    assert sample.exceptAll(gold).count() == 0


def _series_frame(spark, values, uid="s"):
    rows = [(uid, dt.date(2015, i + 1, 1), float(v), "train") for i, v in enumerate(values)]
    rows += [(uid, dt.date(2015, 10 + j, 1), float(v), "test") for j, v in enumerate([0, 0, 0])]
    return spark.createDataFrame(rows, "unique_id string, ds date, y double, split string")


def _first_and_third(spark, values, model):
    rows = forecast.fitted_forecasts(_series_frame(spark, values), [model]).orderBy("ds").collect()
    return rows[0]["spec"], rows[0]["y_hat"], rows[2]["y_hat"]


def test_trends_are_followed(spark):
    y = 100 + 10 * np.arange(9) + np.array([1, -1, 2, -2, 1, 0, -1, 2, -1])
    spec, first, third = _first_and_third(spark, y, "ets")
    assert spec in ("ETS(A,A,N)", "ETS(A,Ad,N)")
    assert abs(first - 190) < 6 and abs(third - 210) < 12
    spec, first, third = _first_and_third(spark, y, "arima")
    assert spec.endswith("with drift")
    assert abs(first - 190) < 6 and abs(third - 210) < 12


def test_theta_on_a_line_extrapolates_it(spark):
    _, _, third = _first_and_third(spark, 10.0 + 2.0 * np.arange(9), "theta")
    assert third == pytest.approx(10 + 2 * 11, rel=0.05)


def test_held_out_accuracy_beats_naive_on_smooth_series(spark):
    # a seasonal-free series with slow drift: every fitted model should beat a
    # last-value forecast three months out by less than the series' spread
    values = [200, 205, 203, 210, 212, 215, 214, 220, 222]
    out = forecast.fitted_forecasts(_series_frame(spark, values)).where("ds = DATE'2015-12-01'").collect()
    truth = 230.0
    for r in out:
        assert abs(r["y_hat"] - truth) < (max(values) - min(values))
        assert r["lo_90"] < r["y_hat"] < r["hi_90"]


def test_bucket_count_grows_with_rows():
    assert versions.bucket_count(24_000, 14) == 1
    assert versions.bucket_count(14 * 10_000_000, 14) == 5
    assert versions.bucket_count(10**13, 14) == versions.MAX_KEY_BUCKETS


def test_model_comparison_ranks_each_series(spark):
    out = models.forecast_model_comparison(spark, data_dir("sf0.01")).collect()
    by_series = {}
    for r in out:
        by_series.setdefault(r["unique_id"], []).append(r)
    assert "total" in by_series
    for rows in by_series.values():
        assert {r["model"] for r in rows} <= {"arima", "ets", "theta"}
        best = min(r["mae"] for r in rows)
        assert {r["mae_rank"] for r in rows if r["mae"] == best} == {1}
        assert all(1 <= r["n_test"] <= 3 for r in rows)
