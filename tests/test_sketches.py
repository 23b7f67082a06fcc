"""Sketch reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from aerolake.plans import reports
from aerolake.sources.tables import read_flights
from conftest import data_dir


def test_distinct_tails_within_five_percent(spark):
    base = data_dir("sf0.01")
    exact = {(r[0], r[1], r[2]): r[3] for r in read_flights(spark, base).groupBy("year", "month", "airline")
             .agg(F.countDistinct("tail_number")).collect()}
    got = {(r[0], r[1], r[2]): r[3] for r in reports.approx_distinct_tails(spark, base).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_distinct_routes_within_five_percent(spark):
    base = data_dir("odd")
    exact = {(r[0], r[1]): r[2] for r in read_flights(spark, base).groupBy("year", "month")
             .agg(F.countDistinct("origin_airport", "destination_airport")).collect()}
    got = {(r[0], r[1]): r[2] for r in reports.approx_distinct_routes(spark, base).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_delay_quantiles_within_rank_error(spark):
    base = data_dir("sf0.01")
    delays = read_flights(spark, base).where("arrival_delay IS NOT NULL").select("airline", "arrival_delay")
    by_airline = {}
    for r in delays.collect():
        by_airline.setdefault(r[0], []).append(r[1])
    got = {r["airline"]: r for r in reports.approx_delay_quantiles(spark, base).collect()}
    assert got.keys() == by_airline.keys()
    for airline, values in by_airline.items():
        values.sort()
        m = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * m)
            lo, hi = max(1, math.floor(target - 0.01 * m)), min(m, math.ceil(target + 0.01 * m))
            assert got[airline][col] in values[lo - 1:hi]
