"""A nine-flight table with the traps of the metrics, and its expected results.

Blank means NULL; the dimensions hold carriers AA, BB and airports LAX, JFK,
ORD, so CC and ZZZ are orphans. The year is 2015 throughout.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerolake.operators import analytics, joins, silver

COLUMNS = ("flight_number smallint, month tinyint, day tinyint, airline string, origin_airport string, "
           "destination_airport string, scheduled_departure smallint, departure_delay float, "
           "arrival_delay float, cancelled tinyint, cancellation_reason string, weather_delay float")

ROWS = [
    (1, 1, 1, "AA", "LAX", "JFK", 5, 10.0, 15.0, 0, None, 0.0),
    (2, 1, 1, "AA", "LAX", "JFK", 5, -4.0, 40.0, 0, None, 30.0),
    (3, 1, 1, "AA", "LAX", "ORD", 600, 20.0, None, 1, "B", None),
    (4, 1, 1, "BB", "JFK", "LAX", 700, 0.0, -5.0, 0, None, None),
    (5, 1, 2, "AA", "JFK", "ZZZ", 800, 30.0, 40.0, 0, None, 10.0),
    (6, 1, 2, "BB", "ORD", "LAX", 900, None, None, 1, "A", None),
    (7, 2, 1, "BB", "ORD", "JFK", 1000, 6.0, None, 0, None, None),
    (8, 2, 1, "BB", "ZZZ", "LAX", 1100, 12.0, 16.0, 0, None, 0.0),
    (9, 3, 1, "CC", "ORD", "LAX", 1200, None, None, 1, "B", None),
]


@pytest.fixture(scope="module")
def flights(spark):
    df = spark.createDataFrame(ROWS, COLUMNS)
    return df.withColumn("year", F.lit(2015).cast("smallint")).withColumn(
        "diverted", F.lit(0).cast("tinyint")).withColumn("distance", F.lit(100.0).cast("float"))


@pytest.fixture(scope="module")
def airlines(spark):
    return spark.createDataFrame([("AA", "Alpha Air"), ("BB", "Beta Air")], "iata_code string, airline string")


@pytest.fixture(scope="module")
def airports(spark):
    return spark.createDataFrame(
        [(c, f"{c} Airport", f"{c} City", "ST", "USA", 1.0, 2.0) for c in ["LAX", "JFK", "ORD"]],
        "iata_code string, airport string, city string, state string, country string, "
        "latitude double, longitude double",
    )


def rounded(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


def test_daily(flights):
    out = silver.daily_metrics(flights).select(*silver.DAILY_COLUMNS).drop("year")
    assert rounded(out.collect()) == rounded([
        (1, 1, 4, 2, 1, 2.0, 16.666667), (1, 2, 2, 1, 1, 30.0, 40.0),
        (2, 1, 2, 2, 0, 9.0, 16.0), (3, 1, 1, 0, 1, None, None),
    ])


def test_monthly(flights):
    out = silver.monthly_metrics(flights).select(*silver.MONTHLY_COLUMNS)
    assert rounded(out.collect()) == rounded([
        (1, "AA", 4, 3, 1, 31.666667, 33.333333), (1, "BB", 2, 0, 1, -5.0, 100.0),
        (2, "BB", 2, 2, 0, 16.0, 0.0), (3, "CC", 1, 0, 1, None, None),
    ])


def test_by_airport(flights):
    out = silver.airport_metrics(flights).select(*silver.AIRPORT_COLUMNS)
    assert rounded(out.collect()) == rounded([
        ("JFK", 2, 1, 0, 15.0, 25.0), ("LAX", 3, 2, 1, 8.666667, 75.0),
        ("ORD", 3, 1, 2, 6.0, 0.0), ("ZZZ", 1, 1, 0, 12.0, 0.0),
    ])
    assert round(sum(r["weather_delay_pct"] for r in out.collect()), 9) == 100.0


def test_no_weather_minutes_gives_zero_shares(flights):
    dry = flights.withColumn("weather_delay", F.lit(None).cast("float"))
    assert {r["weather_delay_pct"] for r in silver.airport_metrics(dry).collect()} == {0.0}


def test_top_routes(flights):
    rows = analytics.top_routes(flights).collect()
    assert [tuple(r) for r in rows[:2]] == [("LAX", "JFK", 2), ("ORD", "LAX", 2)]
    assert [r[2] for r in rows[2:]] == [1] * 5


def test_cancellation_rate(flights):
    rows = [tuple(r) for r in analytics.airline_cancellation_rate(flights).collect()]
    assert rows == [("CC", 1, 1, 1.0), ("AA", 4, 1, 0.25), ("BB", 4, 1, 0.25)]


def test_reasons(flights):
    assert [tuple(r) for r in analytics.cancellations_by_reason(flights).collect()] == [("B", 2), ("A", 1)]


def test_monthly_departure_delay(flights):
    rows = [tuple(r) for r in analytics.monthly_departure_delay(flights).collect()]
    assert rows == [(1, 40.0, 20.0, 2), (2, 18.0, 9.0, 2)]


def test_top_weather(flights):
    rows = [tuple(r) for r in analytics.top_weather_airports(flights).collect()]
    assert rows == [("LAX", 30.0), ("JFK", 10.0), ("ZZZ", 0.0)]


def test_worst_arrival(flights):
    rows = analytics.worst_arrival_per_airline(flights).collect()
    assert sorted(r["flight_number"] for r in rows) == [2, 5, 8, 9]
    assert rows[0]["flight_number"] == 9
    assert {r["most_delay_flight_per_airline"] for r in rows} == {1}


def test_month_over_month(flights):
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in r)
            for r in analytics.month_over_month(flights).collect()]
    assert rows == [(1, 6, None, None, None), (2, 2, 6, -4, -66.666667), (3, 1, 2, -1, -50.0)]


def test_month_gap_compares_with_previous_present(flights):
    rows = analytics.month_over_month(flights.where("month <> 2")).collect()
    assert [(r["month"], r["vuelos_mes_anterior"]) for r in rows] == [(1, None), (3, 6)]


def test_first_departures(flights):
    rows = analytics.first_departures(flights, airport="LAX").collect()
    assert [r["flight_number"] for r in rows] == [1, 2, 3]
    assert [r["rn"] for r in rows] == [1, 2, 3]


def test_gold_keeps_orphans(flights, airlines, airports):
    gold = joins.gold_flights(flights.withColumn("cancellation_reason", F.col("cancellation_reason"))
                              .select("*", *[F.lit(None).cast("float").alias(c) for c in
                                             ["air_system_delay", "airline_delay", "late_aircraft_delay",
                                              "security_delay"]]), airlines, airports)
    rows = gold.collect()
    assert len(rows) == 9
    by_origin = {(r["origin_airport"], r["destination_airport"], r["airline_name"]) for r in rows}
    assert ("ORD", "LAX", None) in by_origin
    assert any(r["origin_airport"] == "ZZZ" and r["origin_airport_name"] is None for r in rows)
    assert any(r["destination_airport"] == "ZZZ" and r["destination_airport_name"] is None for r in rows)


def test_join_with_airline_before_limit(spark, flights, airlines):
    numbered = flights.withColumn("flight_id", F.col("flight_number").cast("bigint"))
    full = joins.flights_with_airline(numbered, airlines, n=100)
    assert full.count() == 8
    assert joins.flights_with_airline(numbered, airlines).count() == 5
