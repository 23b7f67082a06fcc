"""Silver aggregates: daily, monthly-per-carrier and per-origin-airport metrics.

Each is one grouped aggregation over the cleaned flight records, which Spark
runs as a partial (map-side) aggregation followed by one shuffle of the
partial rows. Hot keys (one airport may hold a tenth of all rows) are
therefore combined before the shuffle and cannot skew a reducer.

Three measures are shared: ``total_flights`` counts non-null flight numbers,
``total_delayed`` counts rows with a positive departure delay (cancelled
flights included) and ``total_cancelled`` sums the cancelled flag. Only the
daily averages leave cancelled flights out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.expressions import (
    count_positive,
    masked_mean,
    mean,
    pct_within,
    share_pct,
    sum_flag,
)

ON_TIME_MINUTES = 15.0

DAILY_COLUMNS = [
    "year", "month", "day", "total_flights", "total_delayed", "total_cancelled",
    "avg_departure_delay", "avg_arrival_delay",
]
MONTHLY_COLUMNS = [
    "month", "airline", "total_flights", "total_delayed", "total_cancelled",
    "avg_arrival_delay", "on_time_pct",
]
AIRPORT_COLUMNS = [
    "origin_airport", "total_departures", "total_delayed", "total_cancelled",
    "avg_departure_delay", "weather_delay_pct",
]


def daily_metrics(flights: DataFrame) -> DataFrame:
    """One row per (year, month, day) present in ``flights``.

    The two averages are over flights that were not cancelled.
    """
    flying = F.col("cancelled") == 0
    return flights.groupBy("year", "month", "day").agg(
        F.count("flight_number").alias("total_flights"),
        count_positive("departure_delay").alias("total_delayed"),
        sum_flag("cancelled").alias("total_cancelled"),
        masked_mean("departure_delay", flying).alias("avg_departure_delay"),
        masked_mean("arrival_delay", flying).alias("avg_arrival_delay"),
    )


def monthly_metrics(flights: DataFrame, on_time_minutes: float = ON_TIME_MINUTES) -> DataFrame:
    """One row per (month, airline); years share a month.

    ``on_time_pct`` is the share of known arrival delays at most
    ``on_time_minutes`` (exactly the threshold is on time).
    """
    return flights.groupBy("month", "airline").agg(
        F.count("flight_number").alias("total_flights"),
        count_positive("departure_delay").alias("total_delayed"),
        sum_flag("cancelled").alias("total_cancelled"),
        mean("arrival_delay").alias("avg_arrival_delay"),
        pct_within("arrival_delay", on_time_minutes).alias("on_time_pct"),
    )


def airport_metrics(flights: DataFrame, *, by: tuple[str, ...] = (), count_all_rows: bool = False) -> DataFrame:
    """One row per origin airport (within each ``by`` group, if given).

    ``total_departures`` counts non-null flight numbers, as the silver table
    does, or every row when ``count_all_rows`` is set.
    ``weather_delay_pct`` is the airport's share of all weather-delay minutes
    of its ``by`` group (of the whole table when ``by`` is empty), or 0 when
    that total is not positive. The total is taken over the aggregated rows,
    whose number is bounded by the airports, not the flights.
    """
    keys = [*by, "origin_airport"]
    departures = F.count(F.lit(1)) if count_all_rows else F.count("flight_number")
    per_airport = flights.groupBy(*keys).agg(
        departures.alias("total_departures"),
        count_positive("departure_delay").alias("total_delayed"),
        sum_flag("cancelled").alias("total_cancelled"),
        mean("departure_delay").alias("avg_departure_delay"),
        F.sum(F.col("weather_delay").cast("double")).alias("_weather"),
    )
    total = F.sum(F.coalesce("_weather", F.lit(0.0))).over(Window.partitionBy(*by))
    return per_airport.select(
        *keys,
        "total_departures",
        "total_delayed",
        "total_cancelled",
        "avg_departure_delay",
        share_pct(F.col("_weather"), total).alias("weather_delay_pct"),
    )
