"""Report jobs over the landed tables under one base folder.

Each job reads what it needs, cleans NaN to NULL and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
the landed tables (see :mod:`aerolake.functions.oracle`); the test suite runs
them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.functions.oracle import with_clean
from aerolake.operators import analytics, silver
from aerolake.sources.tables import read_flights


def _flights(spark: SparkSession, base: str, **kw) -> DataFrame:
    return read_flights(spark, base, **kw)


# ---------------------------------------------------------------- silver tables

def flights_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily flight, delay and cancellation counts and average delays."""
    return silver.daily_metrics(_flights(spark, base)).select(*silver.DAILY_COLUMNS)


FLIGHTS_DAILY_SQL = with_clean("""
SELECT year, month, day,
       count(flight_number)::BIGINT AS total_flights,
       count(*) FILTER (WHERE departure_delay > 0)::BIGINT AS total_delayed,
       sum(cancelled)::BIGINT AS total_cancelled,
       avg(CASE WHEN cancelled = 0 THEN departure_delay END)::DOUBLE AS avg_departure_delay,
       avg(CASE WHEN cancelled = 0 THEN arrival_delay END)::DOUBLE AS avg_arrival_delay
FROM clean GROUP BY year, month, day
""")


def flights_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Per month (years pooled) and carrier: counts, arrival delay, on-time share."""
    return silver.monthly_metrics(_flights(spark, base)).select(*silver.MONTHLY_COLUMNS)


FLIGHTS_MONTHLY_SQL = with_clean("""
SELECT month, airline,
       count(flight_number)::BIGINT AS total_flights,
       count(*) FILTER (WHERE departure_delay > 0)::BIGINT AS total_delayed,
       sum(cancelled)::BIGINT AS total_cancelled,
       avg(arrival_delay)::DOUBLE AS avg_arrival_delay,
       (count(*) FILTER (WHERE arrival_delay <= 15) * 100.0
        / nullif(count(arrival_delay), 0))::DOUBLE AS on_time_pct
FROM clean GROUP BY month, airline
""")


def flights_by_airport(spark: SparkSession, base: str) -> DataFrame:
    """Per origin airport: departures, delays, cancellations, weather-minute share."""
    return silver.airport_metrics(_flights(spark, base)).select(*silver.AIRPORT_COLUMNS)


FLIGHTS_BY_AIRPORT_SQL = with_clean("""
WITH per AS (
  SELECT origin_airport,
         count(flight_number)::BIGINT AS total_departures,
         count(*) FILTER (WHERE departure_delay > 0)::BIGINT AS total_delayed,
         sum(cancelled)::BIGINT AS total_cancelled,
         avg(departure_delay)::DOUBLE AS avg_departure_delay,
         sum(weather_delay::DOUBLE) AS w
  FROM clean GROUP BY origin_airport
), tot AS (SELECT sum(weather_delay::DOUBLE) AS t FROM clean)
SELECT origin_airport, total_departures, total_delayed, total_cancelled, avg_departure_delay,
       CASE WHEN t > 0 THEN coalesce(w, 0) * 100.0 / t ELSE 0.0 END AS weather_delay_pct
FROM per, tot
""")


# ---------------------------------------------------------------- analytical queries

def top_routes(spark: SparkSession, base: str) -> DataFrame:
    """The ten busiest directed routes."""
    return analytics.top_routes(_flights(spark, base))


TOP_ROUTES_SQL = """
SELECT origin_airport, destination_airport, count(*)::BIGINT AS numero_vuelos_por_ruta
FROM flights GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 10
"""


def airline_cancellation_rate(spark: SparkSession, base: str) -> DataFrame:
    """The ten carriers with the highest cancelled share."""
    return analytics.airline_cancellation_rate(_flights(spark, base))


AIRLINE_CANCELLATION_RATE_SQL = """
SELECT airline, count(*)::BIGINT AS total_flights,
       count(*) FILTER (WHERE cancelled = 1)::BIGINT AS cancelled_flights,
       (count(*) FILTER (WHERE cancelled = 1))::DOUBLE / count(*) AS avg_cancellations
FROM flights GROUP BY airline ORDER BY avg_cancellations DESC, airline LIMIT 10
"""


def cancellations_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Rows per cancellation reason."""
    return analytics.cancellations_by_reason(_flights(spark, base))


CANCELLATIONS_BY_REASON_SQL = """
SELECT cancellation_reason, count(*)::BIGINT AS count_cancellation_number
FROM flights WHERE cancellation_reason IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1
"""


def monthly_departure_delay(spark: SparkSession, base: str) -> DataFrame:
    """Positive departure delays of flown flights per month."""
    return analytics.monthly_departure_delay(_flights(spark, base))


MONTHLY_DEPARTURE_DELAY_SQL = with_clean("""
SELECT month, sum(departure_delay::DOUBLE) AS sum_departure_delay,
       avg(departure_delay::DOUBLE) AS avg_departure_delay,
       count(*)::BIGINT AS count_delay_per_month
FROM clean WHERE cancelled = 0 AND departure_delay > 0 GROUP BY month ORDER BY month
""")


def top_weather_airports(spark: SparkSession, base: str) -> DataFrame:
    """The ten origins with the most weather-delay minutes."""
    return analytics.top_weather_airports(_flights(spark, base))


TOP_WEATHER_AIRPORTS_SQL = with_clean("""
SELECT origin_airport, sum(weather_delay::DOUBLE) AS sum_weather_delay
FROM clean WHERE weather_delay IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
""")


def worst_arrival_per_airline(spark: SparkSession, base: str) -> DataFrame:
    """Each carrier's most delayed arrival, ties kept."""
    return analytics.worst_arrival_per_airline(_flights(spark, base))


def worst_arrival_per_airline_month(spark: SparkSession, base: str) -> DataFrame:
    """Each carrier's most delayed arrival per calendar month, ties kept."""
    return analytics.worst_arrival_per_airline_month(_flights(spark, base))


WORST_ARRIVAL_PER_AIRLINE_MONTH_SQL = with_clean("""
SELECT year, month, airline, flight_number, day, arrival_delay, origin_airport,
       destination_airport
FROM (SELECT *, rank() OVER (PARTITION BY year, month, airline
                             ORDER BY arrival_delay DESC NULLS LAST) AS r
      FROM clean)
WHERE r = 1
""")


def month_over_month(spark: SparkSession, base: str) -> DataFrame:
    """Flights per month of 2015 and the change from the previous month."""
    return analytics.month_over_month(_flights(spark, base))


def first_departures(spark: SparkSession, base: str) -> DataFrame:
    """The first five departures of 2015-01-01 from the busiest origin."""
    return analytics.first_departures(_flights(spark, base))


FIRST_DEPARTURES_SQL = """
WITH a AS (SELECT origin_airport FROM flights GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
d AS (SELECT f.* FROM flights f JOIN a USING (origin_airport)
      WHERE year = 2015 AND month = 1 AND day = 1)
SELECT rn::INTEGER AS rn, flight_number, airline, destination_airport, scheduled_departure
FROM (SELECT *, row_number() OVER (ORDER BY scheduled_departure, airline, flight_number,
                                   destination_airport) AS rn FROM d)
WHERE rn <= 5 ORDER BY rn
"""


def first_departures_all(spark: SparkSession, base: str) -> DataFrame:
    """The first five departures of every origin on every day."""
    return analytics.first_departures_all(_flights(spark, base))


FIRST_DEPARTURES_ALL_SQL = """
SELECT year, month, day, origin_airport, rn::INTEGER AS rn, flight_number, airline,
       destination_airport, scheduled_departure
FROM (SELECT *, row_number() OVER (PARTITION BY year, month, day, origin_airport
                                   ORDER BY scheduled_departure, airline, flight_number,
                                            destination_airport) AS rn FROM flights)
WHERE rn <= 5
"""


# ---------------------------------------------------------------- further reports

def route_performance(spark: SparkSession, base: str) -> DataFrame:
    """Per directed route: flights, cancellations, diversions, delays, on-time share."""
    return analytics.route_performance(_flights(spark, base))


ROUTE_PERFORMANCE_SQL = with_clean("""
SELECT origin_airport, destination_airport, count(*)::BIGINT AS flights,
       sum(cancelled)::BIGINT AS cancelled, sum(diverted)::BIGINT AS diverted,
       avg(departure_delay)::DOUBLE AS avg_departure_delay,
       avg(arrival_delay)::DOUBLE AS avg_arrival_delay,
       (count(*) FILTER (WHERE arrival_delay <= 15) * 100.0
        / nullif(count(arrival_delay), 0))::DOUBLE AS on_time_pct,
       avg(distance)::DOUBLE AS avg_distance
FROM clean GROUP BY 1, 2
""")


def airline_on_time_rank(spark: SparkSession, base: str) -> DataFrame:
    """Carriers ranked within each month by on-time share."""
    return analytics.airline_on_time_rank(silver.monthly_metrics(_flights(spark, base)))


AIRLINE_ON_TIME_RANK_SQL = with_clean("""
WITH m AS (
  SELECT month, airline, count(flight_number)::BIGINT AS total_flights,
         (count(*) FILTER (WHERE arrival_delay <= 15) * 100.0
          / nullif(count(arrival_delay), 0))::DOUBLE AS on_time_pct
  FROM clean GROUP BY month, airline)
SELECT month, airline, on_time_pct, total_flights,
       rank() OVER (PARTITION BY month ORDER BY on_time_pct DESC NULLS LAST)::INTEGER
         AS rank_in_month
FROM m
""")


def delay_cause_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Arrival-delay minutes per carrier and cause, with each cause's share."""
    return analytics.delay_cause_breakdown(_flights(spark, base))


DELAY_CAUSE_BREAKDOWN_SQL = with_clean("""
WITH s AS (
  SELECT airline,
         coalesce(sum(air_system_delay::DOUBLE), 0) AS air_system,
         coalesce(sum(security_delay::DOUBLE), 0) AS security,
         coalesce(sum(airline_delay::DOUBLE), 0) AS airline_c,
         coalesce(sum(late_aircraft_delay::DOUBLE), 0) AS late_aircraft,
         coalesce(sum(weather_delay::DOUBLE), 0) AS weather
  FROM clean GROUP BY airline),
l AS (
  SELECT airline, 'air_system' AS cause, air_system AS minutes FROM s
  UNION ALL SELECT airline, 'security', security FROM s
  UNION ALL SELECT airline, 'airline', airline_c FROM s
  UNION ALL SELECT airline, 'late_aircraft', late_aircraft FROM s
  UNION ALL SELECT airline, 'weather', weather FROM s)
SELECT airline, cause, minutes,
       CASE WHEN sum(minutes) OVER (PARTITION BY airline) <> 0
            THEN minutes * 100.0 / sum(minutes) OVER (PARTITION BY airline) END AS pct
FROM l
""")


def airport_monthly_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per origin airport and calendar month, with the month's weather-minute share."""
    return silver.airport_metrics(_flights(spark, base), by=("year", "month"), count_all_rows=True).select(
        "year", "month", *silver.AIRPORT_COLUMNS
    )


AIRPORT_MONTHLY_METRICS_SQL = with_clean("""
WITH per AS (
  SELECT year, month, origin_airport,
         count(*)::BIGINT AS total_departures,
         count(*) FILTER (WHERE departure_delay > 0)::BIGINT AS total_delayed,
         sum(cancelled)::BIGINT AS total_cancelled,
         avg(departure_delay)::DOUBLE AS avg_departure_delay,
         coalesce(sum(weather_delay::DOUBLE), 0) AS w
  FROM clean GROUP BY 1, 2, 3)
SELECT year, month, origin_airport, total_departures, total_delayed, total_cancelled,
       avg_departure_delay,
       CASE WHEN sum(w) OVER (PARTITION BY year, month) > 0
            THEN w * 100.0 / sum(w) OVER (PARTITION BY year, month) ELSE 0.0 END
         AS weather_delay_pct
FROM per
""")


def late_record_report(spark: SparkSession, base: str) -> DataFrame:
    """Per flight month: rows, rows landed over 48 hours late, and the worst lag."""
    return analytics.late_record_report(_flights(spark, base, with_received_at=True))


LATE_RECORD_REPORT_SQL = """
WITH l AS (
  SELECT year, month,
         (epoch_us(received_at) - epoch_us(make_date(year, month, 1) + (day - 1) * INTERVAL 1 DAY))
           / 1e6 / 3600.0 - 24.0 AS lag_h
  FROM flights)
SELECT year, month, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE lag_h > 48)::BIGINT AS late_rows,
       max(lag_h)::DOUBLE AS max_lag_hours
FROM l GROUP BY 1, 2
"""



# ---------------------------------------------------------------- sketches

def approx_distinct_tails(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct aircraft per carrier and month."""
    return analytics.approx_distinct_tails(_flights(spark, base))


def approx_distinct_routes(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct directed routes per calendar month."""
    return analytics.approx_distinct_routes(_flights(spark, base))


def approx_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per carrier."""
    return analytics.approx_delay_quantiles(_flights(spark, base))


# ---------------------------------------------------------------- further views

def delay_by_departure_hour(spark: SparkSession, base: str) -> DataFrame:
    """Volume and delays per scheduled departure hour."""
    return analytics.delay_by_departure_hour(_flights(spark, base))


DELAY_BY_DEPARTURE_HOUR_SQL = with_clean("""
SELECT CASE WHEN scheduled_departure BETWEEN 0 AND 2400 AND scheduled_departure % 100 < 60
            THEN (scheduled_departure::INTEGER // 100 % 24)::INTEGER END AS departure_hour, count(*)::BIGINT AS flights,
       sum(cancelled)::BIGINT AS cancelled, avg(departure_delay)::DOUBLE AS avg_departure_delay,
       (count(*) FILTER (WHERE departure_delay <= 15) * 100.0
        / nullif(count(departure_delay), 0))::DOUBLE AS on_time_departure_pct,
       avg(arrival_delay)::DOUBLE AS avg_arrival_delay
FROM clean GROUP BY 1
""")


def airport_taxi_times(spark: SparkSession, base: str) -> DataFrame:
    """Mean taxi-out of departures and taxi-in of arrivals per airport."""
    return analytics.airport_taxi_times(_flights(spark, base))


AIRPORT_TAXI_TIMES_SQL = with_clean("""
WITH o AS (SELECT origin_airport AS airport, count(*) AS departures, avg(taxi_out::DOUBLE) AS avg_taxi_out
           FROM clean GROUP BY 1),
i AS (SELECT destination_airport AS airport, count(*) AS arrivals, avg(taxi_in::DOUBLE) AS avg_taxi_in
      FROM clean GROUP BY 1)
SELECT coalesce(o.airport, i.airport) AS airport, coalesce(departures, 0)::BIGINT AS departures,
       avg_taxi_out, coalesce(arrivals, 0)::BIGINT AS arrivals, avg_taxi_in
FROM o FULL OUTER JOIN i ON o.airport = i.airport
""")


def cancellations_by_month_and_reason(spark: SparkSession, base: str) -> DataFrame:
    """Cancelled flights per month, split by reason code."""
    return analytics.cancellations_by_month_and_reason(_flights(spark, base))


CANCELLATIONS_BY_MONTH_AND_REASON_SQL = """
SELECT year, month, count(*)::BIGINT AS flights, sum(cancelled)::BIGINT AS cancelled,
       count(*) FILTER (WHERE cancelled = 1 AND cancellation_reason = 'A')::BIGINT AS reason_a,
       count(*) FILTER (WHERE cancelled = 1 AND cancellation_reason = 'B')::BIGINT AS reason_b,
       count(*) FILTER (WHERE cancelled = 1 AND cancellation_reason = 'C')::BIGINT AS reason_c,
       count(*) FILTER (WHERE cancelled = 1 AND cancellation_reason = 'D')::BIGINT AS reason_d,
       count(*) FILTER (WHERE cancelled = 1 AND coalesce(cancellation_reason, '') NOT IN ('A', 'B', 'C', 'D'))::BIGINT AS reason_other
FROM flights GROUP BY year, month
"""
