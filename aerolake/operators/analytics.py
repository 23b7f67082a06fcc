"""Analytical questions about routes, carriers, delays and cancellations.

Every function takes cleaned flight records (NaN already NULL) and returns a
lazy DataFrame. Top-k reports end in ``orderBy(...).limit(k)``, which Spark
plans as a per-partition top-k followed by a merge (TakeOrderedAndProject),
so no full sort of the aggregated rows is needed. Per-group top-n uses a
row-number window with a filter, which Spark turns into a WindowGroupLimit
before the shuffle; per-group maxima with ties are a partial aggregation
joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.expressions import count_positive, mean, pct_within, ratio, sum_flag
from aerolake.operators.joins import broadcast_if_small
from aerolake.schemas import DELAY_CAUSES
from aerolake.operators.silver import ON_TIME_MINUTES


def top_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` directed routes with the most flight records."""
    return (
        flights.groupBy("origin_airport", "destination_airport")
        .agg(F.count(F.lit(1)).alias("numero_vuelos_por_ruta"))
        .orderBy(F.desc("numero_vuelos_por_ruta"), "origin_airport", "destination_airport")
        .limit(k)
    )


def airline_cancellation_rate(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` carriers with the highest cancelled share (a 0–1 ratio)."""
    return (
        flights.groupBy("airline")
        .agg(
            F.count(F.lit(1)).alias("total_flights"),
            F.count_if(F.col("cancelled") == 1).alias("cancelled_flights"),
        )
        .withColumn("avg_cancellations", ratio(F.col("cancelled_flights"), F.col("total_flights")))
        .orderBy(F.desc("avg_cancellations"), "airline")
        .limit(k)
    )


def cancellations_by_reason(flights: DataFrame) -> DataFrame:
    """Rows per non-null cancellation reason, largest first."""
    return (
        flights.where(F.col("cancellation_reason").isNotNull())
        .groupBy("cancellation_reason")
        .agg(F.count(F.lit(1)).alias("count_cancellation_number"))
        .orderBy(F.desc("count_cancellation_number"), "cancellation_reason")
    )


def monthly_departure_delay(flights: DataFrame) -> DataFrame:
    """Sum, mean and count of positive departure delays of flown flights per month.

    Years share a month.
    """
    dep = F.col("departure_delay").cast("double")
    return (
        flights.where((F.col("cancelled") == 0) & (F.col("departure_delay") > 0))
        .groupBy("month")
        .agg(
            F.sum(dep).alias("sum_departure_delay"),
            F.avg(dep).alias("avg_departure_delay"),
            F.count(F.lit(1)).alias("count_delay_per_month"),
        )
        .orderBy("month")
    )


def top_weather_airports(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` origins with the most weather-delay minutes."""
    return (
        flights.where(F.col("weather_delay").isNotNull())
        .groupBy("origin_airport")
        .agg(F.sum(F.col("weather_delay").cast("double")).alias("sum_weather_delay"))
        .orderBy(F.desc("sum_weather_delay"), "origin_airport")
        .limit(k)
    )


def worst_arrival(flights: DataFrame, by: list[str], columns: list[str]) -> DataFrame:
    """Rows holding the largest arrival delay within each ``by`` group, ties kept.

    NULL delays rank last, so a group whose delays are all NULL keeps all its
    rows. The maximum per group is a partial (map-side) aggregation whose
    result has one row per group; it is cached, its size checked, and joined
    back by broadcast, so flight rows are filtered where they are read and
    never shuffled — not even for a group that keeps millions of rows.
    """
    maxes = flights.groupBy(*by).agg(F.max("arrival_delay").alias("_max")).cache()
    small = broadcast_if_small(maxes).alias("_m")
    f = flights.select(*dict.fromkeys([*by, *columns])).alias("_f")
    cond = None
    for k in by:
        term = F.col(f"_f.{k}").eqNullSafe(F.col(f"_m.{k}"))
        cond = term if cond is None else cond & term
    joined = f.join(small, cond)
    keep = F.col("_max").isNull() | (F.col("arrival_delay") == F.col("_max"))
    return joined.where(keep).select(*[F.col(f"_f.{c}") for c in dict.fromkeys([*by, *columns])]) \
        .withColumn("_rank", F.lit(1))


def worst_arrival_per_airline(flights: DataFrame) -> DataFrame:
    """Each carrier's most delayed arrival, every tied flight kept."""
    cols = ["airline", "flight_number", "arrival_delay", "origin_airport", "destination_airport"]
    return (
        worst_arrival(flights, ["airline"], cols)
        .select(*cols, F.col("_rank").cast("int").alias("most_delay_flight_per_airline"))
        .orderBy(F.desc_nulls_first("arrival_delay"), "airline", "flight_number")
    )


def worst_arrival_per_airline_month(flights: DataFrame) -> DataFrame:
    """Each carrier's most delayed arrival in every calendar month, ties kept."""
    cols = [
        "year", "month", "airline", "flight_number", "day", "arrival_delay",
        "origin_airport", "destination_airport",
    ]
    return worst_arrival(flights, ["year", "month", "airline"], cols).select(*cols)


def month_over_month(flights: DataFrame, year: int = 2015) -> DataFrame:
    """Flights per month of ``year`` and the change from the previous month present.

    The window runs over at most twelve aggregated rows, never over flights.
    """
    monthly = (
        flights.where(F.col("year") == year)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("total_vuelos"))
    )
    prev = F.lag("total_vuelos").over(Window.orderBy("month"))
    return (
        monthly.withColumn("vuelos_mes_anterior", prev)
        .withColumn("diferencia_absoluta", F.col("total_vuelos") - F.col("vuelos_mes_anterior"))
        .withColumn(
            "cambio_porcentual",
            ratio(F.col("diferencia_absoluta") * 100.0, F.col("vuelos_mes_anterior")),
        )
        .orderBy("month")
    )


DEPARTURE_ORDER = ["scheduled_departure", "airline", "flight_number", "destination_airport"]
DEPARTURE_COLUMNS = ["flight_number", "airline", "destination_airport", "scheduled_departure"]


def busiest_origin(flights: DataFrame) -> DataFrame:
    """One row: the origin airport with the most rows (ties: smallest code)."""
    return (
        flights.groupBy("origin_airport")
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc("_n"), "origin_airport")
        .limit(1)
        .select("origin_airport")
    )


def first_departures(
    flights: DataFrame,
    airport: str | None = None,
    year: int = 2015,
    month: int = 1,
    day: int = 1,
    n: int = 5,
) -> DataFrame:
    """The first ``n`` scheduled departures from one airport on one day.

    Without ``airport`` the busiest origin is used; it is found by an
    aggregation and joined back as a one-row broadcast, so the date filter is
    still pushed into the scan.
    """
    day_rows = flights.where(
        (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day)
    )
    if airport is None:
        day_rows = day_rows.join(F.broadcast(busiest_origin(flights)), "origin_airport")
    else:
        day_rows = day_rows.where(F.col("origin_airport") == airport)
    return (
        day_rows.orderBy(*DEPARTURE_ORDER)
        .limit(n)
        .withColumn("rn", F.row_number().over(Window.orderBy(*DEPARTURE_ORDER)).cast("int"))
        .select("rn", *DEPARTURE_COLUMNS)
        .orderBy("rn")
    )


def first_departures_all(flights: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` scheduled departures of every origin airport on every day."""
    keys = ["year", "month", "day", "origin_airport"]
    w = Window.partitionBy(*keys).orderBy(*DEPARTURE_ORDER)
    return (
        flights.select(*keys, *DEPARTURE_COLUMNS)
        .withColumn("rn", F.row_number().over(w).cast("int"))
        .where(F.col("rn") <= n)
        .select(*keys, "rn", *DEPARTURE_COLUMNS)
    )


def route_performance(flights: DataFrame, on_time_minutes: float = ON_TIME_MINUTES) -> DataFrame:
    """Per directed route: volume, cancellations, diversions, delays, on-time share."""
    return flights.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        sum_flag("cancelled").alias("cancelled"),
        sum_flag("diverted").alias("diverted"),
        mean("departure_delay").alias("avg_departure_delay"),
        mean("arrival_delay").alias("avg_arrival_delay"),
        pct_within("arrival_delay", on_time_minutes).alias("on_time_pct"),
        mean("distance").alias("avg_distance"),
    )


def airline_on_time_rank(monthly: DataFrame) -> DataFrame:
    """Rank carriers within each month of the monthly table by on-time share."""
    w = Window.partitionBy("month").orderBy(F.desc_nulls_last("on_time_pct"))
    return monthly.select(
        "month", "airline", "on_time_pct", "total_flights",
        F.rank().over(w).cast("int").alias("rank_in_month"),
    )


def delay_cause_breakdown(flights: DataFrame) -> DataFrame:
    """Minutes of arrival delay per carrier and cause, and each cause's share."""
    sums = flights.groupBy("airline").agg(
        *[
            F.coalesce(F.sum(F.col(c).cast("double")), F.lit(0.0)).alias(f"_m_{name}")
            for name, c in DELAY_CAUSES
        ]
    )
    stacked = ", ".join(f"'{name}', `_m_{name}`" for name, _ in DELAY_CAUSES)
    long = sums.select(
        "airline", F.expr(f"stack({len(DELAY_CAUSES)}, {stacked}) AS (cause, minutes)")
    )
    total = F.sum("minutes").over(Window.partitionBy("airline"))
    return long.select(
        "airline", "cause", "minutes",
        F.when(total != 0, F.col("minutes") * 100.0 / total).alias("pct"),
    )


def flight_day_number(year: str = "year", month: str = "month", day: str = "day"):
    """Days since 1970-01-01 of the scheduled date, counted from the first of the month.

    Counting from the first of the month keeps a mistyped day (a 29 February
    in a common year) on the calendar as the following day instead of
    failing the job; a month outside 1–12 gives NULL.
    """
    first = F.try_make_timestamp(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return (F.unix_micros(first) / 86_400_000_000).cast("int") + F.col(day).cast("int") - 1


def flight_date(year: str = "year", month: str = "month", day: str = "day"):
    """The scheduled date as a date (see :func:`flight_day_number`)."""
    return F.date_from_unix_date(flight_day_number(year, month, day))


def hours_after_day_end(received_at: str = "received_at"):
    """Hours from the end of the scheduled day (next 00:00 UTC) to ``received_at``."""
    day_end_micros = (flight_day_number() + 1).cast("bigint") * 86_400_000_000
    return (F.unix_micros(received_at) - day_end_micros) / 3.6e9


def late_record_report(flights: DataFrame, lag_hours: float = 48.0) -> DataFrame:
    """Per flight month: rows, rows landed more than ``lag_hours`` after their day, worst lag."""
    return (
        flights.select("year", "month", hours_after_day_end().alias("_lag"))
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_lag") > lag_hours).alias("late_rows"),
            F.max("_lag").alias("max_lag_hours"),
        )
    )


# Relative standard deviation of the distinct-count sketches: 1%, so a 5% bound
# holds with a wide margin.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/10,000 of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_tails(flights: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct aircraft per (year, month, carrier), by HyperLogLog++.

    Sketches merge map-side, so a carrier with a third of all rows costs no
    more shuffle than any other.
    """
    return flights.groupBy("year", "month", "airline").agg(
        F.approx_count_distinct("tail_number", rsd).alias("tails")
    )


def approx_distinct_routes(flights: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct directed routes flown per calendar month."""
    route = F.struct("origin_airport", "destination_airport")
    return flights.groupBy("year", "month").agg(F.approx_count_distinct(route, rsd).alias("routes"))


def approx_delay_quantiles(flights: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of known arrival delays per carrier."""
    q = F.percentile_approx("arrival_delay", [0.5, 0.9], accuracy)
    return (
        flights.where(F.col("arrival_delay").isNotNull())
        .groupBy("airline")
        .agg(q.alias("_q"))
        .select("airline", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def delay_by_departure_hour(flights: DataFrame, on_time_minutes: float = ON_TIME_MINUTES) -> DataFrame:
    """Per scheduled departure hour (0–23, from the hhmm clock time): volume and delays.

    2400 is midnight. Rows whose scheduled time is missing or not a clock
    time are counted under a NULL hour.
    """
    clock = F.col("scheduled_departure").cast("int")
    hour = F.when(clock.between(0, 2400) & (clock % 100 < 60), (clock / 100).cast("int") % 24)
    return (
        flights
        .groupBy(hour.alias("departure_hour"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            sum_flag("cancelled").alias("cancelled"),
            mean("departure_delay").alias("avg_departure_delay"),
            pct_within("departure_delay", on_time_minutes).alias("on_time_departure_pct"),
            mean("arrival_delay").alias("avg_arrival_delay"),
        )
    )


def airport_taxi_times(flights: DataFrame) -> DataFrame:
    """Per airport: mean taxi-out of its departures and mean taxi-in of its arrivals.

    Departures and arrivals are aggregated separately (each map-side) and
    joined on the airport code; an airport seen only one way has NULLs for
    the other.
    """
    out = flights.groupBy(F.col("origin_airport").alias("airport")).agg(
        F.count(F.lit(1)).alias("departures"), mean("taxi_out").alias("avg_taxi_out"))
    inn = flights.groupBy(F.col("destination_airport").alias("airport")).agg(
        F.count(F.lit(1)).alias("arrivals"), mean("taxi_in").alias("avg_taxi_in"))
    return out.join(inn, "airport", "full").select(
        "airport",
        F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"),
        "avg_taxi_out",
        F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"),
        "avg_taxi_in",
    )


CANCELLATION_REASONS = ["A", "B", "C", "D"]  # carrier, weather, air system, security


def cancellations_by_month_and_reason(flights: DataFrame) -> DataFrame:
    """Per (year, month): cancelled flights, and cancellations per reason code as columns.

    ``reason_other`` counts cancellations without a reason or with another
    code, so the reasons add up to ``cancelled``.
    """
    cancelled, reason = F.col("cancelled") == 1, F.col("cancellation_reason")
    return flights.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        sum_flag("cancelled").alias("cancelled"),
        *[F.count_if(cancelled & (reason == r)).alias(f"reason_{r.lower()}") for r in CANCELLATION_REASONS],
        F.count_if(cancelled & ~F.coalesce(reason.isin(CANCELLATION_REASONS), F.lit(False))).alias("reason_other"),
    )
