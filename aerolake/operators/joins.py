"""Star joins of flights with their carrier and airport dimensions.

Dimensions are reference lists (tens to a few thousand rows), so the fact is
never shuffled: each dimension is broadcast, but only after its row count
has been checked against a bound. Past the bound the join is left to
Spark's planner (sort-merge or shuffled hash join, with adaptive execution
splitting skewed keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.schemas import GOLD_COLUMNS

# Largest dimension broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (counting stops past the bound)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    Counting a dimension is one cheap job over a small table; the bound
    keeps what every executor holds in memory fixed.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def gold_flights(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Every flight with carrier name and origin and destination airport names.

    Left joins keep flights whose codes match nothing (their names are NULL);
    a code listed n times in a dimension yields n rows per matching flight.
    """
    a = broadcast_if_small(airlines.select("iata_code", "airline")).alias("a")
    ap = airports.select("iata_code", "airport", "city", "state")
    names = ap.select("iata_code", "airport")
    if fits_broadcast(ap):
        ap, names = F.broadcast(ap), F.broadcast(names)
    o, d = ap.alias("o"), names.alias("d")
    f = flights.alias("f")
    joined = (
        f.join(a, F.col("f.airline") == F.col("a.iata_code"), "left")
        .join(o, F.col("f.origin_airport") == F.col("o.iata_code"), "left")
        .join(d, F.col("f.destination_airport") == F.col("d.iata_code"), "left")
    )
    return joined.select(*[F.col(f"{src}.{c}").alias(out) for out, src, c in GOLD_COLUMNS])


def flights_with_airline(numbered: DataFrame, airlines: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` numbered flights joined to their carrier name (inner join)."""
    a = broadcast_if_small(airlines.select("iata_code", F.col("airline").alias("airline_name")))
    return (
        numbered.join(a, numbered["airline"] == a["iata_code"], "inner")
        .select(
            "flight_id", "year", "month", "day", "airline_name", "origin_airport",
            "destination_airport", "departure_delay", "arrival_delay",
        )
        .limit(n)
    )
