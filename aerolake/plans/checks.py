"""Check and reconciliation jobs over the landed tables under one base folder.

These are the gates of the loads, runnable on their own: key NULLs,
duplicate and orphan codes, relational column limits, a missing-value
profile, labelled row counts, and the versioning and numbering steps of the
relational copy. ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.oracle import with_clean
from aerolake.operators import joins, quality, versions
from aerolake.schemas import (
    BRONZE_KEYS,
    FLIGHT_IDENTITY,
    FLIGHT_NAMES,
    FLOAT_COLUMNS,
    MAX_LENGTH_RULES,
    NOT_NULL_RULES,
)
from aerolake.sources.tables import (
    read_airlines,
    read_airports,
    read_flights,
    read_raw_flights,
)


def _landed(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {
        "airlines": read_airlines(spark, base),
        "airports": read_airports(spark, base),
        "flights": read_raw_flights(spark, base),
    }


def bronze_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Rows and key NULLs per key column of the three tables, and the verdict."""
    return quality.key_null_counts(_landed(spark, base), BRONZE_KEYS)


BRONZE_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
    f"count(*) > 0 AND count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {t}"
    for t, cols in BRONZE_KEYS.items()
    for c in cols
)


def primary_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Carrier and airport codes that are NULL or listed more than once."""
    return quality.duplicate_keys(read_airlines(spark, base), "iata_code", "airlines").unionByName(
        quality.duplicate_keys(read_airports(spark, base), "iata_code", "airports")
    )


PRIMARY_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, iata_code, count(*)::BIGINT AS occurrences FROM {t} "
    f"GROUP BY iata_code HAVING count(*) > 1 OR iata_code IS NULL"
    for t in ["airlines", "airports"]
)


def foreign_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Flight codes with no exactly equal carrier or airport code."""
    t = _landed(spark, base)
    return quality.foreign_key_orphans(t["flights"], t["airlines"], t["airports"])


FOREIGN_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS fk_column, {c} AS code, count(*)::BIGINT AS flights FROM flights "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT iata_code FROM {d} WHERE iata_code IS NOT NULL) "
    f"GROUP BY {c}"
    for c, d in [("airline", "airlines"), ("origin_airport", "airports"),
                 ("destination_airport", "airports")]
)


def column_contract_check(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the NOT NULL and maximum-length rules of the relational copy."""
    return quality.column_contract(_landed(spark, base))


COLUMN_CONTRACT_CHECK_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
        f"NULL::INTEGER AS max_len, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS violations FROM {t}"
        for t, c in NOT_NULL_RULES
    ]
    + [
        f"SELECT '{t}', '{c}', 'max_length', {n}::INTEGER, "
        f"count(*) FILTER (WHERE length({c}) > {n})::BIGINT FROM {t}"
        for t, c, n in MAX_LENGTH_RULES
    ]
)


def missing_value_profile(spark: SparkSession, base: str) -> DataFrame:
    """NULLs and NaNs per flight column before cleaning."""
    return quality.missing_values(read_raw_flights(spark, base).select(*FLIGHT_NAMES, "received_at"))


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Labelled row counts of the carrier, airport and flight tables."""
    t = _landed(spark, base)
    parts = [t[name].agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("tabla"), "filas")
             for name in ["airlines", "airports", "flights"]]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).orderBy("tabla")


TABLE_ROW_COUNTS_SQL = """
SELECT 'airlines' AS tabla, count(*)::BIGINT AS filas FROM airlines
UNION ALL SELECT 'airports', count(*)::BIGINT FROM airports
UNION ALL SELECT 'flights', count(*)::BIGINT FROM flights
ORDER BY tabla
"""


def flights_dedup_latest(spark: SparkSession, base: str) -> DataFrame:
    """The latest received version of every flight."""
    return versions.latest_versions(read_flights(spark, base, with_received_at=True))


def flight_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each flight with its period, so that a past report can be made again."""
    history = versions.version_history(read_flights(spark, base, with_received_at=True))
    return history.select(*FLIGHT_IDENTITY, "version", "valid_from", "valid_to", "is_current", "cancelled", "departure_delay", "arrival_delay")


def flights_surrogate_key(spark: SparkSession, base: str) -> DataFrame:
    """Every flight record numbered 1..n."""
    return versions.with_dense_id(read_flights(spark, base), stable_input=True)


def flights_with_airline(spark: SparkSession, base: str) -> DataFrame:
    """Five numbered flights with their carrier name."""
    return joins.flights_with_airline(
        versions.with_dense_id(read_flights(spark, base), stable_input=True), read_airlines(spark, base)
    )


def gold_view(spark: SparkSession, base: str) -> DataFrame:
    """The gold join over the landed tables, without writing it."""
    return joins.gold_flights(read_flights(spark, base), read_airlines(spark, base),
                              read_airports(spark, base))


GOLD_FLIGHTS_SQL = with_clean("""
SELECT f.year, f.month, f.day, f.origin_airport, o.airport AS origin_airport_name,
       o.city AS origin_city, o.state AS origin_state, f.destination_airport,
       d.airport AS destination_airport_name, a.airline AS airline_name,
       f.departure_delay, f.arrival_delay, f.cancelled, f.cancellation_reason, f.distance,
       f.air_system_delay, f.airline_delay, f.weather_delay, f.late_aircraft_delay,
       f.security_delay
FROM clean f
LEFT JOIN airlines a ON f.airline = a.iata_code
LEFT JOIN airports o ON f.origin_airport = o.iata_code
LEFT JOIN airports d ON f.destination_airport = d.iata_code
""")

# Latest received version per flight key; ties on received_at go to the largest
# row by the remaining columns in order, as the job breaks them.
LATEST_ORDER = ", ".join(
    ["received_at DESC"]
    + [f"{c} DESC NULLS LAST" for c in FLIGHT_NAMES if c not in FLIGHT_IDENTITY]
)

FLIGHTS_DEDUP_LATEST_SQL = with_clean(f"""
SELECT {', '.join(FLIGHT_NAMES)}, received_at
FROM clean
QUALIFY row_number() OVER (
  PARTITION BY {', '.join(FLIGHT_IDENTITY)}
  ORDER BY {LATEST_ORDER}) = 1
""")


_STATE = ", ".join(c for c in FLIGHT_NAMES if c not in FLIGHT_IDENTITY)

FLIGHT_VERSION_HISTORY_SQL = with_clean(f"""
WITH ordered AS (
  SELECT *, row({_STATE}) AS state FROM (SELECT DISTINCT {', '.join(FLIGHT_NAMES)}, received_at FROM clean)),
compared AS (
  SELECT *, row_number() OVER w AS place, lag(state) OVER w AS before FROM ordered
  WINDOW w AS (PARTITION BY {', '.join(FLIGHT_IDENTITY)} ORDER BY received_at, {_STATE}))
SELECT {', '.join(FLIGHT_IDENTITY)}, row_number() OVER w::INTEGER AS version, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to, lead(place) OVER w IS NULL AS is_current, cancelled, departure_delay, arrival_delay
FROM compared WHERE place = 1 OR state IS DISTINCT FROM before
WINDOW w AS (PARTITION BY {', '.join(FLIGHT_IDENTITY)} ORDER BY place)
""")


MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
    + (f"count(*) FILTER (WHERE isnan({c}))::BIGINT" if c in FLOAT_COLUMNS else "0::BIGINT")
    + f" AS nans, (count(*) FILTER (WHERE {c} IS NULL) + "
    + (f"count(*) FILTER (WHERE isnan({c}))" if c in FLOAT_COLUMNS else "0")
    + ") * 100.0 / count(*) AS missing_pct FROM flights"
    for c in FLIGHT_NAMES + ["received_at"]
)
