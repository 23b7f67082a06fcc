"""Column names and Spark types of the flight tables.

The landed flight record has 31 columns. Integers are narrow (the monthly
on-time file never exceeds smallint), measures are 32-bit floats, and codes
are text. Aggregates widen to bigint and double.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 columns of the monthly on-time file, in file order, with their types.
FLIGHT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("year", T.ShortType()),
    ("month", T.ByteType()),
    ("day", T.ByteType()),
    ("day_of_week", T.ByteType()),
    ("airline", T.StringType()),
    ("flight_number", T.ShortType()),
    ("tail_number", T.StringType()),
    ("origin_airport", T.StringType()),
    ("destination_airport", T.StringType()),
    ("scheduled_departure", T.ShortType()),
    ("departure_time", T.FloatType()),
    ("departure_delay", T.FloatType()),
    ("taxi_out", T.FloatType()),
    ("wheels_off", T.FloatType()),
    ("scheduled_time", T.FloatType()),
    ("elapsed_time", T.FloatType()),
    ("air_time", T.FloatType()),
    ("distance", T.FloatType()),
    ("wheels_on", T.FloatType()),
    ("taxi_in", T.FloatType()),
    ("scheduled_arrival", T.ShortType()),
    ("arrival_time", T.FloatType()),
    ("arrival_delay", T.FloatType()),
    ("diverted", T.ByteType()),
    ("cancelled", T.ByteType()),
    ("cancellation_reason", T.StringType()),
    ("air_system_delay", T.FloatType()),
    ("security_delay", T.FloatType()),
    ("airline_delay", T.FloatType()),
    ("late_aircraft_delay", T.FloatType()),
    ("weather_delay", T.FloatType()),
]

FLIGHT_NAMES: list[str] = [name for name, _ in FLIGHT_COLUMNS]
FLIGHT_TYPES: dict[str, T.DataType] = dict(FLIGHT_COLUMNS)

FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_COLUMNS])

INTEGER_COLUMNS: list[str] = [
    n for n, t in FLIGHT_COLUMNS if isinstance(t, (T.ByteType, T.ShortType))
]
FLOAT_COLUMNS: list[str] = [n for n, t in FLIGHT_COLUMNS if isinstance(t, T.FloatType)]

# Columns a flight record cannot be loaded without.
FLIGHT_KEY_COLUMNS: list[str] = [
    "year", "month", "day", "airline", "origin_airport", "destination_airport",
]

# Identity of one flight: a revised record repeats these with a later received_at.
FLIGHT_IDENTITY: list[str] = [
    "year", "month", "day", "airline", "flight_number",
    "origin_airport", "destination_airport", "scheduled_departure",
]

# The five causes an arrival delay of 15 minutes or more is split into.
DELAY_CAUSES: list[tuple[str, str]] = [
    ("air_system", "air_system_delay"),
    ("security", "security_delay"),
    ("airline", "airline_delay"),
    ("late_aircraft", "late_aircraft_delay"),
    ("weather", "weather_delay"),
]

AIRLINE_COLUMNS: list[str] = ["iata_code", "airline"]
AIRPORT_COLUMNS: list[str] = [
    "iata_code", "airport", "city", "state", "country", "latitude", "longitude",
]

# Relational column rules: (table, column, maximum length or None for not-null only).
NOT_NULL_RULES: list[tuple[str, str]] = [
    ("airlines", "iata_code"),
    ("airlines", "airline"),
    ("airports", "iata_code"),
    ("airports", "airport"),
    ("flights", "year"),
    ("flights", "month"),
    ("flights", "day"),
    ("flights", "airline"),
    ("flights", "origin_airport"),
    ("flights", "destination_airport"),
]
MAX_LENGTH_RULES: list[tuple[str, str, int]] = [
    ("airlines", "iata_code", 2),
    ("airlines", "airline", 255),
    ("airports", "iata_code", 3),
    ("airports", "airport", 255),
    ("airports", "city", 255),
    ("airports", "state", 2),
    ("airports", "country", 255),
    ("flights", "airline", 2),
    ("flights", "tail_number", 10),
    ("flights", "origin_airport", 3),
    ("flights", "destination_airport", 3),
    ("flights", "cancellation_reason", 1),
]

# Key columns the bronze gate requires per table.
BRONZE_KEYS: dict[str, list[str]] = {
    "airlines": ["iata_code", "airline"],
    "airports": ["iata_code"],
    "flights": FLIGHT_KEY_COLUMNS,
}

# Regression: label and the seven explanatory columns.
REGRESSION_LABEL = "arrival_delay"
REGRESSION_FEATURES: list[str] = [
    "departure_delay", "distance", "air_system_delay", "airline_delay",
    "weather_delay", "late_aircraft_delay", "security_delay",
]

# Gold table: output column, source alias, source column.
GOLD_COLUMNS: list[tuple[str, str, str]] = [
    ("year", "f", "year"),
    ("month", "f", "month"),
    ("day", "f", "day"),
    ("origin_airport", "f", "origin_airport"),
    ("origin_airport_name", "o", "airport"),
    ("origin_city", "o", "city"),
    ("origin_state", "o", "state"),
    ("destination_airport", "f", "destination_airport"),
    ("destination_airport_name", "d", "airport"),
    ("airline_name", "a", "airline"),
    ("departure_delay", "f", "departure_delay"),
    ("arrival_delay", "f", "arrival_delay"),
    ("cancelled", "f", "cancelled"),
    ("cancellation_reason", "f", "cancellation_reason"),
    ("distance", "f", "distance"),
    ("air_system_delay", "f", "air_system_delay"),
    ("airline_delay", "f", "airline_delay"),
    ("weather_delay", "f", "weather_delay"),
    ("late_aircraft_delay", "f", "late_aircraft_delay"),
    ("security_delay", "f", "security_delay"),
]

# Lake layers and their catalog databases.
BRONZE_DB = "flights_bronze"
SILVER_DB = "flights_silver"
GOLD_DB = "flights_gold"
GOLD_TABLE = "vuelos_analitica"
