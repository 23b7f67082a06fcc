"""Reading the landed Parquet tables.

Each table is one Parquet dataset named after the table under a base folder.
Readers return lazy DataFrames so that Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.functions.expressions import clean_floats
from aerolake.schemas import FLIGHT_NAMES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``base`` as it is stored."""
    return spark.read.parquet(table_path(base, name))


def read_flights(spark: SparkSession, base: str, *, with_received_at: bool = False) -> DataFrame:
    """Landed flight records with NaN cleaned to NULL.

    The 31 flight columns keep their stored types; ``received_at`` is kept only
    when asked for.
    """
    df = read_table(spark, base, "flights")
    cols = FLIGHT_NAMES + (["received_at"] if with_received_at else [])
    return clean_floats(df.select(*cols))


def read_raw_flights(spark: SparkSession, base: str) -> DataFrame:
    """Landed flight records exactly as delivered, NaN included."""
    return read_table(spark, base, "flights")


def read_airlines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "airlines")


def read_airports(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "airports")


def read_csv_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flight_csv_lines")
