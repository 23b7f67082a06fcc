"""Every job with a SQL statement of its result matches DuckDB on the test tables."""

from __future__ import annotations

import pytest

from aerolake.plans import checks, ingest
from conftest import canon, data_dir, duck, norm, rows_of

ORDERED = {"top_routes", "airline_cancellation_rate", "cancellations_by_reason", "month_over_month",
           "first_departures", "table_row_counts", "monthly_departure_delay", "top_weather_airports"}


KEY = ["year", "month", "day", "airline", "flight_number", "origin_airport",
       "destination_airport", "scheduled_departure"]


def check_latest_laws(spark, sf, df):
    from aerolake.sources.tables import read_flights

    rows = df.collect()
    keys = [tuple(r[k] for k in KEY) for r in rows]
    assert len(keys) == len(set(keys))
    source = read_flights(spark, data_dir(sf), with_received_at=True)
    assert source.select(*KEY).distinct().count() == len(rows)
    assert df.exceptAll(source.select(*df.columns)).count() == 0
    latest = source.groupBy(*KEY).agg({"received_at": "max"}).withColumnRenamed("max(received_at)", "m")
    assert df.join(latest, KEY).where("received_at <> m").count() == 0


def test_csv_audit_matches_sql(spark, scratch):
    from landing_files import write_landing_from_table

    root = write_landing_from_table(spark, data_dir("sf0.01"), scratch)
    got = rows_of(ingest.audit_landing(spark, root))
    assert canon(got) == canon(duck("sf0.01").execute(ingest.CSV_FILE_AUDIT_SQL).fetchall())


def test_csv_head_matches_sql(spark, scratch):
    from landing_files import write_landing_from_table

    root = write_landing_from_table(spark, data_dir("sf0.01"), scratch)
    got = rows_of(ingest.read_flights_head(spark, root))
    assert canon(got) == canon(duck("sf0.01").execute(ingest.FLIGHTS_CSV_HEAD_SQL).fetchall())


@pytest.mark.parametrize("job", [checks.flights_dedup_latest])
def test_latest_version_laws(spark, job):
    """Unique keys, rows taken from the input, the latest landing time per key."""
    check_latest_laws(spark, "odd", job(spark, data_dir("odd")))
