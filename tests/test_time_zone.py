"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from aerolake.plans import reports
from aerolake.sources.tables import read_flights
from aerolake.streaming.flights import late_alerts
from conftest import canon, data_dir, rows_of


@pytest.fixture()
def los_angeles(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", previous)


def test_late_reports(spark, los_angeles):
    base = data_dir("sf0.01")
    shifted = canon(rows_of(reports.late_record_report(spark, base)))
    alerts = canon(rows_of(late_alerts(read_flights(spark, base, with_received_at=True))))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == canon(rows_of(reports.late_record_report(spark, base)))
    assert alerts == canon(rows_of(late_alerts(read_flights(spark, base, with_received_at=True))))
