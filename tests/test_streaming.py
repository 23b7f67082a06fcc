"""Stream jobs: restart from the checkpoint, late records, re-sent and bad files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from aerolake.operators import silver, versions
from aerolake.sources.tables import read_flights, read_raw_flights
from aerolake.streaming import flights as streams
from aerolake.streaming import landing as csv_stream
from conftest import canon, data_dir, rows_of
from landing_files import write_landing
from test_ingest import HEADER, line, lines_df, record


def land_months(spark, base, root, months):
    flights = read_raw_flights(spark, base).withColumn("_m", F.date_format("received_at", "yyyy-MM"))
    for m in months:
        flights.where(F.col("_m") == m).drop("_m").coalesce(1).write.mode("append").parquet(root)


def landing_months(spark, base):
    return [r[0] for r in read_raw_flights(spark, base)
            .select(F.date_format("received_at", "yyyy-MM")).distinct().orderBy(1).collect()]


def test_daily_metrics_restart(spark, scratch):
    base = data_dir("sf0.001")
    months = landing_months(spark, base)
    source, ckpt = os.path.join(scratch, "src"), os.path.join(scratch, "ckpt")
    table = "flights_work.test_daily_live"
    land_months(spark, base, source, months[: len(months) // 2])
    streams.keep_daily_metrics(spark, source, ckpt, table, root=scratch, files_per_batch=1)
    partial = spark.table(table).count()
    land_months(spark, base, source, months[len(months) // 2:])
    streams.keep_daily_metrics(spark, source, ckpt, table, root=scratch, files_per_batch=1)
    want = silver.daily_metrics(read_flights(spark, base)).select(*silver.DAILY_COLUMNS)
    assert partial <= spark.table(table).count()
    assert canon(rows_of(spark.table(table))) == canon(rows_of(want))
    # a restart with nothing new changes nothing
    streams.keep_daily_metrics(spark, source, ckpt, table, root=scratch, files_per_batch=1)
    assert canon(rows_of(spark.table(table))) == canon(rows_of(want))


def test_latest_versions_stream_and_replay(spark, scratch):
    base = data_dir("sf0.001")
    months = landing_months(spark, base)
    source, ckpt = os.path.join(scratch, "src"), os.path.join(scratch, "ckpt")
    table = "flights_work.test_latest_live"
    land_months(spark, base, source, months)
    streams.keep_latest_versions(spark, source, ckpt, table, root=scratch, files_per_batch=3)
    cols = streams.RECORD_SCHEMA.fieldNames()
    want = versions.latest_versions(read_flights(spark, base, with_received_at=True))
    got = spark.table(table).select(*cols)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*cols)).count() == 0
    # replaying every batch (fresh checkpoint) merges the same rows again
    streams.keep_latest_versions(spark, source, os.path.join(scratch, "ckpt2"), table, root=scratch)
    assert spark.table(table).select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert spark.table(table).count() == want.count()


def test_late_alerts_match_batch(spark, scratch):
    base = data_dir("sf0.001")
    source = os.path.join(scratch, "src")
    land_months(spark, base, source, landing_months(spark, base))
    table = "flights_work.test_late"
    streams.keep_late_alerts(spark, source, os.path.join(scratch, "ckpt"), table, root=scratch)
    want = streams.late_alerts(read_flights(spark, base, with_received_at=True))
    assert canon(rows_of(spark.table(table))) == canon(rows_of(want))


def test_csv_stream_loads_each_name_once(spark, scratch):
    t0, t1, t2 = (dt.datetime(2015, 5, d, 10) for d in (1, 2, 3))
    good = [HEADER, line(record()), line(record(flight_number="13"))]
    bad = [HEADER, line(record(month=""))]
    deliveries = [("a.csv", t0, good), ("b.csv", t0, bad), ("a.csv", t1, good), ("c.csv", t2, good)]
    root = write_landing(lines_df(spark, deliveries), os.path.join(scratch, "landing"))
    tables = csv_stream.IngestTables("test_csv")
    csv_stream.ingest_deliveries(spark, root, os.path.join(scratch, "ckpt"), tables, root=scratch)
    assert csv_stream.ingested_flights(spark, tables).count() == 4
    quarantined = [tuple(r) for r in spark.table(tables.quarantine).select("file_name").collect()]
    assert quarantined == [("b.csv",)]
    log = {(r["file_name"], r["status"]) for r in spark.table(tables.processed).collect()}
    assert log == {("a.csv", "loaded"), ("b.csv", "quarantined"), ("c.csv", "loaded")}
