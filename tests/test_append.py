"""Appending landed files to bronze flights, reading one refresh, and version histories; the files and records are made up here."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from aerolake.operators.versions import version_history
from aerolake.sources import catalog
from landing_files import write_landing
from test_ingest import HEADER, line, lines_df, record

T = [dt.datetime(2015, 5, d, 10) for d in range(1, 7)]
GOOD, BAD = [HEADER, line(record()), line(record(flight_number="13"))], [HEADER, line(record(month=""))]
OTHER = [HEADER, line(record(flight_number="14", month="6"))]
FIRST = [("a.csv", T[0], GOOD), ("b.csv", T[0], BAD), ("a.csv", T[1], GOOD), ("b.csv", T[2], GOOD)]


def land(spark, scratch, name, deliveries):
    return write_landing(lines_df(spark, deliveries), os.path.join(scratch, name))


def statuses(out):
    return [(r.file_name, r.status, r.rows_added, r.table_rows) for r in out.orderBy("landed_at", "file_name").collect()]


def test_version_history_equals_a_walk_along_each_key(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["x", "y", None]), t, rng.choice([1.0, 2.0, None]), rng.choice(["p", None])) for t in range(60)]
    rows += rng.choices(rows, k=40) + [rows[0]] * 30
    schema = "k string, at int, a double, b string"
    got = {tuple(r) for r in version_history(spark.createDataFrame(rows, schema).repartition(7), ["k"], "at").collect()}
    want = set()
    for key in ("x", "y", None):
        opened = []
        for _, at, a, b in sorted({r for r in rows if r[0] == key}, key=lambda r: r[1]):
            if not opened or opened[-1][1:] != (a, b):
                opened.append((at, a, b))
        for i, (at, a, b) in enumerate(opened):
            last = i + 1 == len(opened)
            want.add((key, i + 1, at, None if last else opened[i + 1][0], last, a, b))
    assert got == want
    none = version_history(spark.createDataFrame(rows, schema).where(F.lit(False)), ["k"], "at")
    assert none.count() == 0
