"""CSV deliveries built by the test: header binding, tokens, failures, numbering."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from aerolake.plans import ingest
from aerolake.schemas import FLIGHT_NAMES
from aerolake.sources import landing
from landing_files import write_landing

HEADER = ",".join(n.upper() for n in FLIGHT_NAMES)


def record(**over):
    values = {n: "" for n in FLIGHT_NAMES}
    values.update(year="2015", month="1", day="2", day_of_week="5", airline="AA", flight_number="12",
                  tail_number="N1", origin_airport="LAX", destination_airport="JFK",
                  scheduled_departure="0005", scheduled_arrival="830", diverted="0", cancelled="0",
                  departure_delay="NaN", arrival_delay="12.0", distance="NA")
    values.update(over)
    return values


def line(values, order=FLIGHT_NAMES):
    return ",".join(values[n] for n in order)


def lines_df(spark, deliveries):
    rows = []
    for i, (name, landed, lines) in enumerate(deliveries):
        for no, text in enumerate(lines, start=1):
            rows.append((name, landed, no, text))
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no int, line string")


T0 = dt.datetime(2015, 3, 1, 12, 0, 0)
T1 = dt.datetime(2015, 3, 2, 8, 30, 0, 123456)


def landed(spark, scratch, deliveries):
    return write_landing(lines_df(spark, deliveries), os.path.join(scratch, "landing"))


def test_line_numbers_follow_the_file(spark, scratch):
    body = [line(record(flight_number=str(i))) for i in range(1, 200)]
    root = landed(spark, scratch, [("a.csv", T0, [HEADER, *body])])
    got = landing.read_landed_lines(spark, root).orderBy("line_no").collect()
    assert [r["line_no"] for r in got] == list(range(1, 201))
    assert got[0]["line"] == HEADER and got[5]["line"] == body[4]


def test_header_binds_by_name_in_any_case_and_order(spark, scratch):
    order = list(reversed(FLIGHT_NAMES))
    header = ",".join(n.title() for n in order) + "\r"
    data = line(record(), order) + "\r"
    root = landed(spark, scratch, [("b.csv", T0, [header, data])])
    audit = ingest.audit_landing(spark, root).first()
    assert audit["header_ok"] and audit["passed"] and audit["data_lines"] == 1
    row = ingest.read_flights_head(spark, root).first()
    assert row["row_position"] == 1
    assert row["scheduled_departure"] == 5
    assert row["arrival_delay"] == 12.0
    assert row["departure_delay"] is None and row["distance"] is None
    assert row["airline"] == "AA" and row["flight_number"] == 12


def test_quoted_fields_are_unquoted(spark, scratch):
    data = line(record(tail_number='"N77"', airline='"AA"'))
    root = landed(spark, scratch, [("q.csv", T0, [HEADER, data])])
    row = ingest.read_flights_head(spark, root).first()
    assert row["tail_number"] == "N77" and row["airline"] == "AA"


@pytest.mark.parametrize("bad", [
    {"flight_number": "40000"},
    {"month": ""},
    {"year": "NA"},
    {"origin_airport": ""},
    {"day": "1.5"},
    {"day": "12D"},
    {"flight_number": "0x1p3"},
])
def test_failing_lines(spark, scratch, bad):
    root = landed(spark, scratch, [("c.csv", T0, [HEADER, line(record()), line(record(**bad))])])
    audit = ingest.audit_landing(spark, root).first()
    assert audit["failed_lines"] == 1 and not audit["passed"]


def test_short_line_and_header_only_file_fail(spark, scratch):
    root = landed(spark, scratch, [
        ("d.csv", T0, [HEADER, "2015,1,2"]),
        ("e.csv", T0, [HEADER]),
        ("f.csv", T0, [HEADER.replace("WEATHER_DELAY", "RAIN"), line(record())]),
        ("g.csv", T0, [HEADER.replace("WEATHER_DELAY", " WEATHER_DELAY"), line(record())]),
    ])
    audit = {r["file_name"]: r for r in ingest.audit_landing(spark, root).collect()}
    assert audit["d.csv"]["failed_lines"] == 1
    assert audit["e.csv"]["data_lines"] == 0 and not audit["e.csv"]["passed"]
    assert not audit["f.csv"]["header_ok"] and not audit["g.csv"]["header_ok"]


def test_load_is_all_or_nothing(spark, scratch):
    good = ("g.csv", T0, [HEADER, line(record()), line(record(flight_number="13"))])
    bad = ("h.csv", T1, [HEADER, line(record(flight_number="99999"))])
    table = "flights_work.csv_all_or_nothing"
    ok_root = write_landing(lines_df(spark, [good]), os.path.join(scratch, "ok"))
    assert ingest.load_flights_csv(spark, ok_root, table).count() == 2
    bad_root = write_landing(lines_df(spark, [good, bad]), os.path.join(scratch, "bad"))
    with pytest.raises(landing.DeliveryRejected):
        ingest.load_flights_csv(spark, bad_root, table)
    assert spark.table(table).count() == 2


def test_resent_file_counts_as_its_own_delivery(spark, scratch):
    body = [HEADER, line(record())]
    root = landed(spark, scratch, [("r.csv", T0, body), ("r.csv", T1, body)])
    audit = ingest.audit_landing(spark, root).collect()
    assert sorted(r["landed_at"] for r in audit) == [T0, T1]
    head = ingest.read_flights_head(spark, root, n=1).collect()
    assert len(head) == 1 and head[0]["row_position"] == 1


def test_line_numbers_survive_file_splits(spark, scratch):
    body = [line(record(flight_number=str(i))) for i in range(1, 400)]
    root = landed(spark, scratch, [("big.csv", T0, [HEADER, *body])])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        area = landing.read_landing(spark, root)
        assert landing.scan_landing(spark, root).rdd.getNumPartitions() > 5
        got = area.lines.orderBy("line_no").collect()
        assert [r["line_no"] for r in got] == list(range(1, 401))
        assert [r["line"] for r in got] == [HEADER, *body]
        assert area.headers.count() == 1
        head = ingest.read_flights_head(spark, root).orderBy("row_position").collect()
        assert [r["flight_number"] for r in head] == list(range(1, 400))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_head_opens_only_the_files_that_hold_it(spark, scratch):
    good, bad = [HEADER] + [line(record())] * 40, [HEADER] + [line(record(month=""))] * 40
    root = landed(spark, scratch, [("a.csv", T0, good), ("b.csv", T0, bad), *((f"c{i:02}.csv", T0, good) for i in range(12))])
    folder = f"{root}/landed_at=2015-01-01 00%3A00%3A00.000000/file_name=z.csv"
    os.makedirs(folder)
    with open(f"{folder}/part.csv.gz", "wb") as f:
        f.write(b"made up for this test: no archive, so reading it fails")
    assert [r["row_position"] for r in ingest.read_flights_head(spark, root, 30).orderBy("row_position").collect()] == list(range(1, 31))
    # The second file fails its checks, so more are tried.
    assert ingest.read_flights_head(spark, root, 50).count() == 50
    with pytest.raises(Exception):
        ingest.read_flights_head(spark, root, 1000).count()
    last, complete = landing.last_delivery_within(spark, root, 1)
    assert last["file_name"] == "a.csv" and not complete
    plan = landing.scan_landing(spark, root, last)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(" in plan and "a.csv" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_a_line_is_taken_apart_once_for_all_columns(spark, scratch):
    root = landed(spark, scratch, [("a.csv", T0, [HEADER, line(record())])])
    plan = landing.parse_flights(landing.read_landing(spark, root))._jdf.queryExecution().optimizedPlan().toString()
    of_lines = plan.split("InMemoryRelation")[0]  # what follows is worked out once a delivery
    assert "split(" in of_lines and "array_position(" not in of_lines
