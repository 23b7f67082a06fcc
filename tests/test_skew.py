"""Hot keys and copies: a third of the rows on one airport, thousands of copies of one record."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerolake.operators import analytics, silver, versions
from aerolake.sources.tables import read_flights
from conftest import data_dir


@pytest.fixture(scope="module")
def skewed(spark):
    base = read_flights(spark, data_dir("sf0.001"), with_received_at=True)
    n = base.count()
    one = base.where("arrival_delay IS NOT NULL").limit(1)
    copies = one.select("*", F.explode(F.sequence(F.lit(1), F.lit(n // 2))).alias("_copy")) \
        .drop("_copy").repartition(8)
    hot = base.withColumn("origin_airport", F.lit("HOT")).limit(n // 2)
    return base.unionByName(copies).unionByName(hot).cache()


def test_daily_counts_every_copy(spark, skewed):
    daily = silver.daily_metrics(skewed)
    assert daily.agg(F.sum("total_flights")).first()[0] == skewed.count()


def test_hot_airport_share(spark, skewed):
    rows = {r["origin_airport"]: r for r in silver.airport_metrics(skewed).collect()}
    assert rows["HOT"]["total_departures"] == skewed.where("origin_airport = 'HOT'").count()
    assert sum(r["weather_delay_pct"] for r in rows.values()) == pytest.approx(100.0)


def test_latest_versions_collapse_copies(spark, skewed):
    out = versions.latest_versions(skewed)
    keys = ["year", "month", "day", "airline", "flight_number", "origin_airport", "destination_airport",
            "scheduled_departure"]
    assert out.count() == skewed.select(*keys).distinct().count()


def test_worst_arrival_keeps_all_tied_copies(spark, skewed):
    out = analytics.worst_arrival(skewed, ["airline"], ["flight_number", "arrival_delay"])
    per = skewed.groupBy("airline").agg(F.max("arrival_delay").alias("m"))
    want = skewed.join(per, "airline").where(
        F.col("m").isNull() | (F.col("arrival_delay") == F.col("m"))).count()
    assert out.count() == want


def test_first_departures_with_copies(spark, skewed):
    out = analytics.first_departures_all(skewed)
    assert out.groupBy("year", "month", "day", "origin_airport").count().where("count > 5").count() == 0
    assert out.where("rn = 1").count() == skewed.select("year", "month", "day", "origin_airport").distinct().count()
