"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from aerolake.plans import checks, models, reports
from conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def fact_shuffles(text: str) -> int:
    """Shuffle exchanges (hash or range), not broadcasts."""
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|RoundRobinPartitioning)", text))


REPORTS = [
    reports.flights_daily, reports.flights_monthly, reports.flights_by_airport, reports.top_routes,
    reports.airline_cancellation_rate, reports.cancellations_by_reason, reports.monthly_departure_delay,
    reports.top_weather_airports, reports.worst_arrival_per_airline, reports.month_over_month,
    reports.first_departures, reports.first_departures_all, reports.route_performance,
    reports.airline_on_time_rank, reports.delay_cause_breakdown, reports.airport_monthly_metrics,
    reports.late_record_report, reports.approx_distinct_tails, reports.approx_delay_quantiles,
    checks.bronze_key_check, checks.foreign_key_check, checks.column_contract_check,
    checks.missing_value_profile, checks.flights_dedup_latest, checks.gold_view,
    models.monthly_series, models.forecast_mean_model, models.forecast_ses_fixed,
]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_no_python_in_sql_style_jobs(spark, job):
    text = plan(job(spark, data_dir("sf0.01")))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_gold_join_does_not_shuffle_flights(spark):
    text = plan(checks.gold_view(spark, data_dir("sf0.01")))
    assert text.count("BroadcastHashJoin") == 3
    assert fact_shuffles(text) == 0


def test_worst_arrival_keeps_flights_in_place(spark):
    text = plan(reports.worst_arrival_per_airline(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in text
    # the only shuffles: the per-carrier maximum and the final ordering of the few result rows
    assert "Window" not in text


def test_metrics_aggregate_map_side(spark):
    text = plan(reports.flights_monthly(spark, data_dir("sf0.01")))
    assert "partial_count" in text and "partial_avg" in text


def test_filters_reach_the_scan(spark):
    text = plan(reports.first_departures(spark, data_dir("sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(year,2015\)", text)


def test_columns_are_pruned(spark):
    text = plan(reports.top_routes(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<origin_airport:string,destination_airport:string>" in text


def test_per_group_top_n_limits_before_shuffle(spark):
    text = plan(reports.first_departures_all(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_regression_is_one_aggregation(spark):
    from aerolake.operators import regression

    rows = models._design(spark, data_dir("sf0.01"))
    agg = rows.agg(*regression.gram_aggregates(8))
    text = plan(agg)
    assert "PythonUDF" not in text
    assert text.count("HashAggregate") == 2


def test_latest_versions_limit_before_shuffle(spark):
    text = plan(checks.flights_dedup_latest(spark, data_dir("sf0.01")))
    assert text.count("WindowGroupLimit") == 2 and "Partial" in text
