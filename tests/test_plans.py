"""Physical-plan checks: native expressions only, partial aggregation, group limits and pruned scans."""

import pytest
from pyspark.sql import functions as F

from laneway.plans import reports, routes, visits


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_aggregates_combine_before_the_shuffle(spark, sf_small):
    plan = plan_of(visits.new_users_per_day(spark, sf_small))
    assert "partial_min" in plan and "partial_count" in plan


def test_top_k_plans_as_group_limit(spark, sf_small):
    assert "WindowGroupLimit" in plan_of(routes.top3_routes_per_province(spark, sf_small))


def test_scans_read_only_needed_columns_and_push_filters(spark, sf_small):
    plan = plan_of(visits.new_users_per_day(spark, sf_small))
    assert "ReadSchema: struct<msg_ts:timestamp_ntz,value:string>" in plan
    lines = reports.report_lines(spark, sf_small).where(F.col("file_name") == "x")
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name,x)]" in plan_of(lines)


def test_parses_run_once_per_row(spark, sf_small):
    plan = plan_of(reports.trip_duration_by_station_pair(spark, sf_small))
    assert plan.count("StringDecode.decode") == 1
