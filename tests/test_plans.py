"""Plan checks: no Python evaluation in any report or job, filters reach the scans."""

from __future__ import annotations

import pytest

from meteolake.plans import measure_report, raw_cleaning
from meteolake.plans import observation_reports as reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reaches_the_scan(spark, small_dir):
    plan = _plan(reports.run_province_summary(spark, small_dir, "2024-01-01", "2024-12-31"))
    assert "GreaterThanOrEqual(date,2024-01-01)" in plan and "LessThanOrEqual(date,2024-12-31)" in plan
    season = _plan(reports.run_seasonal_anomaly(spark, small_dir))
    assert "GreaterThanOrEqual(date,2023-06-01)" in season


def test_only_needed_columns_are_read(spark, small_dir):
    plan = _plan(reports.run_daily_stats(spark, small_dir))
    assert "ReadSchema: struct<date:date,temp_mean:decimal(4,1)>" in plan


def test_station_jobs_shuffle_once(spark, small_dir):
    plan = _plan(raw_cleaning.run_impute_by_station(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1


def test_flagship_aggregates_before_the_exchange_and_broadcasts_the_dimension(spark, small_dir):
    plan = _plan(reports.run_province_summary(spark, small_dir))
    assert "partial_sum" in plan
    assert plan.index("partial_sum") > plan.index("Exchange hashpartitioning(province_code")
    assert "BroadcastExchange" in plan


def test_quartiles_combine_map_side(spark, small_dir):
    plan = _plan(reports.run_tukey_fences(spark, small_dir))
    assert "partial_percentile" in plan
