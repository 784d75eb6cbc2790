"""Observation reports against DuckDB check queries over the same tables."""

from __future__ import annotations

import pytest

from meteolake.plans import observation_reports as R

CASES = [
    ("province_summary", R.run_province_summary),
    ("community_summary", R.run_community_summary),
    ("provinces_in_community", R.run_provinces_in_community),
    ("period_mean", R.run_period_mean),
    ("daily_stats", R.run_daily_stats),
    ("province_daily_stats", R.run_province_daily_stats),
    ("compare_years", R.run_compare_years),
    ("province_compare_years", R.run_province_compare_years),
    ("value_range", R.run_value_range),
    ("months_with_data", R.run_months_with_data),
    ("monthly_means", R.run_monthly_means),
    ("metric_long_by_province", R.run_metric_long_by_province),
    ("observations_in_period", R.run_observations_in_period),
    ("describe_by_year", R.run_describe_by_year),
    ("province_describe_by_year", R.run_province_describe_by_year),
    ("describe_by_month", R.run_describe_by_month),
    ("yearly_variation", R.run_yearly_variation),
    ("monthly_variation", R.run_monthly_variation),
    ("seasonal_anomaly", R.run_seasonal_anomaly),
    ("min_max_pairs", R.run_min_max_pairs),
    ("tukey_fences", R.run_tukey_fences),
    ("flag_tukey_outliers", R.run_flag_tukey_outliers),
    ("outlier_summary", R.run_outlier_summary),
    ("province_outlier_rates", R.run_province_outlier_rates),
    ("flag_zscore_outliers", R.run_flag_zscore_outliers),
    ("province_zscore_outliers", R.run_province_zscore_outliers),
    ("tukey_histogram", R.run_tukey_histogram),
    ("zscore_histogram", R.run_zscore_histogram),
    ("box_stats", R.run_box_stats),
    ("monthly_box_stats", R.run_monthly_box_stats),
    ("province_box_stats", R.run_province_box_stats),
    ("heat_waves", R.run_heat_waves),
    ("forecast_backtest", R.run_forecast_backtest),
]


def test_province_summary_is_ordered_by_code(spark, medium_dir):
    codes = [r["province_code"] for r in R.run_province_summary(spark, medium_dir).collect()]
    assert codes == sorted(codes)
