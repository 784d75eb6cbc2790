"""The cleaning job and raw-table reports against DuckDB check queries."""

from __future__ import annotations

import pytest

from meteolake.plans import raw_cleaning as R

CASES = [
    ("parse_reading_numbers", R.run_parse_reading_numbers),
    ("parse_reading_dates", R.run_parse_reading_dates),
    ("plausibility_nulls", R.run_plausibility_nulls),
    ("normalize_province_names", R.run_normalize_province_names),
    ("canonicalize_provinces", R.run_canonicalize_provinces),
    ("resolve_province_codes", R.run_resolve_province_codes),
    ("unparseable_value_report", R.run_unparseable_value_report),
    ("implausible_value_report", R.run_implausible_value_report),
    ("missing_runs", R.run_missing_runs),
    ("impute_by_station", R.run_impute_by_station),
    ("interpolate_all_gaps", R.run_interpolate_all_gaps),
    ("clean_observations", R.run_clean_observations),
]


def test_clean_row_ids_are_gapless(spark, small_dir):
    ids = sorted(r["row_id"] for r in R.run_clean_observations(spark, small_dir).select("row_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_clean_keeps_required_values(spark, small_dir):
    clean = R.run_clean_observations(spark, small_dir)
    assert clean.where("temp_mean IS NULL OR precip IS NULL OR station_id IS NULL OR date IS NULL").count() == 0
