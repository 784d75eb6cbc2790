"""Approximate quartiles: each must be a data value whose rank is within 1 % of the target rank."""

from __future__ import annotations

import duckdb
import pytest

from meteolake.plans import observation_reports as R
from meteolake.sources.tables import table_path


def _ranks(data_dir, where, value):
    path = table_path(data_dir, "observations")
    sql = (f"SELECT COUNT(*) FILTER (WHERE x < {value!r}), COUNT(*) FILTER (WHERE x <= {value!r}), COUNT(*) "
           f"FROM (SELECT CAST(temp_mean AS DOUBLE) AS x FROM read_parquet('{path}') "
           f"WHERE temp_mean IS NOT NULL AND {where})")
    return duckdb.sql(sql).fetchall()[0]


def _assert_rank_ok(data_dir, where, value, p):
    below, upto, n = _ranks(data_dir, where, value)
    assert upto > below, f"{value} is not a value of the data"
    target = p * n
    # Ties may take any rank they span: ranks below+1 .. upto.
    assert below + 1 - 0.01 * n <= target <= upto + 0.01 * n


def test_approx_describe_by_year(spark, medium_dir):
    for r in R.run_approx_describe_by_year(spark, medium_dir).collect():
        where = "true" if r["is_total"] else f"year(date) = {r['year']}"
        for stat, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            _assert_rank_ok(medium_dir, where, r[stat], p)


def test_approx_tukey_fences(spark, medium_dir):
    rows = R.run_approx_tukey_fences(spark, medium_dir).collect()
    assert rows
    for r in rows:
        where = f"province_code = {r['province_code']}"
        _assert_rank_ok(medium_dir, where, r["q1"], 0.25)
        _assert_rank_ok(medium_dir, where, r["q3"], 0.75)
        assert r["iqr"] == r["q3"] - r["q1"]
        assert r["lower"] == pytest.approx(r["q1"] - 1.5 * r["iqr"], abs=0)
