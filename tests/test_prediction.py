"""Next-day temperatures: accuracy on later days, no look ahead, and stations or months without history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteolake.operators.prediction import fit_next_day, predict_next_day
from meteolake.plans.observation_reports import run_predict_next_day
from meteolake.sources.tables import read_table

SINCE = "2024-01-01"


def test_beats_yesterdays_value_on_later_days(spark, medium_dir):
    found = run_predict_next_day(spark, medium_dir).where("previous is not null")
    ours, yesterdays = found.agg(F.avg(F.abs(F.expr("predicted - actual"))), F.avg(F.abs(F.expr("previous - actual")))).first()
    assert ours < 0.88 * yesterdays


def test_rows_and_no_look_ahead(spark, medium_dir, tmp_path):
    facts = read_table(spark, medium_dir, "observations").select("station_id", "date", "temp_mean")
    known = facts.where(F.col("date") < SINCE)
    newcomer = known.agg(F.min("station_id")).first()[0]
    fit_next_day(known.where(F.col("station_id") != newcomer), str(tmp_path / "model"))
    found = predict_next_day(facts, str(tmp_path / "model"), SINCE).toPandas()
    stored = facts.where((F.col("date") >= SINCE) & F.col("temp_mean").isNotNull())
    assert len(found) == stored.count() and found.predicted.notna().all()

    day = dt.date(2024, 7, 1)
    changed = facts.withColumn("temp_mean", F.when(F.col("date") >= day, F.col("temp_mean") + 7).otherwise(F.col("temp_mean")))
    other = predict_next_day(changed, str(tmp_path / "model"), SINCE).toPandas()
    both = found.merge(other, on=["station_id", "date"])
    same = (both.predicted_x - both.predicted_y).abs() < 1e-9
    assert same[both.date <= day].all() and not same[both.date > day].all()


def test_little_or_no_history(spark, tmp_path):
    rows = [("a", dt.date(2023, 5, 1), 10.0), ("a", dt.date(2024, 1, 1), 4.0), ("b", dt.date(2024, 1, 2), 5.0), ("b", dt.date(2024, 1, 3), None)]
    facts = spark.createDataFrame(rows, "station_id string, date date, temp_mean double")
    for name, history in (("one", facts.where(F.col("date") < SINCE)), ("none", facts.limit(0))):
        fit_next_day(history, str(tmp_path / name))
        found = {r.station_id: r for r in predict_next_day(facts, str(tmp_path / name), SINCE).collect()}
        assert set(found) == {"a", "b"} and found["a"].previous is None
        if name == "one":
            assert found["b"].predicted == pytest.approx(10, abs=6)
        else:
            assert found["b"].predicted is None
