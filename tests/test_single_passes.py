"""Costly steps of the jobs are worked out once, and big tables travel packed."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from meteolake.operators.neighbours import neighbour_estimates
from meteolake.plans import raw_cleaning
from meteolake.schemas import FACTS, READINGS


def plan_of(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def facts(spark, days: int, first: int = 0):
    rows = spark.range(first, first + days).select(
        F.lit("b").alias("batch_id"), F.expr("date_add(date'2023-12-01', cast(id as int))").alias("date"), F.lit("s").alias("station_id"),
        F.lit("2025-01-01 00:00:00").cast("timestamp_ntz").alias("extracted_at"))
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FACTS])


def test_gaps_of_a_station_are_filled_without_a_window_for_every_measure(spark):
    aliases = spark.createDataFrame([("A", "B")], "alias string, canonical string")
    plan = plan_of(raw_cleaning.clean_observations(spark.createDataFrame([], READINGS), aliases, with_row_id=False))
    assert "row_number" in plan and "percentile" not in plan and "lead(" not in plan


def test_neighbours_values_are_not_kept_as_a_row_for_every_day(spark, monkeypatch):
    kept, kind = [], type(spark.range(0))
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df, eager=True: kept.append(checkpoint(df, eager)) or kept[-1])
    places = spark.range(8).selectExpr("concat('s', id) station_id", "cast(40 + id as double) latitude", "cast(id as double) longitude")
    values = places.crossJoin(spark.range(2000)).selectExpr("station_id", "date_add(date'2020-01-01', cast(id as int)) date", "latitude + id % 7 temp_mean")
    rows = neighbour_estimates(values, places).where("used = 5 and abs(value - expected) < 1e-6 and not is_suspect").count()
    assert rows == 16_000 and max(df.count() for df in kept) < 1000
