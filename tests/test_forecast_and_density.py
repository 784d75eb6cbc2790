"""Forecast and density outliers against brute-force pandas versions and held-out data."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from meteolake.operators.density import density_outliers
from meteolake.operators.forecast import station_forecast
from meteolake.sources.tables import read_table, table_path


def _facts_pd(data_dir):
    df = pd.read_parquet(table_path(data_dir, "observations"), columns=["station_id", "date", "temp_mean", "temp_min", "temp_max"])
    for c in ("temp_mean", "temp_min", "temp_max"):
        df[c] = df[c].astype(float)
    df["date"] = pd.to_datetime(df["date"]).dt.date
    return df


def _brute_forecast(df, horizon=7, damping=0.7):
    rows = []
    for sid, g in df.dropna(subset=["temp_mean"]).groupby("station_id"):
        months = pd.Series([d.month for d in g["date"]], index=g.index)
        clim = g.groupby(months)["temp_mean"].mean()
        overall = g["temp_mean"].mean()
        last = g.sort_values("date").iloc[-1]
        anomaly = last["temp_mean"] - clim.get(last["date"].month, overall)
        for h in range(1, horizon + 1):
            day = last["date"] + dt.timedelta(days=h)
            base = clim.get(day.month, overall)
            rows.append((sid, h, day, base + anomaly * damping ** h))
    return rows


def test_forecast_matches_brute_force(spark, small_dir):
    got = station_forecast(read_table(spark, small_dir, "observations")).collect()
    want = {(s, h): (d, v) for s, h, d, v in _brute_forecast(_facts_pd(small_dir))}
    assert len(got) == len(want)
    for r in got:
        day, value = want[(r["station_id"], r["horizon"])]
        assert r["forecast_date"] == day
        assert abs(r["forecast"] - value) < 1e-9


def test_forecast_beats_persistence_on_held_out_days(spark, medium_dir):
    facts = read_table(spark, medium_dir, "observations")
    cutoff = dt.date(2024, 7, 10)
    train = facts.where(F.col("date") <= F.lit(cutoff))
    actual = facts.where(F.col("date") > F.lit(cutoff)).select(
        "station_id", F.col("date").alias("forecast_date"), F.col("temp_mean").cast("double").alias("actual"))

    def mae(damping):
        fc = station_forecast(train, damping=damping).where(F.col("last_date") == F.lit(cutoff))
        j = fc.join(actual, ["station_id", "forecast_date"]).where(F.col("actual").isNotNull())
        return j.agg(F.avg(F.abs(F.col("forecast") - F.col("actual")))).collect()[0][0]

    assert mae(0.7) < mae(1.0)


def _brute_density(df, eps=0.25, min_points=5):
    feats = ["temp_mean", "temp_min", "temp_max"]
    complete = df[feats].notna().all(axis=1)
    x = df.loc[complete, feats].to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    cells = np.floor(z / eps).astype(np.int64)
    counts = {}
    for c in map(tuple, cells):
        counts[c] = counts.get(c, 0) + 1
    def around(c):
        return [(c[0] + d[0], c[1] + d[1], c[2] + d[2]) for d in itertools.product((-1, 0, 1), repeat=3)]

    near = {c: sum(counts.get(o, 0) for o in around(c)) for c in counts}
    noise = {c: all(near.get(o, 0) < min_points for o in around(c)) for c in counts}
    out = df.loc[complete, ["station_id", "date"]].copy()
    out["neighbors"] = [near[c] for c in map(tuple, cells)]
    out["is_outlier"] = [noise[c] for c in map(tuple, cells)]
    return out


def test_density_matches_brute_force(spark, small_dir):
    got = density_outliers(read_table(spark, small_dir, "observations")).toPandas()
    want = _brute_density(_facts_pd(small_dir))
    merged = got.merge(want, on=["station_id", "date"], suffixes=("", "_bf"))
    assert len(merged) == len(want)
    mismatch = (merged["neighbors"] != merged["neighbors_bf"]).mean()
    # Cube assignment depends on the last bits of the standardization; allow a stray boundary point.
    assert mismatch <= 0.001
    assert (merged["is_outlier"] == merged["is_outlier_bf"]).mean() >= 0.999


def test_density_flags_an_isolated_point(spark):
    # Made-up station-days: a tight cluster and one far-away day.
    rows = [("S", dt.date(2024, 1, 1) + dt.timedelta(days=i), 10.0 + (i % 3) * 0.1, 5.0, 15.0) for i in range(40)]
    rows.append(("S", dt.date(2024, 3, 1), 30.0, 25.0, 35.0))
    rows.append(("S", dt.date(2024, 3, 2), None, 25.0, 35.0))
    df = spark.createDataFrame(rows, "station_id string, date date, temp_mean double, temp_min double, temp_max double")
    flags = {r["date"]: r["is_outlier"] for r in density_outliers(df).collect()}
    assert flags[dt.date(2024, 3, 1)] is True
    assert flags[dt.date(2024, 3, 2)] is None
    assert not any(v for d, v in flags.items() if d < dt.date(2024, 3, 1))


def test_density_keeps_the_border_of_a_cluster(spark):
    # Made-up values; with this eps a cube has side 1, so 0, 1 and 2 lie in a row of cubes.
    values = [0.0] * 4 + [1.0, 2.0, 20.0]
    df = spark.createDataFrame([("S", i, v) for i, v in enumerate(values)], "station_id string, date int, temp_mean double")
    got = density_outliers(df, ["temp_mean"], eps=1 / np.std(values), min_points=5).orderBy("date").collect()
    assert [r.neighbors for r in got] == [5, 5, 5, 5, 6, 2, 1]
    assert [r.is_outlier for r in got] == [False] * 6 + [True]
