"""Hand-built cases for quartiles, fences, whiskers, histograms, z-scores, extremes and geometry."""

from __future__ import annotations

import datetime as dt
import math

from meteolake.operators import describe, geometry, summaries
from meteolake.sources.boundaries import read_boundaries


def _values(spark, values, col="temp_mean"):
    day = dt.date(2024, 1, 1)
    rows = [(f"S{i}", day + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"station_id string, date date, {col} double")


def test_describe_quartiles(spark):
    r = describe.describe_by_year(_values(spark, [1, 2, 3, 4])).where("is_total").collect()[0]
    assert (r["q25"], r["median"], r["q75"]) == (1.75, 2.5, 3.25)
    assert math.isclose(r["std"], 1.290994, rel_tol=1e-6)


def test_extremes_skip_nulls_and_break_ties_by_code(spark):
    metrics = spark.createDataFrame([(3, "b", 2.0), (1, "a", 2.0), (2, "c", 1.0), (4, "d", None)],
                                    "province_code int, province string, value double")
    got = {r["extreme"]: r["province_code"] for r in summaries.extremes(metrics).collect()}
    assert got == {"highest": 1, "lowest": 2}


def test_monthly_variation_keeps_single_year_months(spark):
    rows = [("S", dt.date(2023, 2, 1), 1.0), ("S", dt.date(2024, 1, 5), 3.0), ("S", dt.date(2024, 2, 1), 4.0)]
    df = spark.createDataFrame(rows, "station_id string, date date, temp_mean double")
    got = {r["month"]: r["variation"] for r in summaries.monthly_variation(df).collect()}
    assert got == {1: None, 2: 3.0}


def test_centroids_with_holes_and_multipolygons(spark):
    # Made-up map features for the test.
    square_with_hole = ('{"type": "Polygon", "coordinates": [[[0,0],[4,0],[4,4],[0,4],[0,0]],'
                        '[[1,1],[1,2],[2,2],[2,1],[1,1]]]}')
    two_squares = ('{"type": "MultiPolygon", "coordinates": [[[[0,0],[2,0],[2,2],[0,2],[0,0]]],'
                   '[[[4,0],[4,1],[5,1],[5,0],[4,0]]]]}')
    raw = spark.createDataFrame([("01", "A", "01", square_with_hole), ("02", "B", "01", two_squares)],
                                "province_code string, name string, community_code string, geometry string")
    got = {r["province_code"]: r for r in geometry.area_centroids(read_boundaries(raw)).collect()}
    assert math.isclose(got[1]["cx"], 2.033333, abs_tol=1e-6) and math.isclose(got[1]["cy"], 2.033333, abs_tol=1e-6)
    assert math.isclose(got[2]["cx"], 1.7, abs_tol=1e-9) and math.isclose(got[2]["cy"], 0.9, abs_tol=1e-9)
    assert got[1]["area"] == 15.0 and got[2]["area"] == 5.0


def test_spanish_name_order(spark):
    from meteolake.operators.dimensions import province_hierarchy

    # Made-up province names for the test; Spanish order ignores case and accents and puts ñ after n.
    names = ["Orense", "Ñandú", "éxa", "Dor", "Ávila", "Navarra", "Fil", "Araba", "cádiz"]
    provinces = spark.createDataFrame([(f"{i:02d}", n, "01") for i, n in enumerate(names, start=1)],
                                      "province_code string, province string, community_code string")
    communities = spark.createDataFrame([("01", "Uno")], "community_code string, community string")
    got = [r["province"] for r in province_hierarchy(provinces, communities).collect()]
    assert got == ["Araba", "Ávila", "cádiz", "Dor", "éxa", "Fil", "Navarra", "Ñandú", "Orense"]


def test_monthly_wide_form(spark):
    rows = [("S", dt.date(2023, 1, 1), 1.0), ("S", dt.date(2024, 1, 1), 3.0), ("S", dt.date(2024, 2, 1), 5.0)]
    df = spark.createDataFrame(rows, "station_id string, date date, temp_mean double")
    wide = describe.describe_by_month_wide(df, years=(2023, 2024)).collect()
    assert [r["month"] for r in wide] == [1, 2]
    assert wide[0]["2023_mean"] == 1.0 and wide[0]["2024_mean"] == 3.0 and wide[1]["2023_count"] is None


def test_map_marks_follow_the_province_filter(spark, medium_dir):
    from meteolake.plans import maps

    full = maps.run_area_metric_map(spark, medium_dir)
    codes = [r["province_code"] for r in full.where("value IS NOT NULL").collect()]
    chosen = codes[:2]
    rows = maps.run_area_metric_map(spark, medium_dir, provinces=chosen).collect()
    assert len(rows) == 52
    assert {r["province_code"] for r in rows if not r["no_data"]} == set(chosen)
    assert sum(r["is_highest"] for r in rows) == 1 and sum(r["is_lowest"] for r in rows) == 1


def test_community_filter_edges(spark, small_dir):
    from meteolake.plans import observation_reports as R

    assert R.run_provinces_in_community(spark, small_dir, community=None).count() == 52
    # A made-up community name for the test: no province belongs to it.
    assert R.run_provinces_in_community(spark, small_dir, community="No Such Community").count() == 0
    summary = R.run_province_summary(spark, small_dir)
    assert R.run_community_summary(spark, small_dir, community=None).count() == summary.count()


def test_period_filters(spark, small_dir):
    from pyspark.sql import functions as F

    from meteolake.operators.filters import observations_in_period
    from meteolake.plans import observation_reports as R
    from meteolake.sources.tables import read_table

    facts = read_table(spark, small_dir, "observations")
    everything = observations_in_period(facts, None, None, None, None, [])
    assert everything.count() == facts.count()
    some = observations_in_period(facts, "2024-01-01", "2024-12-31", None, [1, 2], [12])
    assert some.where(F.col("province_code").isNull() | (F.col("province_code") != 12)).count() == 0
    assert some.where(~F.month("date").isin(1, 2) | (F.year("date") != 2024)).count() == 0
    day = R.run_period_mean(spark, small_dir, year=None, month=None, on="2024-01-15").collect()
    expected = facts.where((F.col("date") == "2024-01-15") & F.col("province_code").isNotNull()) \
        .select("province_code").distinct().count()
    assert len(day) == expected
