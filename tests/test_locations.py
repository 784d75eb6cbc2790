"""Points in areas with holes and several polygons, and coordinates as texts."""

from __future__ import annotations

import pytest

from meteolake.functions.parsing import dms_to_degrees
from meteolake.operators.geometry import locate_points
from meteolake.plans.maps import run_locate_stations
from pyspark.sql import functions as F
from tests.oracle import assert_same_rows, duck_rows, sql_text


def box(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def test_holes_islands_and_overlaps(spark):
    areas = spark.createDataFrame(
        [(7, [[box(0.0, 0.0, 4.0, 4.0), box(1.0, 1.0, 3.0, 3.0)], [box(1.5, 1.5, 2.0, 2.0)], []]),
         (3, [[box(3.5, 3.5, -5.0, 9.0)[::-1]]]), (9, [])],
        "province_code int, polygons array<array<array<array<double>>>>")
    points = {(0.5, 0.5): 7, (2.5, 2.5): None, (1.7, 1.7): 7, (3.4, 3.7): 3, (-4.9, 8.9): 3, (50.0, 50.0): None, (None, 1.0): None}
    rows = [(k, x, y) for k, (x, y) in enumerate(points)] + [(99, 0.5, 0.5)]
    found = locate_points(spark.createDataFrame(rows, "id int, x double, y double"), areas, "x", "y").collect()
    assert {r.id: r.located for r in found} == {**dict(enumerate(points.values())), 99: 7}


def test_coordinate_texts(spark):
    texts = {"434710N": 43 + 47 / 60 + 10 / 3600, "0074106S": -(7 + 41 / 60 + 6 / 3600), "436010N": None, "434760N": None, "4710N": None,
             "434710E": None, " 434710N": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", dms_to_degrees(F.col("t"), "N", "S").alias("d")).collect()
    assert {r.t: r.d for r in rows} == {t: None if d is None else pytest.approx(d) for t, d in texts.items()}


def test_stations_lie_where_the_check_query_says(spark, medium_dir):
    found = run_locate_stations(spark, medium_dir).collect()
    assert_same_rows(found, duck_rows(medium_dir, sql_text("meteolake.plans", "locate_stations")))
    assert any(r.located_code is not None for r in found)
