"""Nearest stations against all pairs, and estimates against check SQL."""

from __future__ import annotations

import math
import random

import pytest

from meteolake.operators.neighbours import EARTH_METRES, nearest_stations
from meteolake.plans.maps import run_neighbour_estimates
from tests.oracle import assert_same_rows, duck_rows, sql_text


def metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = ((math.radians(v) for v in p) for p in (a, b))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return round(2 * EARTH_METRES * math.asin(min(1, math.sqrt(half))))


def scattered():
    rng = random.Random(3)
    crowd = [(40 + rng.gauss(0, 1), -3 + rng.gauss(0, 1)) for _ in range(150)]
    around_the_date_line = [(rng.uniform(-20, -10), rng.choice((-1, 1)) * rng.uniform(177, 180)) for _ in range(30)]
    poles = [(rng.choice((-1, 1)) * rng.uniform(86, 90), rng.uniform(-180, 180)) for _ in range(12)]
    return crowd + crowd[:9] + around_the_date_line + poles + [(0.0, 20.0), (-50.0, 70.0)]


@pytest.mark.parametrize("points", [scattered(), [(40.0, -3.0), (41.0, -3.0), (42.0, -3.0)], [(1.0, 1.0)], []], ids=["globe", "three", "one", "none"])
def test_nearest_stations_against_all_pairs(spark, points):
    places = {f"s{k:03}": p for k, p in enumerate(points)}
    rows = [(k, *p) for k, p in places.items()] + [("nowhere", None, 5.0)]
    found = nearest_stations(spark.createDataFrame(rows, "station_id string, latitude double, longitude double")).collect()
    want = {(a, b) for a in places for b in sorted(places.keys() - {a}, key=lambda b: (metres(places[a], places[b]), b))[:5]}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_estimates_match_check_sql(spark, medium_dir):
    found = run_neighbour_estimates(spark, medium_dir).collect()
    assert_same_rows(found, duck_rows(medium_dir, sql_text("meteolake.plans", "neighbour_estimates")))
    assert any(r.is_suspect for r in found) and any(r.value is None and r.expected is not None for r in found)
