"""Hand-worked cases for exact statistics, response bodies, map features, indices and quarantine counts."""

import datetime as dt
import itertools
import statistics
from decimal import Decimal

import pytest

from meteolake.operators.climate import climate_indices
from meteolake.operators.common import exact_stddev_samp
from meteolake.operators.geometry import area_centroids
from meteolake.plans.maps import anomaly_map
from meteolake.plans.raw_cleaning import unparseable_values
from meteolake.schemas import READINGS


def test_deviation_of_large_values_is_the_same_in_every_order(spark):
    values = [Decimal(k) / 10 + 100_000_000 for k in (1, 4, 9, 16, 25, 36, 49, 64, 81, 100)]
    found = set()
    for rows in (values, values[::-1], values[5:] + values[:5]):
        df = spark.createDataFrame([(v,) for v in rows], "v decimal(12,1)").repartition(3)
        found.add(df.agg(exact_stddev_samp(df, "v")).first()[0])
    assert len(found) == 1 and found.pop() == pytest.approx(float(statistics.stdev(values)), rel=1e-14)
    one = spark.createDataFrame([(values[0],)], "v decimal(12,1)")
    assert one.agg(exact_stddev_samp(one, "v")).first()[0] is None


SQUARE = [[[[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0]]]]


def test_features_without_rings_stay(spark):
    rows = [(1, SQUARE), (2, []), (3, [[]]), (4, None)]
    found = area_centroids(spark.createDataFrame(rows, "province_code int, polygons array<array<array<array<double>>>>"))
    assert {tuple(r) for r in found.collect()} == {(1, 4.0, 1.0, 1.0), *((k, 0.0, None, None) for k in (2, 3, 4))}


def test_anomaly_map_joins_by_normalized_name(spark):
    day = lambda y: dt.date(y, 7, 1)
    facts = spark.createDataFrame(
        [(1, day(2023), 20.0), (1, day(2024), 22.0), (2, day(2024), 30.0), (9, day(2024), 1.0)], "province_code int, date date, temp_mean double")
    names = spark.createDataFrame([(1, "Araba/Álava"), (2, "Cuenca")], "province_code int, province string")
    areas = spark.createDataFrame([(7, "ARABA/ÁLAVA", SQUARE), (8, "cuenca", SQUARE), (9, "Nowhere", [])],
                                  "province_code int, name string, polygons array<array<array<array<double>>>>")
    found = {r.province_code: tuple(r)[1:] for r in anomaly_map(facts, names, areas).collect()}
    assert found == {7: ("ARABA/ÁLAVA", 2.0, True, False, 1.0, 1.0), 8: ("cuenca", None, True, True, 1.0, 1.0), 9: ("Nowhere", None, False, True, None, None)}


def test_climate_indices(spark):
    rain = [0, 0, 5, None, 0, 0, 0]
    rows = [("a", dt.date(2024, 1, k + 1), -1.0 + k, 26.0, None if r is None else float(r)) for k, r in enumerate(rain) if k != 3]
    rows += [("a", dt.date(2023, 12, 31), 21.0, None, 0.0), ("b", dt.date(2024, 1, 1), None, None, None)]
    found = {(r[0], r[1]): tuple(r)[2:] for r in climate_indices(
        spark.createDataFrame(rows, "station_id string, date date, temp_min double, temp_max double, precip double")).collect()}
    assert found[("a", 2024)] == (6, 1, 0, 6, 0, 5.0, 5.0, 3, 1)
    assert found[("a", 2023)] == (1, 0, 1, None, 0, 0.0, 0.0, 1, 0)
    assert found[("b", 2024)] == (1, *itertools.repeat(None, 8))


def test_unparseable_texts_are_counted_per_column(spark):
    rows = [{"precip": "Ip", "date": "2024-02-30"}, {"precip": "Ip", "date": "2024-02-03"}, {"precip": "--"}, {"precip": "1,5"}]
    raw = spark.createDataFrame([tuple(r.get(f.name) for f in READINGS.fields) for r in rows], READINGS)
    found = {r[0]: (r[1], r[2]) for r in unparseable_values(raw).collect()}
    assert len(found) == 10 and found["precip"] == (3, 2) and found["date"] == (1, 1) and found["gust"] == (0, 0)
