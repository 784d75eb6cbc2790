"""Each station's values as its nearest stations suggest them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.common import broadcast_checked

EARTH_METRES = 6_371_000
#: Stations that the first search expects in a square.
SQUARE_STATIONS = 4
#: Beyond squares of this many degrees, the few lonely stations still searching are held against all others.
WIDEST_SQUARE = 45


def _metres(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points in degrees, in whole metres."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return F.round(2 * EARTH_METRES * F.asin(F.least(F.sqrt(half), F.lit(1.0)))).cast("long")


def nearest_stations(places: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stations nearest to each one, by distance in whole metres, then ``station_id``.

    ``places`` has station_id (unique), latitude and longitude in degrees. Returns station_id and
    neighbour. Stations meet those in their own and the eight adjoining squares of a grid. A
    station is done once its k-th neighbour is nearer than anything outside those squares can
    be; the others search again in squares four times as wide.
    """
    places = places.select("station_id", "latitude", "longitude").where("latitude is not null and longitude is not null").checkpoint()
    size = places.agg(F.count(F.lit(1)).alias("n"), F.expr("max(latitude) - min(latitude)").alias("high"), F.expr("max(longitude) - min(longitude)").alias("wide")).first()
    degrees = max((size.high * size.wide / size.n * SQUARE_STATIONS) ** 0.5, 0.01) if size.n > k + 1 else 180
    others = places.select(F.col("station_id").alias("neighbour"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    left, done = places, None
    while done is None or not left.isEmpty():
        last = degrees > WIDEST_SQUARE
        if last:
            met, reach = others.crossJoin(broadcast_checked(left)), F.lit(float("inf"))
        else:
            columns = int(360 // degrees)  # squares of a row, at least as wide as asked, that close around the globe
            row, column = (lambda y: F.floor((y + 90) / degrees)), (lambda x: F.floor(F.pmod(x + 180, F.lit(360.0)) / (360 / columns)))
            step = F.array(F.lit(-1), F.lit(0), F.lit(1))
            around = left.withColumn("down", F.explode(step)).withColumn("along", F.explode(step))
            around = around.withColumn("row", row(F.col("latitude")) + F.col("down")).withColumn("column", F.pmod(column(F.col("longitude")) + F.col("along"), F.lit(columns)))
            met = around.join(others.withColumn("row", row(F.col("lat"))).withColumn("column", column(F.col("lon"))), ["row", "column"])
            # A point outside lies at least one square north, south, east or west.
            reach = EARTH_METRES * F.asin(F.cos(F.radians("latitude")) * F.sin(F.radians(F.lit(degrees)))) - 1
        met = met.where(F.col("station_id") != F.col("neighbour")).withColumn("metres", _metres(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")))
        rank = F.row_number().over(Window.partitionBy("station_id").orderBy("metres", "neighbour"))
        near = met.withColumn("reach", reach).withColumn("rank", rank).where(F.col("rank") <= k).select("station_id", "neighbour", "metres", "reach", "rank").checkpoint()
        settled = near.where(F.lit(True) if last else (F.col("rank") == k) & (F.col("metres") < F.col("reach"))).select("station_id").distinct()
        found = near.join(settled, "station_id").select("station_id", "neighbour")
        done = found if done is None else done.union(found)
        if last:
            break
        left = left.join(settled, "station_id", "left_anti").checkpoint()
        degrees *= 4
    return done


def _line(days: pa.Table) -> pa.Table:
    """One station's values as a line: a number for every calendar date from the first on, NaN where it has none."""
    dates, values = days["date"].cast(pa.int32()).to_numpy(), days["value"].to_numpy()
    line, order = np.full(int(dates.max()) - int(dates.min()) + 1, np.nan), np.argsort(values, kind="stable")
    line[dates[order] - dates.min()] = values[order]
    first = pa.array([int(dates.min())], pa.int32())
    return pa.table({"station_id": days["station_id"].slice(0, 1), "first": first, "line": pa.array([line.tobytes()])})


def _estimates(lines: pa.Table, deviations: float) -> pa.Table:
    """The estimates of one station from its own line (without ``neighbour``) and those of its neighbours."""
    rows = sorted(lines.select(["neighbour", "first", "line"]).to_pylist(), key=lambda r: (r["neighbour"] is not None, r["neighbour"]))
    own, first = np.frombuffer(rows[0]["line"]), rows[0]["first"]
    suggested = np.full((len(rows) - 1, len(own)), np.nan)
    for row, r in zip(suggested, rows[1:]):
        theirs, shift = np.frombuffer(r["line"]), r["first"] - first
        start, end = max(shift, 0), min(shift + len(theirs), len(own))
        if start < end:
            row[start:end] = theirs[start - shift:end - shift]
            apart = own - row
            both = ~np.isnan(apart)
            row += apart[both].mean() if both.any() else np.nan
    used = (~np.isnan(suggested)).sum(axis=0)
    expected = np.full(len(own), np.nan)
    if len(suggested):
        ranked, day = np.sort(suggested, axis=0), np.arange(len(own))  # NaN comes last
        middle = (ranked[np.maximum(used - 1, 0) // 2, day] + ranked[np.minimum(used // 2, len(ranked) - 1), day]) / 2
        expected = np.where(used > 0, middle, np.nan)
    off = own - expected
    usual = off[~np.isnan(off)]
    # The small term keeps rounding errors of equal differences from counting.
    suspect = np.abs(off - usual.mean()) > usual.std() * deviations + 1e-9 if len(usual) else np.zeros(len(own), bool)
    return pa.table({
        "station_id": pa.repeat(lines["station_id"][0], len(own)), "date": pa.array(np.arange(first, first + len(own), dtype=np.int32)).cast(pa.date32()),
        "value": pa.array(own, from_pandas=True), "expected": pa.array(expected, from_pandas=True),
        "used": pa.array(used.astype(np.int32)), "is_suspect": pa.array(suspect),
    })


def neighbour_estimates(facts: DataFrame, places: DataFrame, col: str = "temp_mean", k: int = 5, deviations: float = 3.0) -> DataFrame:
    """Estimate each station's value of every day from its ``k`` nearest stations.

    A neighbour suggests its own value plus the mean difference between the two stations over the
    days that both have; the estimate is the median suggestion. Stations without values or coordinates
    take no part. Returns a row per station and calendar date from its first to its last value: value,
    expected, used (suggestions) and is_suspect: whether the value is more than ``deviations``
    standard deviations farther from the estimate than the station's values usually are.

    A station's values travel to those that it informs as one packed line, not as a row for every day.
    """
    values = facts.select("station_id", "date", F.col(col).cast("double").alias("value")).where(F.col("value").isNotNull() & ~F.isnan("value"))
    values = values.where("station_id is not null and date is not null")
    lines = values.groupBy("station_id").applyInArrow(_line, "station_id string, first int, line binary").checkpoint()
    placed = places.where("latitude is not null and longitude is not null").join(lines.select("station_id"), "station_id").checkpoint()
    links = nearest_stations(placed, k).checkpoint()

    own = lines.join(broadcast_checked(placed.select("station_id")), "station_id", "left_semi")
    own = own.select("station_id", F.lit(None).cast("string").alias("neighbour"), "first", "line")
    sent = lines.withColumnRenamed("station_id", "neighbour").join(broadcast_checked(links), "neighbour")
    met = own.union(sent.select("station_id", "neighbour", "first", "line"))
    return met.groupBy("station_id").applyInArrow(
        lambda lines: _estimates(lines, deviations), "station_id string, date date, value double, expected double, used int, is_suspect boolean")
