"""Next-day temperature: a linear model of how far yesterday was from normal.

A station's normal for a date comes from its monthly means. The model predicts how far a day will be from
that normal from the station's last days and from the whole network's, as weather moves over many stations
at once. A fitted model is two small Parquet tables in one folder, so later days need no new fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.common import broadcast_checked, broadcast_keyed

#: How far from normal: the station one and two days ago and over its last 30 values, the network one and two days ago.
SIGNALS = ("own_1", "own_2", "own_30", "network_1", "network_2")


def _normal(months: Column) -> Column:
    """The normal of ``date`` from twelve monthly means, each taken to hold in the middle of its month."""
    month, way = F.month("date"), (F.day("date") - 15.5) / 30.5
    beside = F.pmod(month - 1 + F.signum(way).cast("int"), F.lit(12)) + 1
    return months[month - 1] * (1 - F.abs(way)) + months[beside - 1] * F.abs(way)


def _signals(values: DataFrame, stations: DataFrame, network: Sequence[float | None]) -> DataFrame:
    """For each value: the value of the day before, the normal, and the signals known the day before.

    A station that the model doesn't know gets the network's normal, moved by the station's mean
    distance from it on earlier dates.
    """
    everywhere = F.array(*(F.lit(x).cast("double") for x in network))
    placed = values.join(broadcast_checked(stations), "station_id", "left").withColumn("normal", _normal(F.coalesce("months", everywhere)))
    station = Window.partitionBy("station_id").orderBy("date")
    earlier = station.rowsBetween(Window.unboundedPreceding, -1)
    off = F.when(F.col("months").isNull(), F.col("value") - F.col("normal"))
    placed = placed.withColumns({"before": F.coalesce(F.avg(off).over(earlier), F.lit(0.0)), "until": F.coalesce(F.avg(off).over(station), F.lit(0.0))})
    placed = placed.withColumn("off", F.col("value") - F.col("normal") - F.col("until"))

    def days_ago(column: str, days: int) -> Column:
        """A column ``days`` calendar days ago, in a row that lies at most that many values back."""
        found = (F.when(F.date_diff("date", F.lag("date", k).over(station)) == days, F.lag(column, k).over(station)) for k in range(1, days + 1))
        return F.coalesce(*found)

    known = placed.select(
        "station_id", "date", "value", "off", (F.col("normal") + F.col("before")).alias("normal"),
        days_ago("value", 1).alias("previous"), days_ago("off", 1).alias("own_1"), days_ago("off", 2).alias("own_2"),
        F.avg("off").over(station.rowsBetween(-30, -1)).alias("own_30"))
    daily = known.groupBy("date").agg(F.avg("off").alias("network"))
    for days in (1, 2):
        shifted = daily.select(F.date_add("date", days).alias("date"), F.col("network").alias(f"network_{days}"))
        known = known.join(broadcast_keyed(shifted), "date", "left")
    return known.fillna(0.0, list(SIGNALS))


def _values(facts: DataFrame, col: str) -> DataFrame:
    return facts.where(F.col(col).isNotNull()).select("station_id", "date", F.col(col).cast("double").alias("value"))


def fit_next_day(facts: DataFrame, folder: str, col: str = "temp_mean") -> None:
    """Fit the model on all ``facts`` and store it in ``folder``, which must not hold one yet.

    Only the network's twelve monthly means and the weights come to the driver. Without any value the
    stored model predicts NULL.
    """
    values = _values(facts, col).withColumn("month", F.month("date"))
    monthly = {r.month: (r.total, r.times) for r in values.groupBy("month").agg(F.sum("value").alias("total"), F.count("value").alias("times")).collect()}
    overall = sum(t for t, _ in monthly.values()) / sum(n for _, n in monthly.values()) if monthly else None
    network = [monthly[m][0] / monthly[m][1] if m in monthly else overall for m in range(1, 13)]

    usual = F.array(*(F.lit(x).cast("double") for x in network))
    apart = values.groupBy("station_id", "month").agg((F.avg("value") - usual[F.col("month") - 1]).alias("apart"))
    apart = apart.groupBy("station_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "apart"))).alias("by_month"), F.avg("apart").alias("mean"))
    months = F.array(*(usual[m] + F.coalesce(F.col("by_month")[m + 1], "mean") for m in range(12)))
    apart.select("station_id", months.alias("months")).write.parquet(f"{folder}/stations")

    spark, weights = facts.sparkSession, [0.0] * (len(SIGNALS) + 1)
    if monthly:
        known = _signals(values.drop("month"), spark.read.parquet(f"{folder}/stations"), network)
        rows = VectorAssembler(inputCols=list(SIGNALS), outputCol="features").transform(known.withColumn("label", F.col("value") - F.col("normal")))
        model = LinearRegression(regParam=1e-4).fit(rows.select("features", "label"))
        weights = [model.intercept, *map(float, model.coefficients)]
    spark.createDataFrame([(network, weights)], "network array<double>, weights array<double>").write.parquet(f"{folder}/weights")


def predict_next_day(facts: DataFrame, folder: str, since: str, col: str = "temp_mean") -> DataFrame:
    """Predict every value dated ``since`` or later from the days before it, with the model stored in ``folder``.

    Returns station_id, date, actual, previous (the station's value of the day before, or NULL) and
    predicted. Values of the predicted date or later play no part in a prediction.
    """
    spark = facts.sparkSession
    model = spark.read.parquet(f"{folder}/weights").first()
    known = _signals(_values(facts, col), spark.read.parquet(f"{folder}/stations"), model.network)
    predicted = F.col("normal") + model.weights[0]
    for signal, weight in zip(SIGNALS, model.weights[1:]):
        predicted = predicted + F.col(signal) * weight
    return known.where(F.col("date") >= F.lit(since).cast("date")).select(
        "station_id", "date", F.col("value").alias("actual"), "previous", predicted.alias("predicted"))
