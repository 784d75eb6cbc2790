"""Short-range daily temperature forecast from the stored history.

The method is a damped anomaly on top of a monthly climatology, per series
(a station, or a province's daily mean):

* climatology: the mean of the measure for each (series, calendar month), all years pooled;
* anomaly: the last observed value minus the climatology of its month;
* forecast for day ``h`` after the last observation:
  climatology(month of that day) + anomaly * damping ** h.

Everything is a grouped aggregate plus a join on (series, month), so the work is
spread over the series and the history is never collected.  A month without
history falls back to the series' overall mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forecast_series(series: DataFrame, key: str, value: str = "value", horizon: int = 7,
                    damping: float = 0.7) -> DataFrame:
    """Forecast ``horizon`` days after each series' last observed day.

    ``series`` has columns ``key``, ``date`` and ``value`` (NULL values ignored).
    Returns key, last_date, horizon, forecast_date, baseline, anomaly, forecast.
    """
    rows = series.where(F.col(value).isNotNull() & F.col(key).isNotNull() & F.col("date").isNotNull())
    v = F.col(value).cast("double")
    clim = rows.groupBy(key, F.month("date").alias("month")).agg(F.avg(v).alias("clim"))
    overall = rows.groupBy(key).agg(
        F.avg(v).alias("overall"),
        F.max("date").alias("last_date"),
        F.max_by(v, F.col("date")).alias("last_value"),
    )
    last = overall.withColumn("month", F.month("last_date")).join(clim, [key, "month"], "left")
    last = last.select(key, "last_date", "overall",
                       (F.col("last_value") - F.coalesce(F.col("clim"), F.col("overall"))).alias("anomaly"))
    days = last.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    days = days.withColumn("forecast_date", F.date_add(F.col("last_date"), F.col("horizon")))
    days = days.withColumn("month", F.month("forecast_date"))
    joined = days.join(clim, [key, "month"], "left")
    baseline = F.coalesce(F.col("clim"), F.col("overall"))
    return joined.select(
        key, "last_date", F.col("horizon").cast("int").alias("horizon"), "forecast_date",
        baseline.alias("baseline"), "anomaly",
        (baseline + F.col("anomaly") * F.pow(F.lit(damping), F.col("horizon"))).alias("forecast"),
    )


def station_forecast(facts: DataFrame, col: str = "temp_mean", horizon: int = 7, damping: float = 0.7) -> DataFrame:
    """Per station forecast of one measure."""
    series = facts.select("station_id", "date", F.col(col).alias("value"))
    return forecast_series(series, "station_id", "value", horizon, damping)


def province_forecast(facts: DataFrame, col: str = "temp_mean", horizon: int = 7, damping: float = 0.7) -> DataFrame:
    """Per province forecast of the province's daily mean of one measure."""
    daily = facts.where(F.col("province_code").isNotNull()).groupBy("province_code", "date").agg(
        F.avg(F.col(col).cast("double")).alias("value"))
    return forecast_series(daily, "province_code", "value", horizon, damping)


def backtest_forecast(facts: DataFrame, col: str = "temp_mean", horizon: int = 30, damping: float = 0.7) -> DataFrame:
    """Errors of the station forecast, had it been made at the end of every past month.

    Each forecast uses only values dated up to its cutoff, the last day of a month, and is compared with
    the values stored for the ``horizon`` days after it. Returns a row per cutoff and lead (days
    after the cutoff) with n comparisons and the mean absolute errors of the forecast (mae), of
    its climatology alone (mae_baseline) and of the station's latest value (mae_last).

    The forecasts aren't fitted again for each cutoff. Running sums over a station's months give the
    climatology as it stood at every month's end, so the work grows with the facts, not with facts
    times cutoffs.
    """
    value = F.col(col).cast("double")
    rows = facts.where(F.col(col).isNotNull()).select("station_id", "date", F.col(col).alias("exact"), value.alias("value"))
    monthly = rows.groupBy("station_id", F.trunc("date", "month").alias("month")).agg(
        F.sum("exact").alias("total"), F.count(F.lit(1)).alias("times"), F.max(F.struct("date", "value")).alias("latest"))
    station = Window.partitionBy("station_id").orderBy("month")
    same_month = Window.partitionBy("station_id", F.month("month")).orderBy("month")

    until = F.coalesce(F.add_months(F.lead("month").over(station), -1), F.col("month"))
    every = monthly.withColumn("until", until).withColumn("at", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))))
    seen = F.col("at") == F.col("month")
    every = every.select("station_id", F.col("at").alias("month"), *(F.when(seen, F.col(c)).alias(c) for c in ("total", "times", "latest")))

    def mean_so_far(window):
        return F.sum("total").over(window).cast("double") / F.sum("times").over(window)

    known = every.withColumns({"normal": mean_so_far(same_month), "overall": mean_so_far(station)})
    latest = F.when(F.col("latest").isNotNull(), F.struct("latest.date", "latest.value", (F.col("latest.value") - F.col("normal")).alias("anomaly")))
    months_ahead = range(1, horizon // 28 + 2)
    # The normal of a month ahead was last updated in the same month a year before.
    normals = F.array(*(F.lag("normal", 12 - ahead).over(station) for ahead in months_ahead))
    known = known.select("station_id", F.last_day("month").alias("cutoff"), "overall", normals.alias("normals"),
                         F.last(latest, ignorenulls=True).over(station).alias("latest"))

    cutoffs = F.array(*(F.struct(F.lit(ahead).alias("ahead"), F.last_day(F.add_months("date", -ahead)).alias("cutoff")) for ahead in months_ahead))
    later = rows.select("station_id", "date", "value", F.inline(cutoffs)).withColumn("lead", F.date_diff("date", "cutoff"))
    compared = later.where(F.col("lead") <= horizon).join(known, ["station_id", "cutoff"])
    baseline = F.coalesce(F.element_at("normals", F.col("ahead")), "overall")
    forecast = baseline + F.col("latest.anomaly") * F.pow(F.lit(damping), F.date_diff("date", "latest.date"))

    def error(guess):
        return F.avg(F.abs(guess - F.col("value")))

    return compared.groupBy("cutoff", "lead").agg(
        F.count(F.lit(1)).alias("n"), error(forecast).alias("mae"), error(baseline).alias("mae_baseline"), error(F.col("latest.value")).alias("mae_last"))
