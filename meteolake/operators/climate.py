"""Climate indices per station and year, and heat waves across the country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.common import broadcast_checked, broadcast_keyed, value_counts

WET_DAY_MM = 1


def _longest_spells(facts: DataFrame) -> DataFrame:
    """Most consecutive calendar days without and with rain, per station and year.

    A day without a value ends a spell; rows of one day count once.
    """
    wet = F.col("precip") >= WET_DAY_MM
    days = facts.where("precip is not null and date is not null").groupBy("station_id", F.year("date").alias("year"), "date").agg(F.max(wet).alias("wet"))
    yearly = days.groupBy("station_id", "year").agg(F.array_sort(F.collect_list(F.struct("date", "wet"))).alias("days"))  # at most 366 each

    def longest(kind: bool) -> Column:
        zero = F.struct(F.lit(None).cast("date").alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best"))

        def step(state: Column, day: Column) -> Column:
            follows = F.coalesce(F.date_add(state["last"], 1) == day["date"], F.lit(False))
            run = F.when(day["wet"] != kind, 0).when(follows, state["run"] + 1).otherwise(1)
            return F.struct(day["date"].alias("last"), run.alias("run"), F.greatest(state["best"], run).alias("best"))

        return F.aggregate("days", zero, step, lambda s: s["best"].cast("long"))

    return yearly.select("station_id", "year", longest(False).alias("longest_dry"), longest(True).alias("longest_wet"))


def climate_indices(facts: DataFrame) -> DataFrame:
    """One row per station and calendar year with the usual counts, totals and spells.

    Each index uses the non-NULL values of its measure and is NULL when there are none. Spells are cut
    at the turn of the year.
    """

    def days(measure: str, condition: Column) -> Column:
        return F.when(F.count(measure) > 0, F.count_if(condition))

    indices = facts.groupBy("station_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        days("temp_min", F.col("temp_min") < 0).alias("frost_days"),
        days("temp_max", F.col("temp_max") > 25).alias("summer_days"),
        days("temp_min", F.col("temp_min") > 20).alias("tropical_nights"),
        days("precip", F.col("precip") >= 10).alias("heavy_rain_days"),
        F.sum("precip").cast("double").alias("precip_total"),
        F.max("precip").cast("double").alias("precip_max"),
    )
    spells = _longest_spells(facts)
    return indices.join(spells, ["station_id", "year"], "left").select(
        "station_id", "year", "n_rows", "frost_days", "tropical_nights", "summer_days", "heavy_rain_days",
        "precip_total", "precip_max", "longest_dry", "longest_wet")


def hot_limits(facts: DataFrame, percent: int = 95, months: Sequence[int] = (7, 8)) -> DataFrame:
    """Per station, the highest temp_max that isn't hot yet: anything above it beats ``percent`` % of its summer values.

    Summer values are those of ``months`` in all years. Stations without any are left out. Each
    station's values are counted first, so no station's history has to be sorted.
    """
    counts = value_counts(facts.where(F.month("date").isin(*months)), ["station_id"], "temp_max")
    station = Window.partitionBy("station_id")
    so_far = F.sum("times").over(station.orderBy("temp_max"))
    ranked = counts.select("station_id", "temp_max", (so_far * 100 >= F.sum("times").over(station) * percent).alias("enough"))
    return ranked.where("enough").groupBy("station_id").agg(F.min("temp_max").alias("hot_above"))


def heat_waves(facts: DataFrame, percent: int = 95, station_percent: int = 10, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` calendar days on which ``station_percent`` % of the stations or more are hot.

    A station is hot when its temp_max beats ``percent`` % of its own July and August values. Only
    stations with such values count, and on each date only those with a value. A date without
    values ends a run. Returns first_date, last_date, days, peak_date, peak_share, stations (hot on
    any of the dates) and max_temp (of a station while hot). Only per-date results, one row a
    calendar day, meet in one task.
    """
    values = facts.where("temp_max is not null").select("station_id", "date", "temp_max")
    judged = values.join(broadcast_checked(hot_limits(facts, percent).checkpoint()), "station_id").withColumn("hot", F.col("temp_max") > F.col("hot_above"))
    dates = judged.groupBy("date").agg(F.count_if("hot").alias("hot"), F.count(F.lit(1)).alias("reporting"))
    hot_dates = dates.where(F.col("hot") * 100 >= F.col("reporting") * station_percent)
    run = F.date_sub("date", F.row_number().over(Window.orderBy("date")))
    days = hot_dates.select("date", run.alias("run"), (F.col("hot") / F.col("reporting")).alias("share"))
    waves = days.groupBy("run").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max_by("date", F.struct("share", -F.unix_date("date"))).alias("peak_date"),
        F.max("share").alias("peak_share"),
    ).where(F.col("days") >= min_days).drop("run").checkpoint()
    dated = waves.select("first_date", F.explode(F.sequence("first_date", "last_date")).alias("date"))
    reached = judged.where("hot").join(broadcast_keyed(dated), "date").groupBy("first_date").agg(
        F.count_distinct("station_id").alias("stations"), F.max("temp_max").cast("double").alias("max_temp"))
    return waves.join(reached, "first_date").select("first_date", "last_date", "days", "peak_date", "peak_share", "stations", "max_temp")
