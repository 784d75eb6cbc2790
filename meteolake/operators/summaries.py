"""Aggregations over the daily fact table: province averages, daily and seasonal series.

All of them are ordinary partial-plus-final aggregations: each task reduces its
rows before the shuffle, so a province that holds a large share of the facts
costs one partial row per task, not a hot partition.  Small results that have to
be attached back to larger ones (per-province, per-year or one-row extremes) are
bounded by their key domain and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.names import spanish_month_name
from meteolake.operators.common import broadcast_checked, broadcast_keyed, exact_mean
from meteolake.operators.filters import calendar_condition, filter_dates, period_condition
from meteolake.schemas import MEASURES

# Metrics offered by the province summary: (column, unit).  Mean wind is not offered.
SUMMARY_METRICS = (
    ("altitude", "m"),
    ("temp_mean", "°C"),
    ("temp_min", "°C"),
    ("temp_max", "°C"),
    ("precip", "mm"),
    ("gust_kmh", "km/h"),
    ("humidity", "%"),
)

# Metres per second to kilometres per hour.
MS_TO_KMH = 3.6


def province_summary(facts: DataFrame, provinces_typed: DataFrame, start=None, end=None,
                     on=None) -> DataFrame:
    """Per province: the mean altitude, temperatures, precipitation, gust (km/h) and humidity.

    Every station-day weighs the same.  The facts are aggregated per code first
    and only then joined to the (unique-coded) province dimension, so the large
    side never crosses the network row by row; the inner join drops NULL and
    unknown codes.  Ordered by code.
    """
    rows = filter_dates(facts, "date", start, end, on).where(F.col("province_code").isNotNull())
    agg = rows.groupBy("province_code").agg(
        exact_mean(rows, "altitude").alias("altitude"),
        exact_mean(rows, "temp_mean").alias("temp_mean"),
        exact_mean(rows, "temp_min").alias("temp_min"),
        exact_mean(rows, "temp_max").alias("temp_max"),
        exact_mean(rows, "precip").alias("precip"),
        (exact_mean(rows, "gust") * F.lit(MS_TO_KMH)).alias("gust_kmh"),
        exact_mean(rows, "humidity").alias("humidity"),
    )
    dim = broadcast_checked(provinces_typed.select("province_code", "province"))
    out = agg.join(dim, "province_code", "inner")
    return out.select(
        F.col("province_code").cast("smallint"), "province", "altitude", "temp_mean", "temp_min",
        "temp_max", "precip", "gust_kmh", "humidity",
    ).orderBy("province_code")


def period_mean(facts: DataFrame, col: str = "temp_mean", by: str = "province_code",
                year: int | None = None, month: int | None = None, on=None) -> DataFrame:
    """Mean of one measure per group over a year, a month of a year, or one day.

    NULL group keys are dropped; ``n_rows`` counts all rows of the group in the period.
    """
    cond = period_condition("date", year, month, on)
    rows = facts if cond is None else facts.where(cond)
    rows = rows.where(F.col(by).isNotNull())
    return rows.groupBy(by).agg(exact_mean(rows, col).alias("value"), F.count(F.lit(1)).alias("n_rows"))


def daily_stats(facts: DataFrame, col: str = "temp_mean", by: Sequence[str] = ()) -> DataFrame:
    """Per date (and group): mean, exact median, min and max of a measure across stations.

    ``stations`` counts the station-day values used.
    """
    rows = facts.where(F.col(col).isNotNull())
    for b in by:
        rows = rows.where(F.col(b).isNotNull())
    v = F.col(col).cast("double")
    return rows.groupBy(*by, "date").agg(
        exact_mean(rows, col).alias("mean"),
        F.median(v).alias("median"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.count(v).alias("stations"),
    )


def compare_years(facts: DataFrame, col: str = "temp_mean", years: Sequence[int] = (2023, 2024),
                  by: Sequence[str] = ()) -> DataFrame:
    """The daily series of two (or more) years tagged by year, with their shared extremes.

    Days are not paired across years.  ``low``/``high`` are the smallest daily min
    and largest daily max over all selected rows (per group when ``by`` is given).
    """
    rows = facts.where(calendar_condition("date", years, None))
    daily = daily_stats(rows, col, by).withColumn("year", F.year("date"))
    bounds = daily.groupBy(*by).agg(F.min("min").alias("low"), F.max("max").alias("high"))
    if by:
        out = daily.join(broadcast_keyed(bounds), list(by), "inner")
    else:
        # One-row broadcast: attaches the two shared scalars to every day.
        out = daily.crossJoin(broadcast_keyed(bounds))
    return out.select(*by, "year", "date", "mean", "median", "min", "max", "low", "high")


def value_range(facts: DataFrame, measures: Sequence[str] = MEASURES,
                by: str = "province_code") -> DataFrame:
    """Smallest and largest value of each measure per group, with the count of values.

    Aggregated wide (one pass, map-side combine) and only then reshaped to one
    row per group and measure, so the fact rows are never multiplied.
    """
    rows = facts.where(F.col(by).isNotNull())
    aggs = []
    for m in measures:
        v = F.col(m).cast("double")
        aggs += [F.min(v).alias(f"{m}__low"), F.max(v).alias(f"{m}__high"), F.count(v).alias(f"{m}__n")]
    wide = rows.groupBy(by).agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}__low").alias("low"),
                 F.col(f"{m}__high").alias("high"), F.col(f"{m}__n").alias("n_values"))
        for m in measures
    ])).alias("s")
    return wide.select(by, stacked).select(by, "s.measure", "s.low", "s.high", "s.n_values")


def months_with_data(facts: DataFrame, col: str = "temp_mean") -> DataFrame:
    """Years and months holding values, with station-day and distinct-station counts."""
    rows = facts.where(F.col(col).isNotNull()).select(
        F.year("date").alias("year"), F.month("date").alias("month"), "station_id"
    )
    out = rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("station_id").alias("stations")
    )
    return out.select("year", "month", spanish_month_name(F.col("month")).alias("month_name"),
                      "n_rows", "stations")


def monthly_means(facts: DataFrame, col: str = "temp_mean", by: str = "province_code") -> DataFrame:
    """Mean per calendar month with all years pooled: nationally (NULL group) and per group.

    One scan with two grouping sets; rows with a NULL group key count nationally only.
    """
    rows = facts.where(F.col(col).isNotNull()).withColumn("month", F.month("date"))
    agg = rows.groupingSets([["month"], [by, "month"]], by, "month").agg(
        exact_mean(rows, col).alias("mean"),
        F.count(F.col(col)).alias("n_rows"),
        F.grouping(by).alias("_national"),
    )
    agg = agg.where((F.col("_national") == 1) | F.col(by).isNotNull())
    return agg.select(by, "month", spanish_month_name(F.col("month")).alias("month_name"), "mean", "n_rows")


def monthly_variation(facts: DataFrame, col: str = "temp_mean", base_year: int = 2023,
                      year: int = 2024, times: str | None = None) -> DataFrame:
    """Per calendar month: mean in the base year, in the later year, and their difference.

    A month present in only one of the two years stays, with a NULL difference.
    """
    rows = facts.where(calendar_condition("date", [base_year, year], None)).where(F.col(col).isNotNull())
    y = F.year("date")
    agg = rows.groupBy(F.month("date").alias("month")).agg(
        exact_mean(rows, col, y == F.lit(base_year), times).alias("base_mean"),
        exact_mean(rows, col, y == F.lit(year), times).alias("year_mean"),
    )
    return agg.select("month", "base_mean", "year_mean",
                      (F.col("year_mean") - F.col("base_mean")).alias("variation"))


def seasonal_anomaly(facts: DataFrame, col: str = "temp_mean", by: str = "province_code",
                     months: Sequence[int] = (6, 7, 8), base_year: int = 2023,
                     year: int = 2024) -> DataFrame:
    """Per group, the season's mean in ``year`` minus the base year's; needs rows in both."""
    rows = (facts.where(calendar_condition("date", [base_year, year], months))
            .where(F.col(by).isNotNull() & F.col(col).isNotNull()))
    y = F.year("date")
    agg = rows.groupBy(by).agg(
        exact_mean(rows, col, y == F.lit(base_year)).alias("base_mean"),
        exact_mean(rows, col, y == F.lit(year)).alias("year_mean"),
    )
    agg = agg.where(F.col("base_mean").isNotNull() & F.col("year_mean").isNotNull())
    return agg.select(by, "base_mean", "year_mean", (F.col("year_mean") - F.col("base_mean")).alias("anomaly"))


def metric_long(summary: DataFrame) -> DataFrame:
    """Province summary reshaped to one row per province and metric, with its unit."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(u).alias("unit"), F.col(m).cast("double").alias("value"))
        for m, u in SUMMARY_METRICS
    ])).alias("s")
    return summary.select("province_code", "province", stacked).select(
        "province_code", "province", "s.metric", "s.unit", "s.value"
    )


def extremes(metrics: DataFrame, value: str = "value", key: str = "province_code",
             name: str = "province") -> DataFrame:
    """The highest and the lowest row of a metric (NULLs skipped; ties to the smallest key).

    Two rows, ``extreme`` = 'highest' / 'lowest'; none when no row has a value.
    """
    rows = metrics.where(F.col(value).isNotNull())
    item = F.struct(F.col(key).alias("k"), F.col(name).alias("n"), F.col(value).alias("v"))
    agg = rows.agg(
        F.min_by(item, F.struct((-F.col(value)).alias("o"), F.col(key))).alias("highest"),
        F.min_by(item, F.struct(F.col(value).alias("o"), F.col(key))).alias("lowest"),
    ).where(F.col("highest").isNotNull())
    pairs = F.explode(F.array(
        F.struct(F.lit("highest").alias("extreme"), F.col("highest").alias("r")),
        F.struct(F.lit("lowest").alias("extreme"), F.col("lowest").alias("r")),
    )).alias("e")
    return agg.select(pairs).select(
        "e.extreme", F.col("e.r.k").alias(key), F.col("e.r.n").alias(name), F.col("e.r.v").alias(value)
    )


def measure_pairs(facts: DataFrame, x: str = "temp_min", y: str = "temp_max") -> DataFrame:
    """Minimum/maximum temperature pairs per station-day, tagged by month (both non-NULL)."""
    return facts.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        "station_id", "date", F.month("date").alias("month"),
        F.col(x).cast("double").alias(x), F.col(y).cast("double").alias(y),
    )
