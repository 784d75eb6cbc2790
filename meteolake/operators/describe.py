"""Descriptive statistics per year, per month and their year-over-year changes.

Quartiles are exact by default: ``percentile`` interpolates linearly at
(n - 1) * p and keeps one counter per distinct value, which for stored one-decimal
measures is a few hundred entries per group whatever the row count.  Such measures are
counted by value first, so the statistics run over some hundreds of rows a year.  The
``approx_*`` variants use ``percentile_approx`` for unrounded or very large
measures, trading a bounded rank error for constant memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.common import count_where, exact_mean, exact_stddev_samp, is_exact, percentiles, value_counts

STAT_COLUMNS = ("count", "mean", "std", "min", "q25", "median", "q75", "max")

# Rank accuracy of the approximate quartiles: relative rank error 1 / accuracy.
APPROX_ACCURACY = 10_000


def _stat_aggs(rows: DataFrame, col: str, approx: bool, times: str | None = None):
    v = F.col(col).cast("double")
    probs = [0.25, 0.5, 0.75]
    qs = F.percentile_approx(v, probs, APPROX_ACCURACY) if approx else percentiles(v, probs, times)
    return [
        count_where(v.isNotNull(), times).alias("count"),
        exact_mean(rows, col, times=times).alias("mean"),
        exact_stddev_samp(rows, col, times).alias("std"),
        F.min(v).alias("min"),
        qs[0].cast("double").alias("q25"),
        qs[1].cast("double").alias("median"),
        qs[2].cast("double").alias("q75"),
        F.max(v).alias("max"),
    ]


def describe_by_year(facts: DataFrame, col: str = "temp_mean", by: Sequence[str] = (),
                     approx: bool = False, times: str | None = None) -> DataFrame:
    """The eight statistics per calendar year, plus one total row per group (year NULL).

    One scan: the yearly rows and the total come from two grouping sets. Without groups there is
    a total even if there are no values. ``times`` names the counts of rows that are counted already.
    """
    rows = facts.where(F.col(col).isNotNull())
    for b in by:
        rows = rows.where(F.col(b).isNotNull())
    rows = rows.withColumn("year", F.year("date"))
    if times is None and not approx and is_exact(rows, col):
        rows, times = value_counts(rows, [*by, "year"], col), "times"
    if not by:
        nothing = rows.sparkSession.range(0, 1, 1, 1).select(F.lit(None).cast("int").alias("year"))
        rows = rows.unionByName(nothing, allowMissingColumns=True)
    grouped = rows.groupingSets([[*by, "year"], list(by)], *by, "year")
    out = grouped.agg(*_stat_aggs(rows, col, approx, times), F.grouping("year").alias("_total"))
    out = out.where((F.col("_total") == 1) | (F.col("count") > 0))
    return out.select(*by, "year", (F.col("_total") == 1).alias("is_total"), *STAT_COLUMNS)


def describe_by_month(facts: DataFrame, col: str = "temp_mean", by: Sequence[str] = (),
                      times: str | None = None) -> DataFrame:
    """The eight statistics per (month, year); the wide display form is left to the reader."""
    rows = facts.where(F.col(col).isNotNull())
    for b in by:
        rows = rows.where(F.col(b).isNotNull())
    rows = rows.withColumn("month", F.month("date")).withColumn("year", F.year("date"))
    return rows.groupBy(*by, "month", "year").agg(*_stat_aggs(rows, col, False, times))


def describe_by_month_wide(facts: DataFrame, col: str = "temp_mean", years: Sequence[int] = (2023, 2024)) -> DataFrame:
    """Display form of the monthly statistics: one row per month, one ``<year>_<stat>`` column per year.

    The years are an explicit list, so the pivot needs no extra pass to discover
    them and the column set is fixed in advance.
    """
    rows = (facts.where(F.col(col).isNotNull())
            .withColumn("month", F.month("date")).withColumn("year", F.year("date"))
            .where(F.col("year").isin(list(years))))
    return rows.groupBy("month").pivot("year", list(years)).agg(*_stat_aggs(rows, col, False)).orderBy("month")


def yearly_variation(facts: DataFrame, col: str = "temp_mean", by: Sequence[str] = (),
                     times: str | None = None) -> DataFrame:
    """Change of every yearly statistic against the nearest earlier year with data.

    The window runs over the yearly statistics (one row per year and group), not
    over the facts.
    """
    yearly = describe_by_year(facts, col, by, times=times).where(~F.col("is_total"))
    w = Window.partitionBy(*by).orderBy("year")
    out = yearly.select(
        *by, "year", F.lag("year").over(w).alias("prev_year"),
        *[(F.col(s) - F.lag(s).over(w)).alias(f"d_{s}") for s in STAT_COLUMNS],
    )
    return out.where(F.col("prev_year").isNotNull())
