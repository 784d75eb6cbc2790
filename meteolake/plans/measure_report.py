"""The exploratory report for one measure, delivered as one long table.

The dashboard's report page shows yearly and monthly statistics, their changes,
outlier counts, a histogram, box-plot numbers and the daily series of two years.  The
facts are read twice: once to count how often each value occurs in each month, which
every statistic is then computed from, and once for the daily series, which reads those
two years only.  The sections are stacked as (section, key, statistic, value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import describe, distributions, summaries
from meteolake.operators.common import value_counts
from meteolake.session import checkpoint_root
from meteolake.sources.tables import read_table

REPORT_COLUMNS = ("section", "key", "statistic", "value")


def _long(df: DataFrame, section: str, key: Column, stats: Sequence[str]) -> DataFrame:
    """Stack the ``stats`` columns of ``df`` as (section, key, statistic, value) rows."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in stats
    ])).alias("s")
    return df.select(F.lit(section).alias("section"), key.cast("string").alias("key"), stacked).select(
        "section", "key", "s.statistic", "s.value")


def measure_report(facts: DataFrame, col: str = "temp_mean", k: float = 1.5, edges: int = 30,
                   base_year: int = 2023, year: int = 2024) -> DataFrame:
    """Yearly and monthly tables, variations, outlier counts, histogram, box numbers and two daily series.

    ``col`` is a decimal or whole-number measure. Its counts by month and value, some thousand rows a
    year at most, are checkpointed, so this call already reads the facts once. Without any values,
    only the totals are left.
    """
    checkpoint_root(facts.sparkSession)
    month = F.trunc("date", "month").alias("date")
    counts = value_counts(facts, [month], col).coalesce(1).checkpoint()
    stats, n = list(describe.STAT_COLUMNS), "times"
    yearly = describe.describe_by_year(counts, col, times=n)
    monthly = describe.describe_by_month(counts, col, times=n)
    variation = describe.yearly_variation(counts, col, times=n)
    months = summaries.monthly_variation(counts, col, base_year, year, n)
    outliers = distributions.outlier_counts(counts, col, (), k, n)
    hist = distributions.tukey_histogram(counts, col, k, edges, n)
    box = distributions.box_stats(counts, col, (), k, times=n)
    by_month = counts.withColumn("month", F.month("date"))
    monthly_box = distributions.box_stats(by_month, col, ("month",), k, with_mean=True, times=n)
    daily = summaries.compare_years(facts, col, (base_year, year))
    parts = [
        _long(yearly, "yearly", F.when(F.col("is_total"), F.lit("total")).otherwise(F.col("year").cast("string")), stats),
        _long(monthly, "monthly", F.format_string("%04d-%02d", F.col("year"), F.col("month")), stats),
        _long(variation, "yearly_variation", F.format_string("%d-%d", F.col("prev_year"), F.col("year")),
              [f"d_{s}" for s in stats]),
        _long(months, "monthly_variation", F.col("month"), ["base_mean", "year_mean", "variation"]),
        _long(outliers, "outliers", F.lit("all"), ["normal", "outliers", "pct"]),
        _long(hist, "histogram", F.col("bin"), ["left", "right", "normal", "outliers"]),
        _long(box, "box", F.lit("all"), ["count", "q1", "median", "q3", "lower_whisker", "upper_whisker", "fliers"]),
        _long(monthly_box, "monthly_box", F.col("month"),
              ["count", "mean", "q1", "median", "q3", "lower_whisker", "upper_whisker", "fliers"]),
        _long(daily, "daily", F.col("date"), ["mean", "median", "min", "max", "low", "high"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_measure_report(spark: SparkSession, data_dir: str, col: str = "temp_mean") -> DataFrame:
    """The exploratory report of one measure over the stored facts."""
    return measure_report(read_table(spark, data_dir, "observations"), col)
