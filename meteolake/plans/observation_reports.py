"""Reports over the stored daily fact table (``observations``) and its dimensions.

These are the numbers behind the dashboard's summary page, exploratory report and
outlier views, expressed for every province at once instead of one chosen
province.  Each function reads only the columns it needs; date and calendar
filters are written as date ranges so they reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.names import spanish_month_name
from meteolake.operators import describe, distributions, summaries
from meteolake.operators.climate import climate_indices, heat_waves
from meteolake.operators.density import density_outliers
from meteolake.operators.forecast import backtest_forecast, province_forecast, station_forecast
from meteolake.operators.dimensions import code_to_int, province_hierarchy, provinces_in_community, typed_provinces
from meteolake.operators.filters import calendar_condition, observations_in_period
from meteolake.operators.prediction import fit_next_day, predict_next_day
from meteolake.session import work_dir
from meteolake.sources.tables import read_table


# Default community choice: the community of the province with the most fact rows.
BUSIEST = object()


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_provinces(read_table(spark, data_dir, "provinces"))


def run_province_summary(spark: SparkSession, data_dir: str, start="2024-01-01", end="2024-12-31") -> DataFrame:
    """Average weather per province between two dates (inclusive; None leaves a side open)."""
    return summaries.province_summary(_facts(spark, data_dir), _provinces(spark, data_dir), start, end)


def busiest_province_community(spark: SparkSession, data_dir: str) -> str | None:
    """Name of the community of the province with the most fact rows (ties: smallest code).

    Only a per-code count (at most one row per code) reaches the driver.
    """
    counts = (_facts(spark, data_dir).where(F.col("province_code").isNotNull())
              .groupBy("province_code").agg(F.count(F.lit(1)).alias("n")))
    prov = _provinces(spark, data_dir)
    comm = read_table(spark, data_dir, "communities").select(
        code_to_int(F.col("community_code")).alias("community_code"), "community")
    top = (counts.join(prov, "province_code").join(comm, "community_code")
           .orderBy(F.col("n").desc(), F.col("province_code")).select("community").limit(1).collect())
    return top[0]["community"] if top else None


def run_province_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every province with its community, in Spanish name order."""
    return province_hierarchy(read_table(spark, data_dir, "provinces"), read_table(spark, data_dir, "communities"))


def run_provinces_in_community(spark: SparkSession, data_dir: str, community=BUSIEST) -> DataFrame:
    """Provinces of one community (default: the community of the busiest province)."""
    if community is BUSIEST:
        community = busiest_province_community(spark, data_dir)
    return provinces_in_community(read_table(spark, data_dir, "provinces"),
                                  read_table(spark, data_dir, "communities"), community)


def run_community_summary(spark: SparkSession, data_dir: str, community=BUSIEST,
                          start="2024-01-01", end="2024-12-31") -> DataFrame:
    """The province summary limited to one community's provinces."""
    members = run_provinces_in_community(spark, data_dir, community).select("province_code")
    summary = run_province_summary(spark, data_dir, start, end)
    return summary.join(F.broadcast(members), "province_code", "left_semi").orderBy("province_code")


def run_period_mean(spark: SparkSession, data_dir: str, col: str = "temp_mean", year: int | None = 2024,
                    month: int | None = 7, on=None) -> DataFrame:
    """Mean of one measure per province for a year, a month of a year, or one day."""
    return summaries.period_mean(_facts(spark, data_dir), col, "province_code", year, month, on)


def run_daily_stats(spark: SparkSession, data_dir: str, col: str = "temp_mean") -> DataFrame:
    """National daily mean, median, min and max of one measure."""
    return summaries.daily_stats(_facts(spark, data_dir), col)


def run_province_daily_stats(spark: SparkSession, data_dir: str, col: str = "temp_mean") -> DataFrame:
    """Daily mean, median, min and max of one measure for every province."""
    return summaries.daily_stats(_facts(spark, data_dir), col, ("province_code",))


def run_compare_years(spark: SparkSession, data_dir: str, col: str = "temp_mean",
                      years: Sequence[int] = (2023, 2024)) -> DataFrame:
    """Two years' national daily series side by side with their shared extremes."""
    return summaries.compare_years(_facts(spark, data_dir), col, years)


def run_province_compare_years(spark: SparkSession, data_dir: str, col: str = "temp_mean",
                               years: Sequence[int] = (2023, 2024)) -> DataFrame:
    """Two years' daily series per province with each province's shared extremes."""
    return summaries.compare_years(_facts(spark, data_dir), col, years, ("province_code",))


def run_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of each measure per province."""
    return summaries.value_range(_facts(spark, data_dir))


def run_months_with_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years and months with values, with station-day and station counts."""
    return summaries.months_with_data(_facts(spark, data_dir))


def run_monthly_means(spark: SparkSession, data_dir: str, col: str = "temp_mean") -> DataFrame:
    """Seasonal profile nationally and per province."""
    return summaries.monthly_means(_facts(spark, data_dir), col)


def run_metric_long_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-dates province summary as one row per province and metric."""
    return summaries.metric_long(run_province_summary(spark, data_dir, None, None))


def top_provinces_by_rows(spark: SparkSession, data_dir: str, n: int = 5) -> list[int]:
    """Codes of the ``n`` provinces with the most fact rows (ties: smaller code)."""
    rows = (_facts(spark, data_dir).where(F.col("province_code").isNotNull())
            .groupBy("province_code").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("province_code")).limit(n).collect())
    return [int(r["province_code"]) for r in rows]


def run_observations_in_period(spark: SparkSession, data_dir: str, start="2022-06-01", end="2024-08-31",
                               months: Sequence[int] | None = (6, 7, 8),
                               province_codes: Sequence[int] | None = None) -> DataFrame:
    """Stored facts in a date range, months and province list (default: the five busiest)."""
    if province_codes is None:
        province_codes = top_provinces_by_rows(spark, data_dir, 5)
    return observations_in_period(_facts(spark, data_dir), start, end, None, months, province_codes)


def run_describe_by_year(spark: SparkSession, data_dir: str, col: str = "temp_mean") -> DataFrame:
    """Yearly and all-years descriptive statistics of one measure."""
    return describe.describe_by_year(_facts(spark, data_dir), col)


def run_approx_describe_by_year(spark: SparkSession, data_dir: str, col: str = "temp_mean") -> DataFrame:
    """Yearly statistics with approximate quartiles (bounded rank error, constant memory)."""
    return describe.describe_by_year(_facts(spark, data_dir), col, approx=True)


def run_province_describe_by_year(spark: SparkSession, data_dir: str, col: str = "temp_mean") -> DataFrame:
    """Yearly statistics for every province, with a per-province total."""
    return describe.describe_by_year(_facts(spark, data_dir), col, ("province_code",))


def run_describe_by_month(spark: SparkSession, data_dir: str, col: str = "temp_mean") -> DataFrame:
    """Statistics per (month, year)."""
    return describe.describe_by_month(_facts(spark, data_dir), col)


def run_yearly_variation(spark: SparkSession, data_dir: str, col: str = "temp_mean") -> DataFrame:
    """Change of each yearly statistic against the previous year with data."""
    return describe.yearly_variation(_facts(spark, data_dir), col)


def run_monthly_variation(spark: SparkSession, data_dir: str, col: str = "temp_mean",
                          base_year: int = 2023, year: int = 2024) -> DataFrame:
    """Month-by-month change of the mean between two years."""
    return summaries.monthly_variation(_facts(spark, data_dir), col, base_year, year)


def run_seasonal_anomaly(spark: SparkSession, data_dir: str, col: str = "temp_mean",
                         months: Sequence[int] = (6, 7, 8), base_year: int = 2023, year: int = 2024) -> DataFrame:
    """Per province, this summer's mean minus the base year's summer mean."""
    return summaries.seasonal_anomaly(_facts(spark, data_dir), col, "province_code", months, base_year, year)


def run_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frost, summer and heavy-rain days, precipitation and spells per station and year."""
    return climate_indices(_facts(spark, data_dir))


def run_min_max_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily minimum/maximum temperature pairs tagged by month."""
    return summaries.measure_pairs(_facts(spark, data_dir))


def run_tukey_fences(spark: SparkSession, data_dir: str, col: str = "temp_mean", k: float = 1.5) -> DataFrame:
    """Quartiles and Tukey fences of one measure per province."""
    return distributions.tukey_fences(_facts(spark, data_dir), col, ("province_code",), k)


def run_approx_tukey_fences(spark: SparkSession, data_dir: str, col: str = "temp_mean", k: float = 1.5) -> DataFrame:
    """Approximate-quartile Tukey fences per province."""
    return distributions.tukey_fences(_facts(spark, data_dir), col, ("province_code",), k, approx=True)


def run_flag_tukey_outliers(spark: SparkSession, data_dir: str, col: str = "temp_mean", k: float = 1.5) -> DataFrame:
    """Every stored station-day flagged against the national fences."""
    return distributions.flag_tukey(_facts(spark, data_dir), col, (), k)


def run_outlier_summary(spark: SparkSession, data_dir: str, col: str = "temp_mean", k: float = 1.5) -> DataFrame:
    """National normal and outlier counts and the outlier share."""
    return distributions.outlier_counts(_facts(spark, data_dir), col, (), k)


def run_province_outlier_rates(spark: SparkSession, data_dir: str, col: str = "temp_mean", k: float = 1.5) -> DataFrame:
    """Per-province outlier counts against each province's own fences."""
    return distributions.outlier_counts(_facts(spark, data_dir), col, ("province_code",), k)


def run_flag_zscore_outliers(spark: SparkSession, data_dir: str, col: str = "temp_mean",
                             threshold: float = 3.0) -> DataFrame:
    """National daily means flagged by z-score."""
    daily = summaries.daily_stats(_facts(spark, data_dir), col).select("date", "mean")
    return distributions.zscore_flags(daily, "mean", (), threshold).select("date", "mean", "z", "is_outlier")


def run_province_zscore_outliers(spark: SparkSession, data_dir: str, col: str = "temp_mean", year: int = 2024,
                                 threshold: float = 3.0) -> DataFrame:
    """Per province, days of one year whose daily mean is unusual for that province and year."""
    facts = _facts(spark, data_dir).where(calendar_condition("date", [year], None))
    daily = summaries.daily_stats(facts, col, ("province_code",)).select("province_code", "date", "mean")
    flags = distributions.zscore_flags(daily, "mean", ("province_code",), threshold)
    return flags.select("province_code", "date", "mean", "z", "is_outlier")


def run_tukey_histogram(spark: SparkSession, data_dir: str, col: str = "temp_mean", k: float = 1.5,
                        edges: int = 30) -> DataFrame:
    """Histogram of one measure with normal and outlier counts per shared bin."""
    return distributions.tukey_histogram(_facts(spark, data_dir), col, k, edges)


def run_zscore_histogram(spark: SparkSession, data_dir: str, col: str = "temp_mean", threshold: float = 3.0,
                         bins: int = 30) -> DataFrame:
    """Histogram of daily z-scores per class over each class's own range."""
    return distributions.zscore_histogram(run_flag_zscore_outliers(spark, data_dir, col, threshold), bins)


def run_box_stats(spark: SparkSession, data_dir: str, col: str = "temp_mean", k: float = 1.5) -> DataFrame:
    """National box-plot numbers of one measure."""
    return distributions.box_stats(_facts(spark, data_dir), col, (), k)


def run_monthly_box_stats(spark: SparkSession, data_dir: str, col: str = "temp_mean", k: float = 1.5) -> DataFrame:
    """Box-plot numbers per calendar month with the month's mean and name."""
    facts = _facts(spark, data_dir).withColumn("month", F.month("date"))
    out = distributions.box_stats(facts, col, ("month",), k, with_mean=True)
    return out.select("month", spanish_month_name(F.col("month")).alias("month_name"), "count", "mean", "q1",
                      "median", "q3", "lower_whisker", "upper_whisker", "fliers")


def run_province_box_stats(spark: SparkSession, data_dir: str, col: str = "temp_mean", k: float = 1.5,
                           year: int = 2024) -> DataFrame:
    """Box-plot numbers per province for one year."""
    facts = _facts(spark, data_dir).where(calendar_condition("date", [year], None))
    return distributions.box_stats(facts, col, ("province_code",), k)


def run_forecast_temperature(spark: SparkSession, data_dir: str, col: str = "temp_mean", horizon: int = 7,
                             damping: float = 0.7, per: str = "station") -> DataFrame:
    """Daily forecast of one measure for the days after each station's (or province's) history."""
    facts = _facts(spark, data_dir)
    if per == "province":
        return province_forecast(facts, col, horizon, damping)
    return station_forecast(facts, col, horizon, damping)


def run_density_outliers(spark: SparkSession, data_dir: str, eps: float = 0.25, min_points: int = 5) -> DataFrame:
    """Station-days in sparse regions of the (temp_mean, temp_min, temp_max) space."""
    return density_outliers(_facts(spark, data_dir), eps=eps, min_points=min_points)


def run_heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods on which many stations were unusually hot for their own summers."""
    return heat_waves(_facts(spark, data_dir))


def run_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the temperature forecast for each day ahead, had it been made at every past month's end."""
    return backtest_forecast(_facts(spark, data_dir))


def run_predict_next_day(spark: SparkSession, data_dir: str, since: str = "2024-01-01") -> DataFrame:
    """Mean temperature of every station-day since a date, predicted a day ahead by a model of the days before that date."""
    facts, folder = _facts(spark, data_dir), work_dir(spark, "next-day-model")
    fit_next_day(facts.where(F.col("date") < F.lit(since).cast("date")), folder)
    return predict_next_day(facts, folder, since)
