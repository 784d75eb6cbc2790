"""Map-ready tables: province metrics attached to map features, label positions and marks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.names import title_case
from meteolake.functions.parsing import dms_to_degrees
from meteolake.operators import geometry, summaries
from meteolake.operators.common import broadcast_checked, broadcast_keyed
from meteolake.operators.dimensions import canonicalize, resolve_codes, typed_provinces
from meteolake.operators.filters import filter_members
from meteolake.operators.neighbours import neighbour_estimates
from meteolake.plans.observation_reports import run_province_summary
from meteolake.sources.boundaries import read_boundaries
from meteolake.sources.tables import read_table


def _areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_boundaries(read_table(spark, data_dir, "boundaries"))


def run_read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map features with integer codes and nested polygon coordinates."""
    return _areas(spark, data_dir)


def run_area_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area and label position of every map feature."""
    return geometry.area_centroids(_areas(spark, data_dir))


def _summary_metric(spark: SparkSession, data_dir: str, metric: str, start=None, end=None) -> DataFrame:
    summary = run_province_summary(spark, data_dir, start, end)
    return summary.select("province_code", "province", F.col(metric).alias("value"))


def run_attach_to_boundaries(spark: SparkSession, data_dir: str, metric: str = "temp_mean",
                             start=None, end=None) -> DataFrame:
    """Every map feature with its province's summary metric (NULL when absent)."""
    areas = _areas(spark, data_dir).select("province_code", "name")
    return geometry.attach_metric(areas, _summary_metric(spark, data_dir, metric, start, end))


def run_areas_without_data(spark: SparkSession, data_dir: str, metric: str = "temp_mean",
                           day: str = "2024-01-15") -> DataFrame:
    """Map features without a metric value for the chosen day."""
    areas = _areas(spark, data_dir).select("province_code", "name")
    return geometry.areas_without_data(areas, _summary_metric(spark, data_dir, metric, day, day))


def run_map_extremes(spark: SparkSession, data_dir: str, metric: str = "temp_mean", start=None, end=None) -> DataFrame:
    """The provinces with the highest and the lowest summary metric."""
    return summaries.extremes(_summary_metric(spark, data_dir, metric, start, end))


def area_metric_map(areas: DataFrame, metrics: DataFrame, provinces: Sequence[int] | None = None) -> DataFrame:
    """One row per map area: metric value, label position and highest/lowest/no-data marks.

    ``provinces`` keeps the metric of the listed province codes only (an empty
    or absent list keeps all); the extremes are taken after that filter, so the
    marks refer to what the map shows.
    """
    metrics = filter_members(metrics, "province_code", provinces)
    centroids = geometry.area_centroids(areas)
    attached = geometry.attach_metric(areas.select("province_code", "name"), metrics)
    marks = summaries.extremes(attached, "value", "province_code", "name")
    flags = marks.groupBy("province_code").agg(
        F.max(F.col("extreme") == "highest").alias("is_highest"),
        F.max(F.col("extreme") == "lowest").alias("is_lowest"),
    )
    out = attached.join(centroids, "province_code", "left").join(broadcast_keyed(flags), "province_code", "left")
    return out.select(
        "province_code", "name", "value", "cx", "cy",
        F.coalesce(F.col("is_highest"), F.lit(False)).alias("is_highest"),
        F.coalesce(F.col("is_lowest"), F.lit(False)).alias("is_lowest"),
        F.col("value").isNull().alias("no_data"),
    )


def run_area_metric_map(spark: SparkSession, data_dir: str, metric: str = "gust_kmh", start="2024-01-01",
                        end="2024-12-31", provinces: Sequence[int] | None = None) -> DataFrame:
    """Map-ready table of one summary metric for a date range, optionally for a list of provinces."""
    return area_metric_map(_areas(spark, data_dir), _summary_metric(spark, data_dir, metric, start, end), provinces)


def anomaly_map(facts: DataFrame, provinces: DataFrame, areas: DataFrame, col: str = "temp_mean",
                months: Sequence[int] = (6, 7, 8), base_year: int = 2023, year: int = 2024) -> DataFrame:
    """Every map area with its season's anomaly, attached by normalized name, and its label position.

    Provinces whose names normalize alike are pooled. ``matched`` tells an area with a known name but
    no data from one with an unknown name.
    """
    names = provinces.select("province_code", title_case(F.col("province")).alias("normalized"))
    named = facts.select("date", col, "province_code").join(broadcast_checked(names), "province_code")
    anomaly = summaries.seasonal_anomaly(named, col, "normalized", months, base_year, year).select("normalized", "anomaly")
    known = names.where("normalized is not null").select("normalized").distinct().withColumn("matched", F.lit(True))
    labelled = areas.select("province_code", "name", title_case(F.col("name")).alias("normalized"))
    out = labelled.join(known, "normalized", "left").join(anomaly, "normalized", "left") \
        .join(geometry.area_centroids(areas), "province_code", "left")
    return out.select("province_code", "name", "anomaly", F.coalesce("matched", F.lit(False)).alias("matched"),
                      F.col("anomaly").isNull().alias("no_data"), "cx", "cy")


def run_seasonal_anomaly_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map of how much warmer or cooler this summer was than the base year's."""
    return anomaly_map(read_table(spark, data_dir, "observations"), typed_provinces(read_table(spark, data_dir, "provinces")),
                       _areas(spark, data_dir))


def locate_stations(stations: DataFrame, areas: DataFrame, aliases: DataFrame, provinces_typed: DataFrame) -> DataFrame:
    """Every station with the province that its coordinates lie in, the one that it states, and whether they agree.

    ``agrees`` is NULL if either is missing.
    """
    placed = stations.select(
        "station_id", "province", dms_to_degrees(F.col("latitude"), "N", "S").alias("latitude"),
        dms_to_degrees(F.col("longitude"), "E", "W").alias("longitude"))
    located = geometry.locate_points(placed, areas, "longitude", "latitude", out="located_code")
    stated = resolve_codes(canonicalize(located, aliases), provinces_typed, out="stated_code")
    return stated.select(
        "station_id", "latitude", "longitude", F.col("located_code").cast("smallint").alias("located_code"),
        F.col("stated_code").cast("smallint").alias("stated_code"), (F.col("located_code") == F.col("stated_code")).alias("agrees"))


def run_locate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province of every catalogue station by its coordinates, beside the stated one."""
    return locate_stations(read_table(spark, data_dir, "stations"), _areas(spark, data_dir), read_table(spark, data_dir, "province_aliases"),
                           typed_provinces(read_table(spark, data_dir, "provinces")))


def run_neighbour_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's daily mean temperature beside what its nearest stations suggest."""
    stations = read_table(spark, data_dir, "stations")
    places = stations.select("station_id", dms_to_degrees(F.col("latitude"), "N", "S").alias("latitude"), dms_to_degrees(F.col("longitude"), "E", "W").alias("longitude"))
    return neighbour_estimates(read_table(spark, data_dir, "observations"), places)
