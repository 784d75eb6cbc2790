"""Declared schemas for every layer, so no job ever infers a type from data.

Station ids look numeric (``0076``) but leading zeros matter, and the raw feed
sends every value as text, so the landed layer is all strings.  The stored fact
table uses the narrow storage types of the warehouse table it mirrors.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven daily measures, in the order the feed and the fact table use.
MEASURES = ("temp_mean", "temp_min", "temp_max", "precip", "wind_mean", "gust", "humidity")

# Columns of the landed raw table, in landing order (all text).
READINGS_COLUMNS = (
    "date", "station_id", "station_name", "province", "altitude",
    "temp_mean", "temp_min", "temp_max", "precip", "wind_mean", "gust", "humidity",
    "time_min", "time_max", "gust_dir", "gust_time", "sun_hours", "pressure_max", "pressure_min",
    "requested_station", "requested_name", "extracted_at", "batch_id",
)

# Keys a day object of an API response may carry (values are text).
PAYLOAD_KEYS = (
    "date", "station_id", "station_name", "province", "altitude",
    "temp_mean", "temp_min", "temp_max", "precip", "wind_mean", "gust", "humidity",
    "time_min", "time_max", "gust_dir", "sun_hours",
)


def _all_text(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


READINGS = _all_text(READINGS_COLUMNS)

PAYLOAD_ELEMENT = _all_text(PAYLOAD_KEYS)

PAYLOADS = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("station_id", T.StringType(), True),
    T.StructField("window_start", T.DateType(), True),
    T.StructField("window_end", T.DateType(), True),
    T.StructField("requested_at", T.TimestampNTZType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
])

# Requests that delivered no usable data, with the reason.
FAILED = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("station_id", T.StringType(), True),
    T.StructField("window_start", T.DateType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("reason", T.StringType(), True),
])

STATIONS = T.StructType([
    T.StructField("station_id", T.StringType(), True),
    T.StructField("province", T.StringType(), True),
    T.StructField("station_name", T.StringType(), True),
    T.StructField("latitude", T.StringType(), True),
    T.StructField("longitude", T.StringType(), True),
    T.StructField("altitude", T.IntegerType(), True),
])

FACTS = T.StructType([
    T.StructField("batch_id", T.StringType(), True),
    T.StructField("date", T.DateType(), True),
    T.StructField("station_id", T.StringType(), True),
    T.StructField("station_name", T.StringType(), True),
    T.StructField("province_code", T.ShortType(), True),
    T.StructField("altitude", T.IntegerType(), True),
    T.StructField("temp_mean", T.DecimalType(4, 1), True),
    T.StructField("temp_min", T.DecimalType(4, 1), True),
    T.StructField("temp_max", T.DecimalType(4, 1), True),
    T.StructField("precip", T.DecimalType(5, 1), True),
    T.StructField("wind_mean", T.DecimalType(4, 1), True),
    T.StructField("gust", T.DecimalType(4, 1), True),
    T.StructField("humidity", T.ShortType(), True),
    T.StructField("extracted_at", T.TimestampNTZType(), True),
])

FACT_COLUMNS = tuple(f.name for f in FACTS.fields)

CLEAN = T.StructType([
    T.StructField("batch_id", T.StringType(), True),
    T.StructField("station_id", T.StringType(), True),
    T.StructField("station_name", T.StringType(), True),
    T.StructField("province", T.StringType(), True),
    T.StructField("altitude", T.DoubleType(), True),
    T.StructField("date", T.DateType(), True),
    T.StructField("temp_min", T.DoubleType(), True),
    T.StructField("temp_max", T.DoubleType(), True),
    T.StructField("temp_mean", T.DoubleType(), True),
    T.StructField("precip", T.DoubleType(), True),
    T.StructField("wind_mean", T.DoubleType(), True),
    T.StructField("gust", T.DoubleType(), True),
    T.StructField("humidity", T.DoubleType(), True),
    T.StructField("extracted_at", T.TimestampNTZType(), True),
    T.StructField("row_id", T.LongType(), True),
])

PROVINCES_RAW = _all_text(("province_code", "province", "community_code"))
COMMUNITIES_RAW = _all_text(("community_code", "community"))
ALIASES = _all_text(("alias", "canonical"))

BOUNDARIES_RAW = T.StructType([
    T.StructField("province_code", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("community_code", T.StringType(), True),
    T.StructField("feature_id", T.IntegerType(), True),
    T.StructField("created_at", T.StringType(), True),
    T.StructField("updated_at", T.StringType(), True),
    T.StructField("geometry", T.StringType(), True),
])

WINDOWS = T.StructType([
    T.StructField("window_start", T.DateType(), True),
    T.StructField("window_end", T.DateType(), True),
])

TABLES: dict[str, T.StructType] = {
    "readings": READINGS,
    "payloads": PAYLOADS,
    "stations": STATIONS,
    "observations": FACTS,
    "provinces": PROVINCES_RAW,
    "communities": COMMUNITIES_RAW,
    "province_aliases": ALIASES,
    "boundaries": BOUNDARIES_RAW,
    "windows": WINDOWS,
}
