"""Hand-built edge cases for parsing, naming, plausibility and gap filling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from meteolake.functions.parsing import decimal_comma_to_double, text_to_date, text_to_timestamp_ntz
from meteolake.operators import cleaning
from meteolake.schemas import MEASURES


def _one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_decimal_comma_parsing(spark):
    # Made-up raw values for the test, junk and corrupted numbers included.
    texts = ["12,5", " 3,0 ", "1e2", "12.5", "Ip", "nan", "1d", "1.234,5", "", "--", "inf", "Acum", "\t-4,25 ", None]
    want = [12.5, 3.0, 100.0, 12.5, None, None, None, None, None, None, None, None, -4.25, None]
    got = [r[0] for r in _one_col(spark, texts).select(decimal_comma_to_double(F.col("s"))).collect()]
    assert got == want


def test_date_and_timestamp_parsing(spark):
    # Made-up raw dates for the test, impossible and corrupted ones included.
    texts = ["2024-02-29", "2024-1-5", "2023-02-29", "2024-02-30", "15/01/2024", "", None]
    got = [r[0] for r in _one_col(spark, texts).select(text_to_date(F.col("s"))).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 1, 5), None, None, None, None, None]
    stamps = ["2025-09-03T08:44:35.000912", "2025-09-03T08:44:35", "2025-09-03 08:44:35", "junk"]
    got = [r[0] for r in _one_col(spark, stamps).select(text_to_timestamp_ntz(F.col("s"))).collect()]
    assert got == [dt.datetime(2025, 9, 3, 8, 44, 35, 912), dt.datetime(2025, 9, 3, 8, 44, 35), None, None]


def test_plausibility_rules(spark):
    rows = [(-20.1, None, None, -1.0), (-20.0, None, None, 301.0), (15.0, 20.0, 10.0, None),
            (15.0, 46.0, 10.0, None), (10.0, 10.0, 10.0, None)]
    df = spark.createDataFrame(rows, "temp_mean double, temp_min double, temp_max double, precip double")
    got = [tuple(r) for r in cleaning.plausibility_nulls(df).collect()]
    assert got == [(None, None, None, -1.0), (-20.0, None, None, None), (None, None, None, None),
                   (15.0, None, 10.0, None), (10.0, 10.0, 10.0, None)]


def _series(spark, values, station="S1", shuffle_dates=False):
    base = dt.date(2024, 1, 1)
    rows = []
    for i, v in enumerate(values):
        # Unevenly spaced dates must not change the result: gaps are counted in rows.
        day = base + dt.timedelta(days=i * (3 if shuffle_dates and i % 2 else 1) + (i * i if shuffle_dates else 0))
        value = None if v is None else float(v)
        rows.append((station, day, f"2025-01-01T00:00:{i:02d}", "b1", *([value] + [None] * (len(MEASURES) - 1))))
    ddl = "station_id string, date date, extracted_at string, batch_id string, " + ", ".join(f"{m} double" for m in MEASURES)
    return spark.createDataFrame(rows, ddl)
