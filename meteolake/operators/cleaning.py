"""Row-level cleaning of the landed raw table: typed values and plausibility rules.

Everything here is a narrow projection (no shuffle): parse text into numbers,
dates and timestamps, then blank out physically implausible values while keeping
every row, so that gap filling can repair them later.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.parsing import decimal_comma_to_double, text_to_date, text_to_timestamp_ntz
from meteolake.schemas import MEASURES

# Kept range of each measure, bounds included; None leaves that side open.
PLAUSIBLE_RANGES: Mapping[str, tuple[float | None, float | None]] = {
    "temp_min": (-25.0, 45.0),
    "temp_max": (-25.0, 50.0),
    "temp_mean": (-20.0, 45.0),
    "precip": (None, 300.0),
    "wind_mean": (None, 25.0),
    "gust": (None, 50.0),
    "humidity": (5.0, 100.0),
}

NUMERIC_COLUMNS = ("altitude", *MEASURES)


def parse_reading_numbers(raw: DataFrame) -> DataFrame:
    """Lineage text columns plus altitude and the seven measures as doubles."""
    return raw.select(
        "station_id", "date", "extracted_at", "batch_id",
        *[decimal_comma_to_double(F.col(c)).alias(c) for c in NUMERIC_COLUMNS],
    )


def parse_reading_dates(raw: DataFrame) -> DataFrame:
    """Observation date and extraction time parsed; the original date text kept as ``date_text``."""
    return raw.select(
        "station_id", "batch_id", F.col("date").alias("date_text"),
        text_to_date(F.col("date")).alias("date"),
        text_to_timestamp_ntz(F.col("extracted_at")).alias("extracted_at"),
    )


def _in_range(c: str, bounds: tuple[float | None, float | None]):
    lo, hi = bounds
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(c) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(c) <= F.lit(hi))
    return cond


def null_out_of_range(df: DataFrame, ranges: Mapping[str, tuple] = PLAUSIBLE_RANGES) -> DataFrame:
    """Set a value NULL when outside its kept range (bounds are valid); rows are kept."""
    return df.withColumns({c: F.when(_in_range(c, b), F.col(c)) for c, b in ranges.items() if c in df.columns})


def null_inconsistent(df: DataFrame, low: str = "temp_min", high: str = "temp_max",
                      cols: Sequence[str] = ("temp_min", "temp_max", "temp_mean")) -> DataFrame:
    """When both ends are present and the minimum exceeds the maximum, blank all three temperatures."""
    bad = F.col(low).isNotNull() & F.col(high).isNotNull() & (F.col(low) > F.col(high))
    return df.withColumns({c: F.when(~bad, F.col(c)) for c in cols})


def plausibility_nulls(parsed: DataFrame) -> DataFrame:
    """Range rule first, then the temperature-order rule on its result."""
    return null_inconsistent(null_out_of_range(parsed))


def implausible_counts(parsed: DataFrame) -> DataFrame:
    """How many parsed values each rule blanks out: one row per measure plus 'temperature_order'.

    One aggregation pass; the eight counts are reshaped into rows afterwards.
    """
    flags = parsed.select(
        *[(F.col(c).isNotNull() & ~_in_range(c, b)).alias(c) for c, b in PLAUSIBLE_RANGES.items()],
        F.when(_in_range("temp_min", PLAUSIBLE_RANGES["temp_min"]), F.col("temp_min")).alias("_tmin"),
        F.when(_in_range("temp_max", PLAUSIBLE_RANGES["temp_max"]), F.col("temp_max")).alias("_tmax"),
    )
    order = F.col("_tmin").isNotNull() & F.col("_tmax").isNotNull() & (F.col("_tmin") > F.col("_tmax"))
    totals = flags.agg(
        *[F.count_if(F.col(c)).alias(c) for c in PLAUSIBLE_RANGES],
        F.count_if(order).alias("temperature_order"),
    )
    names = [*PLAUSIBLE_RANGES, "temperature_order"]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("measure"), F.col(n).cast("bigint").alias("out_of_range")) for n in names
    ])).alias("s")
    return totals.select(stacked).select("s.measure", "s.out_of_range")
