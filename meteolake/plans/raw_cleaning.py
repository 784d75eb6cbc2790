"""The cleaning job and the validation reports over the landed raw table (``readings``).

The raw table holds every value as text exactly as the weather service sent it.
The cleaning job parses it, blanks implausible values, fills gaps per station,
drops rows that still lack a mean temperature and numbers the result; the
reports profile what that job is about to change.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.names import title_case
from meteolake.functions.parsing import decimal_comma_to_double, text_to_date, text_to_timestamp_ntz
from meteolake.operators import cleaning, gaps
from meteolake.operators.common import broadcast_checked
from meteolake.operators.dimensions import canonicalize, resolve_codes, typed_provinces
from meteolake.operators.ordering import group_offsets
from meteolake.schemas import CLEAN, MEASURES
from meteolake.session import work_dir
from meteolake.sources.tables import read_table
from meteolake.sources.versions import TableStore

log = logging.getLogger(__name__)

DATE_COLUMNS = ("date", "extracted_at")
CLEAN_TABLE = "clean"


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def series_tiebreak(extra: tuple[str, ...] = ()) -> list[str]:
    """Columns that order series rows equal on date, extraction time and run: their raw texts."""
    return [f"_raw_{c}" for c in (*MEASURES, *extra)]


def station_series(raw: DataFrame, extra: tuple[str, ...] = (), hot_rows: int = gaps.HOT_SERIES_ROWS,
                   chunks: int | None = None) -> gaps.SplitSeries:
    """Plausibility-checked rows that belong to a series: a station and a parseable date.

    Rows are routed by ``gaps.split_series``: ordinary stations are hash-partitioned
    by station (the exchange their windows need) and hot ones cut into ordered
    chunks.  The measure text is parsed after that step, so parsing is spread
    over all partitions.  ``extracted_at`` stays text; it orders rows within a
    day.  The raw texts of the measures and of ``extra`` columns stay as
    ``_raw_*`` to break remaining ties.
    """
    text_cols = (*MEASURES, *extra)
    base = raw.select(
        "station_id", text_to_date(F.col("date")).alias("date"), "extracted_at", "batch_id",
        *[F.col(c).alias(f"_raw_{c}") for c in text_cols],
    ).where(F.col("station_id").isNotNull() & F.col("date").isNotNull())

    def parse(rows: DataFrame) -> DataFrame:
        parsed = rows.withColumns({m: decimal_comma_to_double(F.col(f"_raw_{m}")) for m in MEASURES})
        return cleaning.plausibility_nulls(parsed).withColumns({c: F.col(f"_raw_{c}") for c in extra})

    sort = [*gaps.SERIES_ORDER, *series_tiebreak(extra)]
    return gaps.split_series(base, gaps.SERIES_KEYS, sort, hot_rows, chunks, parse,
                             count_on=raw.select(*gaps.SERIES_KEYS))


def province_spellings(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL raw province texts with their row counts (aggregated map-side)."""
    return raw.where(F.col("province").isNotNull()).groupBy("province").agg(F.count(F.lit(1)).alias("n_rows"))


CARRIED = ("station_name", "province", "altitude")


def clean_rows(raw: DataFrame, aliases: DataFrame, hot_rows: int = gaps.HOT_SERIES_ROWS,
               chunks: int | None = None) -> DataFrame:
    """The clean table without row ids, plus ``_pos``, the row's number within its station.

    Rows without a station or a parseable date are dropped, gaps are filled per
    station, rows whose mean temperature is still missing are dropped, a missing
    precipitation becomes 0 and the province gets its canonical name.
    """
    series = station_series(raw, CARRIED, hot_rows, chunks)
    filled = gaps.impute(series, tiebreak=series_tiebreak(CARRIED), keep=("_pos",))
    kept = filled.where(F.col("temp_mean").isNotNull()).withColumn("precip", F.coalesce(F.col("precip"), F.lit(0.0)))
    named = canonicalize(kept, aliases, "province", "canonical")
    return named.select(
        "batch_id", "station_id", "station_name", F.col("canonical").alias("province"),
        decimal_comma_to_double(F.col("altitude")).alias("altitude"), "date",
        "temp_min", "temp_max", "temp_mean", "precip", "wind_mean", "gust", "humidity",
        text_to_timestamp_ntz(F.col("extracted_at")).alias("extracted_at"), "_pos",
    )


def station_offsets(raw: DataFrame) -> DataFrame:
    """For each station of the clean table, the number of clean rows that the stations before it have.

    Filling leaves a station either without any missing mean temperature or, if it never had a
    plausible one, without any at all. So the number of its clean rows is known from the raw
    table, by one aggregation of four columns, before anything is filled.
    """
    temps = ("temp_min", "temp_max", "temp_mean")
    rows = raw.where(F.col("station_id").isNotNull() & text_to_date(F.col("date")).isNotNull())
    parsed = cleaning.plausibility_nulls(rows.select("station_id", *[decimal_comma_to_double(F.col(c)).alias(c) for c in temps]))
    counts = parsed.groupBy("station_id").agg(F.count(F.lit(1)).alias("_n"), F.count("temp_mean").alias("_known"))
    return group_offsets(counts.where(F.col("_known") > 0), "station_id")


def number_rows(rows: DataFrame, offsets: DataFrame) -> DataFrame:
    """Turn numbers within a station into row ids 1..N in (station, series order) order.

    The offsets, one row per station, are broadcast after a size check, so the rows are not
    shuffled to meet them.
    """
    numbered = rows.join(broadcast_checked(offsets), "station_id")
    return numbered.withColumn("row_id", (F.col("_offset") + F.col("_pos")).cast("bigint"))


def clean_observations(raw: DataFrame, aliases: DataFrame, with_row_id: bool = True,
                       hot_rows: int = gaps.HOT_SERIES_ROWS, chunks: int | None = None) -> DataFrame:
    """Raw landed text -> the typed, plausibility-checked, gap-filled clean table.

    Rows are numbered 1..N in (station, date, extraction time, run) order.
    """
    rows = clean_rows(raw, aliases, hot_rows, chunks)
    if not with_row_id:
        return rows.drop("_pos")
    return number_rows(rows, station_offsets(raw)).select(*[f.name for f in CLEAN.fields])


@dataclass
class CleanReport:
    rows_read: int
    rows_dropped: int
    rows_written: int
    path: str


def write_clean_table(spark: SparkSession, raw: DataFrame, aliases: DataFrame, target: str,
                      hot_rows: int = gaps.HOT_SERIES_ROWS) -> tuple[DataFrame, CleanReport]:
    """Run the cleaning job and write the clean table to ``target``, a folder that must not exist yet.

    The row numbers come from counts of the raw table, so gaps are filled once and the rows are
    written once.  Returns the written table (read back) and the counts of rows read, dropped
    and written.
    """
    clean_observations(raw, aliases, hot_rows=hot_rows).write.parquet(target)
    written = spark.read.schema(CLEAN).parquet(target)
    rows_read = raw.count()
    rows_written = written.count()
    report = CleanReport(rows_read, rows_read - rows_written, rows_written, target)
    log.info("clean table: read %d, dropped %d, written %d -> %s", report.rows_read, report.rows_dropped,
             report.rows_written, target)
    return written, report


def run_clean_observations(spark: SparkSession, data_dir: str, store_path: str | None = None,
                           hot_rows: int = gaps.HOT_SERIES_ROWS) -> DataFrame:
    """Clean the landed raw table and make the result the clean table of a table store; returns its rows.

    The earlier clean table is in force until the new one is complete, and its files stay.
    """
    store = TableStore(spark, store_path or work_dir(spark, "clean"))
    held, (name, path) = store.folders(CLEAN_TABLE), store.new_folder(CLEAN_TABLE)
    write_clean_table(spark, _readings(spark, data_dir), read_table(spark, data_dir, "province_aliases"), path, hot_rows)
    store.commit(f"clean {uuid.uuid4().hex}", {CLEAN_TABLE: [name]}, {CLEAN_TABLE: held})
    return store.read(CLEAN_TABLE, CLEAN)


def run_parse_reading_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with altitude and the seven measures parsed into doubles."""
    return cleaning.parse_reading_numbers(_readings(spark, data_dir))


def run_parse_reading_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with the observation date and extraction time parsed."""
    return cleaning.parse_reading_dates(_readings(spark, data_dir))


def run_plausibility_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed raw rows with implausible values and inconsistent temperature triples blanked."""
    return cleaning.plausibility_nulls(cleaning.parse_reading_numbers(_readings(spark, data_dir)))


def run_normalize_province_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw province spelling with its trimmed title-case form (computed once per spelling)."""
    spellings = province_spellings(_readings(spark, data_dir))
    return spellings.select("province", title_case(F.col("province")).alias("normalized"), "n_rows")


def run_canonicalize_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw province spelling with its canonical name through the alias list."""
    spellings = province_spellings(_readings(spark, data_dir))
    out = canonicalize(spellings, read_table(spark, data_dir, "province_aliases"), "province", "canonical", "matched")
    return out.select("province", "canonical", "matched", "n_rows")


def run_resolve_province_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw province spelling resolved to a province code (NULL when unresolved)."""
    spellings = province_spellings(_readings(spark, data_dir))
    named = canonicalize(spellings, read_table(spark, data_dir, "province_aliases"), "province", "canonical")
    coded = resolve_codes(named, typed_provinces(read_table(spark, data_dir, "provinces")), "canonical")
    return coded.select("province", "canonical", "province_code", "n_rows")


def run_missing_runs(spark: SparkSession, data_dir: str, hot_rows: int = gaps.HOT_SERIES_ROWS) -> DataFrame:
    """Every maximal run of missing values per station and measure."""
    return gaps.null_runs(station_series(_readings(spark, data_dir), hot_rows=hot_rows), tiebreak=series_tiebreak())


def run_impute_by_station(spark: SparkSession, data_dir: str, max_run: int = 3,
                          hot_rows: int = gaps.HOT_SERIES_ROWS) -> DataFrame:
    """Station series with short gaps filled by the median and longer ones interpolated."""
    series = station_series(_readings(spark, data_dir), hot_rows=hot_rows)
    filled = gaps.impute(series, max_run=max_run, tiebreak=series_tiebreak())
    return filled.select("station_id", "date", "extracted_at", "batch_id", *MEASURES)


def run_interpolate_all_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station series with every gap interpolated, whatever its length."""
    return run_impute_by_station(spark, data_dir, max_run=0)


def unparseable_values(raw: DataFrame) -> DataFrame:
    """Per text column: rows whose non-NULL text does not parse, and how many distinct such texts.

    Ten rows, zeros included.  Only texts that fail leave the scan, and they are counted per
    text before the columns are summed up.
    """
    parsers = {"date": text_to_date, "extracted_at": text_to_timestamp_ntz}
    cols = [*DATE_COLUMNS, *cleaning.NUMERIC_COLUMNS]
    failed = [
        F.when(F.col(c).isNotNull() & parsers.get(c, decimal_comma_to_double)(F.col(c)).isNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")))
        for c in cols
    ]
    texts = raw.select(F.explode(F.array_compact(F.array(*failed))).alias("t")).select("t.*")
    counts = texts.groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("failed"), F.count(F.lit(1)).alias("distinct_failed"))
    names = raw.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(totals, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("failed", "distinct_failed")])


def run_unparseable_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of raw text that cannot be parsed, per column."""
    return unparseable_values(_readings(spark, data_dir))


def run_implausible_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of values the plausibility rules blank out."""
    return cleaning.implausible_counts(cleaning.parse_reading_numbers(_readings(spark, data_dir)))
