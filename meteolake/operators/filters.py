"""Row filters that every report starts from, written so they reach the Parquet scan.

Years and months are expressed as date ranges where possible: a range on the
``date`` column is pushed into the scan (row-group statistics, and partition
pruning when the table is partitioned by year), while ``year(date) = 2024`` is not.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_range_condition(col: str = "date", start=None, end=None, on=None) -> Column | None:
    """Inclusive range; a missing side is open; ``on`` selects one day (ANDed with the range)."""
    conds = []
    c = F.col(col)
    if on is not None:
        conds.append(c == F.lit(_as_date(on)))
    if start is not None:
        conds.append(c >= F.lit(_as_date(start)))
    if end is not None:
        conds.append(c <= F.lit(_as_date(end)))
    if not conds:
        return None
    out = conds[0]
    for x in conds[1:]:
        out = out & x
    return out


def filter_dates(df: DataFrame, col: str = "date", start=None, end=None, on=None) -> DataFrame:
    """Keep one day or an inclusive range; neither keeps every row."""
    cond = date_range_condition(col, start, end, on)
    return df if cond is None else df.where(cond)


def calendar_condition(col: str = "date", years: Iterable[int] | None = None,
                       months: Iterable[int] | None = None) -> Column | None:
    """Calendar years and/or months as a disjunction of date ranges (pushable to the scan)."""
    years = sorted(set(years)) if years else []
    months = sorted(set(months)) if months else []
    c = F.col(col)
    if years and months:
        ranges = []
        for y in years:
            for m in months:
                first = dt.date(y, m, 1)
                last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1))
                ranges.append(c.between(F.lit(first), F.lit(last)))
        out = ranges[0]
        for r in ranges[1:]:
            out = out | r
        return out
    if years:
        out = None
        for y in years:
            r = c.between(F.lit(dt.date(y, 1, 1)), F.lit(dt.date(y, 12, 31)))
            out = r if out is None else out | r
        return out
    if months:
        return F.month(c).isin(months)
    return None


def filter_calendar(df: DataFrame, col: str = "date", years: Iterable[int] | None = None,
                    months: Iterable[int] | None = None) -> DataFrame:
    """Keep calendar years, a set of months, or both."""
    cond = calendar_condition(col, years, months)
    return df if cond is None else df.where(cond)


def filter_members(df: DataFrame, col: str, values: Sequence | None) -> DataFrame:
    """Equality / IN filter; an empty or absent selection keeps every row.

    NULL never matches a non-empty list.
    """
    if not values:
        return df
    return df.where(F.col(col).isin(list(values)))


def period_condition(col: str = "date", year: int | None = None, month: int | None = None,
                     on=None) -> Column | None:
    """A calendar period: a year, a month of a year, or a single day."""
    if on is not None:
        return F.col(col) == F.lit(_as_date(on))
    if year is not None and month is not None:
        return calendar_condition(col, [year], [month])
    if year is not None:
        return calendar_condition(col, [year], None)
    if month is not None:
        return F.month(F.col(col)) == F.lit(month)
    return None


def observations_in_period(facts: DataFrame, start=None, end=None, years: Iterable[int] | None = None,
                           months: Iterable[int] | None = None,
                           province_codes: Sequence[int] | None = None) -> DataFrame:
    """The shared report filter: date range, calendar years/months and a province list, ANDed."""
    out = filter_dates(facts, "date", start, end)
    out = filter_calendar(out, "date", years, months)
    return filter_members(out, "province_code", province_codes)
