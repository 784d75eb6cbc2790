"""Helpers shared by the operators: exact means, checked broadcasts, measure columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dimension-sized inputs (provinces, aliases, request windows) are broadcast only
# after their row count is checked against this bound; beyond it the join shuffles.
BROADCAST_MAX_ROWS = 200_000


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when ``df`` is proven small by counting it.

    Meant for caller-supplied lookup tables whose size is not fixed by a key
    domain.  Larger inputs are returned unhinted, and the join falls back to a
    shuffle (or to adaptive execution's own choice).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_keyed(df: DataFrame) -> DataFrame:
    """Broadcast an aggregate whose row count is bounded by its key's domain.

    Used for per-province (smallint code), per-month, per-year or one-row results:
    their size cannot grow with the number of facts.
    """
    return F.broadcast(df)


def value_counts(rows: DataFrame, keys: Sequence[Column | str], col: str) -> DataFrame:
    """How often each value of a measure occurs per key: the keys, the value and ``times``.

    Stored measures have a few hundred distinct values, so the result is small whatever the
    number of rows, and statistics that take ``times`` need no further pass over the facts.
    """
    return rows.where(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("times"))


def is_exact(df: DataFrame, col: str) -> bool:
    """Whether a column holds decimals or whole numbers, whose sums don't depend on their order."""
    return isinstance(df.schema[col].dataType, (T.DecimalType, T.IntegralType))


def count_where(cond: Column, times: str | None = None) -> Column:
    """Number of rows that meet a condition; with ``times``, each row counts as often as that column says."""
    return F.count_if(cond) if times is None else F.coalesce(F.sum(F.when(cond, F.col(times))), F.lit(0))


def percentiles(value: Column | str, shares: Sequence[float], times: str | None = None) -> Column:
    """Exact percentiles, interpolated at (n - 1) * p, of plain or counted values."""
    return F.percentile(value, list(shares), 1 if times is None else F.col(times))


def exact_mean(df: DataFrame, col: str, where: Column | None = None, times: str | None = None) -> Column:
    """Mean of a column's non-NULL values, computed from an exact sum where possible.

    Decimal and integer columns are summed exactly (wide decimal or bigint) and
    divided once, so the result does not depend on how rows are split across
    tasks.  Floating columns use ``avg``.  ``where`` restricts the rows (a
    conditional mean inside a larger aggregation), and ``times`` names a column that says how
    often each row counts.
    """
    dtype = df.schema[col].dataType
    c = F.col(col) if where is None else F.when(where, F.col(col))
    each = c if times is None else c * F.col(times)
    if isinstance(dtype, T.DecimalType):
        total = F.sum(each.cast(T.DecimalType(38, dtype.scale))).cast("double")
    elif isinstance(dtype, T.IntegralType):
        total = F.sum(each.cast("bigint")).cast("double")
    elif times is None:
        return F.avg(c.cast("double"))
    else:
        total = F.sum(each.cast("double"))
    return F.try_divide(total, count_where(c.isNotNull(), times))


def exact_stddev_samp(df: DataFrame, col: str, times: str | None = None) -> Column:
    """Sample standard deviation; exact and order-independent for decimals and whole numbers.

    Such a column's unscaled integers X are summed, and so are their squares, in 38 digits. With
    the whole part q and the rest r of their mean, the squared differences add up to
    sum(X^2) - q * (sum(X) + r) - r^2 / n, so no step needs more digits than the sums have, and
    one division at the end gives a result that doesn't depend on how rows are split across
    tasks. Other columns use ``stddev_samp``. NULL for fewer than two values. ``times`` names a
    column that says how often each row counts, for exact columns only.
    """
    if not is_exact(df, col):
        if times:
            raise ValueError(f"{col} holds floating-point numbers; their deviation can't be taken from counts")
        return F.stddev_samp(F.col(col).cast("double"))
    wide, scale = T.DecimalType(38, 0), getattr(df.schema[col].dataType, "scale", 0)
    unscaled = (F.col(col) * F.lit(10 ** scale)).cast(T.DecimalType(18, 0))
    n = count_where(F.col(col).isNotNull(), times)
    size = F.when(n > 1, n).cast(wide)
    often = F.lit(1) if times is None else F.col(times)
    total, squares = F.sum((unscaled * often).cast(wide)), F.sum((unscaled * unscaled).cast(wide) * often)
    total, squares = total.cast(wide), squares.cast(wide)
    rest = (total % size).cast(wide)
    whole = ((total - rest) / size).cast(wide)
    about_whole = (squares - whole * (total + rest)).cast(wide)
    spread = about_whole.cast("double") - (rest * rest).cast("double") / size.cast("double")
    return F.sqrt(spread / (size.cast("double") - 1) / F.lit(float(10 ** (2 * scale))))
