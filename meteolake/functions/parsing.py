"""Lenient parsing of the feed's text values into typed columns.

The weather feed writes numbers with a decimal comma (``12,5``), marks a trace
of rain as ``Ip`` and mixes in junk (``nan``, ``--``, ``1.234,5``).  Under ANSI
mode a plain ``cast`` raises on such text, and ``try_cast`` alone would accept
``nan``, ``inf`` or ``1d``.  One pattern therefore picks out plain decimal or
exponent syntax before the cast, so anything else becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with at most one decimal comma or point, optional exponent; white
# space of any Unicode kind around it.
NUMBER_PATTERN = r"(?U)^\s*([+-]?(?:[0-9]+[.,]?[0-9]*|[.,][0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
# What almost all measure texts look like; they need no closer look.
PLAIN_NUMBER_PATTERN = r"^-?[0-9]{1,9}(?:,[0-9]{1,9})?\z"
# Four-digit year, one- or two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# ISO local date-time with an optional fraction of up to six digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def decimal_comma_to_double(c: Column) -> Column:
    """``'12,5'`` -> 12.5; unparseable text (``Ip``, ``nan``, ``1.234,5``, empty) -> NULL."""
    number = F.when(c.rlike(PLAIN_NUMBER_PATTERN), c).otherwise(F.nullif(F.regexp_extract(c, NUMBER_PATTERN, 1), F.lit("")))
    return F.replace(number, F.lit(","), F.lit(".")).try_cast("double")


def text_to_date(c: Column) -> Column:
    """``yyyy-M-d`` text -> date; impossible dates and other layouts -> NULL."""
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def text_to_timestamp_ntz(c: Column) -> Column:
    """ISO local date-time text -> timestamp without time zone; junk -> NULL."""
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def dms_to_degrees(text: Column, positive: str, negative: str) -> Column:
    """A coordinate such as ``434710N`` in decimal degrees: degrees, two digits each of minutes and seconds, direction.

    ``negative`` is the direction that counts below zero. Other text gives NULL, and so do minutes or
    seconds above 59.
    """
    pattern = f"^([0-9]+)([0-5][0-9])([0-5][0-9])([{positive}{negative}])$"
    degrees, minutes, seconds = (F.regexp_extract(text, pattern, k).try_cast("double") for k in (1, 2, 3))
    size = degrees + (minutes * 60 + seconds) / 3600
    return F.when(text.endswith(negative), -size).otherwise(size)
