"""Date text parsing.

Raw tables keep dates as text in several shapes: ``yyyy/MM/dd`` (sometimes with one-digit
month or day), ``yyyy-MM-dd`` and compact ``yyyyMMdd``.  Each parser returns NULL for text
that is not a real calendar date, never an error, so one bad line cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day with four-digit year and one- or two-digit month and day
_DASHED_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_COMPACT_DAY = r"^[0-9]{8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slash_to_dash(c: Column | str) -> Column:
    """Text with every '/' replaced by '-' (no validation)."""
    return F.replace(_col(c), F.lit("/"), F.lit("-"))


def parse_day(c: Column | str) -> Column:
    """Parse ``yyyy/M/d`` or ``yyyy-M-d`` text, surrounding spaces ignored, to a DATE.

    The shape is checked first because a plain cast would also accept a bare year or a
    year and month; impossible dates such as February 30 become NULL.
    """
    text = F.trim(slash_to_dash(c))
    return F.when(text.rlike(_DASHED_DAY), text.try_cast("date"))


def parse_compact_day(c: Column | str) -> Column:
    """Parse exactly eight digits ``yyyyMMdd`` to a DATE; anything else gives NULL."""
    text = _col(c)
    dashed = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(text.rlike(_COMPACT_DAY), dashed.try_cast("date"))


def is_compact_day(c: Column | str) -> Column:
    """True when the text is eight digits forming a valid calendar date (never NULL)."""
    return F.coalesce(parse_compact_day(c).isNotNull(), F.lit(False))
