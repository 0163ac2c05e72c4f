"""Parsing of gap text and time differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gap_seconds(c) -> Column:
    """Gap text as seconds: blanks trimmed, one leading `+` dropped, then a decimal number.

    `'+1.234'` -> 1.234, `' 12.5 '` -> 12.5, `'+1 LAP'` -> NULL.
    """
    text = F.trim(_col(c))
    unsigned = F.when(text.startswith("+"), F.substring(text, 2, 1 << 30)).otherwise(text)
    # Only plain decimal notation counts as a number of seconds.
    return F.when(unsigned.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"),
                  unsigned.try_cast("double"))


def laps_behind(c) -> Column:
    """`n` for text `+n LAP` / `+n LAPS` (any case), 0 for a gap in seconds, else NULL."""
    text = F.trim(_col(c))
    laps = F.regexp_extract(F.upper(text), r"^\+([0-9]+) LAPS?$", 1)
    return (F.when(laps != "", laps.try_cast("int"))
            .when(gap_seconds(c).isNotNull(), F.lit(0))
            .otherwise(F.lit(None).cast("int")))


def seconds_between(later, earlier) -> Column:
    """Difference of two timestamps in seconds, with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
