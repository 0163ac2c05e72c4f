"""Lenient casts from API text to typed columns.

The timing API delivers everything as CSV text.  Integers may be written the
way pandas writes a float column (`21.0`), instants are ISO-8601 with a zone
offset and a variable number of fraction digits, and any field can be junk.
These casts never raise (they are safe under ANSI mode) and map unreadable
text to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

# ISO-8601 instant with a mandatory zone (`Z` or `+hh:mm`) and 0 to 6 fraction digits.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# Integer text, optionally with a decimal part that is cut off: `21`, `21.0`, `-3.9`, `.5`.
_INTEGER_PART = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(c) -> Column:
    """ISO-8601 text to a timestamp, honouring the zone offset; NULL when unreadable.

    `2025-07-31T17:07:33.328335+08:00` equals `2025-07-31T09:07:33.328335Z`.
    Day 30 of February, `not-a-date`, empty text and text without a zone are NULL.
    """
    text, pattern = _col(c), F.lit(ISO_INSTANT_PATTERN)
    # Rarer forms: digits beyond microseconds are cut off, `+0800` and `+08` read as `+08:00`.
    short = F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+", "$1")
    zoned = F.regexp_replace(F.regexp_replace(short, r"(T.*[+-][0-9]{2})$", "$1:00"),
                             r"(T.*[+-][0-9]{2})([0-9]{2})$", "$1:$2")
    return F.coalesce(F.try_to_timestamp(text, pattern), F.try_to_timestamp(zoned, pattern))


def whole_number(c, data_type: DataType | str = "int") -> Column:
    """Integer part of integer or decimal text (`'21.0'` -> 21, `'-3.9'` -> -3).

    Exponents, words and out-of-range values give NULL.  Already numeric
    columns are cast with `try_cast`, truncating any fraction.
    """
    name = data_type if isinstance(data_type, str) else data_type.simpleString()
    text = _col(c).cast("string")
    digits = F.regexp_extract(
        F.regexp_replace(text, r"(?<![0-9])\.", "0."), _INTEGER_PART, 1)
    return F.when(digits != "", digits.try_cast(name)).otherwise(F.lit(None).cast(name))


def integral_number(c, data_type: DataType | str = "bigint") -> Column:
    """Integer text, allowing only a zero fraction (`'9165.0'` -> 9165); other text is NULL."""
    name = data_type if isinstance(data_type, str) else data_type.simpleString()
    digits = F.regexp_extract(_col(c).cast("string"), r"^\s*([+-]?[0-9]+)(\.0*)?\s*$", 1)
    return F.when(digits != "", digits.try_cast(name)).otherwise(F.lit(None).cast(name))


def lenient_double(c) -> Column:
    """Decimal text, with or without an exponent, to double; NULL when unreadable.

    Type suffixes (`12.5d`) and words (`Infinity`) are not decimal text.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def lenient_bool(c) -> Column:
    """`true` / `false` in any case (blanks trimmed) to boolean; otherwise NULL."""
    text = F.lower(F.trim(_col(c).cast("string")))
    return (F.when(text == "true", F.lit(True))
            .when(text == "false", F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def typed(c, data_type: DataType) -> Column:
    """Cast API text to `data_type` with the lenient rules above."""
    if isinstance(data_type, (IntegerType, LongType)):
        return whole_number(c, data_type)
    if isinstance(data_type, DoubleType):
        return lenient_double(c)
    if isinstance(data_type, BooleanType):
        return lenient_bool(c)
    if isinstance(data_type, TimestampType):
        return instant(c)
    if isinstance(data_type, StringType):
        return _col(c).cast("string")
    return _col(c).try_cast(data_type)
