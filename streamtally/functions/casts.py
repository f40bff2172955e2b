"""Tolerant typing of text cells.

Order messages carry every field as text of uneven quality. These casts never
raise: text that does not follow the rule becomes null. They use ``try_cast``
behind explicit patterns, so the session's ANSI setting and time zone do not
change a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T' or one space, hh:mm:ss, optional fraction,
# optional 'Z' or +hh:mm / -hh:mm offset.
ISO_DATETIME = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
# Optional sign, digits, optional '.' and digits; group 1 is the integer part.
INTEGER_PART = r"\A([+-]?\d+)(\.\d*)?\z"
# Decimal number text as written in JSON or CSV, exponent allowed.
DECIMAL_TEXT = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_timestamp(c: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp; text without an offset is read as UTC."""
    c = _col(c)
    with_zone = F.when(c.rlike(r"(Z|[+-]\d{2}:\d{2})\z"), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_DATETIME), with_zone.try_cast("timestamp"))


def integer_part(c: Column | str, type_name: str = "bigint", trim: bool = True) -> Column:
    """Integer part of ``[+-]digits[.digits]`` text: '0000161' and '161.0' give 161.

    Anything else, and values outside ``type_name``, give null.
    """
    c = _col(c)
    if trim:
        c = F.btrim(c, F.lit(" \t\n\x0b\f\r"))
    return F.when(c.rlike(INTEGER_PART),
                  F.regexp_extract(c, INTEGER_PART, 1).try_cast(type_name))


def lenient_int(c: Column | str) -> Column:
    """Quantity rule: trimmed text, integer part if it fits 32 bits ('2.7' -> 2, '1e2' -> null)."""
    return integer_part(c, "int", trim=True)


def lenient_double(c: Column | str) -> Column:
    """Amount rule: decimal number text to double; the text NaN gives NaN, other text null."""
    c = _col(c)
    return (F.when(c == F.lit("NaN"), F.lit(float("nan")))
            .when(c.rlike(DECIMAL_TEXT), c.try_cast("double")))


def finite_or_null(c: Column | str) -> Column:
    """Null for NaN so that sums and means skip it as they skip null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)
