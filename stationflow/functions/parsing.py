"""Column expressions that type raw CSV text.

Every raw field arrives as text.  Loggers write a missing value as an empty
field, ``NA`` or ``NaN``; junk such as ``ERR``, ``12,5`` or ``<2`` also turns
up.  These helpers keep all parsing JVM-side so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text written for a missing value, compared after trimming.
NULL_TOKENS = ["", "NA", "NaN"]
# Accepted number syntax: optional minus sign, digits, optional point with digits.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# Accepted integer syntax for time parts.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c) -> Column:
    """True when the trimmed text is one of the missing-value tokens."""
    return F.trim(_col(c)).isin(NULL_TOKENS)


def is_number_text(c) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return F.trim(_col(c)).rlike(NUMBER_PATTERN)


def is_junk_measure(c) -> Column:
    """True for text that is neither a missing-value token nor a number."""
    col = _col(c)
    return col.isNotNull() & ~is_null_token(col) & ~is_number_text(col)


def parse_decimal(c, dtype: T.DecimalType) -> Column:
    """Number text to a decimal, rounded half away from zero; anything else null.

    Values too large for the precision become null rather than failing the load.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(dtype))


def parse_double(c) -> Column:
    """Number text to a double, not rounded; anything else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(T.DoubleType()))


def parse_text(c) -> Column:
    """Text kept as written unless it is a missing-value token."""
    col = _col(c)
    return F.when(~is_null_token(col), col)


def parse_int_part(c) -> Column:
    """A trimmed whole number as int, null for anything else."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(T.IntegerType()))


def assemble_timestamp(year, month, day, hour) -> Column:
    """Local wall-clock hour from four text parts; null unless they form a real hour.

    30 February, hour 24 or a part such as ``20l8`` all give null.
    """
    return F.try_make_timestamp_ntz(
        parse_int_part(year), parse_int_part(month), parse_int_part(day),
        parse_int_part(hour), F.lit(0), F.lit(0))


# ISO local time: a date, optionally followed by T or a blank and hh:mm[:ss].
LOCAL_TIME_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{1,2}):(\d{2})(?::(\d{2}))?)?$"


def parse_local_time(c) -> Column:
    """ISO local time text with ``T`` or a blank between date and time, or a date alone.

    A date alone means its midnight.  The result is a zone-less timestamp, so the
    session time zone never shifts it; text that is not a real time gives null.
    """
    t = F.trim(_col(c))
    ok = t.rlike(LOCAL_TIME_PATTERN)

    def part(i, default=None):
        p = F.regexp_extract(t, LOCAL_TIME_PATTERN, i)
        v = F.when(p != "", p.try_cast(T.IntegerType()))
        return v if default is None else F.coalesce(v, F.lit(default))

    return F.when(ok, F.try_make_timestamp_ntz(
        part(1), part(2), part(3), part(4, 0), part(5, 0), part(6, 0)))
