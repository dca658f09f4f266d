"""Column expressions shared by the jobs.  All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a full name: U+0000 through U+0020, the
# control characters and the space, as Java's String.trim strips them.
NAME_TRIM_CHARS = "".join(chr(code) for code in range(0x00, 0x21))

# A decimal number written as text: optional sign, digits, optional fraction,
# optional exponent.
DECIMAL_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# The same with a decimal comma, where points may group the whole digits in threes.
COMMA_NUMBER_PATTERN = r"\A[+-]?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]+\z"

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
MICROS_PER_SECOND = 1_000_000


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name (a null part reads as empty) joined by one space, with
    control characters and spaces stripped from both ends."""
    joined = F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "),
                      F.coalesce(_col(last), F.lit("")))
    return F.btrim(joined, F.lit(NAME_TRIM_CHARS))


def micros_to_seconds(micros: Column | str) -> Column:
    """Epoch microseconds to a timestamp cut toward zero to whole seconds."""
    c = _col(micros)
    return F.timestamp_micros(c - c % F.lit(MICROS_PER_SECOND))


def ms_to_timestamp(ms: Column | str) -> Column:
    return F.timestamp_millis(_col(ms))


def timestamp_to_ms(ts: Column | str) -> Column:
    """Timestamp to epoch milliseconds, dropping sub-millisecond digits."""
    return F.unix_millis(_col(ts))


def utc_hour(ms: Column | str) -> Column:
    """Epoch milliseconds truncated to the UTC hour, as a timestamp.  Pure
    arithmetic, so it does not depend on the session time zone."""
    c = _col(ms)
    return F.timestamp_millis(c - F.pmod(c, F.lit(MS_PER_HOUR)))


def utc_day(ms: Column | str) -> Column:
    """The UTC calendar day of epoch milliseconds."""
    c = _col(ms)
    return F.date_from_unix_date(((c - F.pmod(c, F.lit(MS_PER_DAY))) / MS_PER_DAY).cast("int"))


def floor_div(value: Column, width: int) -> Column:
    """Integer floor division that is exact for negative values too."""
    return ((value - F.pmod(value, F.lit(width))) / F.lit(width)).cast("long")


def is_decimal_text(text: Column) -> Column:
    return text.rlike(DECIMAL_NUMBER_PATTERN)


def comma_number(text: Column) -> Column:
    """The number that ``text`` holds with a decimal comma, else null."""
    plain = F.translate(text, ",.", ".")
    return F.when(text.rlike(COMMA_NUMBER_PATTERN), plain.cast("double"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
