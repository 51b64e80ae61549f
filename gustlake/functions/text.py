"""Column expressions that read sensor text without ever failing a job.

Spark 4 runs with ANSI casts, where a bad cast raises. Loggers send blanks,
words and half-formed times, so every parser here first checks the exact shape
with a regular expression and only then casts with ``try_cast`` or a ``try_``
constructor. All expressions are built-in, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss with two-digit fields and nothing before or after.
STRICT_TIMESTAMP = r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
# Optional white space, optional sign, digits, optionally a dot and digits.
INTEGER_PART = r"\A\s*([+-]?\d+)(?:\.\d+)?\s*\z"
PLAIN_INTEGER = r"\A\d+\z"
# A decimal number with optional sign and exponent, or NaN / Infinity.
DECIMAL_NUMBER = (
    r"\A\s*[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*\z"
)
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text(c: str | Column) -> Column:
    """True when the text is not NULL and keeps characters after trimming spaces.

    Only U+0020 is trimmed, so a lone tab still counts as text.
    """
    c = _col(c)
    return c.isNotNull() & (F.length(F.trim(c)) > 0)


def strict_timestamp(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC instant; NULL for any other shape.

    One regular expression lets only text of exactly that shape through; the
    cast then rejects impossible dates (``2026-02-30``) and second 60, many
    times faster than a parser with a pattern. An explicit ``Z`` offset makes
    the result independent of the session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(STRICT_TIMESTAMP), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def integer_part(c: str | Column) -> Column:
    """The integer part of a plain decimal id (``' 17 '`` and ``'17.9'`` give 17).

    NULL for any other text and for values beyond the 32-bit range. A failed
    match extracts ``''``, which casts to NULL.
    """
    c = _col(c)
    # Nearly all ids are plain digits, and testing for them is cheaper than taking a part out.
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast("int")).otherwise(F.regexp_extract(c, INTEGER_PART, 1).try_cast("int"))


def decimal_number(c: str | Column) -> Column:
    """Read text as a double: sign, exponent, white space, NaN and Infinity allowed.

    NULL for empty, blank or non-numeric text such as ``'7,5'`` or ``'calm'``.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def file_group(path: str | Column, pattern: str) -> Column:
    """The group number a landing file's name carries, or NULL.

    ``pattern`` must end with ``\\z`` and contain no ``/``, so its match lies in the
    last path segment; group 1 holds the number.
    """
    return F.regexp_extract(_col(path), pattern, 1).try_cast("int")


def expected_group(entity_id: str | Column, per_file: int) -> Column:
    """``floor((id - 1) / per_file) + 1`` in 64 bits, so no id overflows."""
    wide = _col(entity_id).cast("bigint")
    return F.floor((wide - F.lit(1)) / F.lit(per_file)) + F.lit(1)
