"""Lenient parsers for raw text fields.

Raw feeds arrive as text. Every parser here returns NULL for a value that does
not follow its grammar instead of failing the job, so one bad row can never
stop a run. The grammars are checked with a regular expression first, because
Spark's own casts accept more than the feeds promise (a bare date as a
timestamp, ``1.5d`` or ``inf`` as a number, single-digit months).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 event time: date, 'T' or space, hh:mm:ss, optional fraction,
# optional 'Z' or +hh:mm / -hh:mm offset. No zone means UTC.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

# Calendar date written as YYYY-MM-DD.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# Decimal number: optional sign, digits with optional point and exponent,
# or NaN / Infinity. A decimal comma ('12,50'), words and blanks fail.
NUMBER_PATTERN = r"^[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)$"


def is_valid_timestamp(text: Column) -> Column:
    """True when ``text`` follows the timestamp grammar and names a real instant."""
    return parse_timestamp(text).isNotNull()


def parse_timestamp(text: Column) -> Column:
    """Instant named by an ISO-8601 string, or NULL.

    A string without a zone is read as UTC whatever the session zone is, by
    appending ``Z`` before the cast. Impossible dates and times (month 13,
    February 30, hour 25) give NULL.
    """
    zoned = (F.substring(text, -1, 1) == "Z") | F.substring(text, -6, 1).isin("+", "-")
    explicit = F.when(zoned, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_PATTERN), explicit.try_cast("timestamp"))


def written_date(text: Column) -> Column:
    """Calendar date as written at the start of a valid timestamp string.

    This is deliberately the local date of the writer, not the UTC date:
    ``2026-01-05T00:30:00+02:00`` gives January 5 although the instant falls
    on January 4 in UTC.
    """
    return F.when(parse_timestamp(text).isNotNull(), F.substring(text, 1, 10).try_cast("date"))


def parse_date(text: Column) -> Column:
    """Date written as YYYY-MM-DD, or NULL ('2026-02-30', '28/02/2026', blank)."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def is_number(text: Column) -> Column:
    """True when ``text`` follows the decimal number grammar."""
    return text.rlike(NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Decimal text as a double ('NaN' stays NaN), anything else NULL."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
