"""Run windows, calendars and week buckets."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_day(value: str | dt.date) -> dt.date:
    """Parse a day given as ``yyyyMMdd`` or ``yyyy-MM-dd`` (or pass a date through)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    for fmt in ("%Y%m%d", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            continue
    raise ValueError(f"not a day in yyyyMMdd or yyyy-MM-dd form: {value!r}")


@dataclass(frozen=True)
class DateWindow:
    """Inclusive run window: ``interval`` days after ``start``, both ends included.

    ``DateWindow("20260101", 1)`` covers January 1 and 2, so consecutive
    daily runs overlap by one day.
    """

    start: dt.date
    interval: int = 1

    def __init__(self, start: str | dt.date, interval: int = 1):
        if interval < 0:
            raise ValueError("interval must not be negative")
        object.__setattr__(self, "start", parse_day(start))
        object.__setattr__(self, "interval", int(interval))

    @classmethod
    def between(cls, first: str | dt.date, last: str | dt.date) -> "DateWindow":
        a, b = parse_day(first), parse_day(last)
        return cls(a, (b - a).days)

    @property
    def end(self) -> dt.date:
        return self.start + dt.timedelta(days=self.interval)

    def days(self) -> list[dt.date]:
        return [self.start + dt.timedelta(days=i) for i in range(self.interval + 1)]

    def shift(self, before: int = 0, after: int = 0) -> "DateWindow":
        """A wider window: ``before`` extra days at the start, ``after`` at the end."""
        return DateWindow(self.start - dt.timedelta(days=before), self.interval + before + after)

    def contains(self, col: Column) -> Column:
        return col.between(F.lit(self.start), F.lit(self.end))


def in_window(col: Column, window: DateWindow | None) -> Column:
    """Inclusive date filter; ``None`` means no filter."""
    if window is None:
        return F.lit(True)
    return window.contains(col)


def date_spine(spark: SparkSession, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """One row per calendar day from ``first`` to ``last``, both included (``date_day``)."""
    a, b = parse_day(first), parse_day(last)
    if b < a:
        return spark.range(0).select(F.lit(a).alias("date_day")).limit(0)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(a), F.lit(b), F.expr("interval 1 day"))).alias("date_day")
    )


def week_monday(day: Column) -> Column:
    """Monday of the ISO week holding ``day``."""
    return F.date_trunc("week", day).cast("date")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")
