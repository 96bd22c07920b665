"""Silver layer: type, normalise and deduplicate the raw feeds.

Each function takes a raw all-text DataFrame and returns a typed one. Nothing
here fails on a bad value: unparsable fields become NULL, and rows missing a
required key or time are dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subpulse.functions.dates import DateWindow, in_window
from subpulse.functions.dedup import keep_greatest
from subpulse.functions.parsing import parse_date, parse_number, parse_timestamp, written_date

OPEN_END = dt.date(9999, 12, 31)

EVENT_KEY = ["event_id", "user_id", "event_type", "o_ts"]
EVENT_ORDER = ["event_date", "refers_to_event_id", "channel", "page", "schema_version", "amount", "currency", "tax"]
SUBSCRIPTION_KEY = ["subscription_id", "user_id", "status", "created_at"]
SPEND_KEY = ["spend_date", "channel"]


def normalise_currency(col: Column, default: str | None = None) -> Column:
    """Trimmed upper-case ISO code; NULL or blank becomes ``default`` when given."""
    trimmed = F.upper(F.trim(col))
    if default is None:
        return trimmed
    return F.when(col.isNull() | (F.trim(col) == ""), F.lit(default)).otherwise(trimmed)


def written_day_in_window(text: Column, window: DateWindow | None) -> Column:
    """Window test on the date written at the start of a timestamp string.

    For a string that parses as a timestamp its first ten characters are a
    real YYYY-MM-DD date, so comparing them as text equals comparing dates.
    The test is cheap and runs before the timestamp parse, so rows outside
    the window are dropped without being parsed (this filter must be
    combined with a valid-timestamp test). The bounds on the whole text follow
    from it; stored data that has ranges for each block can skip blocks by them.
    """
    if window is None:
        return F.lit(True)
    day = F.substring(text, 1, 10)
    first, last, after = (d.isoformat() for d in (window.start, window.end, window.end + dt.timedelta(days=1)))
    return (text >= F.lit(first)) & (text < F.lit(after)) & day.between(F.lit(first), F.lit(last))


def typed_events(raw: DataFrame, *extra: str) -> DataFrame:
    """Raw events with every cleaned column computed, before any row is dropped; ``extra`` columns stay."""
    return raw.select(
        "event_id",
        "user_id",
        "refers_to_event_id",
        F.coalesce(F.trim("acquisition_channel"), F.lit("unknown")).alias("channel"),
        "event_type",
        "page",
        "schema_version",
        parse_number(F.col("amount")).alias("amount"),
        normalise_currency(F.col("currency"), "USD").alias("currency"),
        parse_number(F.col("tax")).alias("tax"),
        parse_timestamp(F.col("timestamp")).alias("o_ts"),
        written_date(F.col("timestamp")).alias("event_date"),
        *extra,
    )


def valid_events(raw: DataFrame, window: DateWindow | None = None, *extra: str) -> DataFrame:
    """Typed events that have both ids and a valid timestamp dated in ``window``, repeated ones included."""
    return typed_events(raw, *extra).where(
        written_day_in_window(F.col("timestamp"), window)
        & F.col("event_id").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("o_ts").isNotNull()
    )


def clean_events(raw: DataFrame, window: DateWindow | None = None, near: str | None = None) -> DataFrame:
    """Typed, deduplicated events dated in ``window`` (``None``: all dates).

    Rows need an event id, a user id (blank is allowed) and a valid
    timestamp. One row survives per (event_id, user_id, event_type, o_ts);
    among rows that differ elsewhere the greatest event_date wins, then the
    greatest remaining columns in order, NULLs last. ``near`` is as in ``keep_greatest``.
    """
    typed = valid_events(raw, window)
    return keep_greatest(typed, EVENT_KEY, EVENT_ORDER, near).select(*typed.columns)


def typed_subscriptions(raw: DataFrame, keep_raw_end: bool = False) -> DataFrame:
    """Raw subscription versions with every cleaned column computed."""
    extra = [F.col("end_date").alias("raw_end_date")] if keep_raw_end else []
    return raw.select(
        "subscription_id",
        "user_id",
        "plan_id",
        parse_number(F.col("price")).alias("price"),
        "status",
        normalise_currency(F.col("currency")).alias("currency"),
        parse_date(F.col("start_date")).alias("start_date"),
        parse_timestamp(F.col("created_at")).alias("created_at"),
        written_date(F.col("created_at")).alias("event_date"),
        F.coalesce(parse_date(F.col("end_date")), F.lit(OPEN_END)).alias("end_date"),
        *extra,
    )


def clean_subscriptions(raw: DataFrame, window: DateWindow | None = None, keep_raw_end: bool = False) -> DataFrame:
    """Typed, deduplicated subscription versions created in ``window``.

    An end date that is missing or not a YYYY-MM-DD date means open-ended
    (9999-12-31). One row per (subscription_id, user_id, status, created_at).
    With ``keep_raw_end`` the surviving row's end date text is kept as
    ``raw_end_date`` (it breaks ties last, so a written value beats NULL).
    """
    typed = typed_subscriptions(raw, keep_raw_end).where(
        written_day_in_window(F.col("created_at"), window)
        & F.col("subscription_id").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("created_at").isNotNull()
    )
    order = ["plan_id", "price", "currency", "start_date", "event_date", "end_date"]
    if keep_raw_end:
        order.append("raw_end_date")
    return keep_greatest(typed, SUBSCRIPTION_KEY, order).select(*typed.columns)


def typed_spend(raw: DataFrame) -> DataFrame:
    return raw.select(
        parse_date(F.col("date")).alias("spend_date"),
        F.trim("channel").alias("channel"),
        parse_number(F.col("spend")).alias("spend"),
    )


def clean_spend(
    raw: DataFrame, window: DateWindow | None = None, run_date: dt.date | str | None = None
) -> DataFrame:
    """One typed spend row per day and channel dated in ``window``.

    Repeated keys are not summed: the largest spend wins, so a credit note
    loses to its positive line. ``event_date`` stamps the run date (today
    when not given).
    """
    typed = typed_spend(raw).where(
        F.col("spend_date").isNotNull()
        & F.col("channel").isNotNull()
        & F.col("spend").isNotNull()
        & in_window(F.col("spend_date"), window)
    )
    stamp = F.current_date() if run_date is None else F.lit(run_date).cast("date")
    return keep_greatest(typed, SPEND_KEY, ["spend"]).select(
        "spend_date", "channel", "spend", stamp.alias("event_date")
    )


def clean_rates(raw: DataFrame) -> DataFrame:
    """The rate table typed: date and rate parsed, every row kept, currencies as written."""
    return raw.select(
        parse_date(F.col("date")).alias("date"),
        "from_currency",
        "to_currency",
        parse_number(F.col("rate")).alias("rate"),
    )
