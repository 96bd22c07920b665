"""Subscription metrics: the MRR ledger, version-in-force views and movements.

Range joins of days against validity intervals are written as a clipped
``sequence`` exploded per version, never as a cross join with a filter: each
version produces exactly the days it covers, so work grows with the output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subpulse.functions.dates import DateWindow, in_window, parse_day, week_monday
from subpulse.functions.parsing import utc_date

LEDGER_COLUMNS = ["date_day", "subscription_id", "user_id", "mrr_value", "status", "event_date"]
PAYING = ("active", "past_due")

# Tie-break among versions of one subscription recorded at the same instant.
VERSION_ORDER = ["created_at", "user_id", "status", "plan_id", "price", "currency", "start_date", "end_date"]


def _days_between(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last, F.expr("interval 1 day")))


def mrr_ledger(
    subscriptions: DataFrame,
    calendar_start: str | dt.date,
    calendar_end: str | dt.date,
    window: DateWindow | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """One row per subscription version and calendar day it covers, at its raw price.

    Versions without a start date or ending before they start cover nothing.
    Open versions (end 9999-12-31) run to the calendar's end. Only versions
    created in ``window`` are expanded (``None``: all versions).
    """
    lo = F.greatest(F.col("start_date"), F.lit(parse_day(calendar_start)))
    hi = F.least(F.col("end_date"), F.lit(parse_day(calendar_end)))
    rows = subscriptions.where(
        in_window(F.col("event_date"), window)
        & F.col("start_date").isNotNull()
        & (F.col("end_date") >= F.col("start_date"))
        & (lo <= hi)
    )
    return rows.select(
        _days_between(lo, hi).alias("date_day"),
        "subscription_id",
        "user_id",
        F.col("price").alias("mrr_value"),
        "status",
        "event_date",
        *extra_columns,
    )


def daily_mrr(ledger: DataFrame, statuses: Iterable[str] | None = None) -> DataFrame:
    """Ledger prices summed per calendar day, optionally for some statuses only."""
    rows = ledger if statuses is None else ledger.where(F.col("status").isin(list(statuses)))
    return rows.groupBy("date_day").agg(F.sum("mrr_value").alias("mrr"))


def mrr_by_plan(ledger: DataFrame) -> DataFrame:
    """Recurring revenue per day, plan, currency and status; currencies are never mixed."""
    return ledger.groupBy("date_day", "plan_id", "currency", "status").agg(
        F.count(F.lit(1)).alias("n_versions"), F.sum("mrr_value").alias("mrr")
    )


def _version_rank_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in VERSION_ORDER]


def latest_state(subscriptions: DataFrame) -> DataFrame:
    """Each subscription's most recently recorded version and its number of versions."""
    cols = ["subscription_id", "user_id", "plan_id", "price", "status", "currency", "start_date", "end_date", "created_at"]
    order = F.struct(*VERSION_ORDER)
    agg = subscriptions.groupBy("subscription_id").agg(
        F.max_by(F.struct(*cols[1:]), order).alias("v"), F.count(F.lit(1)).alias("n_versions")
    )
    return agg.select("subscription_id", *[F.col(f"v.{c}").alias(c) for c in cols[1:]], "n_versions")


def versions_in_force(subscriptions: DataFrame, last_day: str | dt.date) -> DataFrame:
    """Each version with the days it is the subscription's version in force.

    A version is in force from the UTC date of its creation until the day
    before the next version's creation date, the last one until ``last_day``.
    Versions superseded on their own creation day get an empty interval.
    """
    by_sub = Window.partitionBy("subscription_id").orderBy(*_version_rank_order())
    nxt = F.lead(utc_date(F.col("created_at"))).over(by_sub)
    return subscriptions.select(
        "*",
        utc_date(F.col("created_at")).alias("force_from"),
        F.coalesce(F.date_sub(nxt, 1), F.lit(parse_day(last_day))).alias("force_to"),
    )


def active_per_day(subscriptions: DataFrame, first_day: str | dt.date, last_day: str | dt.date) -> DataFrame:
    """Subscriptions in force and inside their validity interval, per day and status."""
    forced = versions_in_force(subscriptions, last_day)
    lo = F.greatest(F.col("force_from"), F.col("start_date"), F.lit(parse_day(first_day)))
    hi = F.least(F.col("force_to"), F.col("end_date"), F.lit(parse_day(last_day)))
    covered = forced.where(F.col("start_date").isNotNull() & (lo <= hi)).select(
        _days_between(lo, hi).alias("day"), "status", "subscription_id"
    )
    return covered.groupBy("day", "status").agg(F.count_distinct("subscription_id").alias("n_subscriptions"))


def _month_ends(first_month: dt.date, last_month: dt.date) -> list[dt.date]:
    ends = []
    y, m = first_month.year, first_month.month
    while (y, m) <= (last_month.year, last_month.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        ends.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return ends


def mrr_movements(subscriptions: DataFrame, first_month: str | dt.date, last_month: str | dt.date) -> DataFrame:
    """Month-end MRR per currency split into new, expansion, contraction and churn.

    A subscription's value at a month end is the price of its version in
    force then, when that version is active or past due, covers the day and
    has a price. Values stay in the version's currency.
    """
    first, last = parse_day(first_month).replace(day=1), parse_day(last_month).replace(day=1)
    prev_of_first = first - dt.timedelta(days=1)
    ends = _month_ends(prev_of_first.replace(day=1), last)
    forced = versions_in_force(subscriptions, ends[-1])
    month_ends = F.array(*[F.lit(e) for e in ends])
    valued = forced.where(
        F.col("status").isin(*PAYING) & F.col("price").isNotNull() & F.col("start_date").isNotNull()
    ).select(
        "subscription_id",
        "currency",
        "price",
        F.explode(
            F.filter(
                month_ends,
                lambda e: (e >= F.col("force_from"))
                & (e <= F.col("force_to"))
                & (e >= F.col("start_date"))
                & (e <= F.col("end_date")),
            )
        ).alias("month_end"),
    )
    valued = valued.where(F.col("price") != 0)
    this_month = valued.select(
        F.trunc("month_end", "month").alias("month"), "subscription_id", "currency", F.col("price").alias("cur"), F.lit(0.0).alias("prev")
    )
    next_month = valued.select(
        F.trunc(F.date_add("month_end", 1), "month").alias("month"),
        "subscription_id",
        "currency",
        F.lit(0.0).alias("cur"),
        F.col("price").alias("prev"),
    )
    pairs = (
        this_month.unionByName(next_month)
        .where(F.col("month").between(F.lit(first), F.lit(last)))
        .groupBy("month", "currency", "subscription_id")
        .agg(F.sum("cur").alias("cur"), F.sum("prev").alias("prev"))
    )
    both = (F.col("prev") != 0) & (F.col("cur") != 0)
    return pairs.groupBy("month", "currency").agg(
        F.sum("cur").alias("mrr"),
        F.sum(F.when((F.col("prev") == 0) & (F.col("cur") != 0), F.col("cur")).otherwise(0.0)).alias("new"),
        F.sum(F.when(both & (F.col("cur") > F.col("prev")), F.col("cur") - F.col("prev")).otherwise(0.0)).alias("expansion"),
        F.sum(F.when(both & (F.col("cur") < F.col("prev")), F.col("prev") - F.col("cur")).otherwise(0.0)).alias("contraction"),
        F.sum(F.when((F.col("prev") != 0) & (F.col("cur") == 0), F.col("prev")).otherwise(0.0)).alias("churned"),
    )


def trial_conversion(subscriptions: DataFrame) -> DataFrame:
    """Share of trials that later have an active version, by the trial's start week."""
    per_sub = subscriptions.groupBy("subscription_id").agg(
        F.min(F.when(F.col("status") == "trial", F.col("created_at"))).alias("trial_start"),
        F.max(F.when(F.col("status") == "active", F.col("created_at"))).alias("last_active"),
    )
    trials = per_sub.where(F.col("trial_start").isNotNull()).select(
        week_monday(utc_date(F.col("trial_start"))).alias("trial_week"),
        F.coalesce(F.col("last_active") >= F.col("trial_start"), F.lit(False)).alias("converted"),
    )
    return (
        trials.groupBy("trial_week")
        .agg(F.count(F.lit(1)).alias("trials"), F.count(F.when(F.col("converted"), 1)).alias("converted"))
        .withColumn("conversion_rate", F.col("converted").cast("double") / F.col("trials").cast("double"))
    )


def date_anomalies(subscriptions_with_raw_end: DataFrame) -> DataFrame:
    """Versions whose dates make them vanish from or distort the MRR ledger.

    Expects cleaned versions with their raw end date text in ``raw_end_date``.
    """
    base = ["subscription_id", "user_id", "status", "created_at", "start_date", "end_date"]
    reasons = F.array_compact(
        F.array(
            F.when(F.col("start_date").isNull(), F.lit("null_start")),
            F.when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start")),
            F.when(
                F.col("raw_end_date").isNotNull() & ~F.col("raw_end_date").rlike(r"^\d{4}-\d{2}-\d{2}$")
                | (F.col("raw_end_date").rlike(r"^\d{4}-\d{2}-\d{2}$") & F.col("raw_end_date").try_cast("date").isNull()),
                F.lit("unparsable_end"),
            ),
        )
    )
    return subscriptions_with_raw_end.select(*base, F.explode(reasons).alias("reason"))
