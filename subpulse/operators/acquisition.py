"""Unit economics: acquisition cost, lifetime value and their ratio.

Per-user revenue is aggregated per (user, day) before it meets the channel
lookup, and the cumulative LTV is generated per user from that daily series,
so no step shuffles raw events more than once or holds more than one user's
days in a task's window buffer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subpulse.functions.dates import DateWindow, in_window, month_start
from subpulse.functions.money import divide_or_null, ratio_half_up, to_decimal
from subpulse.operators.engagement import signups
from subpulse.operators.revenue import net_contribution

UNKNOWN = "unknown"


def new_user_counts(events: DataFrame, dau: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """New users per (event_date, signup channel).

    Every new-user row of the active-user table joins every signup row of the
    same user, so a user with two signups counts twice. Both sides hold at
    most a few rows per user, so the join on user_id is skew-free.
    """
    sign = signups(events, window).select("user_id", "channel")
    new = dau.where((F.col("is_new_user") == 1) & in_window(F.col("event_date"), window)).select("user_id", "event_date")
    return new.join(sign, "user_id").groupBy("event_date", "channel").agg(F.count(F.lit(1)).alias("new_user_count"))


def cac_by_channel(spend: DataFrame, events: DataFrame, dau: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Spend per new user, one row per spend row (day and channel).

    Negative spend counts as zero. With no new users the count and the cost
    are NULL. Channels are compared exactly, so signups on channels without
    spend do not appear (see ``channels_without_spend``).
    """
    return cost_per_new_user(spend, new_user_counts(events, dau, window), window)


def cost_per_new_user(spend: DataFrame, counts: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """The CAC rows of ``spend``, given the new users per (event_date, channel)."""
    rows = spend.where(in_window(F.col("spend_date"), window)).select(
        F.col("spend_date").alias("event_date"),
        "channel",
        F.when(F.col("spend") < 0, F.lit(0.0)).otherwise(F.col("spend")).alias("spend"),
    )
    joined = rows.join(counts, ["event_date", "channel"], "left")
    return joined.select(
        "event_date",
        "channel",
        "new_user_count",
        "spend",
        F.when(F.col("new_user_count") > 0, to_decimal(F.col("spend") / F.col("new_user_count"), 12, 4)).alias("cac"),
    )


def channels_without_spend(spend: DataFrame, events: DataFrame, dau: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """New-user counts whose (day, channel) has no spend row, which CAC drops."""
    counts = new_user_counts(events, dau, window)
    keys = spend.where(in_window(F.col("spend_date"), window)).select(
        F.col("spend_date").alias("event_date"), "channel"
    )
    return counts.join(keys, ["event_date", "channel"], "left_anti").select("event_date", "channel", "new_user_count")


def user_daily_revenue(amounts: DataFrame, channels: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Net euro revenue per user and day (NULL tax as zero) with the signup channel.

    ``channels`` maps user_id to the earliest signup's channel over all
    history; users without a signup get ``unknown``.
    """
    daily = (
        amounts.where(in_window(F.col("event_date"), window))
        .groupBy("user_id", "event_date")
        .agg(F.coalesce(F.sum(net_contribution(True)), F.lit(0).cast("decimal(23,2)")).alias("revenue"))
    )
    return daily.join(channels, "user_id", "left").select(
        "user_id",
        F.coalesce("channel", F.lit(UNKNOWN)).alias("channel"),
        "event_date",
        F.col("revenue").cast("double").alias("ltv"),
    )


def opening_balance(previous: DataFrame, start: dt.date) -> DataFrame:
    """Each user's stored LTV and channel from their latest row before ``start``."""
    before = previous.where(F.col("event_date") < F.lit(start))
    last = before.groupBy("user_id").agg(
        F.max_by(F.struct("channel", "ltv"), F.col("event_date")).alias("v"), F.max("event_date").alias("as_of")
    )
    return last.select("user_id", F.col("v.channel").alias("channel"), F.col("v.ltv").alias("ltv"), "as_of")


def ltv_per_user(
    amounts: DataFrame,
    channels: DataFrame,
    window: DateWindow,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Cumulative LTV per user and day, from the first revenue day to the window's end.

    With ``previous`` (the stored table) each user starts from their latest
    stored row before the window, so consecutive runs equal one run over all
    days. Sums are kept in decimal and turned into doubles last, so they are
    exact to the cent. The channel is the earliest signup's; a stored
    ``unknown`` is replaced once a signup exists.
    """
    daily = (
        amounts.where(in_window(F.col("event_date"), window))
        .groupBy("user_id", "event_date")
        .agg(F.coalesce(F.sum(net_contribution(True)), F.lit(0).cast("decimal(23,2)")).alias("revenue"))
        .withColumn("stored_channel", F.lit(None).cast("string"))
    )
    if previous is not None:
        opening = opening_balance(previous, window.start).select(
            "user_id",
            F.lit(window.start).alias("event_date"),
            F.col("ltv").cast("decimal(23,2)").alias("revenue"),
            F.col("channel").alias("stored_channel"),
        )
        daily = (
            daily.unionByName(opening)
            .groupBy("user_id", "event_date")
            .agg(F.sum("revenue").alias("revenue"), F.max("stored_channel").alias("stored_channel"))
        )
    by_user = Window.partitionBy("user_id").orderBy("event_date")
    running = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = daily.select(
        "user_id",
        "event_date",
        F.sum("revenue").over(running).alias("ltv"),
        F.max("stored_channel").over(by_user.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(
            "stored_channel"
        ),
        F.coalesce(F.date_sub(F.lead("event_date").over(by_user), 1), F.lit(window.end)).alias("until"),
    )
    days = spans.select(
        "user_id",
        F.explode(F.sequence("event_date", "until", F.expr("interval 1 day"))).alias("event_date"),
        "ltv",
        "stored_channel",
    )
    stored = F.when(F.col("stored_channel") != UNKNOWN, F.col("stored_channel"))
    return days.join(channels, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("channel"), stored, F.lit(UNKNOWN)).alias("channel"),
        "event_date",
        F.col("ltv").cast("double").alias("ltv"),
    )


def ltv_cac_ratio(ltv: DataFrame, cac: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Per day and channel: the channel's total LTV divided by its per-user CAC.

    The division mirrors the documented metric (a channel total over a
    per-user cost). Totals and ratios are exact decimals rounded half up.
    """
    totals = (
        ltv.where(in_window(F.col("event_date"), window))
        .groupBy("event_date", "channel")
        .agg(F.sum(F.col("ltv").cast("decimal(20,2)")).cast("decimal(20,4)").alias("total_ltv"))
    )
    joined = totals.join(cac.select("event_date", "channel", "cac"), ["event_date", "channel"], "left")
    scaled_ltv = (F.col("total_ltv") * 10000).cast("decimal(38,0)")
    scaled_cac = (F.col("cac") * 10000).cast("decimal(38,0)")
    return joined.select(
        "event_date",
        "channel",
        "total_ltv",
        "cac",
        ratio_half_up(scaled_ltv, scaled_cac, 20, 2).alias("ltv_cac_ratio"),
    )


def blended_cac(spend: DataFrame, first: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Monthly paid spend (negatives as zero) over users first seen that month."""
    monthly_spend = (
        spend.where(in_window(F.col("spend_date"), window))
        .groupBy(month_start(F.col("spend_date")).alias("month"))
        .agg(F.sum(F.when(F.col("spend") < 0, 0.0).otherwise(F.col("spend"))).alias("spend"))
    )
    monthly_users = (
        first.where(in_window(F.col("first_event_date"), window))
        .groupBy(month_start(F.col("first_event_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    joined = monthly_spend.join(monthly_users, "month", "full")
    return joined.select(
        "month",
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
        divide_or_null(F.coalesce("spend", F.lit(0.0)), F.coalesce("new_users", F.lit(0))).alias("blended_cac"),
    )


def channel_span_economics(
    spend: DataFrame, channels: DataFrame, ltv: DataFrame, window: DateWindow | None = None
) -> DataFrame:
    """Per channel over the whole span: users, spend, CAC, value per user and their ratio."""
    latest = ltv.groupBy("user_id").agg(F.max_by("ltv", "event_date").alias("latest_ltv"))
    users = (
        channels.join(latest, "user_id", "left")
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum(F.coalesce(F.col("latest_ltv").cast("decimal(20,2)"), F.lit(0).cast("decimal(20,2)"))).alias("total_ltv"),
        )
    )
    paid = (
        spend.where(in_window(F.col("spend_date"), window))
        .groupBy("channel")
        .agg(F.sum(F.when(F.col("spend") < 0, 0.0).otherwise(F.col("spend"))).alias("spend"))
    )
    joined = users.join(paid, "channel", "full")
    out = joined.select(
        "channel",
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.coalesce(F.col("total_ltv").cast("double"), F.lit(0.0)).alias("total_ltv"),
    )
    out = out.withColumn("cac", divide_or_null(F.col("spend"), F.col("users"))).withColumn(
        "ltv_per_user", divide_or_null(F.col("total_ltv"), F.col("users"))
    )
    return out.withColumn("ratio", divide_or_null(F.col("ltv_per_user"), F.col("cac")))


def payback(spend: DataFrame, first_signups: DataFrame, daily_revenue: DataFrame) -> DataFrame:
    """When each month's new users of a channel have earned back that month's spend on it.

    ``first_signups`` has each user's channel and signup_date, ``daily_revenue`` their revenue per day.
    Revenue is added up per cohort and day before the running total, so a window holds one
    row a day. The first day on which the total reaches the spend counts, whatever is refunded later.
    """
    cents = lambda column: to_decimal(column, 23, 2)
    paid = (
        spend.groupBy(month_start(F.col("spend_date")).alias("cohort_month"), "channel")
        .agg(F.sum(F.greatest("spend", F.lit(0.0))).alias("spend"))
        .where("spend > 0")
    )
    users = first_signups.select("user_id", "channel", month_start(F.col("signup_date")).alias("cohort_month"))
    sizes = users.groupBy("cohort_month", "channel").agg(F.count(F.lit(1)).alias("users"))
    per_day = users.join(daily_revenue.select("user_id", "event_date", cents(F.col("ltv")).alias("revenue")), "user_id").groupBy("cohort_month", "channel", "event_date").agg(F.sum("revenue").alias("revenue"))
    until = Window.partitionBy("cohort_month", "channel").orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_day.withColumn("total", F.sum("revenue").over(until)).join(paid, ["cohort_month", "channel"])
    earned = running.groupBy("cohort_month", "channel").agg(
        F.sum("revenue").cast("double").alias("revenue"),
        F.min(F.when(F.col("total") >= cents(F.col("spend")), F.col("event_date"))).alias("payback_date"),
    )
    joined = paid.join(sizes, ["cohort_month", "channel"], "left").join(earned, ["cohort_month", "channel"], "left")
    return joined.select(
        "cohort_month",
        "channel",
        F.coalesce("users", F.lit(0)).alias("users"),
        "spend",
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        "payback_date",
        F.datediff("payback_date", "cohort_month").alias("payback_days"),
    )


def arpdau(counts: DataFrame, daily_revenue: DataFrame) -> DataFrame:
    """Average net revenue per daily active user."""
    revenue = daily_revenue.groupBy("event_date").agg(F.sum(F.col("ltv").cast("decimal(23,2)")).alias("net"))
    joined = counts.select("event_date", "active_users").join(revenue, "event_date", "left")
    return joined.select(
        "event_date",
        "active_users",
        F.coalesce(F.col("net").cast("double"), F.lit(0.0)).alias("net_revenue"),
    ).withColumn("arpdau", divide_or_null(F.col("net_revenue"), F.col("active_users")))


def user_profiles(
    events: DataFrame, channels: DataFrame, daily_revenue: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """One row per user: activity span, channel, purchases, revenue and subscription status."""
    activity = events.groupBy("user_id").agg(
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("event_date").alias("n_active_days"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("n_purchases"),
    )
    revenue = daily_revenue.groupBy("user_id").agg(F.sum(F.col("ltv").cast("decimal(23,2)")).alias("net"))
    status = subscriptions.groupBy("user_id").agg(
        F.max_by("status", F.struct("created_at", "status")).alias("subscription_status")
    )
    joined = activity.join(channels, "user_id", "left").join(revenue, "user_id", "left").join(status, "user_id", "left")
    return joined.select(
        "user_id",
        "first_event_date",
        "last_event_date",
        "n_events",
        "n_active_days",
        F.coalesce("channel", F.lit(UNKNOWN)).alias("channel"),
        "n_purchases",
        F.coalesce(F.col("net").cast("double"), F.lit(0.0)).alias("net_revenue"),
        "subscription_status",
    )
