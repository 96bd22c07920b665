"""Approximate metrics from mergeable, bounded-memory sketches.

Distinct counts use HyperLogLog sketches, quantiles use Spark's
Greenwald-Khanna summary and top pages use a frequent-items summary. Each
sketch is built per group with partial aggregation, so a task never holds
more than a fixed-size summary per group however many rows it sees, and
sketches of small groups can be merged later (rolling windows) instead of
rescanning the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subpulse.functions.dates import DateWindow, date_spine, in_window, month_start
from subpulse.operators.revenue import PURCHASE

# log2 of the number of HLL buckets: 2^14 buckets give a relative standard
# error near 0.8%, well inside a 5% bound; small sets are counted exactly.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
TOP_PAGES_TRACKED = 4_096


def daily_user_sketches(events: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """One HLL sketch of user ids per event_date (``event_date, users``)."""
    return (
        events.where(in_window(F.col("event_date"), window))
        .groupBy("event_date")
        .agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("users"))
    )


def approx_daily_active_users(events: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Estimated distinct active users per day."""
    return daily_user_sketches(events, window).select(
        "event_date", F.hll_sketch_estimate("users").alias("active_users_estimate")
    )


def approx_rolling_active_users(spark, events: DataFrame, window: DateWindow, span: int = 28) -> DataFrame:
    """Estimated distinct users over the trailing ``span`` days, for every day of ``window``.

    Each day's sketch is sent to the ``span`` days whose window contains it
    and the sketches are unioned per day, so the events are scanned once.
    """
    sketches = daily_user_sketches(events, window)
    fanned = sketches.select(
        F.explode(F.sequence("event_date", F.date_add("event_date", span - 1), F.expr("interval 1 day"))).alias("day"),
        "users",
    ).where(in_window(F.col("day"), window))
    merged = fanned.groupBy("day").agg(F.hll_union_agg("users", True).alias("users"))
    spine = date_spine(spark, window.start, window.end).withColumnRenamed("date_day", "day")
    return spine.join(merged, "day", "left").select(
        "day", F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).cast("bigint").alias("mau_estimate")
    )


def approx_purchase_quantiles(amounts: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Daily count and approximate median, 90th and 99th percentile of purchase euros."""
    rows = amounts.where(
        (F.col("event_type") == PURCHASE)
        & F.col("amount_in_euros").isNotNull()
        & in_window(F.col("event_date"), window)
    )
    q = F.percentile_approx(F.col("amount_in_euros").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        rows.groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("n_purchases"), q.alias("q"))
        .select("event_date", "n_purchases", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def approx_top_pages(events: DataFrame, window: DateWindow | None = None, k: int = 10) -> DataFrame:
    """The ``k`` most visited pages per day from a frequent-items summary."""
    rows = events.where(F.col("page").isNotNull() & in_window(F.col("event_date"), window))
    top = rows.groupBy("event_date").agg(
        F.expr(f"approx_top_k(page, {k}, {TOP_PAGES_TRACKED})").alias("top")
    )
    return top.select("event_date", F.posexplode("top").alias("pos", "item")).select(
        "event_date",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.item").alias("page"),
        F.col("item.count").cast("bigint").alias("count_estimate"),
    )


def approx_payers_by_channel(events: DataFrame, channels: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Estimated distinct paying users per month and acquisition channel.

    Purchases are first reduced to distinct (month, user) pairs, which bounds
    every user to one row per month before the channel lookup.
    """
    payers = (
        events.where((F.col("event_type") == PURCHASE) & in_window(F.col("event_date"), window))
        .select(month_start(F.col("event_date")).alias("month"), "user_id")
        .distinct()
    )
    labelled = payers.join(channels, "user_id", "left").withColumn("channel", F.coalesce("channel", F.lit("unknown")))
    return labelled.groupBy("month", "channel").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("payers_estimate")
    )
