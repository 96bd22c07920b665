"""What was known about a user at the moment of an event: an as-of join, and reports built on it.

The latest fact at or before a moment is found in two steps, so that one very busy user is no single
task: within each user's day from the rows of that day, and else from the last fact of
earlier days, of which each user has one row a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subpulse.functions.dates import month_start
from subpulse.functions.money import divide_or_null
from subpulse.functions.parsing import utc_date
from subpulse.operators.acquisition import UNKNOWN
from subpulse.operators.revenue import PURCHASE

NO_PLAN = "none"


def as_of_join(rows: DataFrame, facts: DataFrame, key: str, at: str, fact: str) -> DataFrame:
    """Add ``fact`` to each row: the value of its key's latest fact at or before the row's ``at``.

    ``facts`` holds ``key``, ``at`` and a non-null ``fact``; of several at one instant the greatest
    counts. Rows without an earlier fact, or without a key, get NULL. Every row is kept, repeated ones too.
    """
    row_columns = [c for c in rows.columns if c not in (key, at)]
    both = facts.where(F.col(key).isNotNull()).select(key, at, fact).unionByName(
        rows.select(key, at, F.struct(F.lit(True).alias("given"), *row_columns).alias("row")), allowMissingColumns=True
    ).withColumn("day", utc_date(F.col(at)))
    # A row follows the facts of its instant.
    in_day = Window.partitionBy(key, "day").orderBy(at, F.col("row").isNotNull(), fact)
    near = F.last(fact, ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_day = both.groupBy(key, "day").agg(F.max(F.when(F.col(fact).isNotNull(), F.struct(at, fact))).alias("latest"))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.select(key, "day", F.max("latest").over(earlier)[fact].alias("carried"))
    found = both.withColumn(fact, near).where("row is not null").join(carried, [key, "day"], "left")
    return found.select(key, at, *[F.col("row")[c].alias(c) for c in row_columns], F.coalesce(fact, "carried").alias(fact))


def purchases(amounts: DataFrame) -> DataFrame:
    rows = amounts.where(F.col("event_type") == PURCHASE)
    return rows.select("user_id", "o_ts", month_start(F.col("event_date")).alias("month"), "amount_in_euros")


def _revenue() -> Column:
    return F.coalesce(F.sum("amount_in_euros"), F.lit(0)).cast("decimal(22,2)").alias("revenue")


def return_on_spend(events: DataFrame, amounts: DataFrame, spend: DataFrame) -> DataFrame:
    """Monthly revenue per euro of spend, each purchase credited to the channel its user last came through.

    An event with a known channel is a touch, the purchase itself included.
    """
    touches = events.where(~F.col("channel").isin(UNKNOWN, "")).select("user_id", "o_ts", F.col("channel").alias("touch"))
    credited = as_of_join(purchases(amounts), touches, "user_id", "o_ts", "touch").withColumn("channel", F.coalesce("touch", F.lit(UNKNOWN)))
    earned = credited.groupBy("month", "channel").agg(F.count(F.lit(1)).alias("n_purchases"), _revenue())
    paid = spend.groupBy(month_start(F.col("spend_date")).alias("month"), "channel").agg(F.sum(F.greatest("spend", F.lit(0.0))).alias("spend"))
    return earned.join(paid, ["month", "channel"], "full").select(
        "month",
        "channel",
        F.coalesce("n_purchases", F.lit(0)).alias("n_purchases"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
    ).withColumn("return_on_spend", divide_or_null(F.col("revenue"), F.col("spend")))


def revenue_by_plan(amounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Monthly purchases, buyers and revenue by the plan and status each buyer had when buying.

    That is the buyer's version recorded last before the purchase, over all their subscriptions.
    """
    versions = subscriptions.select("user_id", F.col("created_at").alias("o_ts"), F.struct("subscription_id", "status", "plan_id").alias("version"))
    known = as_of_join(purchases(amounts), versions, "user_id", "o_ts", "version")
    part = lambda c: F.when(F.col("version").isNull(), NO_PLAN).otherwise(F.col("version")[c]).alias(c)
    return known.select("month", part("plan_id"), part("status"), "user_id", "amount_in_euros").groupBy("month", "plan_id", "status").agg(
        F.count(F.lit(1)).alias("n_purchases"), F.count_distinct("user_id").alias("buyers"), _revenue()
    )
