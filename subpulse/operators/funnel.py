"""Funnels: how many users get from one step to the next within a time limit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subpulse.functions.money import divide_or_null
from subpulse.functions.parsing import utc_date
from subpulse.operators.acquisition import UNKNOWN
from subpulse.operators.revenue import PURCHASE


def on_page(path: str) -> Column:
    """Whether an event is on the page of this path, whatever follows a question mark."""
    return F.substring_index("page", "?", 1) == path


def purchase_steps() -> dict[str, Column]:
    return {"pricing": on_page("/pricing"), "checkout": on_page("/checkout"), "purchase": F.col("event_type") == PURCHASE}


def _latest_before(moments: DataFrame, value: str) -> DataFrame:
    """Replace ``value`` by the greatest one at earlier moments of the user.

    Found within each user's day, and else from the greatest of each earlier day, so a user who sends
    events around the clock is spread over tasks by day.
    """
    in_day = Window.partitionBy("user_id", "day").orderBy("o_ts").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = moments.groupBy("user_id", "day").agg(F.max(value).alias("carried"))
    carried = per_day.withColumn("carried", F.max("carried").over(earlier))
    found = moments.withColumn(value, F.max(value).over(in_day)).join(carried, ["user_id", "day"])
    return found.withColumn(value, F.greatest(value, "carried")).drop("carried")


def funnel(events: DataFrame, channels: DataFrame, steps: Mapping[str, Column], hours: int) -> DataFrame:
    """Users per channel who reach each step, and their share of those who reached the one before.

    A user reaches a step with one event for each step up to it, each later than the one before
    and the last at most ``hours`` after the first. Each event of a step is given the latest
    start from which it can be reached; the user reaches the step if one of these is near enough.
    """
    names = list(steps)
    flags = [f"is_{i}" for i in range(len(names))]
    marked = events.select("user_id", "o_ts", *[F.coalesce(c, F.lit(False)).alias(f) for f, c in zip(flags, steps.values())])
    moments = marked.where(" or ".join(flags)).groupBy("user_id", "o_ts").agg(*[F.max(f).alias(f) for f in flags]).withColumn("day", utc_date(F.col("o_ts")))
    moments = moments.withColumn("start", F.when(F.col(flags[0]), F.col("o_ts"))).withColumn("reached", F.when(F.col(flags[0]), 1).otherwise(0))
    for i, flag in enumerate(flags[1:], 2):
        moments = _latest_before(moments, "start").withColumn("start", F.when(F.col(flag), F.col("start")))
        near = F.unix_micros("o_ts") - F.unix_micros("start") <= hours * 3_600_000_000
        moments = moments.withColumn("reached", F.when(near, i).otherwise(F.col("reached")))
    users = moments.groupBy("user_id").agg(F.max("reached").alias("reached")).where("reached > 0").join(channels, "user_id", "left")
    per_channel = users.groupBy(F.coalesce("channel", F.lit(UNKNOWN)).alias("channel")).agg(*[F.count_if(F.col("reached") > i).alias(f) for i, f in enumerate(flags)])
    rows = [
        F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("step_name"), F.col(flags[i]).alias("users"), (divide_or_null(F.col(flags[i]), F.col(flags[i - 1])) if i else F.lit(None).cast("double")).alias("conversion"))
        for i, name in enumerate(names)
    ]
    return per_channel.select("channel", F.inline(F.array(*rows)))
