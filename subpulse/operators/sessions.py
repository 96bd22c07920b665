"""Visits: runs of a user's events without a long silence in between.

Events are first grouped within each user's day, then the few resulting pieces are joined across
midnight. So a user who sends events around the clock is spread over tasks by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subpulse.functions.parsing import utc_date
from subpulse.operators.revenue import PURCHASE


def _numbered(rows: DataFrame, keys: list[str], start: str, end: str, minutes: int) -> DataFrame:
    """Number the runs of ``rows`` in which each starts at most ``minutes`` after the one before ends."""
    ordered = Window.partitionBy(*keys).orderBy(start, end)
    silence = F.unix_micros(start) - F.unix_micros(F.lag(end).over(ordered))
    begins = F.when(silence <= minutes * 60_000_000, 0).otherwise(1)
    # The running sum takes rows of one instant together, so their order doesn't matter.
    return rows.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(ordered))


def user_sessions(events: DataFrame, minutes: int = 30) -> DataFrame:
    """One row per visit with its span, numbers of events and purchases, and entry and exit page."""
    paged: Column = F.when(F.col("page").isNotNull(), F.struct("o_ts", "page"))
    rows = events.select("user_id", "o_ts", utc_date(F.col("o_ts")).alias("day"), F.lit(1).alias("n"), (F.col("event_type") == PURCHASE).cast("int").alias("bought"), paged.alias("paged"))
    pieces = _numbered(rows, ["user_id", "day"], "o_ts", "o_ts", minutes).groupBy("user_id", "day", "visit").agg(
        F.min("o_ts").alias("first"), F.max("o_ts").alias("last"), F.sum("n").alias("n"), F.sum("bought").alias("bought"), F.min("paged").alias("entry"), F.max("paged").alias("exit")
    )
    return _numbered(pieces.drop("visit"), ["user_id"], "first", "last", minutes).groupBy("user_id", "visit").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("n").alias("n_events"),
        F.coalesce(F.sum("bought"), F.lit(0)).alias("n_purchases"),
        F.min("entry")["page"].alias("entry_page"),
        F.max("exit")["page"].alias("exit_page"),
    ).drop("visit")
