"""Key figures of a period beside those of the equally long period before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subpulse.functions.dates import DateWindow
from subpulse.functions.money import divide_or_null
from subpulse.operators.revenue import PURCHASE

METRICS = ("active_users", "new_users", "paying_users", "gross_revenue", "net_revenue", "spend", "blended_cac", "arpu")


def compare_periods(events: DataFrame, gross: DataFrame, net: DataFrame, spend: DataFrame, period: DateWindow) -> DataFrame:
    """One row per metric with its value, that of the period before, and the relative change.

    The inputs must reach back to the first events, so that only users never seen before are new.
    Events are reduced to one row per user before anything is counted.
    """
    before = DateWindow(period.start - dt.timedelta(days=period.interval + 1), period.interval)
    periods = {"value": period, "previous_value": before}
    each = lambda make: F.struct(*[make(p, name).cast("double").alias(name) for name, p in periods.items()])
    total = lambda amount, day: each(lambda p, _: F.coalesce(F.sum(F.when(p.contains(F.col(day)), amount)), F.lit(0)))

    flag = lambda made: F.coalesce(F.max(made), F.lit(False))
    seen = [flag(p.contains(F.col("event_date"))).alias(f"active_{n}") for n, p in periods.items()]
    paid = [flag(p.contains(F.col("event_date")) & (F.col("event_type") == PURCHASE)).alias(f"paying_{n}") for n, p in periods.items()]
    users = events.groupBy("user_id").agg(F.min("event_date").alias("first_event_date"), *seen, *paid)
    parts = [
        users.agg(
            each(lambda _, n: F.count_if(f"active_{n}")).alias("active_users"),
            each(lambda p, _: F.count_if(p.contains(F.col("first_event_date")))).alias("new_users"),
            each(lambda _, n: F.count_if(f"paying_{n}")).alias("paying_users"),
        ),
        gross.agg(total(F.col("gross_revenue"), "event_date").alias("gross_revenue")),
        net.agg(total(F.col("net_revenue"), "date_day").alias("net_revenue")),
        spend.agg(total(F.greatest("spend", F.lit(0.0)), "spend_date").alias("spend")),
    ]
    # Four rows, each with its own metrics, become one.
    all_parts = parts[0]
    for part in parts[1:]:
        all_parts = all_parts.unionByName(part, allowMissingColumns=True)
    known = all_parts.agg(*[F.max(m).alias(m) for m in METRICS[:6]])

    def ratio(a: str, b: str) -> Column:
        return F.struct(*[divide_or_null(F.col(a)[n], F.col(b)[n]).alias(n) for n in periods])

    whole = known.withColumns({"blended_cac": ratio("spend", "new_users"), "arpu": ratio("net_revenue", "active_users")})
    rows = whole.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m)["value"].alias("value"), F.col(m)["previous_value"].alias("previous_value")) for m in METRICS])))
    return rows.withColumn("change", divide_or_null(F.col("value") - F.col("previous_value"), F.col("previous_value")))
