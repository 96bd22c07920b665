"""Activity metrics: first-seen dates, active users, rolling counts, cohorts.

Event-level inputs are reduced to distinct (user, day) pairs before any join
on user_id. That bounds every user to one row per day, so an account that
sends a large share of all events (a monitoring bot) costs no more than any
other user once the partial aggregation has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subpulse.functions.dates import DateWindow, date_spine, in_window, week_monday
from subpulse.functions.money import ratio_half_up
from subpulse.functions.parsing import parse_timestamp, written_date
from subpulse.operators.revenue import PURCHASE, user_day_money

SIGNUP = "signup"


def user_days(events: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Distinct (user_id, event_date) pairs with any event in ``window``."""
    return events.where(in_window(F.col("event_date"), window)).select("user_id", "event_date").distinct()


def first_seen(events: DataFrame, window: DateWindow | None = None, previous: DataFrame | None = None) -> DataFrame:
    """Earliest active date per user over the window and the stored state.

    Keeping the minimum of the stored and the new date makes the table
    order-independent: a later window never moves a date later, a backfill of
    earlier days moves it earlier, and rerunning a window changes nothing.
    """
    new = (
        events.where(in_window(F.col("event_date"), window))
        .groupBy("user_id")
        .agg(F.min("event_date").alias("first_event_date"))
    )
    if previous is not None:
        new = new.unionByName(previous.select("user_id", "first_event_date")).groupBy("user_id").agg(
            F.min("first_event_date").alias("first_event_date")
        )
    return new


def daily_active_users(events: DataFrame, first: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """One row per active user and day, flagged 1 on the user's first active day."""
    days = user_days(events, window)
    joined = days.join(first.select("user_id", "first_event_date"), "user_id", "left")
    return joined.select(
        "user_id",
        "event_date",
        "first_event_date",
        F.when(F.col("event_date") == F.col("first_event_date"), 1).otherwise(0).cast("int").alias("is_new_user"),
    )


def dau_counts(dau: DataFrame) -> DataFrame:
    """Active, new and returning users per day from the user-day table."""
    return (
        dau.groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.count(F.when(F.col("is_new_user") == 1, 1)).alias("new_users"),
        )
        .withColumn("returning_users", F.col("active_users") - F.col("new_users"))
    )


def _covered_days(days: DataFrame, span: int, window: DateWindow) -> DataFrame:
    """Per day of ``window``: users with an active day in the trailing ``span`` days.

    Each user's active days a1 < a2 < ... cover the union of [a_i, a_i + span - 1];
    clipping each interval at the next active day makes a user's intervals
    disjoint, so counting covering intervals per day counts distinct users.
    The count per day is a running sum of +1/-1 interval edges, which needs
    one shuffle by user and a tiny aggregate by day instead of expanding every
    active day ``span`` times.
    """
    by_user = Window.partitionBy("user_id").orderBy("event_date")
    nxt = F.lead("event_date").over(by_user)
    last = F.least(F.date_add("event_date", span - 1), F.coalesce(F.date_sub(nxt, 1), F.lit(window.end)))
    intervals = days.select("event_date", last.alias("last_day"))
    edges = intervals.select(F.col("event_date").alias("day"), F.lit(1).alias("delta")).unionByName(
        intervals.select(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("delta"))
    )
    return edges.groupBy("day").agg(F.sum("delta").alias("delta"))


def rolling_active_users(spark: SparkSession, events: DataFrame, window: DateWindow) -> DataFrame:
    """Daily, weekly (7-day) and 28-day distinct active users for every day, with stickiness.

    Only events inside the window count, so the first days see a short history.
    """
    days = user_days(events, window)
    spine = date_spine(spark, window.start, window.end).withColumnRenamed("date_day", "day")
    out = spine
    for name, span in (("dau", 1), ("wau", 7), ("mau", 28)):
        out = out.join(_covered_days(days, span, window).withColumnRenamed("delta", name), "day", "left")
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    result = out.select(
        "day",
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(running).cast("bigint").alias(c) for c in ("dau", "wau", "mau")],
    )
    return result.withColumn(
        "stickiness", F.when(F.col("mau") > 0, F.col("dau").cast("double") / F.col("mau").cast("double"))
    )


def signups(events: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Signup rows (event type exactly ``signup``) dated in ``window``."""
    return events.where((F.col("event_type") == SIGNUP) & in_window(F.col("event_date"), window))


def earliest_signup(events: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Per user: channel and date of the earliest signup by (o_ts, event_id)."""
    order = F.struct("o_ts", "event_id")
    return signups(events, window).groupBy("user_id").agg(
        F.min_by("channel", order).alias("channel"),
        F.min_by("event_date", order).alias("signup_date"),
    )


def signup_channels(events: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Per user: the channel of the earliest signup (``user_id, channel``)."""
    return earliest_signup(events, window).select("user_id", "channel")


def _cohort_activity(events: DataFrame, window: DateWindow | None, max_weeks: int) -> tuple[DataFrame, DataFrame]:
    """Signups with their cohort week, and (cohort_week, week_number, user_id) activity."""
    cohort_signups = (
        signups(events, window)
        .select("user_id", F.col("event_date").alias("signup_date"))
        .distinct()
        .withColumn("cohort_week", week_monday(F.col("signup_date")))
    )
    horizon = 7 * max_weeks
    days = user_days(events, window).withColumnRenamed("event_date", "active_date")
    active = (
        cohort_signups.join(days, "user_id")
        .where(F.col("active_date").between(F.col("signup_date"), F.date_add("signup_date", horizon)))
        .select(
            "cohort_week",
            F.floor(F.datediff("active_date", "signup_date") / 7).cast("int").alias("week_number"),
            "user_id",
        )
    )
    return cohort_signups, active


def cohort_counts(events: DataFrame, window: DateWindow | None = None, max_weeks: int = 4) -> DataFrame:
    """Cohort size and retained users per (cohort_week, week_number) with any retained user."""
    cohort_signups, active = _cohort_activity(events, window, max_weeks)
    sizes = cohort_signups.groupBy("cohort_week").agg(F.count_distinct("user_id").alias("cohort_size"))
    retained = active.groupBy("cohort_week", "week_number").agg(
        F.count_distinct("user_id").alias("retained_users")
    )
    return retained.join(sizes, "cohort_week").select("cohort_week", "week_number", "cohort_size", "retained_users")


def cohort_retention(events: DataFrame, window: DateWindow | None = None, max_weeks: int = 4) -> DataFrame:
    """Share of each signup-week cohort active in weeks 0..max_weeks after signing up.

    Weeks count whole weeks from each user's own signup date, up to day
    ``7 * max_weeks``; a cell is NULL when nobody in the cohort was active.
    A user's days are brought together once, at most one entry per day, so
    nothing is joined and a short refresh has few steps.
    """
    days = events.where(in_window(F.col("event_date"), window)).groupBy("user_id", "event_date").agg(
        F.max(F.col("event_type") == SIGNUP).alias("signed_up")
    )
    users = days.groupBy("user_id").agg(
        F.collect_list("event_date").alias("active"),
        F.collect_list(F.when(F.col("signed_up"), F.col("event_date"))).alias("signups"),
    )
    each = users.select("user_id", "active", F.explode("signups").alias("signup_date"))
    counted = F.filter("active", lambda day: day.between(F.col("signup_date"), F.date_add("signup_date", 7 * max_weeks)))
    weeks = F.transform(counted, lambda day: F.floor(F.datediff(day, "signup_date") / 7).cast("int"))
    numbers = range(max_weeks + 1)
    members = (
        each.select("user_id", week_monday(F.col("signup_date")).alias("cohort_week"), weeks.alias("weeks"))
        .groupBy("user_id", "cohort_week")
        .agg(*[F.max(F.array_contains("weeks", k)).alias(f"r{k}") for k in numbers])
    )
    cohorts = members.groupBy("cohort_week").agg(
        F.count("user_id").alias("cohort_size"), *[F.nullif(F.count_if(f"r{k}"), F.lit(0)).alias(f"r{k}") for k in numbers]
    )
    return cohorts.select(
        "cohort_week",
        *[ratio_half_up(F.col(f"r{k}"), F.col("cohort_size"), 10, 2).alias(f"week_{k}") for k in numbers],
    )


def cohort_revenue(events: DataFrame, amounts: DataFrame, window: DateWindow | None = None, max_weeks: int = 4) -> DataFrame:
    """Net euro revenue and paying users of each signup-week cohort per week number."""
    cohort_signups = (
        signups(events, window)
        .select("user_id", F.col("event_date").alias("signup_date"))
        .distinct()
        .withColumn("cohort_week", week_monday(F.col("signup_date")))
    )
    money = user_day_money(amounts.where(in_window(F.col("event_date"), window))).withColumnRenamed(
        "event_date", "money_date"
    )
    horizon = 7 * (max_weeks + 1) - 1
    joined = (
        cohort_signups.join(money, "user_id")
        .where(F.col("money_date").between(F.col("signup_date"), F.date_add("signup_date", horizon)))
        .select(
            "cohort_week",
            F.floor(F.datediff("money_date", "signup_date") / 7).cast("int").alias("week_number"),
            "user_id",
            "net",
            "n_purchases",
        )
    )
    return joined.groupBy("cohort_week", "week_number").agg(
        F.sum("net").cast("decimal(23,2)").alias("revenue"),
        F.count_distinct(F.when(F.col("n_purchases") > 0, F.col("user_id"))).alias("paying_users"),
    )


def signup_conversion(events: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Share of signed-up users buying within 7 and 28 days, by signup week and channel."""
    first = earliest_signup(events, window)
    buys = (
        events.where((F.col("event_type") == PURCHASE) & in_window(F.col("event_date"), window))
        .select("user_id", F.col("event_date").alias("buy_date"))
        .distinct()
    )
    gap = F.datediff(F.col("buy_date"), F.col("signup_date"))
    flags = (
        first.join(buys, "user_id", "left")
        .groupBy("user_id", "channel", "signup_date")
        .agg(
            F.max(F.when(gap.between(0, 7), 1).otherwise(0)).alias("p7"),
            F.max(F.when(gap.between(0, 28), 1).otherwise(0)).alias("p28"),
        )
    )
    return (
        flags.withColumn("cohort_week", week_monday(F.col("signup_date")))
        .groupBy("cohort_week", "channel")
        .agg(
            F.count(F.lit(1)).alias("signed_up"),
            F.sum("p7").cast("bigint").alias("purchased_7d"),
            F.sum("p28").cast("bigint").alias("purchased_28d"),
        )
        .withColumn("rate_28d", F.col("purchased_28d").cast("double") / F.col("signed_up").cast("double"))
    )


def late_arrivals(raw_events: DataFrame) -> DataFrame:
    """Arrival delay per written event day, over raw rows with a valid timestamp."""
    o_ts = parse_timestamp(F.col("timestamp"))
    rows = raw_events.select(
        written_date(F.col("timestamp")).alias("event_date"),
        ((F.unix_micros("received_at") - F.unix_micros(o_ts)) / F.lit(3_600_000_000.0)).alias("delay_hours"),
    ).where(F.col("event_date").isNotNull())
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("delay_hours") > 24, 1)).alias("n_late_1d"),
        F.count(F.when(F.col("delay_hours") > 24 * 7, 1)).alias("n_late_7d"),
        F.max("delay_hours").alias("max_delay_hours"),
    )
