"""Incremental jobs: refresh one date window of the stored tables.

A scheduler calls these once per window. Each job reads what it needs from
the bronze feeds and the stored tables, recomputes only the partitions its
window can change and replaces exactly those partitions, so

* rerunning a window changes nothing (replace, never append),
* a job that stops before its commit leaves the stored table as it was
  (Spark stages the files of a dynamic partition overwrite and swaps the
  partitions in only when the job commits),
* consecutive overlapping windows equal one run over all days.

Tables live under a warehouse root on shared storage. A job that reads and
rewrites the same table first checkpoints its result to the session's
checkpoint folder, which cuts the lineage to the files it replaces.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.functions.dates import DateWindow, in_window, parse_day
from subpulse.operators import acquisition, cleaning, engagement, revenue, subscriptions
from subpulse.sources import schemas
from subpulse.sources.readers import path_exists, read_or_empty, read_partitions, read_previous, read_table, stored_partitions
from subpulse.sources.storage import replace_days, replace_partitions, replace_state, replace_window, require_unique, shared_folder, stage, upsert, write_table


SHORT_RUN_DAYS = 7


def fresh_warehouse(spark: SparkSession, label: str = "warehouse") -> "Warehouse":
    """A new, empty warehouse folder under the shared checkpoint directory."""
    return Warehouse(f"{shared_folder(spark)}/subpulse-{label}-{uuid.uuid4().hex[:12]}")


@dataclass(frozen=True)
class Warehouse:
    """Locations of the stored tables under one root folder."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    @property
    def events(self) -> str:
        return self.path("silver/events")

    @property
    def arrived(self) -> str:
        return self.path("silver/arrived_events")

    @property
    def first_dates(self) -> str:
        return self.path("intermediate/first_date_changes")

    @property
    def amounts(self) -> str:
        return self.path("intermediate/amounts_to_euros")

    @property
    def first_seen(self) -> str:
        return self.path("intermediate/users_first_event")

    @property
    def dau(self) -> str:
        return self.path("gold/daily_active_users")

    @property
    def net(self) -> str:
        return self.path("gold/daily_revenue_net")

    @property
    def ltv(self) -> str:
        return self.path("gold/ltv_per_user")

    @property
    def ledger(self) -> str:
        return self.path("gold/mrr_daily")

    @property
    def subscriptions(self) -> str:
        return self.path("silver/subscriptions")

    @property
    def retention(self) -> str:
        return self.path("gold/weekly_cohort_retention")

    @property
    def cac(self) -> str:
        return self.path("gold/cac_by_channel")

    @property
    def gross(self) -> str:
        return self.path("gold/daily_revenue_gross")

    @property
    def ltv_cac(self) -> str:
        return self.path("gold/ltv_cac_ratio")


# --- silver ---------------------------------------------------------------

def refresh_events(spark: SparkSession, raw_events: DataFrame, wh: Warehouse, window: DateWindow) -> None:
    """Clean the window's raw events and replace the window's silver partitions.

    One event can be written with dates a day apart, depending on its offset. So
    one more day on each side is cleaned, and only one of such rows is kept. Long windows are dealt
    by time, which saves a shuffle; for a few days, reading the feed twice would cost more.
    """
    by_time = len(window.days()) > SHORT_RUN_DAYS
    events = cleaning.clean_events(raw_events, window.shift(1, 1), near="o_ts" if by_time else None)
    replace_window(events, wh.events, "event_date", window, gathered=by_time)


def stored_events(spark: SparkSession, wh: Warehouse, window: DateWindow | None = None, merge_schema: bool = False) -> DataFrame:
    """Silver events, pruned to the window's partitions when one is given."""
    df = read_or_empty(spark, wh.events, schemas.CLEAN_EVENTS, merge_schema)
    return df.where(in_window(F.col("event_date"), window))


# --- revenue --------------------------------------------------------------

def refresh_net_revenue(
    spark: SparkSession, raw_events: DataFrame, rates: DataFrame, wh: Warehouse, window: DateWindow
) -> None:
    """One scheduled run: clean, convert and refresh net revenue for ``window``.

    Offsets can move an event's UTC day one day away from its written day,
    so the run reads one extra day on each side, keeps only UTC days inside
    the window and replaces just those partitions of the net revenue table.
    """
    wide = window.shift(1, 1)
    # The window's cleaned events feed three writes; keep them for the run
    # instead of repeating the parse and the deduplication shuffle each time.
    events = cleaning.clean_events(raw_events, wide).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        replace_window(events, wh.events, "event_date", window)
        amounts = revenue.amounts_to_euros(events, rates, wide)
        replace_window(amounts, wh.amounts, "event_date", window)
        net = revenue.net_revenue(amounts, wide)
        replace_window(net, wh.net, "date_day", window)
    finally:
        events.unpersist()


# --- activity -------------------------------------------------------------

def refresh_activity(spark: SparkSession, wh: Warehouse, window: DateWindow) -> list[dt.date]:
    """Refresh first-seen dates and the daily active user table for ``window``.

    Expects the window's silver events to be stored already. First-seen keeps
    the minimum of the stored and the new date. When a backfill moves a
    user's first day earlier, every stored active-user row of that user
    carries a stale first date (and the old first day a stale new-user flag),
    so the partitions holding such rows are recomputed along with the window.
    The list of affected dates is bounded by the number of days, never by
    the number of users. Returns the dates that were recomputed.
    """
    events = stored_events(spark, wh, window)
    previous = read_previous(spark, wh.first_seen, schemas.FIRST_SEEN)
    first = stage(engagement.first_seen(events, window, previous), "job")
    moved = (
        previous.join(first.withColumnRenamed("first_event_date", "new_date"), "user_id")
        .where(F.col("new_date") < F.col("first_event_date"))
        .select("user_id")
    )
    stale_dates = []
    if path_exists(spark, wh.dau):
        stale_dates = [
            r.event_date
            for r in read_table(spark, wh.dau).join(moved, "user_id", "left_semi").select("event_date").distinct().collect()
        ]
    replace_state(first, wh.first_seen, "user_id")
    dates = sorted(set(window.days()) | set(stale_dates))
    source = stored_events(spark, wh).where(F.col("event_date").isin(dates))
    dau = engagement.daily_active_users(source, read_table(spark, wh.first_seen))
    replace_partitions(dau, wh.dau, "event_date")
    return dates


def refresh_first_seen(spark: SparkSession, events: DataFrame, wh: Warehouse, window: DateWindow) -> None:
    """Fold one window of events into the stored first-seen table (minimum date per user)."""
    previous = read_previous(spark, wh.first_seen, schemas.FIRST_SEEN)
    replace_state(engagement.first_seen(events, window, previous), wh.first_seen, "user_id")


# --- retention ------------------------------------------------------------

def refresh_retention(spark: SparkSession, wh: Warehouse, window: DateWindow, max_weeks: int = 4) -> None:
    """Rewrite every cohort week whose cells events dated in ``window`` can change.

    Events of a day count for signups up to ``7 * max_weeks`` days earlier,
    so all cohort weeks holding such signup days are recomputed whole, from
    the stored silver events of those weeks and their horizon. Whole weeks
    are written, never a partial week over a complete row.
    """
    horizon = 7 * max_weeks
    first_signup = window.start - dt.timedelta(days=horizon)
    monday = first_signup - dt.timedelta(days=first_signup.weekday())
    last_monday = window.end - dt.timedelta(days=window.end.weekday())
    span = DateWindow.between(monday, last_monday + dt.timedelta(days=6 + horizon))
    weeks = []
    while monday <= last_monday:
        weeks.append(monday)
        monday += dt.timedelta(days=7)
    events = read_partitions(spark, wh.events, schemas.CLEAN_EVENTS, "event_date", span.days())
    cohorts = engagement.cohort_retention(events, None, max_weeks).where(F.col("cohort_week").isin(weeks))
    replace_partitions(cohorts, wh.retention, "cohort_week")


# --- lifetime value -------------------------------------------------------

def run_ltv(
    spark: SparkSession,
    amounts: DataFrame,
    channels: DataFrame,
    wh: Warehouse,
    window: DateWindow,
    full_refresh: bool = False,
    replace: bool = False,
) -> DataFrame:
    """One LTV run: opening balances, then a merge by (user_id, event_date).

    Every known user has a row on each stored day, so opening balances are read
    from one partition: the latest stored day before the window. Where later days
    are stored already, what the run changes is added to them, too; ``amounts`` need
    only hold the window's rows. With ``full_refresh`` the stored state is ignored and
    the table is replaced. With ``replace`` the run's rows take the place of all rows
    stored for the window; this also drops rows of events that were since corrected.
    Returns the rows the run produced.
    """
    if full_refresh:
        incoming = stage(acquisition.ltv_per_user(amounts, channels, window), "job")
        write_table(incoming, wh.ltv, partition_by="event_date")
        return incoming
    incoming = stage(acquisition.ltv_per_user(amounts, channels, window, _opening_source(spark, wh, window)), "job")
    later = [dt.date.fromisoformat(day) for day in stored_partitions(spark, wh.ltv, "event_date") if day > str(window.end)]
    changes = stage(balance_changes(spark, incoming, wh, window.end), "balance-changes") if later else None
    if replace:
        replace_window(incoming, wh.ltv, "event_date", window)
    else:
        merge_ltv(spark, incoming, wh)
    if later:
        carry_forward(spark, changes, wh, later)
    return incoming


def balance_changes(spark: SparkSession, incoming: DataFrame, wh: Warehouse, day: dt.date) -> DataFrame:
    """Users whose balance or channel on ``day`` differs from the stored one, and by how much."""
    of_day = F.col("event_date") == F.lit(day)
    before = stored_ltv(spark, wh).where(of_day).select("user_id", F.col("channel").alias("old_channel"), F.col("ltv").alias("old_ltv"))
    cents = lambda c: F.coalesce(F.col(c), F.lit(0.0)).cast("decimal(23,2)")
    both = incoming.where(of_day).join(before, "user_id", "left").withColumn("added", cents("ltv") - cents("old_ltv"))
    changed = F.col("old_ltv").isNull() | (F.col("added") != 0) | (F.col("channel") != F.col("old_channel"))
    return both.where(changed).select("user_id", F.col("channel").alias("new_channel"), "added")


def carry_forward(spark: SparkSession, changes: DataFrame, wh: Warehouse, days: list[dt.date]) -> None:
    """Add changed balances to the stored rows of later days; a user new to a day gets a row there."""
    if changes.isEmpty():
        return
    later = stored_ltv(spark, wh).where(F.col("event_date").isin(days))
    cents = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(23,2)")
    corrected = later.join(changes, "user_id", "left").select(
        "user_id",
        F.coalesce("new_channel", "channel").alias("channel"),
        "event_date",
        (cents(F.col("ltv")) + cents(F.col("added"))).cast("double").alias("ltv"),
    )
    every_day = changes.withColumn("event_date", F.explode(F.array(*[F.lit(d) for d in days])))
    known = later.join(changes, "user_id", "left_semi").select("user_id", "event_date")
    added = every_day.join(known, ["user_id", "event_date"], "left_anti").select(
        "user_id", F.col("new_channel").alias("channel"), "event_date", F.col("added").cast("double").alias("ltv")
    )
    replace_partitions(stage(corrected.unionByName(added), "carried"), wh.ltv, "event_date")


def refresh_ltv_channels(spark: SparkSession, channels: DataFrame, wh: Warehouse) -> list[dt.date]:
    """Give all stored rows of the users in ``channels`` their channel; returns the days rewritten.

    A signup that proves to be a user's earliest moves the user's whole history.
    """
    stored, current = stored_ltv(spark, wh), channels.select("user_id", F.col("channel").alias("new_channel"))
    moved = stage(stored.join(current, "user_id").where("channel != new_channel").select("user_id", "new_channel", "event_date"), "moved-channels")
    days = sorted(r.event_date for r in moved.select("event_date").distinct().collect())
    if days:
        users = moved.select("user_id", "new_channel").distinct()
        rows = stored.where(F.col("event_date").isin(days)).join(users, "user_id", "left")
        rows = rows.withColumn("channel", F.coalesce("new_channel", "channel")).drop("new_channel")
        replace_partitions(stage(rows, "job"), wh.ltv, "event_date")
    return days


def refresh_ltv_cac(spark: SparkSession, wh: Warehouse, days: Iterable[dt.date]) -> None:
    """Recompute the LTV/CAC ratio of single days from the stored tables."""
    of_days = F.col("event_date").isin(sorted(set(days)))
    ratio = acquisition.ltv_cac_ratio(stored_ltv(spark, wh).where(of_days), read_table(spark, wh.cac).where(of_days))
    replace_days(ratio, wh.ltv_cac, "event_date", days)


def _opening_source(spark: SparkSession, wh: Warehouse, window: DateWindow) -> DataFrame:
    """The stored rows of the latest day before the window; normally that is the day before."""
    stored = read_previous(spark, wh.ltv, schemas.LTV)
    day = window.start - dt.timedelta(days=1)
    if not path_exists(spark, f"{wh.ltv}/event_date={day}"):
        day = stored.where(F.col("event_date") < F.lit(window.start)).agg(F.max("event_date")).first()[0]
    return stored.where(F.col("event_date") == F.lit(day).cast("date"))


def merge_ltv(spark: SparkSession, incoming: DataFrame, wh: Warehouse) -> None:
    """Merge LTV rows into the stored table by (user_id, event_date).

    Incoming rows that repeat a key are rejected. Only the date partitions that
    incoming rows touch are rewritten.
    """
    keys = ["user_id", "event_date"]
    per_day = incoming.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    ).collect()
    if any(r.n_rows != r.n_users for r in per_day):
        require_unique(incoming, keys)
    touched = read_partitions(spark, wh.ltv, schemas.LTV, "event_date", [r.event_date for r in per_day])
    # The new files are swapped in when the write commits, so it may read the partitions that it replaces.
    replace_partitions(upsert(touched, incoming, keys).select(*schemas.LTV.fieldNames()), wh.ltv, "event_date")


def stored_ltv(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_previous(spark, wh.ltv, schemas.LTV)


# --- subscriptions --------------------------------------------------------

def refresh_ledger(
    spark: SparkSession,
    subs: DataFrame,
    wh: Warehouse,
    calendar_start: str | dt.date,
    calendar_end: str | dt.date,
) -> None:
    """Expand every stored subscription version over the calendar and replace the ledger.

    Extending the calendar must re-expand older open versions too, so the
    ledger is rebuilt from all versions, partitioned by creation date.
    """
    ledger = subscriptions.mrr_ledger(subs, parse_day(calendar_start), parse_day(calendar_end))
    write_table(ledger, wh.ledger, partition_by="event_date")


# --- everything -----------------------------------------------------------

def full_build(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    wh: Warehouse,
    window: DateWindow,
    calendar: tuple[str | dt.date, str | dt.date],
    run_date: dt.date | str | None = None,
) -> DataFrame:
    """Build every layer from the raw feeds, in dependency order, then run the data tests.

    Silver events and converted amounts are written once and read back by
    every downstream model, so the raw events are parsed a single time.
    Returns the data-test summary (one row per declared test).
    """
    from subpulse.operators import quality

    replace_window(cleaning.clean_events(raw["app_events"], window), wh.events, "event_date", window)
    events = stored_events(spark, wh, window)
    subs = cleaning.clean_subscriptions(raw["subscriptions"], window)
    write_table(subs, wh.subscriptions, partition_by="event_date")
    subs = read_table(spark, wh.subscriptions)
    spend = cleaning.clean_spend(raw["marketing_spend"], window, run_date)
    write_table(spend, wh.path("silver/marketing_spend"))
    rates = cleaning.clean_rates(raw["currency_rates"])
    write_table(rates, wh.path("silver/currency_rates"))
    spend = read_table(spark, wh.path("silver/marketing_spend"))
    rates = read_table(spark, wh.path("silver/currency_rates"))

    replace_window(revenue.amounts_to_euros(events, rates, window), wh.amounts, "event_date", window)
    amounts = read_table(spark, wh.amounts).where(in_window(F.col("event_date"), window))
    first = engagement.first_seen(events, window)
    write_table(first, wh.first_seen)
    first = read_table(spark, wh.first_seen)
    channels = engagement.signup_channels(cleaning.clean_events(raw["app_events"]))

    dau = engagement.daily_active_users(events, first, window)
    replace_window(dau, wh.dau, "event_date", window)
    dau = read_table(spark, wh.dau)
    replace_window(revenue.gross_revenue(amounts, window), wh.path("gold/daily_revenue_gross"), "event_date", window)
    write_table(revenue.net_revenue(amounts, window), wh.net, partition_by="date_day")
    write_table(subscriptions.mrr_ledger(subs, *calendar, window=window), wh.ledger, partition_by="event_date")
    write_table(engagement.cohort_retention(events, window), wh.path("gold/weekly_cohort_retention"), partition_by="cohort_week")
    cac = acquisition.cac_by_channel(spend, events, dau, window)
    write_table(cac, wh.path("gold/cac_by_channel"), partition_by="event_date")
    cac = read_table(spark, wh.path("gold/cac_by_channel"))
    write_table(acquisition.ltv_per_user(amounts, channels, window), wh.ltv, partition_by="event_date")
    ltv = read_table(spark, wh.ltv)
    write_table(acquisition.ltv_cac_ratio(ltv, cac, window), wh.path("gold/ltv_cac_ratio"), partition_by="event_date")

    tables = {
        "clean_events": events,
        "clean_subscriptions": subs,
        "clean_marketing_spend": spend,
        "clean_currency_rates": rates,
        "users_first_event": first,
        "daily_active_users": dau,
        "cac_by_channel": cac,
        "ltv_per_user": ltv,
    }
    return quality.data_tests(tables, cleaning.clean_rates(raw["currency_rates"]))
