"""The model graph: each layer built once from the raw feeds of one data folder.

``Layers`` wires the operators together in dependency order (raw, silver,
intermediate, marts) for one run window. Every attribute is a lazy
DataFrame; Spark only runs what the final action needs, and Catalyst prunes
columns and pushes filters down to the Parquet scans through the whole chain.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.functions.dates import DateWindow, parse_day
from subpulse.operators import acquisition, cleaning, engagement, revenue, subscriptions
from subpulse.sources.readers import read_raw
from subpulse.sources.storage import stage

# The reporting span of the sample feeds: every event day with room for
# late and offset rows on both sides, and the MRR calendar of the quarter.
REPORT_WINDOW = DateWindow("2025-12-25", 120)
REPORT_CALENDAR = (dt.date(2026, 1, 1), dt.date(2026, 3, 31))

# Up to this number, Spark writes the shares of a shuffle without sorting them in memory.
LEAST_SHARES = 200


@dataclass(frozen=True)
class Period:
    """The days a report covers: its window of events, versions and spend, and the first and last
    day of the calendar that recurring revenue and forecasts use."""

    window: DateWindow = REPORT_WINDOW
    calendar: tuple[dt.date | str, dt.date | str] = REPORT_CALENDAR


def prepare_session(spark: SparkSession) -> SparkSession:
    """Session settings the jobs rely on: UTC clock, adaptive execution, small input splits and shares, small files.

    A task sorts its share of a shuffle, so few shares would make its memory grow with the tables.
    Spark joins shares that prove small.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32m")
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
    shares = max(LEAST_SHARES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(shares))
    return spark


class Layers:
    """All models of one data folder for one window, built lazily and shared."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        window: DateWindow = REPORT_WINDOW,
        calendar: tuple[dt.date | str, dt.date | str] = REPORT_CALENDAR,
        run_date: dt.date | str | None = None,
        share_events: bool = True,
    ):
        self.spark = prepare_session(spark)
        self.share_events = share_events
        self.data_dir = data_dir
        self.window = window
        self.calendar = (parse_day(calendar[0]), parse_day(calendar[1]))
        self.run_date = run_date

    # raw feeds
    @cached_property
    def raw_events(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "app_events")

    @cached_property
    def raw_subscriptions(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "subscriptions")

    @cached_property
    def raw_spend(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "marketing_spend")

    @cached_property
    def raw_rates(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, "currency_rates")

    # silver
    @cached_property
    def events(self) -> DataFrame:
        """Cleaned events of the window.

        With ``share_events`` (the default) they are computed once and written
        as a Parquet table under the session's checkpoint folder, and every
        model reads that table. Without it, each consumer would repeat the
        parse and the deduplication shuffle over all raw events, because
        differently pruned plans cannot reuse one exchange.
        """
        clean = cleaning.clean_events(self.raw_events, self.window)
        if not self.share_events:
            return clean
        return stage(clean, "silver-events")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return cleaning.clean_subscriptions(self.raw_subscriptions, self.window)

    @cached_property
    def spend(self) -> DataFrame:
        return cleaning.clean_spend(self.raw_spend, self.window, self.run_date)

    @cached_property
    def rates(self) -> DataFrame:
        return cleaning.clean_rates(self.raw_rates)

    # intermediate
    @cached_property
    def amounts(self) -> DataFrame:
        return revenue.amounts_to_euros(self.events, self.rates, self.window)

    @cached_property
    def first_seen(self) -> DataFrame:
        return engagement.first_seen(self.events, self.window)

    @cached_property
    def channels(self) -> DataFrame:
        """Channels of all signups, also those before the window. The event type is part of the
        deduplication key, so only signups are read and shuffled."""
        return engagement.signup_channels(cleaning.clean_events(self.raw_events))

    @cached_property
    def ledger(self) -> DataFrame:
        return subscriptions.mrr_ledger(self.subscriptions, *self.calendar, window=self.window)

    # marts
    @cached_property
    def dau(self) -> DataFrame:
        return engagement.daily_active_users(self.events, self.first_seen, self.window)

    @cached_property
    def dau_counts(self) -> DataFrame:
        return engagement.dau_counts(self.dau)

    @cached_property
    def gross(self) -> DataFrame:
        return revenue.gross_revenue(self.amounts, self.window)

    @cached_property
    def net(self) -> DataFrame:
        return revenue.net_revenue(self.amounts, self.window)

    @cached_property
    def daily_mrr(self) -> DataFrame:
        return subscriptions.daily_mrr(self.ledger)

    @cached_property
    def retention(self) -> DataFrame:
        return engagement.cohort_retention(self.events, self.window)

    @cached_property
    def cac(self) -> DataFrame:
        return acquisition.cac_by_channel(self.spend, self.events, self.dau, self.window)

    @cached_property
    def user_revenue(self) -> DataFrame:
        return acquisition.user_daily_revenue(self.amounts, self.channels, self.window)

    @cached_property
    def ltv(self) -> DataFrame:
        return acquisition.ltv_per_user(self.amounts, self.channels, self.window)

    @cached_property
    def ltv_cac(self) -> DataFrame:
        return acquisition.ltv_cac_ratio(self.ltv, self.cac, self.window)

    def model_tables(self) -> dict[str, DataFrame]:
        """The tables the declared data tests read, by model name."""
        return {
            "clean_events": self.events,
            "clean_subscriptions": self.subscriptions,
            "clean_marketing_spend": self.spend,
            "clean_currency_rates": self.rates,
            "users_first_event": self.first_seen,
            "daily_active_users": self.dau,
            "cac_by_channel": self.cac,
            "ltv_per_user": self.ltv,
        }

    def daily_kpis(self) -> DataFrame:
        """One dashboard row per day of the window, with zeros or NULLs where data is missing."""
        w = self.window
        spine = self.spark.range(1).select(
            F.explode(F.sequence(F.lit(w.start), F.lit(w.end), F.expr("interval 1 day"))).alias("day")
        )
        counts = self.dau_counts.select(F.col("event_date").alias("day"), "active_users", "new_users")
        gross = self.gross.select(F.col("event_date").alias("day"), "gross_revenue")
        net = self.net.select(F.col("date_day").alias("day"), "net_revenue")
        spend = self.spend.groupBy(F.col("spend_date").alias("day")).agg(F.sum("spend").alias("spend"))
        mrr = self.daily_mrr.select(F.col("date_day").alias("day"), "mrr")
        out = spine
        for part in (counts, gross, net, spend, mrr):
            out = out.join(part, "day", "left")
        return out.select(
            "day",
            F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
            F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
            "gross_revenue",
            "net_revenue",
            "spend",
            "mrr",
        )
