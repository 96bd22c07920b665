"""Revenue in euros: conversion, daily gross and net totals, breakdowns.

Conversion joins each purchase or refund to one rate per (currency, day).
The rate table is a small daily series (days x currencies), so the planner
broadcasts it by its measured size; the event side is never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subpulse.functions.dates import DateWindow, in_window
from subpulse.functions.money import divide_or_null, to_cents
from subpulse.functions.parsing import utc_date

PURCHASE = "purchase"
REFUND = "refund"

AMOUNT_COLUMNS = [
    "event_id",
    "user_id",
    "amount",
    "channel",
    "tax",
    "currency",
    "event_type",
    "o_ts",
    "event_date",
    "rate",
    "amount_in_euros",
    "tax_in_euros",
]


def daily_rates(rates: DataFrame, target: str = "EUR") -> DataFrame:
    """One rate per (date, from_currency) into ``target``: the largest when several disagree."""
    return (
        rates.where((F.col("to_currency") == target) & F.col("date").isNotNull() & F.col("rate").isNotNull())
        .groupBy("date", "from_currency")
        .agg(F.max("rate").alias("rate"))
    )


def amounts_to_euros(
    events: DataFrame, rates: DataFrame, window: DateWindow | None = None, target: str = "EUR"
) -> DataFrame:
    """Purchases and refunds with amount and tax converted at that day's rate.

    Amounts already in ``target`` are only rounded to cents. Without a rate
    the row stays and its converted values are NULL.
    """
    money = events.where(F.col("event_type").isin(PURCHASE, REFUND) & in_window(F.col("event_date"), window))
    day_rates = daily_rates(rates, target).withColumnRenamed("date", "rate_date").withColumnRenamed(
        "from_currency", "rate_currency"
    )
    joined = money.join(
        day_rates,
        (F.col("currency") == F.col("rate_currency")) & (F.col("event_date") == F.col("rate_date")),
        "left",
    )
    native = F.col("currency") == target
    rate = F.when(native, F.lit(None).cast("double")).otherwise(F.col("rate"))

    def convert(c: str) -> Column:
        return F.when(native, to_cents(F.col(c))).otherwise(to_cents(F.col(c) * F.col("rate")))

    return joined.select(
        "event_id",
        "user_id",
        "amount",
        "channel",
        "tax",
        "currency",
        "event_type",
        "o_ts",
        "event_date",
        rate.alias("rate"),
        convert("amount").alias("amount_in_euros"),
        convert("tax").alias("tax_in_euros"),
    )


def gross_revenue(amounts: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Daily purchase total in euros, tax not deducted; days without purchases have no row."""
    return (
        amounts.where((F.col("event_type") == PURCHASE) & in_window(F.col("event_date"), window))
        .groupBy("event_date")
        .agg(F.sum("amount_in_euros").alias("gross_revenue"))
    )


def net_contribution(null_tax_as_zero: bool) -> Column:
    """Signed euro value of one amounts row: purchase less tax, minus a refund.

    With ``null_tax_as_zero`` false a purchase whose tax is unknown
    contributes nothing (NULL); with it true the tax counts as zero.
    """
    tax = F.coalesce(F.col("tax_in_euros"), F.lit(0).cast("decimal(12,2)")) if null_tax_as_zero else F.col(
        "tax_in_euros"
    )
    return (
        F.when(F.col("event_type") == PURCHASE, F.col("amount_in_euros") - tax)
        .when(F.col("event_type") == REFUND, -F.col("amount_in_euros"))
        .cast("decimal(13,2)")
    )


def net_revenue(amounts: DataFrame, window: DateWindow | None = None, null_tax_as_zero: bool = False) -> DataFrame:
    """Net euro revenue per UTC day of the event instant.

    Rows are selected by their written ``event_date``; ``event_date`` of the
    output is the largest in the group, which differs from ``date_day`` when
    an offset moved the instant across midnight.
    """
    rows = amounts.where(F.col("event_type").isin(PURCHASE, REFUND) & in_window(F.col("event_date"), window))
    return (
        rows.withColumn("date_day", utc_date(F.col("o_ts")))
        .groupBy("date_day")
        .agg(
            F.sum(net_contribution(null_tax_as_zero)).alias("net_revenue"),
            F.max("event_date").alias("event_date"),
        )
        .select("date_day", "net_revenue", "event_date")
    )


def _zero_if_null(col: Column, type_: str) -> Column:
    return F.coalesce(col, F.lit(0).cast(type_))


def user_day_money(amounts: DataFrame) -> DataFrame:
    """Per (user_id, event_date): purchase, refund and net euro sums, and purchase count.

    Aggregating per user and day first keeps one row per busy user and day,
    so a single very active account cannot skew a later join on user_id.
    """
    is_p = F.col("event_type") == PURCHASE
    is_r = F.col("event_type") == REFUND
    return amounts.groupBy("user_id", "event_date").agg(
        _zero_if_null(F.sum(F.when(is_p, F.col("amount_in_euros"))), "decimal(22,2)").alias("purchases"),
        _zero_if_null(F.sum(F.when(is_r, F.col("amount_in_euros"))), "decimal(22,2)").alias("refunds"),
        _zero_if_null(F.sum(net_contribution(True)), "decimal(23,2)").alias("net"),
        F.count(F.when(is_p, F.lit(1))).alias("n_purchases"),
    )


def revenue_by_channel(amounts: DataFrame, user_channels: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Purchases, refunds and net euros per day and the user's acquisition channel."""
    per_user = user_day_money(amounts.where(in_window(F.col("event_date"), window)))
    return (
        per_user.join(user_channels, "user_id", "left")
        .withColumn("channel", F.coalesce("channel", F.lit("unknown")))
        .groupBy("event_date", "channel")
        .agg(
            F.sum("purchases").cast("decimal(22,2)").alias("purchases"),
            F.sum("refunds").cast("decimal(22,2)").alias("refunds"),
            F.sum("net").cast("decimal(23,2)").alias("net"),
        )
    )


def revenue_by_currency(events: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Purchase and refund counts and sums per day in each original currency."""
    rows = events.where(F.col("event_type").isin(PURCHASE, REFUND) & in_window(F.col("event_date"), window))
    usable = F.col("amount").isNotNull() & ~F.isnan("amount")
    is_p = F.col("event_type") == PURCHASE
    is_r = F.col("event_type") == REFUND
    return rows.groupBy("event_date", "currency").agg(
        F.count(F.when(is_p, 1)).alias("n_purchases"),
        _zero_if_null(F.sum(F.when(is_p & usable, F.col("amount"))), "double").alias("purchase_amount"),
        F.count(F.when(is_r, 1)).alias("n_refunds"),
        _zero_if_null(F.sum(F.when(is_r & usable, F.col("amount"))), "double").alias("refund_amount"),
    )


def unconverted_revenue(amounts: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Money that conversion loses: numeric amounts whose euro value is NULL."""
    lost = amounts.where(
        in_window(F.col("event_date"), window)
        & F.col("amount").isNotNull()
        & ~F.isnan("amount")
        & F.col("amount_in_euros").isNull()
    )
    return lost.groupBy("event_date", "currency", "event_type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("amount").alias("amount_total")
    )


def refund_rate(amounts: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Daily refunds as a share of purchases, in euros and in counts."""
    rows = amounts.where(F.col("event_type").isin(PURCHASE, REFUND) & in_window(F.col("event_date"), window))
    is_p = F.col("event_type") == PURCHASE
    is_r = F.col("event_type") == REFUND
    daily = rows.groupBy("event_date").agg(
        F.count(F.when(is_p, 1)).alias("n_purchases"),
        F.count(F.when(is_r, 1)).alias("n_refunds"),
        _zero_if_null(F.sum(F.when(is_p, F.col("amount_in_euros"))), "decimal(22,2)").alias("purchases_eur"),
        _zero_if_null(F.sum(F.when(is_r, F.col("amount_in_euros"))), "decimal(22,2)").alias("refunds_eur"),
    )
    return daily.withColumn("refund_rate", divide_or_null(F.col("refunds_eur"), F.col("purchases_eur")))


def orphan_refunds(events: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Refunds whose reference is missing or names no purchase of the same user."""
    rows = events.where(in_window(F.col("event_date"), window))
    refunds = rows.where(F.col("event_type") == REFUND)
    purchases = (
        rows.where(F.col("event_type") == PURCHASE)
        .select(F.col("event_id").alias("refers_to_event_id"), "user_id")
        .distinct()
    )
    unmatched = refunds.join(purchases, ["refers_to_event_id", "user_id"], "left_anti")
    cols = ["event_id", "user_id", "refers_to_event_id", "amount", "currency", "o_ts", "event_date"]
    return unmatched.select(
        *cols,
        F.when(F.col("refers_to_event_id").isNull(), "no_reference").otherwise("unknown_purchase").alias("reason"),
    )
