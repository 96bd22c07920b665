"""Ready-to-run reports over one data folder.

Each function takes a session and the folder holding the raw feeds
(``app_events``, ``subscriptions``, ``marketing_spend``, ``currency_rates``
as Parquet) and returns a lazy DataFrame over the days of ``period``, by
default the span of the sample feeds. They are the entry points a scheduler
or a notebook calls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.functions.dates import DateWindow
from subpulse.operators import acquisition, attribution, cleaning, comparison, engagement, funnel, models, quality, revenue, sessions, settlement, sketches, subscriptions
from subpulse.plans.layers import Layers, Period
from subpulse.sources.storage import stage


def _layers(spark: SparkSession, data_dir: str, period: Period, share_events: bool = True) -> Layers:
    """The model graph of one folder; ``share_events`` stores the silver events once
    for reports that read them through several models."""
    return Layers(spark, data_dir, period.window, period.calendar, share_events=share_events)


# --- bronze ---------------------------------------------------------------

def raw_events_report(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return _layers(spark, data_dir, period).raw_events


# --- silver ---------------------------------------------------------------

def clean_events(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return _layers(spark, data_dir, period, share_events=False).events


def clean_subscriptions(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return _layers(spark, data_dir, period).subscriptions


def clean_marketing_spend(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return _layers(spark, data_dir, period).spend


def clean_currency_rates(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return _layers(spark, data_dir, period).rates


# --- intermediate and marts -----------------------------------------------

def amounts_to_euros(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return _layers(spark, data_dir, period, share_events=False).amounts


def users_first_event(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return _layers(spark, data_dir, period, share_events=False).first_seen


def daily_active_users(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return _layers(spark, data_dir, period).dau


def dau_counts(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return _layers(spark, data_dir, period).dau_counts


def daily_revenue_gross(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return _layers(spark, data_dir, period, share_events=False).gross


def daily_revenue_net(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return _layers(spark, data_dir, period, share_events=False).net


def mrr_daily(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return _layers(spark, data_dir, period).ledger


def daily_mrr_total(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return _layers(spark, data_dir, period).daily_mrr


def weekly_cohort_retention(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return _layers(spark, data_dir, period).retention


def cac_by_channel(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return _layers(spark, data_dir, period).cac


def user_daily_revenue(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return _layers(spark, data_dir, period).user_revenue


def ltv_per_user(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return _layers(spark, data_dir, period).ltv


def ltv_cac_ratio(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return _layers(spark, data_dir, period).ltv_cac


def daily_kpis(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return _layers(spark, data_dir, period).daily_kpis()


def rolling_active_users(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period, share_events=False)
    return engagement.rolling_active_users(lay.spark, lay.events, lay.window)


def revenue_by_channel_daily(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return revenue.revenue_by_channel(lay.amounts, lay.channels, lay.window)


def revenue_by_currency_daily(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period, share_events=False)
    return revenue.revenue_by_currency(lay.events, lay.window)


def unconverted_revenue_report(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period, share_events=False)
    return revenue.unconverted_revenue(lay.amounts, lay.window)


def refund_rate_daily(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period, share_events=False)
    return revenue.refund_rate(lay.amounts, lay.window)


def orphan_refunds(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return revenue.orphan_refunds(lay.events, lay.window)


def arpdau_daily(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return acquisition.arpdau(lay.dau_counts, lay.user_revenue)


def mrr_by_plan_daily(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    ledger = subscriptions.mrr_ledger(lay.subscriptions, *lay.calendar, window=lay.window, extra_columns=("plan_id", "currency"))
    return subscriptions.mrr_by_plan(ledger)


def subscription_latest_state(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return subscriptions.latest_state(_layers(spark, data_dir, period).subscriptions)


def active_subscriptions_daily(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return subscriptions.active_per_day(lay.subscriptions, *lay.calendar)


def monthly_mrr_movements(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return subscriptions.mrr_movements(lay.subscriptions, *lay.calendar)


def trial_conversion_by_week(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return subscriptions.trial_conversion(_layers(spark, data_dir, period).subscriptions)


def subscription_date_anomalies(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    versions = cleaning.clean_subscriptions(lay.raw_subscriptions, lay.window, keep_raw_end=True)
    return subscriptions.date_anomalies(versions)


def cohort_retention_counts(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return engagement.cohort_counts(lay.events, lay.window)


def cohort_revenue_by_week(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return engagement.cohort_revenue(lay.events, lay.amounts, lay.window)


def signup_to_purchase_conversion(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return engagement.signup_conversion(lay.events, lay.window)


def blended_cac_monthly(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return acquisition.blended_cac(lay.spend, lay.first_seen, lay.window)


def channel_ltv_cac_span(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return acquisition.channel_span_economics(lay.spend, lay.channels, lay.ltv, lay.window)


def signup_channels_without_spend(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return acquisition.channels_without_spend(lay.spend, lay.events, lay.dau, lay.window)


def user_profile_summary(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return acquisition.user_profiles(lay.events, lay.channels, lay.user_revenue, lay.subscriptions)


def late_arrival_report(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return engagement.late_arrivals(_layers(spark, data_dir, period).raw_events)


def full_build(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    """Build every layer into a fresh warehouse folder, then return the data-test summary."""
    from subpulse.plans import jobs

    lay = _layers(spark, data_dir, period)
    raw = {
        "app_events": lay.raw_events,
        "subscriptions": lay.raw_subscriptions,
        "marketing_spend": lay.raw_spend,
        "currency_rates": lay.raw_rates,
    }
    wh = jobs.fresh_warehouse(lay.spark, "build")
    return jobs.full_build(lay.spark, raw, wh, lay.window, lay.calendar, lay.run_date)


# --- attribution and visits -------------------------------------------------

def channel_return_on_spend(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return attribution.return_on_spend(lay.events, lay.amounts, lay.spend)


def revenue_by_plan_monthly(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period, share_events=False)
    return attribution.revenue_by_plan(lay.amounts, lay.subscriptions)


def cac_payback_by_cohort(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return acquisition.payback(lay.spend, engagement.earliest_signup(lay.events), lay.user_revenue)


def user_sessions(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return sessions.user_sessions(_layers(spark, data_dir, period, share_events=False).events)


# --- models -----------------------------------------------------------------

CHURN_CUTOFF = dt.date(2026, 2, 15)
CHURN_TRAIN_CUTOFF = dt.date(2026, 1, 31)
CHURN_TRAIN_LABEL_END = dt.date(2026, 2, 28)


def subscription_churn_model(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return models.churn_scores(lay.subscriptions, lay.events, CHURN_CUTOFF, CHURN_TRAIN_CUTOFF, CHURN_TRAIN_LABEL_END)


def user_ltv_forecast(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    frame = models.ltv_frame(lay.events, lay.amounts, lay.first_seen, lay.channels)
    return models.ltv_forecast(frame, lay.calendar[1])


def daily_revenue_forecast(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return models.revenue_forecast(_layers(spark, data_dir, period, share_events=False).net)


def spend_allocation_response(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return models.spend_response(_layers(spark, data_dir, period).cac)


# --- checks ---------------------------------------------------------------

def declared_data_tests(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    tables = lay.model_tables() | {"clean_currency_rates": stage(lay.rates, "rates")}
    return quality.data_tests(tables, cleaning.clean_rates(lay.raw_rates))


def raw_event_null_keys(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return quality.raw_event_null_keys(_layers(spark, data_dir, period).raw_events)


def unique_event_id_check(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return quality.unique_event_ids(_layers(spark, data_dir, period, share_events=False).events)


def spend_key_conflicts(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return quality.spend_conflicts(_layers(spark, data_dir, period).raw_spend)


def subscription_version_conflicts(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return quality.subscription_conflicts(_layers(spark, data_dir, period).raw_subscriptions)


def cac_math_check(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return quality.check_cac(_layers(spark, data_dir, period).cac)


def ltv_reconciliation(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return quality.reconcile_ltv(lay.ltv, lay.amounts)


def week0_reconciliation(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return quality.reconcile_week0(lay.retention, lay.events)


def event_parse_failures(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    return quality.event_parse_failures(_layers(spark, data_dir, period).raw_events)


def rates_equal_source_check(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return quality.check_equal(stage(lay.rates, "rates"), cleaning.clean_rates(lay.raw_rates))


def missing_rate_days(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return quality.missing_rates(lay.rates, *lay.calendar)


# --- sketches -------------------------------------------------------------

def approx_daily_active_users(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period, share_events=False)
    return sketches.approx_daily_active_users(lay.events, lay.window)


def approx_monthly_active_users(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period, share_events=False)
    return sketches.approx_rolling_active_users(lay.spark, lay.events, lay.window, 28)


def approx_purchase_amount_quantiles(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period, share_events=False)
    return sketches.approx_purchase_quantiles(lay.amounts, lay.window)


def approx_top_pages(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period, share_events=False)
    return sketches.approx_top_pages(lay.events, lay.window)


def approx_distinct_payers_by_channel(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    lay = _layers(spark, data_dir, period)
    return sketches.approx_payers_by_channel(lay.events, lay.channels, lay.window)


def purchase_refund_ledger(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    """Each purchase with its refunds, to find money returned twice or beyond the price paid."""
    return settlement.refund_ledger(_layers(spark, data_dir, period).events)


def deferred_revenue_monthly(spark: SparkSession, data_dir: str, period: Period = Period()) -> DataFrame:
    """Subscription money billed and earned each month, and what is still owed as service."""
    latest = subscriptions.latest_state(_layers(spark, data_dir, period).subscriptions)
    return settlement.deferred_revenue(latest, *period.calendar)


def purchase_funnel(spark: SparkSession, data_dir: str, period: Period = Period(), hours: int = 168) -> DataFrame:
    """Users per channel on the way from the pricing page through checkout to a purchase."""
    lay = _layers(spark, data_dir, period, share_events=False)
    return funnel.funnel(lay.events, lay.channels, funnel.purchase_steps(), hours)


def period_comparison(spark: SparkSession, data_dir: str, days: DateWindow = DateWindow("2026-02-15", 27)) -> DataFrame:
    """Key figures of ``days`` beside those of the equally long period before."""
    lay = Layers(spark, data_dir, None)
    return comparison.compare_periods(lay.events, lay.gross, lay.net, lay.spend, days)


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"F", "DataFrame", "SparkSession"}]
