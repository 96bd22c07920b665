"""Reports over a small feed worked out by hand; all rows are made up for the test."""

import datetime as dt

import pytest

from helpers import ev, raw_events, raw_rates, raw_spend, raw_subscriptions
from subpulse.functions.dates import DateWindow
from subpulse.plans import reports
from subpulse.plans.layers import Period

JAN = Period(DateWindow.between("2026-01-01", "2026-01-03"), ("2026-01-01", "2026-01-03"))


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed"))
    events = [
        ev("e1", "u1", "signup", "2026-01-01T08:00:00Z", acquisition_channel="video"),
        ev("e2", "u1", "purchase", "2026-01-02T08:00:00Z", amount="12.00", currency="EUR", tax="2.00"),
        ev("e2", "u1", "purchase", "2026-01-02T08:00:00Z", amount="12.00", currency="EUR", tax="2.00"),
        ev("e3", "u2", "click", "2026-01-02T09:00:00Z"),
        ev("e4", "u1", "refund", "2026-01-03T08:00:00Z", amount="5.00", currency="EUR", refers_to_event_id="e2"),
        ev("e5", "u2", "refund", "2026-01-03T09:00:00Z", amount="1.00", currency="EUR", refers_to_event_id="none"),
    ]
    tables = {
        "app_events": raw_events(spark, events),
        "currency_rates": raw_rates(spark, [("2026-01-02", "USD", "EUR", "0.9")]),
        "marketing_spend": raw_spend(spark, [("2026-01-01", "video", "10")]),
        "subscriptions": raw_subscriptions(spark, []),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def day(n):
    return dt.date(2026, 1, n)


def test_active_and_new_users_per_day(spark, feed):
    rows = reports.dau_counts(spark, feed, JAN).select("event_date", "active_users", "new_users").collect()
    assert sorted(map(tuple, rows)) == [(day(1), 1, 1), (day(2), 2, 1), (day(3), 2, 0)]


def test_a_signup_before_the_window_still_names_the_channel(spark, feed):
    later = Period(DateWindow.between("2026-01-02", "2026-01-02"), JAN.calendar)
    rows = reports.user_daily_revenue(spark, feed, later).where("user_id = 'u1'").collect()
    assert [(r.channel, r.event_date, r.ltv) for r in rows] == [("video", day(2), 10.0)]


def test_only_refunds_without_a_purchase_are_orphans(spark, feed):
    assert [r.event_id for r in reports.orphan_refunds(spark, feed, JAN).collect()] == ["e5"]


def test_rate_days_follow_the_calendar(spark, feed):
    days = {r[0] for r in reports.missing_rate_days(spark, feed, JAN).where("from_currency = 'USD'").select("day").collect()}
    assert days == {day(1), day(3)}


def test_stored_rates_equal_their_source(spark, feed):
    assert reports.rates_equal_source_check(spark, feed, JAN).count() == 0
