"""Late events and backfills correct stored days, however the work is split into runs."""

import datetime as dt

from helpers import ev, raw_events, raw_rates, raw_spend, raw_subscriptions

from subpulse.functions.dates import DateWindow
from subpulse.operators import cleaning, revenue
from subpulse.plans import  jobs
from subpulse.sources.readers import read_table

D = dt.date
JANUARY = DateWindow("2026-01-01", 11)


def buy(eid, user, day, amount, **kw):
    return ev(eid, user, "purchase", f"2026-01-{day:02}T10:00:00Z", amount=str(amount), currency="EUR", **kw)


def values(spark, wh):
    return {(r.user_id, r.event_date.day): (r.channel, r.ltv) for r in jobs.stored_ltv(spark, wh).collect()}


def test_rerun_of_an_earlier_window_reaches_all_later_days(spark, scratch):
    """A late purchase of a user unknown until then, and one of a user with later purchases."""
    wh, none = jobs.Warehouse(scratch), raw_rates(spark, [])
    channels = spark.createDataFrame([("a", "ads")], "user_id string, channel string")

    def run(window, *rows):
        events = cleaning.clean_events(raw_events(spark, list(rows)), window)
        jobs.run_ltv(spark, revenue.amounts_to_euros(events, cleaning.clean_rates(none)), channels, wh, window)

    run(DateWindow("2026-01-01", 9), buy("1", "a", 2, 10), buy("2", "a", 8, 1))
    for _ in range(2):  # the repeat changes nothing
        run(DateWindow("2026-01-03", 1), buy("3", "b", 3, 5), buy("4", "a", 4, 2))
    run(DateWindow("2026-01-11", 1))
    expected = {("a", d): ("ads", 10.0 + 2 * (d >= 4) + (d >= 8)) for d in range(2, 13)}
    expected |= {("b", d): ("unknown", 5.0) for d in range(3, 13)}
    assert values(spark, wh) == expected


def feeds(spark):
    """Made-up feeds in which early days change what later days hold."""
    events = [
        buy("p1", "a", 9, 30, tax="5"),
        ev("s1", "a", "signup", "2026-01-03T09:00:00Z", acquisition_channel="ads"),
        ev("s2", "a", "signup", "2026-01-08T09:00:00Z", acquisition_channel="mail"),
        ev("v1", "b", "page_view", "2026-01-02T09:00:00Z"),
        ev("s3", "b", "signup", "2026-01-09T09:00:00Z", acquisition_channel="mail"),
        buy("p2", "b", 4, 7),
        ev("r1", "b", "refund", "2026-01-10T10:00:00Z", amount="2", currency="EUR"),
        # One purchase written with two offsets: its dates lie on both sides of a border of ranges.
        ev("p3", "c", "purchase", "2026-01-06T23:30:00-01:00", amount="4", currency="EUR"),
        ev("p3", "c", "purchase", "2026-01-07T00:30:00Z", amount="4", currency="EUR"),
    ]
    version = {"subscription_id": "x", "user_id": "a", "plan_id": "basic", "price": "9", "status": "active", "currency": "EUR"}
    versions = [version | {"start_date": "2026-01-02", "created_at": f"2026-01-{d:02}T08:00:00Z"} for d in (2, 8)]
    spend = [(f"2026-01-{d:02}", c, "12") for d in range(1, 13) for c in ("ads", "mail")]
    return {"app_events": raw_events(spark, events), "subscriptions": raw_subscriptions(spark, versions), "marketing_spend": raw_spend(spark, spend), "currency_rates": raw_rates(spark, [("2026-01-01", "USD", "EUR", "0.9")])}
