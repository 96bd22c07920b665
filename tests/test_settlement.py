"""Hand-worked cases for refunds, deferred revenue, funnels and the comparison of periods."""

import datetime as dt

from helpers import ev, raw_events, raw_rates

from subpulse.functions.dates import DateWindow
from subpulse.operators import cleaning, comparison, engagement, funnel, revenue

D = dt.date


def at(day, hour=10):
    return f"2026-01-{day:02}T{hour:02}:00:00Z"


def test_funnel_takes_any_visits_within_the_limit(spark):
    rows = [
        # Only the second visit to the prices is near enough.
        ev("1", "a", "view", at(1), page="/pricing"), ev("2", "a", "view", at(8), page="/pricing?x=1"), ev("3", "a", "view", at(9), page="/checkout"), ev("4", "a", "purchase", at(15)),
        # An hour too late for the purchase.
        ev("5", "b", "view", at(1), page="/pricing"), ev("6", "b", "view", at(2), page="/checkout"), ev("7", "b", "purchase", at(8, 11)),
        # One event can't be two steps, and the order counts.
        ev("8", "c", "view", at(3), page="/checkout"), ev("9", "c", "view", at(3), page="/pricing"), ev("10", "c", "purchase", at(4), page="/checkout"),
        ev("11", "d", "view", at(3), page="/checkout/confirm"), ev("12", "a", "signup", at(1), acquisition_channel="ads"),
    ]
    events = cleaning.clean_events(raw_events(spark, rows))
    found = funnel.funnel(events, engagement.signup_channels(events), funnel.purchase_steps(), 168).collect()
    assert {(r.channel, r.step): (r.step_name, r.users, r.conversion) for r in found} == {
        ("ads", 1): ("pricing", 1, None), ("ads", 2): ("checkout", 1, 1.0), ("ads", 3): ("purchase", 1, 1.0),
        ("unknown", 1): ("pricing", 2, None), ("unknown", 2): ("checkout", 2, 1.0), ("unknown", 3): ("purchase", 0, 0.0),
    }


def test_periods_of_equal_length_side_by_side(spark):
    buy = {"amount": "10", "currency": "EUR", "tax": "1"}
    rows = [ev("1", "a", "view", at(1)), ev("2", "a", "purchase", at(4), **buy), ev("3", "b", "view", at(5)), ev("4", "c", "purchase", at(6), **buy), ev("5", "a", "purchase", at(7), **buy), ev("6", "d", "view", at(8))]
    events = cleaning.clean_events(raw_events(spark, rows))
    amounts = revenue.amounts_to_euros(events, cleaning.clean_rates(raw_rates(spark, [])))
    spend = spark.createDataFrame([(D(2026, 1, 6), 8.0), (D(2026, 1, 7), -3.0), (D(2026, 1, 9), 5.0)], "spend_date date, spend double")
    found = comparison.compare_periods(events, revenue.gross_revenue(amounts), revenue.net_revenue(amounts), spend, DateWindow("2026-01-06", 1)).collect()
    assert {r.metric: tuple(r)[1:] for r in found} == {
        "active_users": (2.0, 2.0, 0.0),
        "new_users": (1.0, 1.0, 0.0),
        "paying_users": (2.0, 1.0, 1.0),
        "gross_revenue": (20.0, 10.0, 1.0),
        "net_revenue": (18.0, 9.0, 1.0),
        "spend": (8.0, 0.0, None),
        "blended_cac": (8.0, 0.0, None),
        "arpu": (9.0, 4.5, 1.0),
    }
