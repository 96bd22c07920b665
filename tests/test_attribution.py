"""Hand-worked cases for the as-of join and what is built on it, visits and payback."""

import datetime as dt

from helpers import ev, raw_events, raw_rates
from pyspark.sql import functions as F

from subpulse.operators import acquisition, attribution, cleaning, engagement, revenue, sessions

D = dt.date


def at(day, hour=10, minute=0):
    return f"2026-01-{day:02}T{hour:02}:{minute:02}:00Z"


def test_latest_fact_at_or_before_a_moment(spark):
    facts = spark.createDataFrame([("a", 3, "old"), ("a", 5, "b"), ("a", 5, "c"), ("b", 9, "late")], "k string, d int, fact string")
    rows = spark.createDataFrame([("a", 2, 1), ("a", 4, 2), ("a", 5, 3), ("a", 5, 3), ("a", 20, 4), ("b", 8, 5), (None, 8, 6)], "k string, d int, n int")
    days = lambda df: df.withColumn("t", F.timestamp_seconds(F.col("d") * 40_000)).drop("d")
    found = attribution.as_of_join(days(rows), days(facts), "k", "t", "fact").select("n", "fact").collect()
    assert sorted(map(tuple, found), key=str) == [(1, None), (2, "old"), (3, "c"), (3, "c"), (4, "c"), (5, None), (6, None)]


def test_purchases_go_to_the_last_channel(spark):
    money = {"amount": "10", "currency": "EUR"}
    events = cleaning.clean_events(raw_events(spark, [
        ev("1", "a", "signup", at(1), acquisition_channel="ads"),
        ev("2", "a", "purchase", at(3), **money),
        ev("3", "a", "page_view", at(4), acquisition_channel="mail"),
        ev("4", "a", "purchase", at(4), **money),
        ev("5", "a", "purchase", at(5), acquisition_channel="video", **money),
        ev("6", "b", "purchase", at(5), acquisition_channel="", **money),
    ]))
    amounts = revenue.amounts_to_euros(events, cleaning.clean_rates(raw_rates(spark, [])))
    spend = spark.createDataFrame([(D(2026, 1, 1), "ads", 4.0), (D(2026, 1, 2), "ads", -9.0), (D(2026, 2, 1), "mail", 0.0)], "spend_date date, channel string, spend double")
    found = {(r.month.month, r.channel): (r.n_purchases, float(r.revenue), r.spend, r.return_on_spend) for r in attribution.return_on_spend(events, amounts, spend).collect()}
    one = (1, 10.0, 0.0, None)
    assert found == {(1, "ads"): (1, 10.0, 4.0, 2.5), (1, "mail"): one, (1, "video"): one, (1, "unknown"): one, (2, "mail"): (0, 0.0, 0.0, None)}


def test_visits_end_after_thirty_silent_minutes(spark):
    times = [(1, 23, 20), (1, 23, 50), (2, 0, 20), (2, 0, 51), (2, 0, 51)]
    rows = [ev(str(i), "a", "purchase" if i == 1 else "page_view", at(*t), page=None if i == 0 else f"/{i}") for i, t in enumerate(times)]
    found = sessions.user_sessions(cleaning.clean_events(raw_events(spark, [*rows, ev("9", "", None, at(3))]))).orderBy("session_start").collect()
    assert [(r.user_id, r.n_events, r.n_purchases, r.entry_page, r.exit_page) for r in found] == [("a", 3, 1, "/1", "/2"), ("a", 2, 0, "/3", "/4"), ("", 1, 0, None, None)]
    assert (found[0].session_end - found[0].session_start) == dt.timedelta(hours=1)


def test_payback_is_the_first_day_that_covers_the_spend(spark):
    spend = spark.createDataFrame([(D(2026, 1, 5), "ads", 10.1), (D(2026, 1, 6), "ads", 9.9), (D(2026, 1, 5), "mail", 5.0), (D(2026, 1, 5), "video", -5.0)], "spend_date date, channel string, spend double")
    signups = engagement.earliest_signup(cleaning.clean_events(raw_events(spark, [ev(u, u, "signup", at(9), acquisition_channel="ads") for u in "ab"])))
    daily = spark.createDataFrame([("a", D(2026, 1, 8), 12.5), ("b", D(2026, 2, 3), 7.5), ("b", D(2026, 2, 4), -7.5)], "user_id string, event_date date, ltv double")
    found = {r.channel: (r.users, r.spend, r.revenue, r.payback_date, r.payback_days) for r in acquisition.payback(spend, signups, daily).collect()}
    assert found == {"ads": (2, 20.0, 12.5, D(2026, 2, 3), 33), "mail": (0, 5.0, 0.0, None, None)}
