"""Hand-worked cases for the cleaning rules and the metric definitions."""

import datetime as dt
from decimal import Decimal

from helpers import ev, raw_events, raw_rates, raw_spend, raw_subscriptions
from pyspark.sql import functions as F

from subpulse.functions.dates import DateWindow
from subpulse.operators import acquisition, cleaning, engagement, revenue, subscriptions

D = dt.date


def test_window_includes_both_ends(spark):
    raw = raw_events(
        spark,
        [ev(f"e{d}", "u1", "click", f"2024-01-0{d}T10:00:00Z") for d in (1, 2, 3)],
    )
    out = cleaning.clean_events(raw, DateWindow("20240101", 1))
    assert sorted(r.event_date for r in out.collect()) == [D(2024, 1, 1), D(2024, 1, 2)]
    assert DateWindow("2024-01-01", 1) == DateWindow("20240101", 1)


def test_currency_channel_and_bad_values(spark):
    raw = raw_events(
        spark,
        [
            ev("e1", "u1", "purchase", "2024-01-01T00:00:00Z", currency=None, acquisition_channel=None, amount="ten"),
            ev("e2", "u1", "purchase", "2024-01-01T00:00:01Z", currency="", acquisition_channel=""),
            ev("e3", "u1", "purchase", "2024-01-01T00:00:02Z", currency=" eur ", acquisition_channel=" search "),
            ev("e4", "u1", "purchase", "junk"),
            ev("e5", None, "purchase", "2024-01-01T00:00:03Z"),
            ev("e6", "", "purchase", "2024-01-01T00:00:04Z", amount="NaN", tax="n/a"),
        ],
    )
    rows = {r.event_id: r for r in cleaning.clean_events(raw).collect()}
    assert set(rows) == {"e1", "e2", "e3", "e6"}
    assert [rows[e].currency for e in ("e1", "e2", "e3")] == ["USD", "USD", "EUR"]
    assert [rows[e].channel for e in ("e1", "e2", "e3")] == ["unknown", "", "search"]
    assert rows["e1"].amount is None
    assert rows["e6"].amount != rows["e6"].amount  # NaN is kept as NaN
    assert rows["e6"].tax is None


def test_timestamp_grammar_and_written_date(spark):
    stamps = {
        "a": "2024-01-05T00:30:00+02:00",
        "b": "2024-01-05 10:00:00",
        "c": "2024-01-05T10:00:00.123Z",
        "d": "2024-13-41T25:61:00Z",
        "e": "1704412800000",
        "f": "2024-01-05",
        "g": "2024-02-30T10:00:00Z",
    }
    raw = raw_events(spark, [ev(k, "u", "click", v) for k, v in stamps.items()])
    rows = {r.event_id: r for r in cleaning.clean_events(raw).collect()}
    assert set(rows) == {"a", "b", "c"}
    assert rows["a"].event_date == D(2024, 1, 5)
    assert rows["a"].o_ts == dt.datetime(2024, 1, 4, 22, 30)
    assert rows["b"].o_ts == dt.datetime(2024, 1, 5, 10, 0)


def test_event_dedup_keeps_greatest_and_reports_conflicts(spark):
    raw = raw_events(
        spark,
        [
            ev("e1", "u1", "click", "2024-01-01T10:00:00Z", page="/a"),
            ev("e1", "u1", "click", "2024-01-01T10:00:00Z", page="/a"),
            ev("e1", "u1", "click", "2024-01-01T10:00:00Z", page="/b"),
            ev("e1", "u1", "click", "2024-01-01T11:00:00Z"),
        ],
    )
    clean = cleaning.clean_events(raw)
    rows = sorted((r.o_ts.hour, r.page) for r in clean.collect())
    assert rows == [(10, "/b"), (11, None)]
    from subpulse.operators.quality import unique_event_ids

    assert [(r.event_id, r.n_rows) for r in unique_event_ids(clean).collect()] == [("e1", 2)]


def test_spend_conflict_and_cac(spark):
    raw = raw_spend(
        spark,
        [
            ("2024-01-01", "search", "300"),
            ("2024-01-01", "search ", "-50"),
            ("2024-01-02", "search", "-50"),
            ("2024-01-03", "Search", "n/a"),
            ("2024-02-30", "search", "10"),
        ],
    )
    spend = cleaning.clean_spend(raw, run_date="2024-02-01")
    got = sorted((r.spend_date, r.spend) for r in spend.collect())
    assert got == [(D(2024, 1, 1), 300.0), (D(2024, 1, 2), -50.0)]


def test_conversion_rounding_and_missing_rates(spark):
    events = cleaning.clean_events(
        raw_events(
            spark,
            [
                ev("e1", "u1", "purchase", "2024-01-01T10:00:00Z", amount="100", currency="USD", tax="10"),
                ev("e2", "u1", "purchase", "2024-01-01T10:00:01Z", amount="1.005", currency="EUR"),
                ev("e3", "u1", "purchase", "2024-01-01T10:00:02Z", amount="10", currency="GBP"),
            ],
        )
    )
    rates = cleaning.clean_rates(
        raw_rates(spark, [("2024-01-01", "USD", "EUR", "0.9"), ("2024-01-01", "USD", "EUR", "0.8"), ("2024-01-01", "USD", "GBP", "5")])
    )
    rows = {r.event_id: r for r in revenue.amounts_to_euros(events, rates).collect()}
    assert rows["e1"].amount_in_euros == Decimal("90.00") and rows["e1"].tax_in_euros == Decimal("9.00")
    assert rows["e2"].amount_in_euros == Decimal("1.01") and rows["e2"].rate is None
    assert rows["e3"].amount_in_euros is None


def test_gross_net_and_ltv_tax_rules(spark):
    events = cleaning.clean_events(
        raw_events(
            spark,
            [
                ev("p1", "u1", "purchase", "2024-01-05T12:00:00Z", amount="100", tax="20", currency="EUR"),
                ev("p2", "u1", "purchase", "2024-01-05T12:00:01Z", amount="50", currency="EUR"),
                ev("r1", "u1", "refund", "2024-01-05T12:00:02Z", amount="30", currency="EUR"),
                ev("p3", "u2", "purchase", "2024-01-06T00:30:00+02:00", amount="10", tax="0", currency="EUR"),
            ],
        )
    )
    rates = cleaning.clean_rates(raw_rates(spark, []))
    amounts = revenue.amounts_to_euros(events, rates)
    gross = {r.event_date: r.gross_revenue for r in revenue.gross_revenue(amounts).collect()}
    net = {r.date_day: (r.net_revenue, r.event_date) for r in revenue.net_revenue(amounts).collect()}
    assert gross == {D(2024, 1, 5): Decimal("150.00"), D(2024, 1, 6): Decimal("10.00")}
    # The offset purchase is booked on its UTC day for net revenue.
    assert net[D(2024, 1, 5)] == (Decimal("60.00"), D(2024, 1, 6))
    channels = engagement.signup_channels(events)
    daily = acquisition.user_daily_revenue(amounts, channels)
    assert {(r.user_id, r.event_date): r.ltv for r in daily.collect()}[("u1", D(2024, 1, 5))] == 100.0


def test_first_seen_takes_minimum_across_runs(spark):
    raw = raw_events(
        spark,
        [ev("a", "u1", "click", "2024-01-05T10:00:00Z"), ev("b", "u1", "click", "2024-01-02T10:00:00Z")],
    )
    events = cleaning.clean_events(raw)
    jan5 = engagement.first_seen(events, DateWindow("2024-01-05", 0))
    again = engagement.first_seen(events, DateWindow("2024-01-05", 0), previous=jan5)
    back = engagement.first_seen(events, DateWindow("2024-01-02", 0), previous=again)
    assert [r.first_event_date for r in jan5.collect()] == [D(2024, 1, 5)]
    assert [r.first_event_date for r in again.collect()] == [D(2024, 1, 5)]
    assert [r.first_event_date for r in back.collect()] == [D(2024, 1, 2)]


def test_mrr_ledger_equals_cross_join_definition(spark):
    raw = raw_subscriptions(
        spark,
        [
            {"subscription_id": "s1", "user_id": "u", "price": "10", "status": "active", "start_date": "2024-01-02",
             "end_date": "2024-01-03", "created_at": "2024-01-01T00:00:00Z"},
            {"subscription_id": "s2", "user_id": "u", "price": "10", "status": "active", "start_date": "2024-01-04",
             "end_date": None, "created_at": "2024-01-01T00:00:00Z"},
            {"subscription_id": "s3", "user_id": "u", "price": "10", "status": "active", "start_date": "2024-01-04",
             "end_date": "2024-01-02", "created_at": "2024-01-01T00:00:00Z"},
            {"subscription_id": "s4", "user_id": "u", "price": "10", "status": "active", "start_date": None,
             "end_date": "n/a", "created_at": "2024-01-01T00:00:00Z"},
        ],
    )
    subs = cleaning.clean_subscriptions(raw)
    ledger = subscriptions.mrr_ledger(subs, "2024-01-01", "2024-01-05")
    counts = {r.subscription_id: r["count"] for r in ledger.groupBy("subscription_id").count().collect()}
    assert counts == {"s1": 2, "s2": 2}


def test_retention_week_boundaries(spark):
    rows = [
        ev("s1", "u1", "signup", "2024-01-03T09:00:00Z"),
        ev("s2", "u2", "signup", "2024-01-03T09:00:00Z"),
    ]
    for i, day in enumerate((9, 10, 31, 32)):
        d = dt.date(2024, 1, 3) + dt.timedelta(days={9: 6, 10: 7, 31: 28, 32: 29}[day])
        rows.append(ev(f"a{i}", "u1", "click", f"{d.isoformat()}T10:00:00Z"))
    events = cleaning.clean_events(raw_events(spark, rows))
    (row,) = engagement.cohort_retention(events).collect()
    assert row.cohort_week == D(2024, 1, 1)
    assert [row[f"week_{k}"] for k in range(5)] == [Decimal("1.00"), Decimal("0.50"), None, None, Decimal("0.50")]


def test_cac_counts_each_signup_and_guards_division(spark):
    rows = [
        ev("s1", "u1", "signup", "2024-01-01T09:00:00Z", acquisition_channel="search"),
        ev("s2", "u1", "signup", "2024-01-01T09:05:00Z", acquisition_channel="search"),
        ev("s3", "u2", "signup", "2024-01-01T09:00:00Z", acquisition_channel="social"),
        ev("s4", "u3", "signup", "2024-01-01T09:00:00Z", acquisition_channel="social"),
        ev("s5", "u4", "signup", "2024-01-01T09:00:00Z", acquisition_channel="social"),
    ]
    events = cleaning.clean_events(raw_events(spark, rows))
    spend = cleaning.clean_spend(
        raw_spend(spark, [("2024-01-01", "search", "100"), ("2024-01-01", "social", "100"), ("2024-01-01", "video", "100")]),
        run_date="2024-01-02",
    )
    dau = engagement.daily_active_users(events, engagement.first_seen(events))
    cac = {r.channel: (r.new_user_count, r.cac) for r in acquisition.cac_by_channel(spend, events, dau).collect()}
    assert cac == {
        "search": (2, Decimal("50.0000")),
        "social": (3, Decimal("33.3333")),
        "video": (None, None),
    }


def test_ltv_accumulates_and_runs_compose(spark):
    rows = [
        ev("p1", "u1", "purchase", "2024-01-01T10:00:00Z", amount="10", tax="0", currency="EUR"),
        ev("p2", "u1", "purchase", "2024-01-03T10:00:00Z", amount="5", tax="0", currency="EUR"),
    ]
    events = cleaning.clean_events(raw_events(spark, rows))
    amounts = revenue.amounts_to_euros(events, cleaning.clean_rates(raw_rates(spark, [])))
    channels = engagement.signup_channels(events)
    daily = acquisition.user_daily_revenue(amounts, channels)
    assert sorted(r.ltv for r in daily.collect()) == [5.0, 10.0]
    once = acquisition.ltv_per_user(amounts, channels, DateWindow("2024-01-01", 3))
    assert [r.ltv for r in once.orderBy("event_date").collect()] == [10.0, 10.0, 15.0, 15.0]
    first = acquisition.ltv_per_user(amounts, channels, DateWindow("2024-01-01", 1))
    second = acquisition.ltv_per_user(amounts, channels, DateWindow("2024-01-03", 1), previous=first)
    merged = first.unionByName(second)
    assert sorted((r.event_date, r.ltv) for r in merged.collect()) == sorted(
        (r.event_date, r.ltv) for r in once.collect()
    )


def test_ltv_cac_ratio_guards(spark):
    ltv = spark.createDataFrame(
        [("u1", "a", D(2024, 1, 1), 100.0), ("u2", "a", D(2024, 1, 1), 50.0), ("u3", "b", D(2024, 1, 1), 150.0),
         ("u4", "c", D(2024, 1, 1), 150.0)],
        "user_id string, channel string, event_date date, ltv double",
    )
    cac = spark.createDataFrame(
        [(D(2024, 1, 1), "a", Decimal("50.0000")), (D(2024, 1, 1), "b", Decimal("0.0000"))],
        "event_date date, channel string, cac decimal(12,4)",
    )
    got = {r.channel: r.ltv_cac_ratio for r in acquisition.ltv_cac_ratio(ltv, cac).collect()}
    assert got == {"a": Decimal("3.00"), "b": None, "c": None}


def test_ratio_rounds_half_up_exactly(spark):
    from subpulse.functions.money import ratio_half_up

    df = spark.createDataFrame([(1, 8), (29, 200), (-1, 8), (2, 3), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 10, 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("0.15"), Decimal("-0.13"), Decimal("0.67"), None]


def test_results_do_not_depend_on_row_order_or_partitioning(spark, data_root):
    import os

    from subpulse.plans.compare import diff_rows
    from subpulse.sources.readers import read_raw

    raw = read_raw(spark, os.path.join(data_root, "odd"), "app_events")
    window = DateWindow("2025-12-25", 120)
    shuffled = raw.withColumn("__r", F.rand(7)).orderBy("__r").drop("__r").repartition(13)
    for build in (
        lambda r: cleaning.clean_events(r, window),
        lambda r: engagement.cohort_retention(cleaning.clean_events(r, window)),
        lambda r: engagement.first_seen(cleaning.clean_events(r, window)),
    ):
        a = [tuple(x) for x in build(raw).collect()]
        b = [tuple(x) for x in build(shuffled).collect()]
        assert diff_rows(a, b) == ""
