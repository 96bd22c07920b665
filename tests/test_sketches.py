"""Sketch-based estimates stay within their promised bounds of the exact answers."""

import os
from collections import Counter, defaultdict

import pytest

from subpulse.plans import reports


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_daily_active_users_estimate(spark, sf):
    exact = {r.event_date: r.active_users for r in reports.dau_counts(spark, sf).collect()}
    est = {r.event_date: r.active_users_estimate for r in reports.approx_daily_active_users(spark, sf).collect()}
    assert exact.keys() == est.keys()
    for d, n in exact.items():
        if n <= 10:
            assert est[d] == n
        assert abs(est[d] - n) <= 0.05 * n


def test_rolling_active_users_estimate(spark, sf):
    exact = {r.day: r.mau for r in reports.rolling_active_users(spark, sf).collect()}
    est = {r.day: r.mau_estimate for r in reports.approx_monthly_active_users(spark, sf).collect()}
    assert exact.keys() == est.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def test_purchase_quantiles_are_observed_values_near_their_rank(spark, sf):
    amounts = reports.amounts_to_euros(spark, sf)
    values = defaultdict(list)
    for r in amounts.where("event_type = 'purchase' AND amount_in_euros IS NOT NULL").collect():
        values[r.event_date].append(float(r.amount_in_euros))
    for r in reports.approx_purchase_amount_quantiles(spark, sf).collect():
        vs = sorted(values[r.event_date])
        assert r.n_purchases == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            below = sum(x < v for x in vs) / len(vs)
            at_or_below = sum(x <= v for x in vs) / len(vs)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_top_pages_bounds(spark, sf):
    events = reports.clean_events(spark, sf).where("page IS NOT NULL")
    counts = defaultdict(Counter)
    for r in events.select("event_date", "page").collect():
        counts[r.event_date][r.page] += 1
    got = defaultdict(dict)
    for r in reports.approx_top_pages(spark, sf).collect():
        got[r.event_date][r.rank] = (r.page, r.count_estimate)
    for day, c in counts.items():
        n = sum(c.values())
        top = got[day]
        assert sorted(top) == list(range(1, min(10, len(c)) + 1))
        for page, est in top.values():
            assert abs(est - c[page]) <= 0.01 * n
        tenth = sorted(c.values(), reverse=True)[min(10, len(c)) - 1]
        listed = {p for p, _ in top.values()}
        for page, k in c.items():
            if k > tenth + 0.02 * n:
                assert page in listed
