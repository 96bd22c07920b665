"""Erasing users from stored tables, and the event table with unique ids."""

import datetime as dt
import os

from helpers import ev, raw_events
from pyspark.sql import functions as F

from subpulse.plans import erasure, unique_events
from subpulse.sources.readers import read_table
from subpulse.sources.storage import replace_partitions, replace_state

D = dt.date


def test_erased_users_are_gone_and_other_rows_stay(spark, scratch):
    rows = [("a", 1, 1), ("b", 1, 2), ("a", 2, 3), ("a", 2, 3), ("c", 3, 4), (None, 3, 5), ("A", None, 6), ("a", None, 7)]
    table = spark.createDataFrame([(u, D(2026, 1, d) if d else None, n) for u, d, n in rows], "user_id string, event_date date, n int")
    replace_partitions(table, f"{scratch}/days", "event_date")
    replace_state(table.where("n < 3"), f"{scratch}/users", "user_id")
    untouched = lambda: set(os.listdir(f"{scratch}/days/event_date=2026-01-03"))
    before = untouched()
    places = {"days": (f"{scratch}/days", "event_date"), "users": (f"{scratch}/users", "bucket")}
    ids = spark.createDataFrame([("a",), ("a",), ("x",), (None,)], "user_id string")
    for expected in ({"days": (4, 4), "users": (1, 1)}, {"days": (0, 4), "users": (0, 1)}):
        assert {r.table_name: (r.rows_erased, r.rows_left) for r in erasure.erase_users(spark, places, ids).collect()} == expected
    assert sorted(r.n for r in read_table(spark, f"{scratch}/days").collect()) == [2, 4, 5, 6]
    assert untouched() == before


def test_unique_events_do_not_depend_on_the_runs(spark, scratch):
    def row(eid, user, received, page="/"):
        return ev(eid, user, "page_view", "2026-01-02T10:00:00Z", page=page, received_at=dt.datetime(2026, 1, received, 12))

    rows = [row("1", "a", 2), row("1", "b", 3), row("2", "a", 3, "/x"), row("2", "a", 3, "/y"), row("3", "a", 4), row("2", "z", 5), row("", "a", 5), row(None, "a", 5), row("1", "a", 6)]
    raw, day = raw_events(spark, rows), F.dayofmonth("received_at")
    want = [("", "a", "/", 5), ("1", "a", "/", 2), ("2", "a", "/y", 3), ("3", "a", "/", 4)]
    for i, runs in enumerate([[(2, 6)], [(2, 3), (4, 6), (3, 4), (2, 2)], [(2, 2), (3, 3), (4, 4), (5, 6), (5, 6)]]):
        path = f"{scratch}/unique-{i}"
        for first, last in runs:
            unique_events.add_unseen(raw.where(day.between(first, last)), path)
        events = unique_events.read_unique_events(spark, path)
        unique_events.require_unique_ids(events)
        assert sorted((r.event_id, r.user_id, r.page, r.received_at.day) for r in events.collect()) == want
