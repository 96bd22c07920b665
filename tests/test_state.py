"""Stored state survives stopped writes, and window refreshes leave no stale or double rows."""

import datetime as dt
import os

import pytest
from helpers import ev, raw_events
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from subpulse.functions.dates import DateWindow
from subpulse.functions.money import to_cents
from subpulse.operators import engagement
from subpulse.plans import jobs
from subpulse.sources import schemas
from subpulse.sources.readers import read_previous, read_table
from subpulse.sources.storage import replace_partitions, replace_state

def test_stopped_write_leaves_state(spark, scratch):
    path = f"{scratch}/first"
    rows = [(f"u{i}", dt.date(2026, 1, 1 + i)) for i in range(20)]
    replace_state(spark.createDataFrame(rows, schemas.FIRST_SEEN), path, "user_id")
    stored = read_previous(spark, path, schemas.FIRST_SEEN)
    failing = F.when(F.col("user_id") == "u3", F.raise_error(F.lit("stopped")).cast("date")).otherwise(F.col("first_event_date"))
    with pytest.raises(PySparkException):
        replace_state(stored.withColumn("first_event_date", failing), path, "user_id")
    assert sorted(map(tuple, read_previous(spark, path, schemas.FIRST_SEEN).collect())) == sorted(rows)
    replace_state(read_previous(spark, path, schemas.FIRST_SEEN).withColumn("first_event_date", F.date_sub("first_event_date", 1)), path, "user_id")
    moved = [(u, d - dt.timedelta(days=1)) for u, d in rows]
    assert sorted(map(tuple, read_previous(spark, path, schemas.FIRST_SEEN).collect())) == sorted(moved)


def test_ltv_opens_from_one_stored_day(spark, scratch):
    wh = jobs.Warehouse(scratch)
    rows = [("a", "x", dt.date(2026, 1, d), float(d)) for d in (1, 2, 3, 7)]
    replace_partitions(spark.createDataFrame(rows, schemas.LTV), wh.ltv, "event_date")
    for start, day in (("2026-01-04", 3), ("2026-01-07", 3), ("2026-01-08", 7)):
        source = jobs._opening_source(spark, wh, DateWindow(start, 1))
        assert [r.ltv for r in source.collect()] == [float(day)] and len(source.inputFiles()) == 4
        assert "PartitionFilters: [isnotnull(event_date" in source._jdf.queryExecution().toString()
    assert jobs._opening_source(spark, wh, DateWindow("2026-01-01", 1)).count() == 0


def test_refreshed_window_has_no_stale_day_and_no_double_event(spark, scratch):
    wh = jobs.Warehouse(scratch)
    edge = [ev("e1", "u1", "click", "2026-01-31T23:30:00-01:00"), ev("e1", "u1", "click", "2026-02-01T00:30:00Z")]
    other = ev("e2", "u2", "click", "2026-02-03T10:00:00Z")
    for window in (DateWindow("2026-01-25", 6), DateWindow("2026-02-01", 6)):
        jobs.refresh_events(spark, raw_events(spark, [*edge, other]), wh, window)
    assert read_table(spark, wh.events).groupBy("event_id").count().where("count > 1").count() == 0
    jobs.refresh_events(spark, raw_events(spark, edge), wh, DateWindow("2026-02-01", 6))
    assert [r.event_id for r in read_table(spark, wh.events).select("event_id").collect()] == ["e1"]


def test_rolling_users_follow_a_changed_feed(spark, scratch):
    window = DateWindow("2026-01-01", 1)
    for users in (["a"], ["a", "b", "c"]):
        spark.createDataFrame([(u, dt.date(2026, 1, 1)) for u in users], "user_id string, event_date date").write.mode("overwrite").parquet(f"{scratch}/events")
        rolling = engagement.rolling_active_users(spark, spark.read.parquet(f"{scratch}/events"), window)
        assert rolling.orderBy("day").first().dau == len(users)


def test_huge_amount_is_unknown_not_fatal(spark):
    got = spark.createDataFrame([(1e12,), (1.005,)], "x double").select(to_cents(F.col("x")).alias("c")).collect()
    assert got[0].c is None and str(got[1].c) == "1.01"
