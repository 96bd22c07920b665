"""Readers keep raw values exactly; writers replace and merge without duplication."""

import datetime as dt
import os

from pyspark.sql import functions as F

from subpulse.plans.compare import diff_rows
from subpulse.sources import readers, schemas, storage


def test_rates_csv_with_bom_and_crlf(spark, scratch):
    path = os.path.join(scratch, "rates.csv")
    with open(path, "wb") as fh:
        fh.write("\ufeffdate,from_currency,to_currency,rate\r\n2026-01-01, usd,EUR,0.9\r\n2026-01-02,NGN,EUR,\r\n".encode())
    df = readers.read_rates_csv(spark, path)
    assert df.columns == ["date", "from_currency", "to_currency", "rate"]
    assert [tuple(r) for r in df.collect()] == [("2026-01-01", " usd", "EUR", "0.9"), ("2026-01-02", "NGN", "EUR", None)]


def test_spend_csv_keeps_padding_and_blanks(spark, scratch):
    path = os.path.join(scratch, "spend.csv")
    with open(path, "w") as fh:
        fh.write("date,channel,spend\n2026-02-30, Video ,-50\n2026-01-01,,n/a\n")
    rows = [tuple(r) for r in readers.read_spend_csv(spark, path).collect()]
    assert rows == [("2026-02-30", " Video ", "-50"), ("2026-01-01", None, "n/a")]


def test_subscriptions_json_in_both_layouts(spark, scratch):
    lines = os.path.join(scratch, "lines.json")
    array = os.path.join(scratch, "array.json")
    with open(lines, "w") as fh:
        fh.write('{"subscription_id": "sub_1", "price": "9,99"}\n{"subscription_id": "sub_1", "price": "9,99"}\n')
    with open(array, "w") as fh:
        fh.write('[{"subscription_id": "sub_1", "price": "9,99"},\n {"subscription_id": "sub_1", "price": "9,99"}]')
    a = readers.read_subscriptions_json(spark, lines).collect()
    b = readers.read_subscriptions_json(spark, array, multiline=True).collect()
    assert len(a) == len(b) == 2 and a == b and a[0].price == "9,99"


def test_land_bronze_round_trip(spark, data_root, scratch):
    raw = readers.read_raw(spark, os.path.join(data_root, "odd"), "app_events")
    target = os.path.join(scratch, "bronze")
    storage.write_table(raw, target)
    storage.write_table(raw, target)
    back = readers.read_table(spark, target)
    assert diff_rows([tuple(r) for r in back.collect()], [tuple(r) for r in raw.collect()]) == ""


def test_replace_partitions_is_idempotent_and_keeps_others(spark, scratch):
    target = os.path.join(scratch, "t")
    a = spark.createDataFrame([(1, dt.date(2026, 1, 1)), (2, dt.date(2026, 1, 2))], "v int, d date")
    storage.replace_partitions(a, target, "d")
    b = spark.createDataFrame([(3, dt.date(2026, 1, 2))], "v int, d date")
    storage.replace_partitions(b, target, "d")
    storage.replace_partitions(b, target, "d")
    got = sorted(tuple(r) for r in readers.read_table(spark, target).select("v", "d").collect())
    assert got == [(1, dt.date(2026, 1, 1)), (3, dt.date(2026, 1, 2))]


def test_upsert_updates_and_inserts(spark):
    old = spark.createDataFrame([("u1", 1.0), ("u2", 2.0)], "k string, v double")
    new = spark.createDataFrame([("u2", 20.0), ("u3", 3.0)], "k string, v double")
    once = storage.upsert(old, new, ["k"])
    twice = storage.upsert(once, new, ["k"])
    assert sorted(tuple(r) for r in twice.collect()) == [("u1", 1.0), ("u2", 20.0), ("u3", 3.0)]
    assert storage.duplicate_keys(twice, ["k"]).count() == 0
    assert storage.duplicate_keys(new.unionByName(new), ["k"]).where(F.col("n_rows") == 2).count() == 2


def test_single_partitions_are_read_without_the_others(spark, scratch):
    rows = [("a", "x", dt.date(2026, 1, d), float(d)) for d in (1, 2, 3)]
    storage.replace_partitions(spark.createDataFrame(rows, schemas.LTV), f"{scratch}/ltv", "event_date")
    some = readers.read_partitions(spark, f"{scratch}/ltv", schemas.LTV, "event_date", [dt.date(2026, 1, 2), dt.date(2026, 1, 9)])
    assert [tuple(r) for r in some.collect()] == [rows[1]] and len(some.inputFiles()) == 1
    assert readers.read_partitions(spark, f"{scratch}/none", schemas.LTV, "event_date", [None]).collect() == []
