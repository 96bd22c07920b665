"""Each check passes on good data and reports a planted fault."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subpulse.operators import cleaning, quality
from subpulse.plans import reports
from subpulse.plans.layers import Layers

D = dt.date


@pytest.fixture(scope="module")
def lay(spark, data_root):
    return Layers(spark, os.path.join(data_root, "sf0.001"))


def test_cac_check_catches_wrong_cost(spark, lay):
    cac = lay.cac
    assert quality.check_cac(cac).count() == 0
    planted = cac.withColumn(
        "cac", F.when(F.col("new_user_count") > 0, F.col("cac") + F.lit(Decimal("1.0000"))).otherwise(F.col("cac"))
    )
    bad = quality.check_cac(planted).count()
    assert bad == cac.where(F.col("new_user_count") > 0).count() > 0


def test_ltv_reconciliation_catches_wrong_value(spark, lay):
    assert quality.reconcile_ltv(lay.ltv, lay.amounts).count() == 0
    victim = lay.ltv.select("user_id").first().user_id
    planted = lay.ltv.withColumn("ltv", F.when(F.col("user_id") == victim, F.col("ltv") + 5).otherwise(F.col("ltv")))
    assert [r.user_id for r in quality.reconcile_ltv(planted, lay.amounts).collect()] == [victim]


def test_week0_reconciliation_catches_wrong_cell_and_missing_week(spark, lay):
    assert quality.reconcile_week0(lay.retention, lay.events).count() == 0
    weeks = [r.cohort_week for r in lay.retention.select("cohort_week").orderBy("cohort_week").collect()]
    planted = lay.retention.where(F.col("cohort_week") != F.lit(weeks[0])).withColumn(
        "week_0", F.when(F.col("cohort_week") == F.lit(weeks[1]), F.lit(Decimal("0.50"))).otherwise(F.col("week_0"))
    )
    assert sorted(r.cohort_week for r in quality.reconcile_week0(planted, lay.events).collect()) == weeks[:2]


def test_rates_equality_reports_both_sides(spark, lay):
    source = cleaning.clean_rates(lay.raw_rates)
    assert quality.check_equal(lay.rates, source).count() == 0
    first = lay.rates.where(F.col("rate").isNotNull()).orderBy("date", "from_currency").first()
    altered = lay.rates.withColumn(
        "rate",
        F.when(
            (F.col("date") == F.lit(first.date)) & (F.col("from_currency") == F.lit(first.from_currency)),
            F.col("rate") * 2,
        ).otherwise(F.col("rate")),
    )
    sides = sorted(r.side for r in quality.check_equal(altered, source).collect())
    assert "extra" in sides and "missing" in sides


def test_parse_failures_report_each_reason(spark):
    from helpers import ev, raw_events

    raw = raw_events(
        spark,
        [
            ev(None, None, "click", "yesterday", amount="12,50", tax="n/a"),
            ev("e2", "u", "purchase", "2026-01-01T00:00:00Z", amount="1e3", tax="NaN"),
        ],
    )
    reasons = sorted(r.reason for r in quality.event_parse_failures(raw).collect())
    assert reasons == ["bad_amount", "bad_tax", "bad_timestamp", "null_event_id", "null_user_id"]


def test_spend_conflicts_tell_copies_from_credit_notes(spark):
    from helpers import raw_spend

    raw = raw_spend(
        spark,
        [("2026-01-01", "video", "10"), ("2026-01-01", "video", "10"), ("2026-01-02", "email", "10"),
         ("2026-01-02", " email", "-5"), ("2026-01-03", "email", "1")],
    )
    got = {(r.spend_date, r.channel): (r.n_rows, r.n_distinct_spend, r.min_spend) for r in quality.spend_conflicts(raw).collect()}
    assert got == {(D(2026, 1, 1), "video"): (2, 1, 10.0), (D(2026, 1, 2), "email"): (2, 2, -5.0)}


def test_fx_is_broadcast_and_ledger_has_no_nested_loop(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    amounts_plan = reports.amounts_to_euros(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in amounts_plan or "BroadcastExchange" in amounts_plan
    ledger_plan = reports.mrr_daily(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in ledger_plan and "CartesianProduct" not in ledger_plan


def test_window_filter_prunes_stored_partitions(spark, scratch):
    from subpulse.functions.dates import DateWindow
    from subpulse.plans import jobs

    wh = jobs.Warehouse(scratch)
    rows = spark.createDataFrame([(D(2026, 1, d), d) for d in range(1, 11)], "event_date date, v int")
    rows.write.partitionBy("event_date").parquet(wh.events)
    df = jobs.stored_events(spark, wh, DateWindow("20260103", 1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert sorted(r.v for r in df.collect()) == [3, 4]
