"""Deduplication keeps the greatest row of each key, sorts nothing before the rows are dealt, and deals them once."""

from pyspark.sql import functions as F

from subpulse.functions.dedup import keep_greatest
from subpulse.plans.layers import prepare_session
from subpulse.sources.storage import replace_partitions


def test_input_splits_are_not_sorted(spark, scratch):
    rows = [("a", 1, None), ("a", 1, "x"), ("a", 2, None), (None, 0, "y"), (None, 0, "y")]
    spark.createDataFrame(rows, "k string, n int, t string").write.parquet(f"{scratch}/rows")
    kept = keep_greatest(spark.read.parquet(f"{scratch}/rows"), ["k"], ["n", "t"])
    assert sorted(map(tuple, kept.collect()), key=str) == [("a", 2, None), (None, 0, "y")]
    plan = keep_greatest(spark.read.parquet(f"{scratch}/rows"), ["k"], ["n", "t"])._jdf.queryExecution().executedPlan().toString()
    before, _, after = plan.rpartition("Exchange")
    assert "Sort" in before
    assert "Sort" not in after and "WindowGroupLimit" not in after


def test_a_session_deals_rows_into_enough_shares(spark):
    prepare_session(spark)
    shares = int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum"))
    assert shares >= max(200, int(spark.conf.get("spark.sql.shuffle.partitions")))


def test_rows_dealt_by_time_are_shuffled_once_and_stay_the_same(spark, scratch):
    """Made-up rows over ten days, half of them repeated with another value."""
    rows = spark.range(3000).selectExpr("id % 2000 as event_id", "timestamp_seconds((id % 2000) * 432) as at", "id as value")
    rows = rows.withColumn("day", F.to_date("at"))
    by_time = keep_greatest(rows, ["event_id", "at"], ["value"], near="at")
    assert by_time._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    replace_partitions(by_time, f"{scratch}/t", "day", gathered=True)
    stored = spark.read.parquet(f"{scratch}/t").select(*rows.columns)
    assert sorted(stored.collect()) == sorted(keep_greatest(rows, ["event_id", "at"], ["value"]).collect())
