"""How the layers read the raw feeds."""

from pyspark.sql import functions as F

from subpulse.functions.dates import DateWindow
from subpulse.operators.cleaning import clean_events
from subpulse.plans.layers import Layers
from subpulse.sources import schemas


def test_a_task_reads_a_bounded_share_of_the_events(spark, scratch):
    rows = spark.range(20).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RAW_EVENTS.fields])
    rows.repartition(20).write.parquet(f"{scratch}/app_events.parquet")
    # Spark counts each file as 4 MB at least, so 20 files fill one task of 128 MB.
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert Layers(spark, scratch).raw_events.rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_blocks_of_other_days_can_be_skipped(spark, scratch):
    times = ["2026-01-31T23:59:59Z", "2026-02-01T00:00:00Z", "2026-02-02 23:59:59.9+05:00", "2026-02-03T00:00:00Z"]
    other = {f.name: None for f in schemas.RAW_EVENTS.fields}
    rows = [tuple({**other, "event_id": t, "user_id": "u", "timestamp": t}.values()) for t in times]
    spark.createDataFrame(rows, schemas.RAW_EVENTS).write.parquet(f"{scratch}/app_events.parquet")
    clean = clean_events(Layers(spark, scratch).raw_events, DateWindow("2026-02-01", 1))
    assert sorted(r.event_id for r in clean.collect()) == times[1:3]
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp,2026-02-01)" in plan and "LessThan(timestamp,2026-02-03)" in plan
