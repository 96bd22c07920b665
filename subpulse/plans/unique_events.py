"""An event table in which every event id occurs once: each run adds only ids that it lacks.

The table is stored in buckets by a hash of the id, and within them by day of arrival. A run reads the
ids of the buckets that its own ids fall into and no other column. Its rows replace those of its
own days alone, so running days again, also after a stop or split in another way, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subpulse.functions.dates import DateWindow
from subpulse.functions.dedup import keep_greatest
from subpulse.functions.parsing import utc_date
from subpulse.operators import cleaning
from subpulse.operators.quality import check_not_null, check_unique
from subpulse.sources import schemas
from subpulse.sources.readers import read_previous
from subpulse.sources.storage import stage

BUCKETS = 8
UNIQUE_EVENTS = T.StructType([*schemas.CLEAN_EVENTS.fields, T.StructField("received_at", T.TimestampType())])
STORED = T.StructType([*UNIQUE_EVENTS.fields, T.StructField("bucket", T.IntegerType()), T.StructField("arrival_day", T.DateType())])


def first_deliveries(raw: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Typed events, one for each id: the earliest received, then the greatest in the other columns."""
    typed = cleaning.valid_events(raw, window, "received_at")
    others = [c for c in typed.columns if c not in ("event_id", "received_at")]
    return keep_greatest(typed, ["event_id"], [-F.unix_micros("received_at"), *others])


def add_unseen(raw: DataFrame, path: str, window: DateWindow | None = None) -> None:
    """Add the events of whole arrival days (UTC) whose ids aren't stored yet; run days in order."""
    spark = raw.sparkSession
    bucket, day = F.pmod(F.xxhash64("event_id"), F.lit(BUCKETS)).cast("int"), utc_date(F.col("received_at"))
    new = stage(first_deliveries(raw, window).withColumns({"bucket": bucket, "arrival_day": day}), "deliveries")
    held = new.agg(F.collect_set("bucket").alias("buckets"), F.collect_set("arrival_day").alias("days")).first()
    if not held.days:
        return
    stored = read_previous(spark, path, STORED).where(F.col("bucket").isin(held.buckets) & ~F.col("arrival_day").isin(held.days))
    unseen = new.join(stored.select("event_id"), "event_id", "left_anti").select(*STORED.fieldNames())
    writer = unseen.hint("rebalance", "bucket", "arrival_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("bucket", "arrival_day").parquet(path)


def read_unique_events(spark: SparkSession, path: str) -> DataFrame:
    return read_previous(spark, path, UNIQUE_EVENTS)


def require_unique_ids(events: DataFrame) -> None:
    """Fail if an id is missing or occurs twice."""
    if not check_not_null(events, "event_id").isEmpty() or not check_unique(events, "event_id").isEmpty():
        raise ValueError("event ids are missing or repeated")
