"""Writers for stored tables: full replace, window replace and key merge.

Plain Parquet has no MERGE, so merges are expressed as DataFrame algebra
and written with Spark's dynamic partition overwrite: a job stages its files
and swaps in only the partitions it produced when it commits. A job that
stops before its commit leaves the stored table as it was, so a rerun of the
same window replaces partitions and never appends to them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.functions.dates import DateWindow
from subpulse.sources.readers import stored_partitions

STATE_BUCKETS = 16
# Spark's name for the partition of rows without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor sees: the session's checkpoint directory, or its warehouse
    directory where no checkpoint directory is named."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """The path of a shared folder that does not exist yet."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet to a new shared folder and read it back.

    Later steps then read files instead of recomputing ``df``, also after an executor is lost.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: str | None = None, fmt: str = "parquet") -> None:
    """Replace a whole table (optionally partitioned by one column)."""
    writer = df.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)


def land_bronze(raw: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Copy a raw feed, values unchanged, into a columnar bronze table, replacing any earlier copy."""
    write_table(raw, target, fmt=fmt)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a DataFrame as a session view, so SQL users can query the model by name."""
    df.createOrReplaceTempView(name)
    return df


def replace_partitions(df: DataFrame, path: str, partition_by: str, fmt: str = "parquet", gathered: bool = False) -> None:
    """Replace exactly the partitions present in ``df``; all other partitions stay.

    Rows of one partition are brought together before the write, so small
    partitions get one file each; Spark splits large ones over several tasks.
    ``gathered`` says that the rows of ``df`` already lie together.
    """
    (
        (df if gathered else df.hint("rebalance", partition_by))
        .write.mode("overwrite")
        .format(fmt)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .save(path)
    )


def replace_window(df: DataFrame, path: str, partition_by: str, window: DateWindow | None, gathered: bool = False) -> None:
    """Refresh one date window of a partitioned table.

    Rows outside the window are dropped before the write, so a job that read
    extra days for context (offsets across midnight, retention horizons) never
    overwrites a neighbouring day with a partial result. A stored day of the
    window for which no rows are left is overwritten with an empty partition.
    """
    if window is None:
        replace_partitions(df, path, partition_by, gathered=gathered)
    else:
        _replace_parts(df.where(window.contains(F.col(partition_by))), path, partition_by, window.days(), gathered)


def replace_days(df: DataFrame, path: str, partition_by: str, days: Iterable[dt.date]) -> None:
    """Refresh single days of a partitioned table, as ``replace_window`` does for a range."""
    days = sorted(set(days))
    if days:
        _replace_parts(df.where(F.col(partition_by).isin(days)), path, partition_by, days)


def replace_parts(df: DataFrame, path: str, partition_by: str, values: Iterable[object]) -> None:
    """Replace the partitions of the given values by the rows of ``df``, which has no others."""
    _replace_parts(df, path, partition_by, values)


def _replace_parts(df: DataFrame, path: str, partition_by: str, values: Iterable[object], gathered: bool = False) -> None:
    spark, wanted = df.sparkSession, {NO_VALUE if value is None else str(value) for value in values}
    none = df.drop(partition_by).limit(0)
    folders = [f"{path}/{partition_by}={value}" for value in stored_partitions(spark, path, partition_by) if value in wanted]
    # The schema is given, so this lists files and opens none.
    files = lambda: set(spark.read.schema(none.schema).parquet(*folders).inputFiles()) if folders else set()
    before = files()
    replace_partitions(df, path, partition_by, gathered=gathered)
    # Only a partition without new rows still has its old files.
    for folder in {f.rpartition("/")[0] for f in before & files()}:
        write_table(none, folder)


def replace_state(df: DataFrame, path: str, key: str) -> None:
    """Replace a table that later runs build on, in partitions by a hash of its key.

    The new files are swapped in when the write commits, so a write that stops
    leaves the old rows in place. ``df`` may read the table that it replaces.
    """
    replace_partitions(df.withColumn("bucket", F.pmod(F.hash(key), F.lit(STATE_BUCKETS))), path, "bucket")


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``existing`` whose key is not incoming, plus all incoming rows.

    Merging the same incoming rows twice gives the same table. Columns are
    matched by name; a column only one side has is NULL on the other.
    """
    kept = existing.join(incoming.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(incoming, allowMissingColumns=True)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (NULLs grouping together) that occur on more than one row."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


class DuplicateKeyError(ValueError):
    """Raised when rows to merge repeat a merge key."""


def require_unique(df: DataFrame, keys: Sequence[str], what: str = "incoming rows") -> None:
    """Fail when ``df`` repeats a key; a merge must never pick between duplicates."""
    dup = duplicate_keys(df, keys).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what} repeat the merge key {list(keys)}: {dup[0].asDict()}")
