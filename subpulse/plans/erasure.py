"""Erase users from stored tables, rewriting only the partitions that hold them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.sources.readers import read_table
from subpulse.sources.storage import replace_parts, stage


def erase_users(spark: SparkSession, tables: dict[str, tuple[str, str]], ids: DataFrame) -> DataFrame:
    """Delete the rows of the given users and report each table's erased and remaining rows.

    ``tables`` maps a name to the folder of a partitioned table with a ``user_id`` and its partition
    column; ``ids`` holds the ids as ``user_id``, compared exactly. Rows without a user stay. A table's
    partitions are swapped in when its write commits, so a stop leaves whole partitions behind
    and a repeated erasure finishes the work. Raises if an erased id can still be found.
    """
    ids = stage(ids.where("user_id is not null").select("user_id").distinct(), "erased-ids")
    return reduce(DataFrame.unionByName, [_erase(spark, name, *place, ids) for name, place in tables.items()])


def _erase(spark: SparkSession, name: str, path: str, partition_by: str, ids: DataFrame) -> DataFrame:
    held = lambda: read_table(spark, path).join(ids, "user_id", "left_semi").groupBy(partition_by).agg(F.count(F.lit(1)).alias("n")).collect()
    found = held()
    if found:
        parts = [row[partition_by] for row in found]
        # None is the partition of rows without a value.
        touched = reduce(lambda a, b: a | b, [F.col(partition_by).eqNullSafe(F.lit(part)) for part in parts])
        stored = read_table(spark, path).where(touched)
        left = stage(stored.join(ids, "user_id", "left_anti").select(*stored.columns), "kept-rows")
        replace_parts(left, path, partition_by, parts)
        if held():
            raise RuntimeError(f"{name} still holds erased users")
    total = read_table(spark, path).agg(F.count(F.lit(1)).alias("rows_left"))
    return total.select(F.lit(name).alias("table_name"), F.lit(sum(row.n for row in found)).cast("long").alias("rows_erased"), "rows_left")
