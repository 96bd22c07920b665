"""Window helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, key: str, order: str, value: str, name: str = "running_total") -> DataFrame:
    """Add the cumulative sum of ``value`` per ``key`` in ``order`` (rows up to the current one).

    Each key is one window partition, so the buffer a task holds is one
    key's rows; keys must be of bounded size (one row per day, for example).
    """
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))
