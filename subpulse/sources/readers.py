"""Readers for the raw feeds and for stored tables.

Every raw reader applies an explicit all-text schema, so nothing is inferred
and a bad value cannot change a column's type.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from subpulse.sources.schemas import (
    RAW_EVENTS,
    RAW_RATES,
    RAW_SCHEMAS,
    RAW_SPEND,
    RAW_SUBSCRIPTIONS,
)


# Loader timestamps carry microseconds and an explicit offset.
RECEIVED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_events_json(spark: SparkSession, path: str, timestamp_format: str = RECEIVED_AT_FORMAT) -> DataFrame:
    """Newline-delimited JSON event files, every field as text but for the loader's timestamp."""
    return _conform(spark.read.schema(RAW_EVENTS).option("timestampFormat", timestamp_format).json(path), RAW_EVENTS)


def read_subscriptions_json(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Subscription JSON: one document per line, or one array when ``multiline``."""
    return _conform(spark.read.schema(RAW_SUBSCRIPTIONS).option("multiLine", multiline).json(path), RAW_SUBSCRIPTIONS)


def read_spend_csv(spark: SparkSession, path: str) -> DataFrame:
    """Spend export with a ``date,channel,spend`` header; empty fields become NULL.

    Padding, case and impossible dates are kept exactly as written.
    """
    return (
        spark.read.schema(RAW_SPEND)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_rates_csv(spark: SparkSession, path: str) -> DataFrame:
    """Exchange-rate CSV with a byte-order mark and CRLF line ends.

    The explicit schema names the columns, so the mark on the header line
    never reaches a column name; the parser treats ``\\r\\n`` as one line end.
    """
    return (
        spark.read.schema(RAW_RATES)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw feed stored as ``<data_dir>/<name>.parquet``, conformed to its text schema."""
    schema = RAW_SCHEMAS[name]
    return _conform(spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")), schema)


def read_table(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """A stored Parquet table (partition columns are discovered from the folders)."""
    return spark.read.option("mergeSchema", merge_schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stored_partitions(spark: SparkSession, path: str, partition_by: str) -> list[str]:
    """The values of the partition folders under ``path``, in order; one listing of one folder."""
    if not path_exists(spark, path):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = [f.getPath().getName() for f in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)]
    return sorted(name.partition("=")[2] for name in names if name.startswith(f"{partition_by}="))


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, partition_by: str, values: Iterable[object]) -> DataFrame:
    """The rows of some partitions of a stored table; lists only their folders, however many there are."""
    wanted = {str(value) for value in values}
    folders = [f"{path}/{partition_by}={value}" for value in stored_partitions(spark, path, partition_by) if value in wanted]
    if not folders:
        return spark.createDataFrame([], schema)
    return _conform(spark.read.schema(schema).option("basePath", path).parquet(*folders), schema)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, merge_schema: bool = False) -> DataFrame:
    """A stored table as written, or a typed empty table when nothing is stored yet.

    Nothing is stored if the folder does not exist, or holds no data because the
    first run stopped before its commit. Any other failure to read is raised: a
    table that can't be read must not pass for a new one.
    """
    if path_exists(spark, path):
        try:
            return read_table(spark, path, merge_schema)
        except AnalysisException as e:
            if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
    return spark.createDataFrame([], schema)


def read_previous(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A job's own earlier output with the columns of ``schema``, empty on the first run."""
    return _conform(read_or_empty(spark, path, schema), schema)
