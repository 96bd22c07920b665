"""Labelled documents to learn from, and held-out ones to judge by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def in_fold(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the checksum of its id written as text."""
    text = F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")
    return F.coalesce(F.crc32(text) % folds == fold, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str, label: str, held_out: Column, most: int) -> DataFrame:
    """At most ``most`` labels (doc_id, label) outside the held-out fold, chosen by hash of the id."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out)
    single = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).cast("int").alias("label"))
    return single.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
