"""Preparing a training corpus: five stages from raw documents to packed sequences.

Toxic documents go, one of each group of near copies stays, secrets are masked, sources are mixed to
target weights, and what is left is packed into sequences of token ids. Each stage works on all that
the one before it kept and is stored as Parquet before the next one reads it. All but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm import credentials, mixing, near_dedup, packing, toxicity
from subpulse.llm.labels import training_labels
from subpulse.llm.texts import documents
from subpulse.llm.token_ids import default_tokenizer
from subpulse.sources.storage import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents whose toxicity score is 0.3 or more; learns from all labels."""
    labels = training_labels(spark, sf_dir, "toxic", F.lit(False), toxicity.TRAINING_ROWS)
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and linked parts of credentials in the texts; every document stays."""
    return credentials.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents so that sources come near their target weights."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 token ids, and return the ids with each piece."""
    return packing.pack_documents(docs, default_tokenizer(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, sf_dir)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"corpus-{name}")
    return docs
