"""Token files: the ids of all documents, Simple-8b coded, in ascending order of document id.

``write_token_files`` deals documents out by ranges of their id, so each file holds one range in
order and no task sees more than its share. A row holds one document: its file's number in that
order, the ids before it in the file, its number of ids, its code words and the first word of each
block. ``read_token_files`` adds up the files' sizes to place every document in the whole sequence.

A null text counts as an empty one; each document ends with ``end_id``. Documents without an id come
first, and documents that share an id are ordered by their text. Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subpulse.llm import simple8b
from subpulse.llm.texts import documents, in_chunks, map_texts
from subpulse.llm.token_ids import default_tokenizer, encoder
from subpulse.sources.storage import shared_folder

FILE_ROW = "file int, start_in_file long, doc_id long, n_tokens long, words binary, block_at array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write the ids of every document's whole text to a new folder of token files."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, start = TaskContext.get().partitionId(), 0
        for batch in in_chunks(batches):
            ids, sizes = encoder(tokenizer, end_id).encode(batch["text"])
            words, block_at = simple8b.encode(ids.astype(np.uint64), sizes)
            last_block = np.cumsum(simple8b.block_sizes(sizes)[1])
            word_at = np.append(block_at, len(words))[np.append(0, last_block)]
            raw = words.astype("<u8").tobytes()
            before = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(sizes), file, np.int32)),
                    pa.array(before),
                    batch["doc_id"].cast(pa.int64()),
                    pa.array(sizes),
                    pa.array([raw[8 * a : 8 * b] for a, b in zip(word_at, word_at[1:])], pa.binary()),
                    pa.array([(block_at[a:b] - w).astype(np.int32) for a, b, w in zip(np.append(0, last_block), last_block, word_at)], pa.list_(pa.int32())),
                ],
                names=["file", "start_in_file", "doc_id", "n_tokens", "words", "block_at"],
            )

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row", F.monotonically_increasing_id())
    keys = ["doc_id", F.xxhash64("text"), "row"]
    in_order = ordered.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
    map_texts(in_order, encode, FILE_ROW).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all token files, with ``start``: the ids of all documents before each one."""
    rows = spark.read.schema(FILE_ROW).parquet(path)
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    # One row per file, so this window over all of them stays small.
    before = F.coalesce(F.sum("size").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The table has one short row per file, which bounds what is broadcast.
    return rows.join(F.broadcast(sizes.select("file", before.alias("before"))), "file").withColumn("start", F.col("before") + F.col("start_in_file"))


def decode_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The ids of each row of ``read_token_files``, as little-endian unsigned 32-bit integers."""
    sizes = batch["n_tokens"].to_numpy(zero_copy_only=False)
    words = batch["words"].to_pylist()
    starts = np.cumsum([0, *(len(w) // 8 for w in words)])
    block_at = [np.array(b, np.int64) + s for b, s in zip(batch["block_at"].to_pylist(), starts)]
    ids = simple8b.decode(np.frombuffer(b"".join(words), "<u8"), np.concatenate([np.zeros(0, np.int64), *block_at]), simple8b.block_sizes(sizes)[0])
    return np.split(ids.astype("<u4"), np.cumsum(sizes)[:-1]) if len(sizes) else []


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and give each one's place, size and checksum."""
    path = f"{shared_folder(spark)}/token-files-{uuid4().hex[:12]}"
    write_token_files(documents(spark, data_dir), path, default_tokenizer())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "words"):
            crc = [zlib.crc32(ids.tobytes()) for ids in decode_batch(batch)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    rows = read_token_files(spark, path).select("doc_id", "start", "n_tokens", "words", "block_at")
    return map_texts(rows, digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
