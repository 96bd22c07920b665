"""Packing documents into training sequences by minimum bin slack.

A document of at least one window is cut into full windows; what remains of it is shorter than a
window. Remainders are packed group by group. For each window the longest one left is the seed, and a
subset-sum table held as the bits of one integer finds the lengths that fill the rest best. Walking
the table back gives how many of each length that takes, and the same filling is repeated while the
lengths last. The last windows of a group may stay part-full. Those are cut into pieces whose
lengths are powers of two, which need no padding.

Each task packs what it reads, a bounded number of ids at a time, so nothing is shuffled. Null texts
count as empty; every document holds at least its end id, so none is lost. Repeated rows are packed as
often as they come. Columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.texts import CHUNK_BYTES, documents, in_chunks, map_texts
from subpulse.llm.token_ids import default_tokenizer, encoder

GROUP_TOKENS = 1 << 22
# Pieces handed on at once: with their ids, at most 8 MB.
BATCH_PIECES = 1000
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def fill_window(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """How many of each length fill ``room`` best; ``lengths`` are those in ``counts``, longest first."""
    reachable, limit, steps = 1, (1 << (room + 1)) - 1, []
    for length in lengths:
        for _ in range(min(counts[length], room // length)):
            wider = (reachable | reachable << length) & limit
            if wider == reachable:
                break
            steps.append((length, reachable))
            reachable = wider
        if reachable >> room:
            break
    total, used = reachable.bit_length() - 1, defaultdict(int)
    for length, before in reversed(steps):
        if not before >> total & 1:
            used[length] += 1
            total -= length
    return used


def plan_windows(counts: dict[int, int], window: int) -> Iterator[tuple[dict[int, int], int]]:
    """Fillings of a window that use up ``counts`` (pieces by length), and how often each is used."""
    counts = {k: n for k, n in counts.items() if n}
    while counts:
        lengths = sorted(counts, reverse=True)
        seed = lengths[0]
        counts[seed] -= 1
        filling = fill_window(counts, [x for x in lengths if x <= window - seed], window - seed)
        counts[seed] += 1
        filling[seed] += 1
        times = min(counts[k] // n for k, n in filling.items())
        for k, n in filling.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
        yield dict(filling), times


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """One row per piece: which ids of which document lie where in which sequence.

    ``with_ids`` adds the piece's ids as a column of little-endian unsigned 32-bit integers.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, rows, rest, waiting = TaskContext.get().partitionId() << 40, [], defaultdict(list), 0

        def place(piece: tuple, offset: int) -> None:
            doc_id, start, ids, total = piece
            rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset, ids if with_ids else None))

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            for filling, times in plan_windows({k: len(v) for k, v in rest.items()}, window):
                for _ in range(times):
                    pieces = [rest[k].pop() for k, n in filling.items() for _ in range(n)]
                    held = sum(k * n for k, n in filling.items())
                    # A full window, or one that is a little short and not worth a cut, is one sequence.
                    left = [held] if held >= window - window // 128 else [1 << b for b in reversed(range(held.bit_length())) if held >> b & 1]
                    offset, room = 0, left.pop(0)
                    for doc_id, start, ids, total in pieces:
                        while ids:
                            cut = min(len(ids) // 4, room - offset)
                            place((doc_id, start, ids[: 4 * cut], total), offset)
                            ids, start, offset = ids[4 * cut :], start + cut, offset + cut
                            if offset == room:
                                sequence, offset, room = sequence + 1, 0, left.pop(0) if left else 0
                    if len(rows) >= BATCH_PIECES:
                        yield batch_of(rows)
            rest.clear()

        for batch in in_chunks(batches, most=CHUNK_BYTES // 4):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder(tokenizer, end_id).encode_each(batch["text"])):
                total = len(ids) // 4
                full = total // window * window
                for start in range(0, full, window):
                    place((doc_id, start, ids[4 * start : 4 * (start + window)], total), 0)
                    sequence += 1
                if total > full:
                    rest[total - full].append((doc_id, full, ids[4 * full :], total))
                    waiting += total - full
            if waiting >= GROUP_TOKENS:
                yield from flush()
                waiting = 0
            yield batch_of(rows)
        yield from flush()
        yield batch_of(rows)

    names = [x.split()[0] for x in PIECE.split(", ")] + ["ids"]
    kinds = [pa.int64()] * 7 + [pa.binary()]
    n = len(names) if with_ids else len(names) - 1

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns[:n], kinds)], names=names[:n])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_texts(rows, pack, PIECE + ", ids binary" * with_ids)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 ids."""
    return pack_documents(documents(spark, data_dir), default_tokenizer())
