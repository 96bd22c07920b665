"""Reading texts in bounded pieces and finding their words with numpy.

Words are runs of characters other than ASCII white space, as in ``[^\\x20\\x09-\\x0D]+``. Every
function takes Arrow string arrays and treats a null text as an empty one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 1 << 22

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

_ODD_FACTOR = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def map_texts(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``rows.mapInArrow`` for rows that hold texts.

    Executor and Python worker each hold a whole batch. Texts can be long, so this has the session
    end a batch at ``BATCH_BYTES``, not only after a number of rows. Spark reuses its Python workers,
    so a worker first forgets what another function has made it remember, and gives freed memory
    back to the system after each batch.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    name = f"{run.__module__}.{run.__qualname__}"

    def lean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin(name)
        return run(trimmed(batches))

    return rows.mapInArrow(lean, schema)


_remembered: dict[str, Callable] = {}
_begun: list[str] = []


def remember(make: Callable) -> Callable:
    """Keep the last result of ``make`` for later tasks of the same worker that run the same function."""
    kept = lru_cache(maxsize=1)(make)
    _remembered[f"{make.__module__}.{make.__qualname__}"] = kept
    return kept


def begin(name: str) -> None:
    """Forget what other functions have remembered in this worker."""
    if _begun != [name]:
        for kept in _remembered.values():
            kept.cache_clear()
        _begun[:] = [name]


def trimmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; freed memory goes back to the system after each."""
    for batch in batches:
        yield batch
        del batch
        free_memory()


def free_memory() -> None:
    """Give freed memory back to the system, where the C library can do that."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def byte_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and where each text starts (one more entry than texts)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    return data, at - at[0]


def in_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text, or one longer text."""
    for batch in batches:
        _, at = byte_offsets(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + most, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """Words of several texts: byte positions in ``data``; text i has words first[i] to first[i + 1]."""

    data: np.ndarray
    text_at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The number of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(texts: pa.Array, breaks: np.ndarray = WHITE_SPACE) -> Words:
    """Runs of bytes that are not in ``breaks``, a table of 256 flags."""
    data, at = byte_offsets(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    borders = at[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    starts[borders] = inside[borders + 1]
    ends[borders - 1] = inside[borders]
    start = np.flatnonzero(starts)
    return Words(data, at, start, np.flatnonzero(ends) + 1, np.searchsorted(start, at))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_ODD_FACTOR, -1, 2**64)
    ups = np.full(size + 1, _ODD_FACTOR, np.uint64)
    downs = np.full(size + 1, inverse, np.uint64)
    ups[0] = downs[0] = 1
    return np.cumprod(ups, dtype=np.uint64), np.cumprod(downs, dtype=np.uint64)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def hash_words(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit polynomial hash of each word, from one running sum over all bytes."""
    data = lower_ascii(words.data) if lower else words.data
    ups, downs = _powers(max(CHUNK_BYTES, len(data)))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * ups[: len(data)], out=total[1:])
    return mix((total[words.end] - total[words.start]) * downs[words.start])
