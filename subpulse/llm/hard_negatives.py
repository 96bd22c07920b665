"""Hard negatives: for each anchor and positive, the closest vectors of other labels within a window.

An anchor's positives are the best-scoring vectors of its own label. A hard negative has another
label and scores within a window of percentages of the positive's score: close enough to be
hard, not so close that it might be a missed positive.

Scores are exact integer inner products, worked out with fast float32 matrix products: components are
reduced modulo several small primes, so that no sum leaves the 24 bits that float32 holds exactly, and
the Chinese remainder theorem puts each signed score together again (it must fit into 64 bits).

Vectors and anchors are packed into blocks of bounded size that meet in a grid of groups, so
neither side has to fit into memory and no label is gathered in one place. Ties go to the smaller id.
Vectors that are null or empty or hold null or non-finite components take no part, nor do rows without
id or label. Only vectors of equal length are compared. A row that repeats is a candidate as often as
it comes, but never for its own id; repeated anchors count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subpulse.llm.topk import scaled, usable

BLOCK_ROWS = 8192
ANCHOR_ROWS = 512
EXACT = 1 << 24
SLICE = 1024

BLOCK = "dims int, ids binary, labels binary, vectors binary"


def primes_for(width: int, most: int) -> list[int]:
    """Odd primes whose product exceeds ``most``, each small enough for exact sums of ``width`` products."""
    found, product = [], 1
    candidate = 2 * math.isqrt(EXACT // width) - 1
    while product <= most:
        if candidate < 3:
            raise ValueError("scores are too large for the primes of this width")
        if all(candidate % d for d in range(3, math.isqrt(candidate) + 1, 2)):
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return found


def balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders from -(prime - 1) / 2 to (prime - 1) / 2."""
    half = prime // 2
    return (values + half) % prime - half


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact integer inner products of the rows of ``a`` with those of ``b``."""
    width = a.shape[1]
    largest = lambda x: max(abs(int(x.min())), abs(int(x.max()))) if x.size else 0
    primes = primes_for(min(width, SLICE), 2 * width * largest(a) * largest(b) + 1)
    remainders = []
    for p in primes:
        x, y = balanced(a, p).astype(np.float32), balanced(b, p).astype(np.float32)
        products = (x[:, i : i + SLICE] @ y[:, i : i + SLICE].T for i in range(0, width, SLICE))
        remainders.append(balanced(sum(part.astype(np.int64) for part in products), p))
    # Digits of a number system whose places are worth 1, p1, p1 * p2, ...
    digits = []
    for rest, p in zip(remainders, primes):
        for digit, q in zip(digits, primes):
            rest = balanced((rest - digit) * pow(q, -1, p), p)
        digits.append(rest)
    total, worth = np.zeros((len(a), len(b)), np.int64), 1
    for digit, p in zip(digits, primes):
        total += digit * np.uint64(worth % 2**64).astype(np.int64)
        worth *= p
    return total


def packed(vectors: DataFrame, rows: int, extra: str = "") -> DataFrame:
    """Blocks of at most ``rows`` vectors of one length, in order of id; ``extra`` names an array
    column to keep for each vector."""
    kind = f", {extra} array<{vectors.schema[extra].dataType.simpleString()}>" if extra else ""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
            ids, labels = (batch[c].to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            values, at = batch["vector"].flatten().to_numpy(), np.cumsum(sizes) - sizes
            order = np.lexsort((ids, sizes))
            for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
                for part in (same[i : i + rows] for i in range(0, len(same), rows)):
                    size = int(sizes[part[0]])
                    columns = {"dims": pa.array([size], pa.int32()), "ids": [ids[part].tobytes()], "labels": [labels[part].tobytes()]}
                    columns["vectors"] = [values[at[part, None] + np.arange(size)].tobytes()]
                    if extra:
                        columns[extra] = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), batch[extra].take(pa.array(part)))
                    yield pa.RecordBatch.from_pydict(columns)

    return vectors.mapInArrow(pack, BLOCK + kind)


def block_pairs(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """Every block of vectors beside every block of anchors of the same length.

    Tasks form a grid. Anchors are few, so they are copied more often than vectors.
    """
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = max(1, round(math.sqrt(tasks / 100)))
    rows = math.ceil(tasks / columns)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")
    own = vectors.withColumn("row", dealt(rows)).withColumn("column", every(columns))
    asked = anchors.withColumn("column", dealt(columns)).withColumn("row", every(rows))
    for name in anchors.columns[1:]:
        asked = asked.withColumnRenamed(name, f"anchor_{name}")
    # Spark judges the anchors by their size before they are copied, so it must not broadcast them. Few
    # bytes mean much work here, so the grid is not gathered in fewer tasks either.
    keys = ["dims", "row", "column"]
    return own.repartition(tasks, *keys).join(asked.repartition(tasks, *keys).hint("merge"), keys).drop("row", "column")


def read_block(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels, vectors = (np.frombuffer(row[prefix + c], np.int64) for c in ("ids", "labels", "vectors"))
    return ids, labels, vectors.reshape(-1, row["dims"])


def best_first(row: dict) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each anchor of a pair of blocks: its place, its id, and the other vectors' ids, scores and
    whether they share its label, from the highest score down."""
    ids, labels, vectors = read_block(row)
    anchor_ids, anchor_labels, anchors = read_block(row, "anchor_")
    scores = inner_products(anchors, vectors)
    # A block is in order of id, which a stable sort keeps among ties.
    for i, order in enumerate(np.argsort(-scores, axis=1, kind="stable")):
        order = order[ids[order] != anchor_ids[i]]
        yield i, int(anchor_ids[i]), ids[order], scores[i, order], labels[order] == anchor_labels[i]


def over_pairs(pairs: DataFrame, find, names: list[str]) -> DataFrame:
    """Apply ``find`` to each pair of blocks; it yields rows of integers."""
    schema = pa.schema([(name, pa.int64()) for name in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = [np.stack(np.broadcast_arrays(*values)) for values in find(batch.slice(i, 1).to_pylist()[0])]
                table = np.concatenate([np.zeros((len(names), 0), np.int64), *found], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in table], schema=schema)

    return pairs.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def mine(vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """The first ``n_negatives`` negatives of each anchor and positive, from the highest score down.

    Both tables have vec_id, label and vector (array of long). A negative scores between ``least``
    and ``most`` percent of the positive.
    """
    blocks, anchors = packed(vectors, BLOCK_ROWS), anchors.distinct()

    def positives(row: dict):
        for _, anchor, ids, scores, same in best_first(row):
            yield anchor, ids[same][:n_positives], scores[same][:n_positives]

    found = over_pairs(block_pairs(blocks, packed(anchors, ANCHOR_ROWS)), positives, ["anchor_id", "positive_id", "positive_score"])
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    kept = found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= n_positives)
    lists = kept.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(F.struct("positive_id", "positive_score")).alias("positives"))

    def negatives(row: dict):
        for i, anchor, ids, scores, same in best_first(row):
            ids, scores = ids[~same], scores[~same]
            for positive in row["anchor_positives"][i]:
                score = positive["positive_score"]
                start = np.searchsorted(-scores, -(most * score // 100), "left")
                end = min(np.searchsorted(-scores, least * -score // 100, "right"), start + n_negatives)
                yield anchor, positive["positive_id"], score, ids[start:end], scores[start:end]

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = over_pairs(block_pairs(blocks, packed(anchors.join(lists, "vec_id"), ANCHOR_ROWS, "positives")), negatives, names)
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= n_negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def labelled_vectors(table: DataFrame, factor: int) -> DataFrame:
    """Rows of vec_id, label and embedding that can take part, with components as floor(factor * x)."""
    known = usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return table.where(known).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled(F.col("embedding"), factor).alias("vector"))
