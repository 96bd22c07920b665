"""Exact top-k search by inner product with the threshold algorithm.

Vectors are packed into blocks of bounded size, and so are queries. Each pair of blocks is searched
alone. A block keeps its vectors sorted by each dimension. For a query, the lists are read from the
end that scores higher, all to the same depth, and the vectors met are scored in full. No vector
below that depth can score more than the sum of the lists' values there. Once that bound lies below
the k-th best score, the rest can't matter. The best k of each block are then ranked over all blocks.

Components are scaled to integers, so scores are exact (each within 64 bits); ties go to the smaller
id. Vectors that are null or empty, or hold null or non-finite components, take no part. Only vectors
of equal length are compared. A row is no candidate for a query with its own id. Repeated rows are
candidates as often as they come; rows that repeat a query's id and vector are one query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 512
FIRST_DEPTH = 64


def scaled(vector: Column, factor: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor))


def usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)


def packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of at most ``rows`` vectors of one length: ids and components as 64-bit integers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            ids, values = batch["vec_id"].to_numpy(zero_copy_only=False), batch["vector"].flatten().to_numpy()
            at = np.cumsum(sizes) - sizes
            for size in np.unique(sizes):
                same = np.flatnonzero(sizes == size)
                for part in np.split(same, range(rows, len(same), rows)):
                    block = values[at[part, None] + np.arange(size)]
                    yield pa.RecordBatch.from_pydict({"dims": pa.array([size], pa.int32()), "ids": [ids[part].tobytes()], "block": [block.tobytes()]})

    return vectors.mapInArrow(pack, "dims int, ids binary, block binary")


class SortedLists:
    """A block of vectors with each dimension's order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")

    def best(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors, best first, ties by id."""
        n, dims = len(self.ids), np.flatnonzero(query)
        seen, ids, scores = np.zeros(n, bool), self.ids[:0], self.vectors[:0, 0]
        done, depth = 0, FIRST_DEPTH
        while True:
            depth = min(depth, n)
            steps = np.arange(done, depth)[:, None]
            places = np.where(query[dims] > 0, n - 1 - steps, steps)
            met = np.zeros(n, bool)
            met[self.order[places, dims]] = True
            new = np.flatnonzero(met & ~seen if len(dims) and depth < n else ~seen)
            seen[new] = True
            new = new[self.ids[new] != own_id]
            ids, scores = np.append(ids, self.ids[new]), np.append(scores, self.vectors[new] @ query)
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
            if depth == n:
                return ids, scores
            bound = int(self.vectors[self.order[places[-1], dims], dims] @ query[dims])
            if len(dims) and len(scores) == k and scores[-1] > bound:
                return ids, scores
            done, depth = depth, 4 * depth


def search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best ``vectors`` for each of ``queries``; both have vec_id and vector (array of long)."""
    # Every group of blocks gets its own copy of the queries, so no side has to fit into memory.
    groups = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = packed(vectors, BLOCK_ROWS).withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))
    asked = packed(queries.distinct(), QUERY_ROWS).select("dims", F.col("ids").alias("query_ids"), F.col("block").alias("query_block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size, ids, block, query_ids, query_block = (batch[c][row].as_py() for c in ("dims", "ids", "block", "query_ids", "query_block"))
                lists = SortedLists(np.frombuffer(ids, np.int64), np.frombuffer(block, np.int64).reshape(-1, size))
                asked_ids = np.frombuffer(query_ids, np.int64)
                found = [lists.best(q, i, k) for i, q in zip(asked_ids, np.frombuffer(query_block, np.int64).reshape(-1, size))]
                sizes = [len(ids) for ids, _ in found]
                columns = {"query_id": np.repeat(asked_ids, sizes)}
                columns |= {"vec_id": np.concatenate([x for x, _ in found]), "score": np.concatenate([x for _, x in found])}
                yield pa.RecordBatch.from_pydict({c: pa.array(v, pa.int64()) for c, v in columns.items()})

    # Spark judges the queries by their size before they are copied, so it must not broadcast them. Few
    # bytes mean much work here, so the groups are not gathered in fewer tasks either.
    dealt = lambda rows: rows.repartition(groups, "dims", "group")
    pairs = dealt(blocks).join(dealt(asked).hint("merge"), ["dims", "group"]).select("dims", "ids", "block", "query_ids", "query_block")
    found = pairs.mapInArrow(run, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best matches of every embedding whose id is divisible by 100, among all others."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = table.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", scaled(F.col("embedding"), 1024).alias("vector"))
    return search(vectors, vectors.where("vec_id % 100 = 0"))
