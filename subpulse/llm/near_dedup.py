"""Near-duplicate documents: SuperMinHash signatures, banding, verification and union-find grouping.

1. Each text becomes the set of its word shingles. Texts with equal sets form a class at once, so
   thousands of copies count as one from there on.
2. Each shingle of a set ranks all slots of the signature by a permutation of its own, and a slot
   keeps its lowest rank. Ranks are handed out step by step; a slot that is hit is final after that
   step, so long texts stop after a few. Two signatures agree in a slot with a probability equal to
   the sets' similarity (intersection over union).
3. Sets that agree in all slots of some band share a bucket. Each bucket names as its leader the set
   that shares the most places in buckets, the centre of its surroundings, and full sets are compared
   with the leader's only.
4. A set that isn't similar to its leader may still be similar to others around that leader. These
   few are compared with all of them, again by full sets, in blocks of bounded size.
5. Links are joined to groups: by union-find within tasks, then by pointing nodes to ever smaller
   neighbours until nothing changes.

With 50 bands of 7 slots, a pair of exactly 0.8 similarity misses all buckets with a probability of
less than 1 in 100,000, and more similar pairs far more rarely.

A text with fewer words than a shingle is one shingle; one without words, or null, is linked with
nothing. Rows that share a ``doc_id`` are one document, whose links add up. A row without ``doc_id``
is linked with nothing and kept. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.texts import documents, find_words, hash_words, in_chunks, map_texts, mix
from subpulse.sources.storage import stage

BANDS, ROWS = 50, 7
SLOTS = 353  # a prime above BANDS * ROWS: then start + step * stride visits every slot once
BLOCK_CHARS = 1 << 18
MARKS = 1 << 20
UNSEEN = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = find_words(texts)
    hashes, counts, first = hash_words(words, lower=True), words.counts, words.first
    joined = hashes.copy()
    short = np.minimum(np.repeat(counts, counts), width)
    for i in range(1, width):
        # Texts with fewer words than a shingle join all the words they have.
        here = np.flatnonzero(short[: max(0, len(joined) - i)] > i)
        joined[here] = mix(joined[here] + np.uint64(i)) + hashes[np.minimum(here + i, len(hashes) - 1)]
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return [np.unique(joined[a : a + n]) for a, n in zip(first, sizes)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One byte per slot and set: a fingerprint of the shingle that ranks the slot lowest."""
    sizes = np.array([len(s) for s in sets])
    best = np.full(len(sets) * SLOTS, UNSEEN)
    open_sets = sizes > 0
    values, owner = np.concatenate([np.zeros(0, np.uint64), *sets]), np.repeat(np.arange(len(sets)), sizes)
    for step in range(SLOTS):
        if not len(values):
            break
        start, stride = (values >> np.uint64(40)) % SLOTS, values % np.uint64(SLOTS - 1) + 1
        slot = owner * SLOTS + ((start + step * stride) % SLOTS).astype(np.int64)
        now = np.full(len(best), UNSEEN)
        np.minimum.at(now, slot, mix(values + np.uint64(step)))
        best = np.where(best == UNSEEN, now, best)
        still = open_sets & (best.reshape(-1, SLOTS) == UNSEEN).any(axis=1)
        if (still != open_sets).any():
            stay = still[owner]
            values, owner, open_sets = values[stay], owner[stay], still
    # The lowest of many ranks begins with zeros in any large set, so the last byte is taken.
    return best.reshape(-1, SLOTS)[:, : BANDS * ROWS].astype(np.uint8)


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """Size, identity and signature of each document's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            sets = shingle_sets(batch["text"], width)
            # Sums of two independent mixes name a set in 128 bits, whatever its order.
            keys = [np.array([mix(s).sum(), mix(~s).sum()], np.uint64).tobytes() if len(s) else None for s in sets]
            columns = {"doc_id": batch["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64())}
            columns |= {"set_key": pa.array(keys, pa.binary()), "signature": pa.array([row.tobytes() for row in signatures(sets)], pa.binary())}
            yield pa.RecordBatch.from_pydict(columns)

    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, n_shingles long, set_key binary, signature binary")


def leader_pairs(classes: DataFrame) -> DataFrame:
    """Distinct pairs of a set and the leader of a bucket that holds both (node, leader)."""
    key = lambda i: F.xxhash64(i, F.substring("signature", i * ROWS + 1, F.lit(ROWS)))
    places = classes.select("node", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), key)).alias("bucket"))
    crowded = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    members = stage(places.join(crowded, "bucket"), "bucket-members")
    ties = members.groupBy("node").agg(F.sum("held").alias("ties"))
    # The greatest (ties, -node) is the best connected set; among equals, the smallest id.
    leaders = members.join(ties, "node").groupBy("bucket").agg((-F.max(F.struct("ties", (-F.col("node")).alias("other")))["other"]).alias("leader"))
    return members.join(leaders, "bucket").where("node != leader").select("node", "leader").distinct()


def overlap(sets: list[np.ndarray], other: np.ndarray) -> np.ndarray:
    """The size of each set's intersection with ``other``."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    at = np.minimum(np.searchsorted(other, values), len(other) - 1)
    total = np.append(0, np.cumsum(other[at] == values))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def compare_with_leaders(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Add ``linked``: whether the full sets are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            own = shingle_sets(batch["text"], width)
            leader_texts = batch["leader_text"].dictionary_encode()
            leaders = shingle_sets(leader_texts.dictionary, width)
            linked = []
            for a, k in zip(own, leader_texts.indices.to_pylist()):
                both = len(np.intersect1d(a, leaders[k], assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(leaders[k]) - both))
            yield pa.RecordBatch.from_pydict({"node": batch["node"], "leader": batch["leader"], "linked": pa.array(linked, pa.bool_())})

    leader_texts = texts.select(F.col("node").alias("leader"), F.col("text").alias("leader_text"))
    both = pairs.join(texts, "node").join(leader_texts, "leader").select("node", "leader", "text", "leader_text")
    return map_texts(both, run, "node long, leader long, linked boolean")


def links_around_leaders(compared: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links of the sets that aren't similar to their leader with others around it (a, b).

    What is similar to a leader is one group already, so a set needs one link to it at most.
    """
    strays = compared.where("not linked").select("leader").distinct()
    around = compared.join(strays, "leader").join(texts, "node")
    n_blocks = around.groupBy("leader", "linked").agg(F.ceil(F.sum(F.length("text")) / BLOCK_CHARS).alias("n_blocks"))
    numbered = around.join(n_blocks, ["leader", "linked"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")))
    blocks = stage(numbered.groupBy("leader", "linked", "block").agg(F.collect_list("node").alias("nodes"), F.collect_list("text").alias("texts")), "leader-blocks")
    stray_blocks = blocks.where("not linked").select("leader", F.col("block").alias("stray_block"), F.col("nodes").alias("stray_nodes"), F.col("texts").alias("stray_texts"))
    # Two blocks of strays meet once.
    pairs = blocks.join(stray_blocks, "leader").where("linked or block <= stray_block").select("linked", "nodes", "texts", "stray_nodes", "stray_texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                nodes, strays = (np.array(batch[c][row].as_py(), np.int64) for c in ("nodes", "stray_nodes"))
                sets = shingle_sets(batch["texts"][row].values, width)
                sizes, found, forest = np.array([len(s) for s in sets]), [], Forest()
                for node, own in zip(strays, shingle_sets(batch["stray_texts"][row].values, width)):
                    both = overlap(sets, own)
                    similar = nodes[(100 * both >= percent * (sizes + len(own) - both)) & (nodes != node)]
                    if batch["linked"][row].as_py():
                        found += [(node, x) for x in similar[:1]]
                    else:
                        found += [(node, x) for x in similar.tolist() if forest.join(int(node), x)]
                yield pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    return map_texts(pairs, run, "a long, b long")


class Forest:
    """Union-find over numbers; the smallest of a group is its root."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def join(self, a: int, b: int) -> bool:
        """Put two numbers into one group; false if they are in one already."""
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach (node, root); roots themselves have no row."""

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forest = Forest()
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                forest.join(a, b)
            pairs = [(x, forest.root(x)) for x in list(forest.parent)]
            yield pa.RecordBatch.from_pydict({"node": pa.array([a for a, b in pairs if a != b], pa.int64()), "root": pa.array([b for a, b in pairs if a != b], pa.int64())})

    state = lambda df: tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
    edges = stage(links.mapInArrow(within_task, "node long, root long").distinct(), "links")
    before = state(edges)
    while before[0]:
        # Every neighbour above a node points to the smallest one around that node ...
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        large = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct()
        # ... then all that a node points to, and itself, point to the smallest of them.
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").select(F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("low").alias("root"))
        edges = stage(small.distinct(), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges


def only_nodes(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The texts of the given nodes.

    Most texts aren't asked for. They are dropped in the scan by a filter of at most ``MARKS`` hashed
    nodes, which is why it can be broadcast at any size, and only the rest is shuffled.
    """
    mark = F.pmod(F.xxhash64("node"), F.lit(MARKS)).cast("int")
    marks = F.broadcast(nodes.select(mark.alias("mark")).distinct())
    return texts.withColumn("mark", mark).join(marks, "mark", "left_semi").drop("mark").join(nodes, "node", "left_semi")


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Each document's number of shingles, its group's smallest id, and whether it is the one to keep."""
    sketches = stage(sketch(docs, width), "sketches")
    known = sketches.where("set_key is not null and doc_id is not null")
    first = known.groupBy("set_key").agg(F.min(F.struct("doc_id", "signature")).alias("first"))
    classes = stage(first.select("set_key", F.col("first.doc_id").alias("node"), "first.signature"), "classes")
    pairs = stage(leader_pairs(classes), "leader-pairs")
    compared_nodes = pairs.select("node").union(pairs.select("leader")).distinct()
    texts = stage(only_nodes(docs.select(F.col("doc_id").cast("long").alias("node"), "text"), compared_nodes), "compared-texts")
    compared = stage(compare_with_leaders(pairs, texts, width, percent), "compared")
    links = compared.where("linked").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    # A document whose id comes with several texts joins their classes.
    roots = components(links.union(links_around_leaders(compared, texts, width, percent)).union(joined_by_id(known, classes)))
    grouped = sketches.join(classes.select("set_key", "node"), "set_key", "left").join(roots, "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "node", "doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def joined_by_id(known: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between the classes of documents whose id occurs with more than one set."""
    several = known.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    nodes = known.join(several, "doc_id").join(classes.select("set_key", "node"), "set_key")
    return nodes.where("doc_id != node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest id stays.

    Rows that repeat in full count as one.
    """
    groups = stage(group_near_duplicates(docs, width, percent), "groups")
    repeated = groups.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.min("kept").alias("kept"))
    special = stage(repeated.where("n > 1 or not kept"), "not-single")
    single = docs.join(special, "doc_id", "left_anti")
    kept = stage(special.where("kept").select("doc_id"), "repeated")
    return single.unionByName(docs.join(kept, "doc_id", "left_semi").distinct()).select(*docs.columns)


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by two-word shingles and a similarity of at least 0.8."""
    return group_near_duplicates(documents(spark, data_dir), width=2)
