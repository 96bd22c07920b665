"""Aligning the tokens of two tokenizers over the same texts, and rating each link by the whole corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the two are linked,
and the tokens since the last such place form a group. How good a link is shows in the corpus: of all
partners of a token of the second tokenizer, the best is the one it is linked with most often.

1. Texts are aligned in runs of about 1 MB. Words repeat, so a worker keeps the alignment of those
   it has met. Words start with white space; where the second vocabulary joins some of it to the
   character before, as in the piece ``;\\r``, the word goes on.
2. Each run counts its distinct pairs of ids and writes them as compressed parts, sorted by the second
   tokenizer's id and dealt by it, so a very frequent token costs one entry for each run and partner.
3. The parts of all runs with the same ids are merged with a heap. When a pair has passed, its count
   is known; when an id has passed, its best partners are. Both go back to the runs that hold the pair.
4. Each run adds up what its documents' links have got.

A null or empty text has no tokens, nor has one whose tokens don't spell it, such as a text with a
character that the second vocabulary changes. Repeated rows are documents of their own and all
count. Other columns are ignored.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from subpulse.llm.byte_pairs import collect_new, independent_spans
from subpulse.llm.remembered import Remembered, sums_by_text
from subpulse.llm.texts import WHITE_SPACE, Words, documents, hash_words, in_chunks, map_texts, remember
from subpulse.sources.storage import stage

FIRST_FILE, SECOND_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
MOST_WORDS = 400_000
SPACE = "▁"
BLOCK = 4096

RUN = "run long, documents array<struct<doc_id: long, n_a: long, n_b: long, n_links: long, groups: string>>, links binary, parts array<binary>"


def packed(values: np.ndarray) -> bytes:
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    import zstandard

    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def byte_level_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns a byte-level vocabulary (tokenizers) with one of word pieces (sentencepiece)."""

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        letters = byte_level_letters()
        self.a_sizes = np.zeros(self.first.get_vocab_size(), np.int64)
        for token, i in self.first.get_vocab().items():
            self.a_sizes[i] = sum(c in letters for c in token)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(SPACE in piece.lstrip(SPACE) or piece.startswith(2 * SPACE) and piece.strip(SPACE) for piece in pieces):
            raise ValueError(f"{second} has pieces that reach across white space")
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)]
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        self.space = self.second.piece_to_id(SPACE)
        self.joined = WHITE_SPACE & np.isin(np.arange(256), [ord(c) for piece in pieces for c in piece[1:]])
        self._forget()

    def _forget(self) -> None:
        """For each word: its tokens in either vocabulary and whether they don't spell it; its pairs; its groups as text."""
        self.known = Remembered(np.int32, np.int64, np.uint8)

    def _words(self, texts: pa.Array) -> Words:
        """Spans that no token of either vocabulary crosses."""
        spans = independent_spans(texts, within_words=False)
        start = spans.start[~self.joined[spans.data[spans.start]]]
        return Words(spans.data, spans.text_at, start, np.append(start, len(spans.data))[1:], np.searchsorted(start, spans.text_at))

    def _second_ids(self, words: list[str]) -> list[list[int]]:
        """The second tokenizer puts a space before each text; the words have their own or need none."""
        found = self.second.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        return [[self.space] if w == " " else ids if w[0] == " " else ids[1:] for w, ids in zip(words, found)]

    def _learn(self, new: dict[int, str]) -> None:
        hashes = np.array(sorted(new), np.uint64)
        words = [new[h] for h in hashes.tolist()]
        a_ids = [x.ids for x in self.first.encode_batch_fast(words, add_special_tokens=False)]
        b_ids = self._second_ids(words)
        spelled = [b"".join([self.b_bytes[i] for i in ids]) == word.encode() for word, ids in zip(words, b_ids)]
        counts = np.array([(len(a), len(b), not same) for a, b, same in zip(a_ids, b_ids, spelled)])
        a_all = [i for ids, same in zip(a_ids, spelled) if same for i in ids]
        b_all = [i for ids, same in zip(b_ids, spelled) if same for i in ids]
        a, b = np.array(a_all, np.int64), np.array(b_all, np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        common, at_a, at_b = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        # Words end both kinds of tokens, so a word's groups lie between the ends of words.
        word_ends = np.cumsum([len(word.encode()) if same else 0 for word, same in zip(words, spelled)])
        groups = np.searchsorted(common, word_ends, "right")
        written = self._written(a_all, b_all, (at_a + 1).tolist(), (at_b + 1).tolist())
        n_groups = np.diff(groups, prepend=0)
        text_ends = np.append(0, np.cumsum([len(x) for x in written]))[groups]
        self.known.add(
            hashes,
            (counts.ravel(), np.full(len(words), 3)),
            (b[at_b] << 32 | a[at_a], n_groups),
            (np.frombuffer("".join(written).encode(), np.uint8), np.diff(text_ends, prepend=0)),
        )

    @staticmethod
    def _written(a: list[int], b: list[int], a_ends: list[int], b_ends: list[int]) -> list[str]:
        """Each group as ``a1,a2|b1;``."""
        a, b = list(map(str, a)), list(map(str, b))
        return [",".join(a[i:j]) + "|" + ",".join(b[k:n]) + ";" for i, j, k, n in zip([0, *a_ends], a_ends, [0, *b_ends], b_ends)]

    def align(self, batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, list[str]]]:
        """Parts of a batch with each text's numbers of tokens (two columns), all pairs on end, how
        many each text has, and each text's groups."""
        if len(self.known) > MOST_WORDS:
            self._forget()
        texts = batch["text"].fill_null("")
        spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))
        batch = pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "text": spaced})
        for part in in_chunks(iter([batch])):
            spans = self._words(part["text"])
            hashes, first, which = np.unique(hash_words(spans), return_index=True, return_inverse=True)
            new = collect_new(spans, hashes, first, self.known.unknown(hashes))
            if new:
                self._learn(new)
            places, first = self.known.places(hashes)[which], spans.first
            counts = self.known.take(0, places)[0].reshape(-1, 3)
            n_a, n_b, unspelled = (sums_by_text(counts[:, i], first) for i in range(3))
            pairs, n_pairs = self.known.take(1, places)
            written, n_bytes = self.known.take(2, places)
            good, sizes = unspelled == 0, sums_by_text(n_pairs, first)
            ends, written = np.append(0, np.cumsum(n_bytes))[first].tolist(), written.tobytes()
            groups = [written[i : j - 1].decode() if ok and j > i else "" for i, j, ok in zip(ends, ends[1:], good)]
            yield part, np.stack([n_a, n_b], axis=1) * good[:, None], pairs[np.repeat(good, sizes)], sizes * good, groups


@remember
def aligner(first: str, second: str) -> Aligner:
    """The worker's aligner for two vocabulary files; later tasks of the same worker reuse it."""
    return Aligner(first, second)


def aligned_runs(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """A row for each run of documents: their alignments, their links, and its counted pairs in parts."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    first, second = first or os.path.join(folder, FIRST_FILE), second or os.path.join(folder, SECOND_FILE)
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        schema = pa.schema([("run", pa.int64()), ("documents", pa.list_(pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string())]))), ("links", pa.binary()), ("parts", pa.list_(pa.binary()))])
        aligned = chain.from_iterable(aligner(first, second).align(batch) for batch in batches)
        for number, (docs, n_tokens, links, n_links, groups) in enumerate(aligned):
            pairs, which, counts = np.unique(links, return_inverse=True, return_counts=True)
            # Pairs are numbered part by part, and within a part in order of ids.
            part_of = (pairs >> 32) % n_parts
            order = np.argsort(part_of, kind="stable")
            numbers = np.empty(len(pairs), np.uint32)
            numbers[order] = np.arange(len(pairs))
            ends = np.searchsorted(part_of[order], np.arange(n_parts), "right")
            cut = [order[i:j] for i, j in zip([0, *ends], ends)]
            columns = [docs["doc_id"], n_tokens[:, 0], n_tokens[:, 1], n_links, groups]
            rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(schema.field("documents").type.value_type))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([TaskContext.get().partitionId() << 32 | number]),
                    pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                    pa.array([packed(numbers[which])]),
                    pa.array([[packed(np.stack([pairs[c], counts[c]])) if len(c) else None for c in cut]], pa.list_(pa.binary())),
                ],
                schema=schema,
            )

    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, RUN)


def align_documents(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """Each document's groups of tokens, written as ``a1,a2|b1;a3|b2,b3``, with its numbers of tokens and links."""
    return aligned_runs(docs, first, second).select(F.inline("documents"))


def in_blocks(values: np.ndarray) -> Iterable[int]:
    return chain.from_iterable(values[i : i + BLOCK].tolist() for i in range(0, len(values), BLOCK))


def merge_parts(parts: list[bytes]) -> list[array]:
    """For each part, the count of each of its pairs over all parts; negative where no other partner
    of the pair's second id has a higher one."""
    runs = [unpacked(part, np.int64).reshape(2, -1) for part in parts]
    n, counts, totals = len(runs), [in_blocks(run[1]) for run in runs], [array("q") for _ in runs]
    merged = heapq.merge(*[(lambda i, pairs: (pair * n + i for pair in in_blocks(pairs)))(i, run[0]) for i, run in enumerate(runs)])
    now, total, holders, partners = -1, 0, [], []
    for entry in chain(merged, [-n]):
        pair, i = divmod(entry, n)
        if pair != now:
            partners.append((total, holders))
            if pair >> 32 != now >> 32:
                highest = max(total for total, _ in partners)
                for total, holders in partners:
                    for holder in holders:
                        totals[holder].append(-total if total == highest else total)
                partners = []
            now, total, holders = pair, 0, []
        if pair >= 0:
            total += next(counts[i])
            holders.append(i)
    return totals


def rate_links(runs: DataFrame) -> DataFrame:
    """Add to each document of stored runs ``count_sum``, the corpus-wide counts of its links added
    up, and ``n_best``, how many links no other partner beats."""
    parts = runs.select("run", F.posexplode("parts").alias("part", "pairs")).where("pairs is not null")

    def merge(group: pa.Table) -> pa.Table:
        totals = merge_parts(group["pairs"].to_pylist())
        return pa.table({"run": group["run"], "part": group["part"], "totals": pa.array([packed(np.array(t, np.int64)) for t in totals], pa.binary())})

    counted = parts.groupBy("part").applyInArrow(merge, "run long, part int, totals binary")
    fields = runs.schema["documents"].dataType.elementType.fields

    def finish(own: pa.Table, back: pa.Table) -> pa.Table:
        given = back.sort_by("part")["totals"].to_pylist()
        totals = np.concatenate([np.zeros(0, np.int64), *[unpacked(x, np.int64) for x in given]])
        rows = own["documents"].combine_chunks().flatten()
        columns = dict(zip([f.name for f in fields], rows.flatten()))
        links = totals[unpacked(own["links"][0].as_py(), np.uint32)]
        first = np.append(0, np.cumsum(columns["n_links"].to_numpy()))
        return pa.table(columns | {"n_best": pa.array(sums_by_text(links < 0, first), pa.int64()), "count_sum": pa.array(sums_by_text(np.abs(links), first), pa.int64())})

    schema = StructType([*fields]).add("n_best", LongType()).add("count_sum", LongType())
    own = runs.select("run", "documents", "links")
    return own.groupBy("run").cogroup(counted.groupBy("run")).applyInArrow(finish, schema)


def digest(text: Column) -> Column:
    return F.when(text == "", "").otherwise(F.sha2(text, 256))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all documents and rate their links; groups are given as a digest."""
    fields = ("doc_id", "n_a", "n_b", "n_links")
    short = F.transform("documents", lambda d: F.struct(*[d[c].alias(c) for c in fields], digest(d["groups"]).alias("groups_sha256")))
    runs = stage(aligned_runs(documents(spark, data_dir)).withColumn("documents", short), "aligned-runs")
    return rate_links(runs).select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
