"""Byte-level BPE: whole texts to token ids and back, by DuckDB queries inside each Spark task.

A split pattern cuts a text into pieces, and each piece is encoded alone. One recursive query
encodes many pieces: a row is a token at a position of its piece, rows join the merge table with
their right neighbour, and each piece contracts its leftmost pair of the lowest rank until none is
left. In a long piece, a pair that occurs several times is contracted everywhere in one step, unless
one of its merges could outrank the next occurrence. Decoding joins ids with the vocabulary and puts
each text's bytes together in order of position.

Words repeat, so a worker keeps the ids of those it has met; when this memo is full it starts afresh,
which bounds its memory and never changes a result. A null text is an empty one, and an empty text
has no ids. Rows with repeated or missing ids of documents stay as they are, one result for each.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.remembered import Remembered, gather, sums_by_text
from subpulse.llm.texts import Words, documents, find_words, hash_words, in_chunks, map_texts, remember

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_WORDS = 1_000_000
GROUP_BYTES = 1 << 19
LONG = 64

# White space beyond ASCII. The pattern can match from such a character into white space after it.
WIDE_SPACES = "\u0085                 　"
_ENDINGS = np.array([int.from_bytes(c.encode()) for c in WIDE_SPACES])

# Letters, digits and signs within ASCII; other bytes are 0. A match ends between a letter or digit and another kind.
SIGN = 3
KINDS = np.array([1 if chr(i).isalpha() else 2 if chr(i).isdigit() else SIGN if 32 < i < 127 else 0 for i in range(128)] + [0] * 128, np.uint8)

MERGES = """
create table merges as
with halves as (select id as merged, digits, unnest(range(2, strlen(digits), 2)) as cut from vocabulary),
     pairs as (
        select a.id as a, b.id as b, merged from halves
        join vocabulary a on a.digits = substr(halves.digits, 1, cut)
        join vocabulary b on b.digits = substr(halves.digits, cut + 1)),
     outranked as (
        select part from (select a as part, merged from pairs union all select b, merged from pairs)
        group by part having min(merged) < part)
select a, b, merged, merged in (from outranked) as alone from pairs
"""

START = """
with recursive start as (
    select word, 0::int as pos, id from pieces join vocabulary using (bytes)
    union all
    select word, pos, id
    from (select word, hex(bytes) as all_digits, unnest(range(octet_length(bytes)))::int as pos from pieces anti join vocabulary using (bytes))
    join vocabulary on digits = substr(all_digits, 2 * pos + 1, 2)
),
"""

# Each step writes the tokens of pieces that still change; a piece's last step holds its result.
ENCODE = START + """
tokens(step, word, pos, id) as (
    select 0::int, word, pos, id from start
    union all (
        with lowest as (
            select word, min(merged::bigint << 32 | pos) as pair
            from (select t.word, t.pos, t.id, n.id as next_id from tokens t join tokens n on n.word = t.word and n.pos = t.pos + 1)
            join merges on id = a and next_id = b group by word),
        chosen as (select word, (pair & 4294967295)::int as spot, (pair >> 32)::int as merged from lowest)
        select step + 1, word, pos - (pos > spot)::int, if(pos = spot, merged, id)
        from tokens join chosen using (word) where pos <> spot + 1)
),
last as (select word, max(step) as step from tokens group by word)
select word, id from tokens join last using (word, step) order by word, pos
"""

# The same for long pieces: tokens are changed in place, so memory doesn't grow with the steps, and a
# pair is contracted wherever it occurs, from the left, unless it must stay alone in its step.
ENCODE_LONG = START + """
tokens(word, pos, id) using key (word, pos) as (
    select word, pos, id from start
    union (
        with neighbours as (
            select word, pos, id, lead(id) over w as next_id, lead(pos) over w as next_pos, row_number() over w as place
            from recurring.tokens where id is not null and word in (select word from tokens)
            window w as (partition by word order by pos)),
        pairs as (select word, pos, next_pos, place, merged, alone from neighbours join merges on id = a and next_id = b),
        lowest as (select word, min(merged) as merged from pairs group by word),
        found as (
            select pairs.*, place - row_number() over (partition by word order by place) as run, min(place) over (partition by word) as leftmost
            from pairs join lowest using (word, merged)),
        chosen as (
            select word, pos, next_pos, merged from found
            qualify if(alone, place = leftmost, (place - min(place) over (partition by word, run)) % 2 = 0))
        select word, pos, merged from chosen
        union all
        select word, next_pos, null from chosen)
)
select word, id from tokens where id is not null order by word, pos
"""

DECODE = """
select text, unhex(string_agg(digits, '')) as bytes
from (select text, digits from tokens join vocabulary using (id) order by pos)
group by text order by text
"""


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def independent_spans(texts: pa.Array, within_words: bool = True) -> Words:
    """Spans that no match of the pattern crosses: white space with the word after it.

    With ``within_words``, letters, digits and signs of a word are spans of their own where they can be.
    """
    words = find_words(texts)
    data, end = words.data, words.end
    last = data[end - 1].astype(np.int64) | data[end - 2].astype(np.int64) << 8
    wide = np.isin(last, _ENDINGS) | np.isin(last | data[end - 3].astype(np.int64) << 16, _ENDINGS)
    cut = np.zeros(len(data) + 1, bool)
    if within_words:
        kind = KINDS[data]
        cut[1:-1] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0) & (kind[:-1] < SIGN)
    cut[words.text_at] = cut[end[~wide]] = True
    cuts = np.flatnonzero(cut)
    return Words(data, words.text_at, cuts[:-1], cuts[1:], np.searchsorted(cuts[:-1], words.text_at))


def collect_new(spans: Words, hashes: np.ndarray, first: np.ndarray, unknown: np.ndarray) -> dict[int, str]:
    """The text of each unknown hash; ``first`` says which span shows it first."""
    data, at = spans.data.tobytes(), first[unknown]
    return {h: data[a:b].decode() for h, a, b in zip(hashes[unknown].tolist(), spans.start[at].tolist(), spans.end[at].tolist())}


class BytePairs:
    """Encodes and decodes with the vocabulary of a rank file (a token in base64 and its rank per line)."""

    def __init__(self, path: str, most_words: int = MOST_WORDS):
        import duckdb
        import regex

        with open(path, "rb") as lines:
            ranks = [line.split() for line in lines if line.strip()]
        vocabulary = pa.table({"id": pa.array([int(rank) for _, rank in ranks], pa.int32()), "bytes": pa.array([base64.b64decode(token) for token, _ in ranks], pa.binary())})
        self.duck = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self.duck.register("given", vocabulary)
        self.duck.execute("create table vocabulary as select id, bytes, hex(bytes) as digits from given")
        self.duck.unregister("given")
        self.duck.execute(MERGES)
        self.known_ids = np.sort(vocabulary["id"].to_numpy())
        self.cut, self.most_words = regex.compile(PATTERN).findall, most_words
        self.known = Remembered(np.int32)

    def _query(self, sql: str, name: str, table: pa.Table) -> pa.Table:
        self.duck.register(name, table)
        found = self.duck.sql(sql).to_arrow_table()
        self.duck.unregister(name)
        return found

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces on end, and how many each has."""
        raw = sorted(((piece.encode(), i) for i, piece in enumerate(pieces)), key=lambda x: len(x[0]))
        sizes = np.array([len(piece) for piece, _ in raw])
        group = np.cumsum(sizes) // GROUP_BYTES * 2 + (sizes > LONG)
        ids, words = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        # Pieces of similar length take a similar number of steps.
        for part in np.split(np.arange(len(raw)), np.flatnonzero(np.diff(group)) + 1):
            sql = ENCODE_LONG if sizes[part[0]] > LONG else ENCODE
            table = pa.table({"word": pa.array([raw[i][1] for i in part], pa.int32()), "bytes": pa.array([raw[i][0] for i in part], pa.binary())})
            found = self._query(sql, "pieces", table)
            ids.append(found["id"].to_numpy())
            words.append(found["word"].to_numpy())
        word = np.concatenate(words)
        return np.concatenate(ids)[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(pieces))

    def _learn(self, new: dict[int, str]) -> None:
        hashes = np.array(sorted(new), np.uint64)
        cut = [self.cut(new[h]) for h in hashes.tolist()]
        number = {piece: i for i, piece in enumerate(dict.fromkeys(piece for pieces in cut for piece in pieces))}
        ids, sizes = self.encode_pieces(list(number))
        parts = np.array([number[piece] for pieces in cut for piece in pieces], np.int64)
        first = np.append(0, np.cumsum([len(pieces) for pieces in cut]))
        of_parts = gather(ids, np.cumsum(sizes)[parts] - sizes[parts], sizes[parts])
        self.known.add(hashes, (of_parts, sums_by_text(sizes[parts], first)))

    def encode(self, batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Parts of a batch, each with the ids of its texts on end and how many each text has."""
        if len(self.known) > self.most_words:
            self.known = Remembered(np.int32)
        found, new = [], {}
        for part in in_chunks(iter([batch])):
            spans = independent_spans(part["text"])
            hashes, first, which = np.unique(hash_words(spans), return_index=True, return_inverse=True)
            new |= collect_new(spans, hashes, first, self.known.unknown(hashes))
            found.append((part, hashes, which.astype(np.int32), spans.first))
        if new:
            self._learn(new)
        for part, hashes, which, first in found:
            ids, sizes = self.known.take(0, self.known.places(hashes)[which])
            yield part, ids, sums_by_text(sizes, first)

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The bytes of each text, given the ids of all on end."""
        place = np.minimum(np.searchsorted(self.known_ids, ids), len(self.known_ids) - 1)
        if (self.known_ids[place] != ids).any():
            raise ValueError("ids that the vocabulary does not hold")
        tokens = pa.table({"text": np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), "pos": np.arange(len(ids)), "id": ids})
        found = self._query(DECODE, "tokens", tokens)
        texts = [b""] * len(sizes)
        for i, text in zip(found["text"].to_pylist(), found["bytes"].to_pylist()):
            texts[i] = text
        return texts


@remember
def byte_pairs(path: str) -> BytePairs:
    """The worker's encoder for a rank file; later tasks of the same worker reuse it."""
    return BytePairs(path)


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, pa.int32()))


def encode_documents(docs: DataFrame, path: str | None = None, decoded: bool = False) -> DataFrame:
    """The token ids of each text (doc_id, ids); with ``decoded`` also the bytes that they stand for."""
    path = path or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(path)
        for batch in batches:
            for part, ids, sizes in pairs.encode(batch):
                columns = {"doc_id": part["doc_id"], "ids": lists(ids, sizes)}
                if decoded:
                    columns["decoded"] = pa.array(pairs.decode(ids, sizes), pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_texts(rows, run, "doc_id long, ids array<int>" + (", decoded binary" if decoded else ""))


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """The bytes (doc_id, decoded) that each row's ``ids`` stand for; null ids stand for none."""
    path = path or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            texts = byte_pairs(path).decode(ids.flatten().to_numpy(zero_copy_only=False), sizes)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "decoded": pa.array(texts, pa.binary())})

    rows = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("ids").cast("array<int>").alias("ids"))
    return map_texts(rows, run, "doc_id long, decoded binary")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return the number of ids with digests of both."""
    both = encode_documents(documents(spark, data_dir), decoded=True)
    written = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(written, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
