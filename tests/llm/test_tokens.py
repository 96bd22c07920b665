"""Token files and packing: exact round trips over small made-up texts."""

import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from subpulse.llm import packing, simple8b
from subpulse.llm.packing import fill_window, pack_documents, plan_windows
from subpulse.llm.token_files import decode_batch, read_token_files, write_token_files
from subpulse.llm.token_ids import WordEncoder, default_tokenizer

# Made up for the test: nulls, blanks, odd characters, a marker of the vocabulary, one very long text.
TEXTS = [None, "", " \t ", "Hello, world", "a\x1cb\x85c\xa0d<|endoftext|>x", "ΑΣ İ é ́x 😀!!", "word " * 9000 + "end", "Hello, world", "the cat sat " * 300]


@pytest.fixture()
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "other", "x"), (3, "other", "x"), (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, words string").repartition(3)


def expected_ids(docs):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    rows = [(r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]) for r in docs.collect()]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))


def test_code_words_round_trip():
    rng = np.random.default_rng(5)
    lengths = np.array([0, 1, 1023, 1024, 1025, 5000, 0, 3])
    values = (rng.integers(0, 2**62, lengths.sum()) >> rng.integers(2, 62, lengths.sum())).astype(np.uint64)
    words, block_at = simple8b.encode(values, lengths)
    assert (simple8b.decode(words, block_at, simple8b.block_sizes(lengths)[0]) == values).all()
    zeros, _ = simple8b.encode(np.zeros(600, np.uint64), np.array([600]))
    assert len(zeros) == 10


def test_token_files_hold_every_id_in_order(spark, docs, scratch):
    write_token_files(docs, f"{scratch}/ids", default_tokenizer())
    table = read_token_files(spark, f"{scratch}/ids").orderBy("start").toArrow()
    found = [x.tolist() for b in table.to_batches() for x in decode_batch(b)]
    want = expected_ids(docs)
    assert sorted(zip(table["doc_id"].to_pylist(), found), key=str) == sorted(want, key=str)
    assert table["doc_id"].to_pylist() == [d for d, _ in want]
    sizes = table["n_tokens"].to_pylist()
    assert table["start"].to_pylist() == [sum(sizes[:i]) for i in range(len(sizes))]


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(none, f"{scratch}/none", default_tokenizer())
    assert read_token_files(spark, f"{scratch}/none").count() == 0
    assert pack_documents(none, default_tokenizer()).count() == 0


def test_best_filling_matches_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(50):
        lengths = sorted(set(rng.integers(1, 30, 5).tolist()), reverse=True)
        counts = {k: int(rng.integers(1, 4)) for k in lengths}
        sums = {0}
        for k, n in counts.items():
            sums = {s + k * i for s in sums for i in range(n + 1) if s + k * i <= 40}
        used = fill_window(counts, [k for k in lengths if k <= 40], 40)
        assert sum(k * n for k, n in used.items()) == max(sums)
        assert all(n <= counts[k] for k, n in used.items())


def test_plan_uses_every_piece_once():
    counts = {5: 7, 3: 4, 8: 2, 1: 1}
    used = {k: 0 for k in counts}
    for filling, times in plan_windows(counts, 8):
        assert sum(k * n for k, n in filling.items()) <= 8
        for k, n in filling.items():
            used[k] += n * times
    assert used == counts


def test_every_id_lies_in_exactly_one_piece(docs):
    rows = pack_documents(docs, default_tokenizer(), window=256, with_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids)
        by_doc.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    want = {}
    for doc_id, ids in expected_ids(docs):
        want.setdefault((doc_id, len(ids)), []).extend(ids)
    assert {k: sorted(i for _, ids in v for i in ids) for k, v in by_doc.items()} == {k: sorted(v) for k, v in want.items()}
    padded = 0
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
        padded += 0 if end & (end - 1) == 0 else 256 - end
    assert padded <= 0.02 * sum(len(ids) for _, ids in expected_ids(docs))


def test_known_words_take_little_memory_and_keep_their_ids():
    # Made up for the test: words that lower case alone normalises stand among others.
    words = ["Don't", "éÀ", "ΑΣ", "a\xa0b", "x<|endoftext|>y", "<|ENDOFTEXT|>", "Ā", "İ's", "plain"]
    encoder = WordEncoder(default_tokenizer())
    ids, sizes = encoder.encode(pa.array([" ".join(words), *words, None]))
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = [[*tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in (" ".join(words), *words, "")]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want
    assert encoder.hashes.nbytes + encoder.at.nbytes + encoder.size.nbytes == 16 * len(words)


def test_packed_pieces_leave_a_task_in_small_batches(spark, monkeypatch):
    """Many short texts fill windows alike; their pieces must not be held until all are placed."""
    monkeypatch.setattr(packing, "map_texts", lambda rows, run, schema: run)
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    pack = packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer(), with_ids=True)
    docs = pa.RecordBatch.from_pydict({"doc_id": list(range(20_000)), "text": ["a made-up text"] * 20_000})
    batches = list(pack(iter([docs])))
    assert {i for b in batches for i in b["doc_id"].to_pylist()} == set(range(20_000))
    assert max(b.num_rows for b in batches) < 4000
