"""Byte-level BPE against the tiktoken library, and back to the same bytes."""

import base64
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from subpulse.llm.byte_pairs import PATTERN, BytePairs, decode_documents, default_ranks, encode_documents


@pytest.fixture(scope="module")
def library():
    import tiktoken

    with open(default_ranks(), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    """Made-up texts with all kinds of white space, scripts and long unbroken runs."""
    draw = random.Random(5)
    letters = " \n\t  ab'sté中1,\U0001F600"
    fixed = ["", " ", " \n  ", "don't  we'll go", "<|endoftext|> as text", "a" * 5001, "aab" * 700, "x\u0085　 y", "中文" * 300]
    return fixed + ["".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(500)]


def test_ids_equal_the_library_and_decode(spark, library):
    texts = [None, *odd_texts()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("ids", F.lit("other"))
    encoded = encode_documents(docs)
    found = {r.doc_id: r.ids for r in encoded.collect()}
    assert found == {i: library.encode_ordinary(text or "") for i, text in enumerate(texts)}
    decoded = {r.doc_id: bytes(r.decoded) for r in decode_documents(encoded).collect()}
    assert decoded == {i: (text or "").encode() for i, text in enumerate(texts)}


def test_a_full_memo_changes_nothing(library):
    pairs = BytePairs(default_ranks(), most_words=3)
    for text in odd_texts()[-20:]:
        batch = pa.RecordBatch.from_pydict({"text": pa.array([text, text])})
        assert [list(ids) for _, ids, _ in pairs.encode(batch)] == [2 * library.encode_ordinary(text)]


def test_unknown_ids_are_refused_and_no_rows_give_none(spark):
    with pytest.raises(ValueError, match="vocabulary"):
        BytePairs(default_ranks()).decode(pa.array([1 << 30], pa.int32()).to_numpy(), pa.array([1]).to_numpy())
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(empty, decoded=True).count() == 0
    rows = spark.createDataFrame([(1, None), (None, [])], "doc_id long, ids array<int>")
    assert sorted((str(r.doc_id), bytes(r.decoded)) for r in decode_documents(rows).collect()) == [("1", b""), ("None", b"")]
