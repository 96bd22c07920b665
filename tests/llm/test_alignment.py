"""Aligned tokens and corpus-wide link counts against a plain version for each text."""

import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from subpulse.llm import alignment
from subpulse.sources.storage import stage


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.Aligner(os.path.join(folder, alignment.FIRST_FILE), os.path.join(folder, alignment.SECOND_FILE))


def plain_alignment(both, text):
    """Numbers of tokens, groups and linked ids of one text, from whole encodings."""
    spaced = (" " + text).encode() if text else b""
    a = both.first.encode(" " + text, add_special_tokens=False).ids if text else []
    b = both.second.encode(text) if text else []
    if b"".join(both.b_bytes[i] for i in b) != spaced:
        return 0, 0, "", []
    a_ends, b_ends = (list(accumulate(int(sizes[i]) for i in ids)) for ids, sizes in ((a, both.a_sizes), (b, both.b_sizes)))
    groups, links, i, k = [], [], 0, 0
    for end in sorted({*a_ends} & {*b_ends}):
        j, n = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append(",".join(map(str, a[i:j])) + "|" + ",".join(map(str, b[k:n])))
        links.append((a[j - 1], b[n - 1]))
        i, k = j, n
    return len(a), len(b), ";".join(groups), links


def made_up_texts():
    """Made-up texts; some hold characters that the second vocabulary changes."""
    draw = random.Random(8)
    words = ["the", "thing", "running", "naïve", "12,5", "don't", "中文", "▁", "", "  ", "\n", "xqzt", "the", "the"]
    return [None, "", " ", "<s> <|endoftext|>", "the " * 3000] + [" ".join(draw.choice(words) for _ in range(draw.randrange(1, 30))) for _ in range(300)]


def test_alignment_and_counts_equal_a_plain_version(spark, tokenizers):
    texts = made_up_texts()
    plain = [plain_alignment(tokenizers, text) for text in texts]
    counts = Counter(link for *_, links in plain for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    expected = {
        i: (n_a, n_b, groups, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
        for i, (n_a, n_b, groups, links) in enumerate(plain)
    }
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, groups int").repartition(5)
    runs = stage(alignment.aligned_runs(docs), "test-runs")
    assert runs.count() > 1
    found = {r.doc_id: (r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in alignment.rate_links(runs).collect()}
    assert found == expected
    assert {r.doc_id: r.groups for r in alignment.align_documents(docs).collect()} == {i: x[2] for i, x in expected.items()}


def test_carriage_returns_join_the_character_before(tokenizers):
    import pyarrow as pa

    draw = random.Random(3)
    # Made-up lines that end in a carriage return, alone or with a line feed.
    texts = ["".join(draw.choice(["a;", "{", " ", "\r", "\r\n", "\n", "\t", "the", ").", "\x0c", "中"]) for _ in range(draw.randrange(1, 12))) for _ in range(500)]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": texts})
    found = [(*map(int, n), group) for _, n_tokens, _, _, groups in tokenizers.align(batch) for n, group in zip(n_tokens, groups)]
    assert found == [plain_alignment(tokenizers, text)[:3] for text in texts]


def test_no_documents_and_only_empty_ones(spark):
    docs = spark.createDataFrame([(1, None), (1, "")], "doc_id long, text string")
    for rows, n in ((docs.limit(0), 0), (docs, 2)):
        found = alignment.rate_links(stage(alignment.aligned_runs(rows), "test-runs")).collect()
        assert [(r.n_a, r.n_links, r.n_best, r.count_sum) for r in found] == [(0, 0, 0, 0)] * n


def test_a_pair_held_by_many_runs_is_counted_once_for_each():
    import numpy as np

    part = lambda pairs: alignment.packed(np.array([[b << 32 | a for a, b, _ in pairs], [n for *_, n in pairs]], np.int64))
    totals = alignment.merge_parts([part([(1, 5, 2), (2, 5, 4), (9, 8, 1)]), part([(1, 5, 3), (3, 5, 5)]), part([(2, 6, 1)])])
    assert [list(t) for t in totals] == [[-5, 4, -1], [-5, -5], [-1]]
