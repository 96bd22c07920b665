"""Mixing: targets against a plain reshare loop, and how near small and large sources come to them."""

import re

from subpulse.llm.mixing import fitting, mix_documents, source_targets, with_taken


def reshared(sizes, weights, share, most):
    """Share by weight; stop a source at its ceiling and share again until none is above."""
    total, target, full = share * sum(sizes), [0.0] * len(sizes), set()
    while True:
        left = total - sum(target[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        over = False
        for i, w in enumerate(weights):
            if i not in full:
                target[i] = left * w / weight
                over |= target[i] > most * sizes[i] + 1e-9
        if not over:
            return target
        for i in range(len(sizes)):
            if i not in full and target[i] > most * sizes[i]:
                target[i] = most * sizes[i]
                full.add(i)


def test_targets_match_repeated_sharing(spark):
    sizes = {"a": 10, "b": 900, "c": 4000, "d": 50, "B": 700, "é": 333, None: 1200, "zero": 0}
    names = sorted((k for k in sizes if k), key=str.encode) + [None]
    df = spark.createDataFrame([(k, v) for k, v in sizes.items()], "source string, size long")
    got = {r.source: r for r in source_targets(df).collect()}
    want = reshared([sizes[n] for n in names], [(5, 2, 1)[i % 3] for i in range(len(names))], 1.5, 2.0)
    for name, target in zip(names, want):
        assert abs(got[name].target - target) < 1e-6 and got[name].source_size == sizes[name]


def test_mix_comes_near_targets_and_repeats_exactly(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), f"s{i % 7}", "en", 0, "x") for i in range(2000)]
    rows += [(5000 + i, "big " * (3000 + i), "small", "en", 0, "x") for i in range(9)]
    rows += [(6000, "one two", "small", None, 0, "x"), (6001, None, None, None, None, None), (6002, "", "s1", "en", 0, "x")]
    # Extra columns whose names the mix itself uses.
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string, size long, mix string")
    taken = with_taken(docs, "plan").select("doc_id", "source", "plan.*").collect()
    by_source = {}
    for r in taken:
        assert 0 <= r.times <= 2
        total = by_source.setdefault(r.source, [0, r.target])
        total[0] += r.times * r.size
    # A source misses by half of its shortest document left out at most; those of "small" have 3000 words.
    for source, (words, target) in by_source.items():
        assert abs(words - target) <= (1504 if source == "small" else 45)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    whole = {r[0]: r for r in rows}
    times = {}
    for r in mixed.collect():
        assert tuple(r) == whole[r.doc_id]
        times[r.doc_id] = times.get(r.doc_id, 0) + 1
    assert times == {r.doc_id: r.times for r in taken if r.times and r.size}
    assert sorted(mixed.collect(), key=str) == sorted(mix_documents(docs.repartition(5)).collect(), key=str)


def test_fitting_skips_what_is_too_long_and_ends_nearest():
    assert fitting([5, 9, 3, 4], 12) == [True, False, True, True]
    assert fitting([5, 9, 3], 8) == [True, False, True]
    assert fitting([10], 6) == [True] and fitting([10], 5) == [False]
    assert fitting([4, 4], 0) == [False, False] and fitting([], 3) == []


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_documents(none).count() == 0
