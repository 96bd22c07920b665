"""Near-duplicate groups against comparing every pair."""

import random
import re

import numpy as np
import pyarrow as pa

from subpulse.llm.near_dedup import BANDS, ROWS, components, drop_near_duplicates, group_near_duplicates, shingle_sets, signatures


def plain_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}


def plain_groups(rows, width):
    sets, root = {i: plain_set(t, width) for i, t in rows}, {i: i for i, _ in rows}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def made_up_texts(rng):
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    texts = [" ".join(word() for _ in range(rng.choice([3, 40, 120]))) for _ in range(60)]
    passage = " ".join(word() for _ in range(60))
    texts += [passage + " " + " ".join(word() for _ in range(60)) for _ in range(40)]
    original = [word() for _ in range(150)]
    for _ in range(150):
        copy = list(original)
        for _ in range(rng.randrange(14)):
            copy[rng.randrange(len(copy))] = word()
        texts.append("  ".join(copy) if rng.random() < 0.5 else " ".join(copy).upper().replace("É", "é"))
    return texts + [texts[0], texts[0], None, "", " ", "one", "One", "one two", "a b c d e f g " * 5000]


def test_groups_match_every_pair(spark):
    rows = list(enumerate(made_up_texts(random.Random(11))))
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, node int").repartition(4)
    for width in (2, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_duplicates(docs, width).collect()}
        assert got == plain_groups(rows, width)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    for shared in (0, 300, 900):
        pool = np.unique(rng.integers(0, 2**63, 3000, dtype=np.uint64))
        rng.shuffle(pool)
        a, b = np.sort(pool[:1000]), np.sort(np.append(pool[:shared], pool[1000 : 2000 - shared]))
        x, y = signatures([a, b])
        assert len(x) == BANDS * ROWS and abs((x == y).mean() - shared / (2000 - shared)) < 0.1
    sets = shingle_sets(pa.array(["x", "", "a b", "A  b"]), 2)
    assert [len(s) for s in sets] == [1, 0, 1, 1] and (sets[2] == sets[3]).all()


def test_components_of_chains(spark):
    chain = [(i + 1, i) for i in range(10, 60)] + [(100, 200), (200, 150), (7, 300), (300, 8)]
    random.Random(2).shuffle(chain)
    got = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long").repartition(6)).collect()}
    want = {i: 10 for i in range(11, 61)} | {150: 100, 200: 100, 8: 7, 300: 7}
    assert got == want


def test_one_document_of_each_group_stays(spark):
    text = "these words say the same thing in two places of the table"
    rows = [(3, text), (1, text), (1, text), (2, "quite another text that nothing else here is similar to"), (4, None), (None, text), (5, ""), (6, "x y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.doc_id or 0) for r in drop_near_duplicates(docs).collect())
    assert kept == [0, 1, 2, 4, 5, 6]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_large_unrelated_sets_share_no_band():
    draw = np.random.default_rng(3)
    a, b = (signatures([np.unique(draw.integers(0, 2**64, 300_000, dtype=np.uint64))])[0].reshape(BANDS, ROWS) for _ in range(2))
    assert (a == b).mean() < 0.03 and not (a == b).all(axis=1).any()
