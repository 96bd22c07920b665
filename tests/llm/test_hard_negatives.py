"""Hard negatives against a plain version, and exact scores from remainders."""

import numpy as np
import pytest

from subpulse.llm import hard_negatives
from subpulse.llm.hard_negatives import block_pairs, inner_products, labelled_vectors, mine, packed

SCHEMA = "vec_id long, label int, embedding array<float>, vector string"


@pytest.mark.parametrize("width, most", [(1, 3), (64, 300), (64, 2**28), (3000, 1000)])
def test_inner_products_are_exact(width, most):
    draw = np.random.default_rng(width)
    a, b = (draw.integers(-most, most, (n, width)) for n in (7, 11))
    assert (inner_products(a, b) == a @ b.T).all()


def plain_negatives(rows, is_anchor):
    """Every anchor against every row, one by one."""
    usable = [(i, label, [int(np.floor(100 * float(np.float32(x)))) for x in v]) for i, label, v, _ in rows if None not in (i, label) and v and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for anchor, label, own in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, other, v in usable if i != anchor and len(v) == len(own))
        for minus, positive, _ in [x for x in scored if x[2] == label][:5]:
            close = [(i, -s) for s, i, other in scored if other != label and -30 * minus <= -100 * s <= -90 * minus][:10]
            found += [(anchor, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(close, 1)]
    return sorted(found)


def test_negatives_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 4)
    draw = np.random.default_rng(4)
    # Few different values, so that scores tie; most rows share one label.
    rows = [(i, int(draw.choice([0, 0, 0, 1, 2])), [float(x) for x in draw.integers(-1, 3, 6) / 2], "x") for i in range(300)]
    odd = [(300, None, [1.0] * 6, None), (301, 1, None, None), (302, 1, [], None), (303, 1, [1.0, None], None), (304, 1, [float("nan")] * 6, None), (305, 1, [float("inf")] * 6, None), (310, 0, [1.0, 2.0], None), (311, 0, [1.0, 1.0], None), (312, 1, [1.0, 0.5], None), (None, 1, [1.0] * 6, None)]
    vectors = labelled_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), 100)
    found = mine(vectors, vectors.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows + odd, lambda i: i % 10 == 0) != []


def test_no_vectors_and_no_positives(spark):
    vectors = labelled_vectors(spark.createDataFrame([(1, 1, [1.0], None), (2, 2, [0.5], None)], SCHEMA), 10)
    assert mine(vectors, vectors).count() == 0
    assert mine(vectors.limit(0), vectors.limit(0)).count() == 0


def test_copies_of_the_anchors_are_not_broadcast(spark):
    vectors = spark.range(300).selectExpr("id as vec_id", "id % 3 as label", "array(id, 300 - id) as vector")
    pairs = block_pairs(packed(vectors, 50), packed(vectors.where("vec_id % 100 = 0").distinct(), 4))
    assert pairs.collect()
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
