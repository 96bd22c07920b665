"""Threshold search against scoring every pair."""

import math
import random

from pyspark.sql import functions as F

from subpulse.llm.topk import nearest_embeddings, search


def test_search_matches_every_pair(spark, scratch):
    rng = random.Random(2)
    rows = [(i, [rng.choice([rng.gauss(0, 1), 0.5, 0.0]) for _ in range(6)]) for i in range(900)]
    rows += [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1002, [math.nan] * 6), (1003, [math.inf] * 6), (1100, []), (1200, [0.0] * 6), (1300, [1.0, 2.0]), (1301, [3.0, -1.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int").repartition(3)
    table.write.parquet(f"{scratch}/embeddings.parquet")
    single = {r.vec_id: r.v for r in table.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).collect() if r.vec_id is not None}
    real = {i: [math.floor(1024 * x) for x in v] for i, v in single.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q, v in real.items():
        if q % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in real.items() if i != q and len(w) == len(v))
            want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:10])]
    got = [tuple(r) for r in nearest_embeddings(spark, scratch).select("query_id", "rank", "vec_id", "score").collect()]
    assert sorted(got) == sorted(want)


def test_copies_of_the_queries_are_not_broadcast(spark):
    vectors = spark.range(300).selectExpr("id as vec_id", "array(id, 300 - id) as vector")
    found = search(vectors, vectors.where("vec_id % 100 = 0"))
    assert len(found.collect()) == 30
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
