"""The corpus pipeline on a small table made up for the test."""

import zlib

import corpus_pipeline
from subpulse.llm.texts import documents


def test_stages_take_effect(spark, scratch):
    words = lambda i, n: " ".join("ab"[(zlib.crc32(f"{i} {k}".encode()) >> 3) & 1] + f"{zlib.crc32(f'{i}/{k}'.encode()) % 997:x}" for k in range(n))
    rows = [(i, words(i, 60) + ".", "en", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100 + i, words(i, 60) + ".", "en", "s0", 0) for i in range(5)]
    rows += [(200 + i, words(200 + i, 40) + f" {words(300 + i, 1)} grumbol.", "en", "s1", 0) for i in range(20)]
    # A credential made up for the test.
    rows += [(300, words(900, 50) + ' token = "a1b2c3d4e5f6a7b8"', "en", "s2", 0), (301, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(200 <= i < 215)) for i in [*range(50), *range(200, 215)]], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs, kept = documents(spark, scratch), {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        kept[name] = {r.doc_id: r for r in docs.collect()}
    single = {*range(60), 300, 301}
    assert set(kept["toxicity"]) == single | set(range(100, 105))
    assert set(kept["near_dedup"]) == set(kept["secrets"]) == single
    assert kept["secrets"][300].text.endswith(' [secret]"') and kept["secrets"][5].text == rows[5][1]
    assert set(kept["mixing"]) <= single and set(kept["packing"]) == set(kept["mixing"])
