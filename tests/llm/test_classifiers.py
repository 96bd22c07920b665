"""Quality and toxicity scores on texts and labels made up for the test, judged on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from subpulse.llm import quality_model, toxicity
from subpulse.llm.labels import in_fold, training_labels


def word(rng):
    return "".join(rng.choice(("ka", "lo", "mi", "ter", "an", "es", "id", "ot")) for _ in range(rng.randrange(1, 4)))


def sentences(rng, n):
    return " ".join(" ".join(word(rng) for _ in range(8)).capitalize() + "." for _ in range(n))


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Clean texts, junk, and texts with one of two harmless stand-ins for insults, some disguised."""
    rng, rows, labels = random.Random(3), [], []
    for i in range(600):
        text, quality, toxic = sentences(rng, rng.randrange(2, 30)), 1, 0
        if i % 5 == 0:
            text, quality = rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", "### ")]), 0
        elif i % 5 == 1:
            plain = rng.choice(["grumbol", "snarfid"])
            if i > 400:
                plain = rng.choice([plain.replace("o", "0").replace("i", "1"), " ".join(plain), plain.replace("r", "rrrr")])
            text, toxic = text.replace(". ", f" {plain} ", 1) + f" {word(rng)} {plain}.", 1
        rows.append((i, text, 0.0))
        labels.append((i, quality, toxic))
    rows += [(1000, None, 0.0), (1001, "", 0.0), (None, "no id", 0.0), (2, "again", 0.0), (1002, "12 €", 0.0)]
    labels += [(2, 1, 0), (None, 1, 1), (3, None, None)]
    path = str(tmp_path_factory.mktemp("labelled"))
    spark.createDataFrame(rows, "doc_id long, text string, score double").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, {i: (q, t) for i, q, t in labels if i is not None and q is not None}


@pytest.mark.parametrize("query, place, least", [(quality_model.quality_scores, 0, 0.97), (toxicity.toxicity_scores, 1, 0.95)])
def test_held_out_accuracy(spark, table, query, place, least):
    path, labels = table
    got = query(spark, path).collect()
    assert len(got) == 605 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    judged = [r.predicted == labels[r.doc_id][place] for r in got if r.held_out and r.doc_id in labels and r.doc_id != 2]
    assert len(judged) > 80 and np.mean(judged) >= least
    assert not [r for r in got if r.doc_id is None and r.held_out]


def test_disguised_words_are_restored():
    counts = toxicity.CLASS_OF[np.frombuffer(b" the grumbol sat and a grumbol ran to the idol in its moss " * 50, np.uint8)]
    codes = (counts[:-2] * toxicity.CLASSES + counts[1:-1]) * toxicity.CLASSES + counts[2:]
    decoder = toxicity.Decoder(toxicity.character_model(np.bincount(codes, minlength=toxicity.CLASSES**3).astype(float)))
    texts = ["a gruMb0l", "g r u m b o l sat", "grummmmbol", "g.r.u.m.b.o.l", "the plain one", None, ""]
    owners, words = toxicity.restored(pa.array(texts), decoder)
    assert owners.tolist() == [0, 2, 3, 1] and words == ["grumbol"] * 4


def test_spaced_words_are_found_anywhere():
    """Texts made up for the test, with a harmless stand-in for an insult."""
    text = b" the grumbol sat and a grumbol ran to the idol in its moss he is a snarfid or a fool " * 50
    c = toxicity.CLASS_OF[np.frombuffer(text, np.uint8)]
    model = toxicity.character_model(np.bincount((c[:-2] * 28 + c[1:-1]) * 28 + c[2:], minlength=28**3).astype(float))
    words = toxicity.ToxicWords({b"grumbol": 9.0, b"snarfid": 9.0}, -4.0, model)
    spaced = " ".join("the idol sat in its moss and he ran to the grumbol and sat in the moss".replace(" ", ""))
    toxic = ["he is a g r u m b o l", "g r u m b o l.", "\u201cg r u m b o l\u201d", "s n a r f i d g r u m b o l", spaced, "grumb" + "o" * 60 + "l"]
    clean = ["he is a f o o l", spaced.replace("g r u m b o l", "i d o l"), "1 2 3 4 5 6 7 8 9", "x" * 100, None]
    scores = words.score(pa.array(toxic + clean), toxicity.Decoder(model))
    assert (scores > 0.5).tolist() == [True] * len(toxic) + [False] * len(clean)
    assert "snarfid" in toxicity.Decoder(model).words("snarfidgrumbol", True)


def test_doubled_letters_and_restored_stems():
    """Texts made up for the test, with a harmless stand-in for an insult."""
    c = toxicity.CLASS_OF[np.frombuffer(b" the grumbol sat and two grumbols ran as grumboling idols in grumbolish moss " * 50, np.uint8)]
    model = toxicity.character_model(np.bincount((c[:-2] * 28 + c[1:-1]) * 28 + c[2:], minlength=28**3).astype(float))
    decoder = toxicity.Decoder(model)
    whole = toxicity.ToxicWords({b"grumbol": 9.0}, -4.0, model)
    assert (whole.score(pa.array(["a ggrruummbbooll", "a moss"]), decoder) > 0.5).tolist() == [True, False]
    stem = toxicity.ToxicWords({b"grumbo*": 9.0}, -4.0, model)
    texts = ["grumb0ls and gr0mb", "grumb0lish grumbols", "grumb0ling grumb0lish", "grumb0ls grumbols", "", None]
    assert (stem.score(pa.array(texts), decoder) > 0.5).tolist() == [False, True, True, False, False, False]


def test_no_labels(spark, table):
    path, _ = table
    docs = toxicity.documents(spark, path)
    none = training_labels(spark, path, "toxic", in_fold("doc_id", 1, 0), 10)
    assert none.count() == 0
    model = quality_model.train(docs, none)
    assert {r.score for r in quality_model.score_documents(docs, model).collect()} == {0.5}
    words = toxicity.train(docs, none)
    assert all(r.score < 0.3 for r in toxicity.score_documents(docs, words).collect())
    assert toxicity.score_documents(docs.limit(0), words).count() == 0


def test_trees_and_tables_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, len(quality_model.FEATURES)))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(int)
    model = quality_model.fit(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
